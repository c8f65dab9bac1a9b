"""Checkpoint helpers that free disk space by cleaning up upstream shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickertone.session import checkpointed


def settled(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` and delete its plan's shuffle files, which are no longer needed.

    Spark otherwise keeps them until garbage collection triggers a cleanup, so a multi-step job
    would need enough disk space for all of its steps at once.
    """
    checkpointed_df = checkpointed(frame)
    frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def released_afterwards(frame: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows of `frame` for writing, then delete its plan's shuffle files.

    A direct write would create a separate plan whose shuffles are not accessible here, so the
    yielded DataFrame wraps the RDD of the existing plan.
    """
    spark = frame.sparkSession
    jvm_rdd = frame._jdf.rdd()
    yield DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, frame._jdf.schema()), spark
    )
    jvm_rdd.cleanShuffleDependencies(True)
