"""Spark session utilities for the shared directory, checkpointing and configuration overrides."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources.filesystem import join, get_filesystem_and_path

SHARED_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot coalesce small partitions.

    On a cluster, use the session's shuffle partition count, with a minimum of one per core. In
    local mode, use one per core, since more would only add files, Python calls and state stores.
    """
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return num_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), num_cores)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tickertone-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_temp_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return join(get_shared_dir(spark), f"tickertone-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the shared directory and delete it recursively on exit."""
    temp_dir = make_temp_path(spark)
    try:
        yield temp_dir
    finally:
        fs, path = get_filesystem_and_path(spark, temp_dir)
        fs.delete(path, True)


def checkpointed(
    frame: DataFrame, *, keep_partitioning: bool = False, release_shuffles: bool = False
) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss.

    An adaptive plan does not expose its output partitioning to a checkpoint. `keep_partitioning`
    builds the physical plan with AQE disabled, so downstream operations on the same keys avoid a
    shuffle. Use it only for plans where key skew has already been handled.

    `release_shuffles` deletes the plan's shuffle files without waiting for garbage collection.
    """
    get_shared_dir(frame.sparkSession)
    if keep_partitioning:
        # Override the setting only during planning, not while the job runs.
        with temporary_setting(frame.sparkSession, "spark.sql.adaptive.enabled", False):
            frame._jdf.queryExecution().executedPlan()
    checkpointed_df = frame.checkpoint()
    if release_shuffles:
        frame.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Override a session setting within the block and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def temporary_default_setting(
    spark: SparkSession, name: str, value: str | int | bool
) -> AbstractContextManager:
    """Apply `temporary_setting` only if the setting has no explicit value."""
    is_set = spark.conf.get(name, None) is not None
    return nullcontext() if is_set else temporary_setting(spark, name, value)


@contextmanager
def joins_on_partial_keys(spark: SparkSession) -> Iterator[None]:
    """Allow joins on symbol and date to reuse partitioning by symbol, avoiding a shuffle.

    Also reuse the sort order of single-file buckets to avoid a sort.
    """
    with (
        temporary_default_setting(
            spark, "spark.sql.requireAllClusterKeysForCoPartition", False
        ),
        temporary_default_setting(
            spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", True
        ),
    ):
        yield
