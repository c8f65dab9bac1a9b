"""Streaming file sources: inbox directories that receive new Parquet files for an input table."""

import math

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import INPUT_SCHEMAS
from tickertone.session import task_count, temporary_setting
from tickertone.sources import filesystem
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"


def read_inbox(
    spark: SparkSession, inbox_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files in `inbox_dir` using the declared schema of the named input table."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox_dir))


def backfill(
    workspace: Workspace, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored table in several micro-batches, followed by any newly arriving files.

    The table is copied once into the workspace's `inbox/TABLE`, where live files can land later.
    Each batch is capped at one input split per task, so a large table takes more than
    `num_batches` batches.
    """
    spark, inbox = workspace.spark, f"inbox/{table}"
    if not workspace.is_complete(inbox):
        history_df = read_table(spark, data_dir, table)
        # Each task splits its partition into one file per batch, so the copy needs no shuffle.
        num_files = num_batches * max(1, history_df.rdd.getNumPartitions())
        with temporary_setting(
            spark, _MAX_RECORDS_PER_FILE_CONF, math.ceil(history_df.count() / num_files)
        ):
            workspace.write(inbox, history_df)
    num_files = filesystem.count_glob_matches(spark, workspace.path(inbox, "part-*"))
    files_per_batch = min(
        math.ceil(num_files / num_batches), num_batches * task_count(spark)
    )
    return read_inbox(spark, workspace.path(inbox), table, files_per_batch)
