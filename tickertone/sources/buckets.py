"""Bucketed, sorted Parquet datasets for shuffle-free joins and aggregations on the bucket key.

Spark tracks bucketing metadata only in its catalog. A directory is registered as an external table
only while it is being written or opened, so any session can read it without a persistent metastore.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tickertone.functions.sql import with_columns
from tickertone.session import temporary_setting
from tickertone.sources import filesystem, mounted
from tickertone.sources.tables import batched_listing

# Match Spark's encoding of partition values in directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@contextmanager
def sparing_listings(spark: SparkSession) -> Iterator[None]:
    """Batch directory listings and disable catalog partition management for short-lived tables."""
    unmanaged_partitions = temporary_setting(
        spark, "spark.sql.hive.manageFilesourcePartitions", False
    )
    with unmanaged_partitions, batched_listing(spark):
        yield


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tickertone_{uuid.uuid4().hex}"
    with sparing_listings(spark):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _format_partition_dir(symbol: str | None) -> str:
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", symbol or _HIVE_DEFAULT_PARTITION
    )
    return f"symbol={escaped}"


class BucketSpec(NamedTuple):
    """Hash bucketing on `key` into `count` buckets, each sorted by the `key` and `then` columns."""

    key: str
    count: int
    then: str = "date"

    def save(self, spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
        """Apply this bucket spec to `writer` and write to `folder`."""
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(
            self.key, self.then
        )
        with _temporary_table_name(spark) as table_name:
            bucketed_writer.saveAsTable(
                table_name, path=filesystem.qualify_path(spark, folder)
            )

    def save_mounted(self, df: DataFrame, folder: Path) -> None:
        """Write the same layout as `save`, partitioned by symbol, to a mounted filesystem."""
        job_id, sort_column = uuid.uuid4(), self.then
        string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
        # Skip feature column statistics: they bloat the Parquet footer, which every scan parses.
        options = {
            "use_dictionary": string_columns,
            "write_statistics": [self.key, sort_column],
        }

        def build_file_path(batch: pa.RecordBatch) -> str:
            symbol = batch["symbol"][0].as_py()
            bucket_id = batch["_bucket"][0].as_py()
            return f"{_format_partition_dir(symbol)}/part-{job_id}_{bucket_id:05}.c000.snappy.parquet"

        def write_parquet(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> None:
            table = pa.Table.from_batches(batches).drop_columns(["symbol", "_bucket"])
            buffer = pa.BufferOutputStream()
            pq.write_table(
                table.sort_by(sort_column), buffer, store_schema=False, **options
            )
            file.write(buffer.getvalue())

        bucketed_df = with_columns(df, _bucket=f"pmod(hash({self.key}), {self.count})")
        mounted.write_files(bucketed_df, folder, build_file_path, write_parquet)

    def load(
        self, spark: SparkSession, folder: str, file_schema: StructType
    ) -> DataFrame:
        """Read all files under `folder`, which must have been written with this bucket spec."""
        location = (
            filesystem.qualify_path(spark, folder)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table_name(spark) as table_name:
            spark.sql(f"""
                CREATE TABLE {table_name} ({file_schema.toDDL()}) USING parquet
                OPTIONS (recursiveFileLookup true)
                CLUSTERED BY ({self.key}) SORTED BY ({self.key}, {self.then})
                INTO {self.count} BUCKETS LOCATION '{location}'""")
            return spark.table(table_name)
