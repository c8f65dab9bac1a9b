"""Read input tables stored as `NAME.parquet` in a data directory and validate their schemas."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.schemas import INPUT_SCHEMAS
from tickertone.session import temporary_default_setting
from tickertone.sources import filesystem

# Lossless casts, as (stored type, declared type) pairs.
_ALLOWED_UPCASTS = {
    ("int", "bigint"),
    ("float", "double"),
    ("array<float>", "array<double>"),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, declared_schema: StructType, table_name: str
) -> DataFrame:
    """Select and upcast the declared columns in order, or raise `SchemaError` with all mismatches."""
    actual_types = dict(df.dtypes)
    errors, select_exprs = [], []
    for field in declared_schema:
        actual_type = actual_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type == expected_type:
            select_exprs.append(f"`{field.name}`")
        elif (actual_type, expected_type) in _ALLOWED_UPCASTS:
            select_exprs.append(
                f"CAST(`{field.name}` AS {expected_type}) AS `{field.name}`"
            )
        else:
            errors.append(f"{field.name} is {actual_type} instead of {expected_type}")
    if errors:
        raise SchemaError(f"Table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily list directories with one task per core instead of one per directory."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_default_setting(
        spark, conf_key, spark.sparkContext.defaultParallelism
    )


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return filesystem.join(data_dir, f"{table_name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, *, all_cores: bool = False
) -> DataFrame:
    """Read an input table and validate its schema.

    Set `all_cores` for expensive per-row work. Small tables have too few row groups to saturate the
    cluster and are cheap to shuffle, so they are repartitioned across all cores. Large tables keep
    their partitioning.
    """
    df = conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table_name)),
        INPUT_SCHEMAS[table_name],
        table_name,
    )
    num_cores = spark.sparkContext.defaultParallelism
    if all_cores and 2 * df.rdd.getNumPartitions() <= num_cores:
        return df.repartition(num_cores)
    return df


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], declared_schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without a Python worker."""
    records = [dict(zip(declared_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(declared_schema)), declared_schema
    )
