"""A job's output directory, with one subdirectory per table or report."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone.operators.skew import spread
from tickertone.schemas import STRING, schema
from tickertone.session import make_temp_path, task_count
from tickertone.sources import feeds, filesystem, mounted
from tickertone.sources.buckets import BucketSpec, sparing_listings
from tickertone.sources.tables import (
    batched_listing,
    conform_to_schema,
    create_small_dataframe,
)

# These options let arbitrary strings and microsecond timestamps round-trip unchanged.
_CSV = {"header": True, "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "json": {"ignoreNullFields": False},
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}
# Unquoted empty fields always read as null. A custom nullValue preserves quoted empty strings.
READ_OPTIONS = {"csv": {**_CSV, "multiLine": True, "nullValue": "\uffff"}}
# `is_complete` relies on the _SUCCESS marker, which some clusters disable.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
# Spark cannot bucket by a partition column, so tables partitioned by symbol bucket by a copy of it.
_SYMBOL_COPY_COLUMN = "symbol_key"


def _get_parquet_options(df: DataFrame) -> dict[str, bool | int]:
    """Return Parquet options that enable dictionary encoding for string columns only.

    Feature values rarely repeat, and trying to dictionary-encode them triples the write time.
    """
    dictionary_option = "parquet.enable.dictionary"
    options = {dictionary_option: False}
    for name, dtype in df.dtypes:
        if dtype == "string":
            options[f"{dictionary_option}#{name}"] = True
        elif "binary" in dtype:
            # A model can be megabytes, so the writer must not wait 100 rows to check its buffer.
            options["parquet.page.size.row.check.min"] = 1
    return options


class Workspace:
    """Named tables under `root`, which defaults to a new path in the shared temp directory.

    Overwriting a table replaces only that table's subdirectory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else make_temp_path(spark)

    def path(self, *parts: str) -> str:
        """Return the path of a table or file under the workspace root."""
        return filesystem.join(self.root, *parts)

    def is_complete(self, name: str) -> bool:
        """Return whether the table's last `write` completed successfully."""
        return filesystem.exists(self.spark, self.path(name, "_SUCCESS"))

    def stamp(self, name: str, fingerprint: str) -> None:
        """Record the fingerprint of the table's inputs. Overwriting the table clears it."""
        filesystem.make_dirs(self.spark, self.path(name, f"_made_from-{fingerprint}"))

    def origin(self, name: str) -> str | None:
        """Return the table's recorded input fingerprint, if any."""
        return self._note(name, "_made_from-")

    def is_current(self, name: str, fingerprint: str) -> bool:
        """Return whether the table is complete and its recorded fingerprint matches."""
        has_marker = filesystem.exists(
            self.spark, self.path(name, f"_made_from-{fingerprint}")
        )
        return has_marker and self.is_complete(name)

    def ensure(
        self,
        name: str,
        fingerprint: str,
        build: Callable[[], DataFrame],
        *,
        series: bool = False,
    ) -> None:
        """Write the result of `build` and record its fingerprint, unless the table is up to date.

        If `series` is set, the table is written with `write_series`.
        """
        if not self.is_current(name, fingerprint):
            (self.write_series if series else self.write)(name, build())
            self.stamp(name, fingerprint)

    @contextmanager
    def meanwhile(self, func: Callable[..., object], *args: object) -> Iterator[Future]:
        """Run `func(*args)` concurrently with the `with` block to make use of idle cores.

        The two must write to different tables. `func` inherits the caller's job group. Exiting
        the block waits for `func` to finish and re-raises its exception if it failed.
        """
        # Both threads share one session. Apply the setting here so that neither can revert it.
        with sparing_listings(self.spark), ThreadPoolExecutor(1) as pool:
            future = pool.submit(inheritable_thread_target(self.spark)(func), *args)
            yield future
        future.result()

    def is_flat(self, name: str) -> bool:
        """Return whether the table is unpartitioned, with data files directly in its directory."""
        return filesystem.count_glob_matches(self.spark, self.path(name, "part-*")) > 0

    def write(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        *,
        folders: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`, partitioned by the `folders` columns."""
        self._save(name, df, fmt, folders, "static")

    def write_series(self, name: str, df: DataFrame, per_symbol: bool = False) -> None:
        """Overwrite the table with the daily rows of `df`, bucketed by symbol and sorted.

        There is one bucket per task, so rows already `spread` by symbol need no further shuffle.
        """
        buckets = BucketSpec(
            _SYMBOL_COPY_COLUMN if per_symbol else "symbol", task_count(self.spark)
        )
        self._save(
            name, df, "parquet", ["symbol"] if per_symbol else [], "static", buckets
        )
        marker = f"_bucketed-{buckets.key}-{buckets.count}"
        filesystem.make_dirs(self.spark, self.path(name, marker))

    def read_series(self, name: str, table_schema: StructType) -> DataFrame:
        """Read a daily table partitioned by symbol. Tables from `write_series` need no shuffle."""
        if not (buckets := self._buckets(name)):
            return spread(self.read(name, table_schema, folders=["symbol"]), "symbol")
        columns = [
            buckets.key if column == "symbol" else column
            for column in table_schema.names
        ]
        file_schema = schema(
            **{column: field.dataType for column, field in zip(columns, table_schema)}
        )
        return buckets.load(self.spark, self.path(name), file_schema).toDF(
            *table_schema.names
        )

    def store_series(
        self, name: str, df: DataFrame, per_symbol: bool = False
    ) -> DataFrame:
        """Write `df` with `write_series` and read it back from storage."""
        self.write_series(name, df, per_symbol)
        return self.read_series(name, df.schema)

    def write_symbol_files(self, name: str, lines_df: DataFrame, suffix: str) -> None:
        """Overwrite the table with one text file per symbol, named `SYMBOL` + `suffix`.

        Each file contains the symbol's `line` values ordered by `place`.
        """
        marker = self.path(name, "_symbol_files")
        allowed_patterns = (
            [f"*{suffix}"] if filesystem.exists(self.spark, marker) else []
        )
        self._refuse_foreign_files(name, *allowed_patterns)
        if mounted.local_path(self.spark, self.root):
            with self._mounted_draft(name) as staging_dir:
                feeds.write_mounted_lines(lines_df, staging_dir, suffix)
                (staging_dir / "_symbol_files").mkdir()
            return
        options = {
            "format": "text",
            "mode": "overwrite",
            "partitionOverwriteMode": "static",
        }
        feeds.stage_symbol_files(lines_df, self.path(name), ["place"], **options)
        filesystem.make_dirs(self.spark, marker)
        feeds.commit_symbol_files(self.spark, self.path(name), self.path(name), suffix)

    def replace_symbols(self, name: str, df: DataFrame, fmt: str = "parquet") -> None:
        """Overwrite the partition of each symbol in `df`, leaving other partitions unchanged."""
        if self.is_flat(name):
            raise ValueError(f"Table {name} is not stored per symbol")
        self._save(name, df, fmt, ["symbol"], "dynamic", self._buckets(name))

    def empty_symbols(
        self, name: str, symbols: DataFrame, table_schema: StructType
    ) -> None:
        """Truncate the partitions of a small set of symbols, which `replace_symbols` cannot do."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        for (symbol,) in symbols.select("symbol").toLocalIterator():
            partition_dir = (
                f"{name}/{catalog_utils.getPartitionPathString('symbol', symbol)}"
            )
            if filesystem.exists(self.spark, self.path(partition_dir)):
                self.write(
                    partition_dir,
                    create_small_dataframe(self.spark, [], table_schema),
                    folders=["symbol"],
                )

    def store(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        *,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        """Write `df` and read it back from storage."""
        self.write(name, df, fmt, folders=folders)
        return self.read(name, df.schema, fmt, folders=folders)

    def read(
        self,
        name: str,
        table_schema: StructType,
        fmt: str = "parquet",
        *,
        folders: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table with the given schema. `folders` lists its possible partition columns."""
        reader = (
            self.spark.read.format(fmt)
            .schema(table_schema)
            .options(**READ_OPTIONS.get(fmt, {}))
        )
        with batched_listing(self.spark):
            df = reader.load(self.path(name))
        # Spark reads an empty-string partition value as null.
        return df.selectExpr(
            *(
                f"coalesce({c}, '') AS {c}" if c in folders else f"`{c}`"
                for c in table_schema.names
            )
        )

    def verify(self, name: str, table_schema: StructType) -> DataFrame:
        """Read a table with a symbol column, validating its files against `table_schema`."""
        df = self.read(name, table_schema, folders=["symbol"])
        if not df.isEmpty():
            # The symbol may be a partition column, whose type is not stored in the files.
            file_schema = StructType(
                [field for field in table_schema if field.name != "symbol"]
            )
            with batched_listing(self.spark):
                conform_to_schema(
                    self.spark.read.parquet(self.path(name)), file_schema, name
                )
        return df

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save an MLlib model as the next numbered version of `name`, and return its path."""
        version_paths = filesystem.list_glob_matches(
            self.spark, self.path(name, "version-*")
        )
        latest_version = max(
            (int(path.rpartition("-")[2]) for path in version_paths), default=0
        )
        path = self.path(name, f"version-{latest_version + 1}")
        model.save(path)
        return path

    def _note(self, name: str, prefix: str) -> str | None:
        markers = filesystem.list_glob_matches(
            self.spark, self.path(name, f"{prefix}*")
        )
        return markers[0].rpartition(prefix)[2] if markers else None

    def _buckets(self, name: str) -> BucketSpec | None:
        key, _, count = (self._note(name, "_bucketed-") or "").partition("-")
        return BucketSpec(key, int(count)) if key else None

    def _save(
        self,
        name: str,
        df: DataFrame,
        fmt: str,
        folders: Sequence[str],
        scope: str,
        buckets: BucketSpec | None = None,
    ) -> None:
        self._refuse_foreign_files(name)
        if buckets:
            df = df.repartition(buckets.count, "symbol").withColumn(
                buckets.key, df.symbol
            )
            if (
                folders
                and scope == "static"
                and mounted.local_path(self.spark, self.root)
            ):
                with self._mounted_draft(name) as staging_dir:
                    buckets.save_mounted(df, staging_dir)
                return
        options = _get_parquet_options(df) if fmt == "parquet" else WRITE_OPTIONS[fmt]
        writer = df.write.format(fmt).options(**options, **_SUCCESS_MARKER_OPTIONS)
        if folders:
            writer = writer.partitionBy(*folders).options(
                **filesystem.NO_CHECKSUM_OPTIONS
            )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", scope)
        if buckets:
            buckets.save(self.spark, writer, self.path(name))
        else:
            writer.save(self.path(name))

    @contextmanager
    def _mounted_draft(self, name: str) -> Iterator[Path]:
        """Truncate the table and yield a staging directory that replaces it on success."""
        empty_df = create_small_dataframe(
            self.spark, [], schema(symbol=STRING, line=STRING)
        )
        writer = empty_df.write.options(**dict.fromkeys(_SUCCESS_MARKER_OPTIONS, False))
        writer.save(
            self.path(name),
            "text",
            "overwrite",
            "symbol",
            partitionOverwriteMode="static",
        )
        with mounted.all_or_none(
            mounted.local_path(self.spark, self.path(name))
        ) as staging_dir:
            yield staging_dir
            (staging_dir / "_SUCCESS").touch()

    def _refuse_foreign_files(self, name: str, *allowed_patterns: str) -> None:
        """Raise if the table directory has files that no job wrote, to avoid overwriting them."""
        if not filesystem.exists(self.spark, self.path(name)):
            return
        allowed_glob = "{" + ",".join(["part-*", "[a-z]*=*", *allowed_patterns]) + "}"
        visible_count = filesystem.count_glob_matches(
            self.spark, self.path(name, "[^_.]*")
        )
        if visible_count != filesystem.count_glob_matches(
            self.spark, self.path(name, allowed_glob)
        ):
            raise FileExistsError(f"{self.path(name)} holds files that no job wrote")
