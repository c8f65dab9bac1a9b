"""Vendor feeds: one compressed Parquet file per symbol, with the symbol stored only in the path."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone.functions.parsing import unescape
from tickertone.functions.sql import with_columns, quoted
from tickertone.operators.skew import spread
from tickertone.schemas import INPUT_SCHEMAS
from tickertone.sources import filesystem, mounted
from tickertone.sources.tables import batched_listing


@dataclass(frozen=True)
class Feed:
    """A feed's row schema and the path suffix that follows the symbol in each file path."""

    rows: StructType
    path_ending: str


NEWS_FEED = Feed(INPUT_SCHEMAS["news"], ".parquet.gz")
CANDLE_FEED = Feed(INPUT_SCHEMAS["candles"], "/EQ.parquet.gz")

# Limit the number of symbols per scan to bound the size of the query plan.
SYMBOLS_PER_BATCH = 20_000

_EMPTY_SYMBOL_PLACEHOLDER = "(empty)"
# Spark CSV writer options that only affect how a line is formatted.
_CSV_LINE_OPTIONS = {
    "sep",
    "quote",
    "escape",
    "ignoreLeadingWhiteSpace",
    "ignoreTrailingWhiteSpace",
}


def _encode_symbol(symbol: str) -> str:
    """Percent-encode unsafe filename characters and a leading `.` or `_`, which hides a file."""
    escaped = quote(symbol, safe="& !$'()+,;=@^") or _EMPTY_SYMBOL_PLACEHOLDER
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", escaped)


def decode_symbol(name: Column) -> Column:
    """Decode a symbol from the filename encoding used by `write_symbol_files`."""
    return (
        F.when(name.contains("%"), unescape(name))
        .when(name == _EMPTY_SYMBOL_PLACEHOLDER, "")
        .otherwise(name)
    )


def _extract_symbol_from_path(feed: Feed) -> Column:
    path = "_metadata.file_path"
    stem = f"left({path}, length({path}) - {len(feed.path_ending)})"
    name = F.expr(f"substring_index({stem}, '/', -1)")
    # The path is a URI, so a name that was percent-encoded on write is double-encoded here.
    return decode_symbol(F.when(name.contains("%"), unescape(name)).otherwise(name))


def _get_listing_options(
    spark: SparkSession, root: str, feed: Feed
) -> dict[str, object]:
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is no feed at {root}")
    filename_glob = posixpath.basename("*" + feed.path_ending)
    return {"recursiveFileLookup": True, "pathGlobFilter": filename_glob}


def _scan_paths(
    spark: SparkSession, paths: Sequence[str], feed: Feed, **options: object
) -> DataFrame:
    file_schema = StructType([field for field in feed.rows if field.name != "symbol"])
    with batched_listing(spark):
        df = spark.read.schema(file_schema).parquet(
            *map(filesystem.literal, paths), **options
        )
    return df.withColumn("symbol", _extract_symbol_from_path(feed)).selectExpr(
        *feed.rows.names
    )


def scan_feed(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Read all feed rows with their symbol. `root` can be any URI that Hadoop is configured for."""
    return _scan_paths(
        spark, [str(root)], feed, **_get_listing_options(spark, root, feed)
    )


def list_feed_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """List the `symbol` and `path` of each feed file without opening it."""
    options = _get_listing_options(spark, root, feed)
    with batched_listing(spark):
        files_df = spark.read.load(
            filesystem.literal(str(root)), "binaryFile", **options
        )
    return files_df.select(_extract_symbol_from_path(feed).alias("symbol"), "path")


def scan_in_batches(files_df: DataFrame, feed: Feed) -> Iterator[DataFrame]:
    """Read the files listed by `symbol` and `path` in `files_df`, yielding a DataFrame per batch.

    The listing can be a subset of `list_feed_files` or a vendor manifest. It is fetched one
    partition at a time, so it can be any size. All files for a symbol are in the same batch.
    """
    paths_by_symbol_df = files_df.groupBy("symbol").agg(
        F.collect_set("path").alias("paths")
    )
    for batch in batched(paths_by_symbol_df.toLocalIterator(), SYMBOLS_PER_BATCH):
        paths = [path for row in batch for path in row.paths]
        yield _scan_paths(files_df.sparkSession, paths, feed, recursiveFileLookup=True)


def stage_symbol_files(
    rows: DataFrame, folder: str, order: Sequence[str] = (), **options: object
) -> None:
    """Stage a single-file partition per symbol, sorting by and then dropping the `order` columns.

    `options` are passed to Spark's writer. It cannot set filenames, so `commit_symbol_files` does.
    """
    encoded_df = with_columns(spread(rows, "symbol"), symbol="concat('x', hex(symbol))")
    sorted_df = encoded_df.sortWithinPartitions("symbol", *order).drop(*order)
    writer = sorted_df.write.options(**filesystem.NO_CHECKSUM_OPTIONS)
    writer.save(folder, partitionBy="symbol", maxRecordsPerFile=0, **options)


def commit_symbol_files(
    spark: SparkSession, staging_dir: str, root: str, path_suffix: str
) -> int:
    """Move each staged file to `root/SYMBOL` + `path_suffix` and return the file count."""
    part_files = filesystem.list_glob_matches(
        spark, f"{filesystem.literal(staging_dir)}/symbol=x*/part-*"
    )
    existing_paths = filesystem.list_glob_matches(
        spark, filesystem.join(filesystem.literal(str(root)), "*")
    )
    existing_names = {posixpath.basename(path) for path in existing_paths}
    (name_suffix, _, subpath), moves = path_suffix.partition("/"), []
    for part_file in part_files:
        symbol = bytes.fromhex(
            part_file.split("/")[-2].removeprefix("symbol=x")
        ).decode()
        name = _encode_symbol(symbol)
        partition_dir = posixpath.dirname(part_file)
        target = filesystem.join(root, name + path_suffix)
        if path_suffix.count("/") == 1 and name + name_suffix not in existing_names:
            # Renaming the staged directory is much faster than creating a new one for the symbol.
            moves.append((part_file, filesystem.join(partition_dir, subpath)))
            moves.append((partition_dir, filesystem.join(root, name + name_suffix)))
        else:
            if "/" in subpath:
                filesystem.make_dirs(spark, posixpath.dirname(target))
            moves.append((part_file, target))
    filesystem.rename_all(spark, root, moves)
    return len(part_files)


def write_mounted_lines(
    lines_df: DataFrame, folder: Path, path_suffix: str, header: str = ""
) -> int:
    """Write `header` followed by each symbol's `line` values to `folder/SYMBOL` + `path_suffix`.

    If a `place` column is present, lines are sorted by it in memory, which is intended for daily
    series. Otherwise they are streamed batch by batch. Returns the number of files written.
    """

    def get_relative_path(rows: pa.RecordBatch) -> str:
        return _encode_symbol(rows["symbol"][0].as_py()) + path_suffix

    def write_batches(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> None:
        if needs_sort:
            batches = pa.Table.from_batches(batches).sort_by("place").to_batches()
        file.write(header.encode())
        for batch in batches:
            line_array = pa.ListArray.from_arrays([0, batch.num_rows], batch["line"])
            file.writelines([pc.binary_join(line_array, "\n")[0].as_buffer(), b"\n"])

    needs_sort = "place" in lines_df.columns
    partitioned_df = spread(lines_df.filter("symbol IS NOT NULL"), "symbol")
    return mounted.write_files(partitioned_df, folder, get_relative_path, write_batches)


def _write_mounted_csv(
    rows: DataFrame, folder: Path, path_suffix: str, options: dict
) -> int:
    columns = rows.drop("symbol").columns
    csv_options = {
        name: str(options[name]) for name in options.keys() & _CSV_LINE_OPTIONS
    }
    header_df = rows.sparkSession.sql("SELECT 1").select(
        F.to_csv(F.struct(*map(F.lit, columns)), csv_options)
    )
    header = (
        header_df.first()[0] + "\n"
        if str(options.get("header")).lower() == "true"
        else ""
    )
    lines_df = rows.select(
        "symbol", F.to_csv(F.struct(*map(quoted, columns)), csv_options).alias("line")
    )
    return write_mounted_lines(lines_df, folder, path_suffix, header)


def write_symbol_files(
    rows: DataFrame, root: str, path_suffix: str, **options: object
) -> int:
    """Write a new file per symbol at `root/SYMBOL` + `path_suffix` and return the file count."""
    local_dir = mounted.local_path(rows.sparkSession, root)
    has_only_basic_options = options.keys() <= {"format", "header", *_CSV_LINE_OPTIONS}
    if local_dir and has_only_basic_options and options.get("format") == "csv":
        return _write_mounted_csv(rows, local_dir, path_suffix, options)
    staging_dir = filesystem.join(root, f"_draft-{uuid.uuid4().hex}")
    stage_symbol_files(rows, staging_dir, **options)
    return commit_symbol_files(rows.sparkSession, staging_dir, root, path_suffix)


def publish_feed(rows: DataFrame, root: str, feed: Feed) -> int:
    """Write `rows` in the feed's layout and return the number of files written."""
    return write_symbol_files(
        rows, root, feed.path_ending, format="parquet", compression="gzip"
    )
