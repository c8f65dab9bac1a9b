"""Parse downloaded per-symbol CSV files into typed rows.

Each file has its own header, so the files cannot share one CSV schema. Instead, they are loaded as
rows of `path` and `content`, with large files chunked by `pieces`, and parsed with built-in
functions. Malformed lines stay in the result with a `reason` so the caller can quarantine them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickertone.functions.parsing import (
    parse_date,
    parse_number,
    parse_timestamp,
    parse_whole_number,
)
from tickertone.functions.sql import with_columns, finite_or_null, named_struct
from tickertone.schemas import OHLCV_COLUMNS, DOUBLE, PRICE_COLUMNS
from tickertone.session import temporary_default_setting
from tickertone.sources import filesystem
from tickertone.sources.pieces import CELL, CSV, RECORD, Layout, in_pieces, scan_pieces
from tickertone.sources.tables import (
    SchemaError,
    batched_listing,
    create_small_dataframe,
)

BAR_FILE_SUFFIX = "_daily_data.csv"
NEWS_FILE_SUFFIX = "_news.csv"
BAR_HEADER_LINES = 3
BAR_FILE_LAYOUT = Layout(BAR_HEADER_LINES, quoted=False)
NEWS_FIELDS = ("date", "title", "description")

_PARTITION_TYPE_INFERENCE_CONF = (
    "spark.sql.sources.partitionColumnTypeInference.enabled"
)


def scan_files_by_suffix(
    spark: SparkSession, directory: str, suffix: str, layout: Layout = CSV
) -> DataFrame:
    """Run `scan_pieces` on all files under `directory` whose name ends in `suffix`."""
    return scan_pieces(
        spark, directory, layout, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )


def with_symbol_from_filename(files_df: DataFrame, suffix: str) -> DataFrame:
    """Filter to files named SYMBOL + `suffix` and add a `symbol` column."""
    filename = F.substring_index("path", "/", -1)
    matching_df = files_df.filter(F.endswith("path", F.lit(suffix)))
    return matching_df.withColumn(
        "symbol", F.regexp_replace(filename, re.escape(suffix) + r"\z", "")
    )


def _build_field_indices_sql(header_expr: str, header_names: dict[str, str]) -> str:
    """Build SQL for a struct of each field's 0-based header index, or -1 if it is missing."""
    index_exprs = {
        name: f"int(array_position({header_expr}, '{header_name}')) - 1"
        for name, header_name in header_names.items()
    }
    return named_struct(**index_exprs)


def parse_bar_files(
    files_df: DataFrame, further_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse price files, which have three header lines and no quoting, into one row per data line.

    Fields are resolved by name. `further_fields` lists additional numeric columns, such as
    precomputed features. Non-numeric values become null. Lines that do not start with a valid date
    are flagged with a `reason`.
    """
    chunks_df = in_pieces(
        with_symbol_from_filename(files_df, BAR_FILE_SUFFIX), BAR_FILE_LAYOUT
    )
    split_df = with_columns(chunks_df, _lines=r"split(content, '\r?\n')")
    header_names = {name: name.capitalize() for name in OHLCV_COLUMNS} | {
        f: f for f in further_fields
    }
    indexed_df = with_columns(
        split_df,
        _places=_build_field_indices_sql("split(_lines[0], ',')", header_names),
    )
    lines_df = indexed_df.selectExpr(
        "*", "posexplode_outer(_lines) AS (_index, line)"
    ).filter(f"_index >= {BAR_HEADER_LINES} AND line != ''")
    cells_df = with_columns(
        lines_df, line_no="skipped + _index + 1", _cells="split(line, ',')"
    )
    raw_df = with_columns(
        cells_df,
        date="_cells[0]",
        **{n: f"get(_cells, _places.{n})" for n in header_names},
    )
    typed_df = raw_df.withColumns(
        {
            "date": parse_date("date"),
            **{name: parse_number(name) for name in (*PRICE_COLUMNS, *further_fields)},
            "volume": parse_whole_number("volume"),
        }
    )
    validated_df = with_columns(typed_df, reason="if(date IS NULL, 'bad_date', NULL)")
    return validated_df.drop(
        "content", "skipped", "_lines", "_places", "_index", "_cells"
    )


def _build_split_records_sql(content: str) -> str:
    """Build SQL to split CSV content into records, using a plain split when it has no quotes."""
    extract_expr = f"regexp_extract_all({content}, r'{RECORD}')"
    return (
        rf"""if(contains({content}, '"'), {extract_expr}, split({content}, '\r?\n'))"""
    )


def _cells(record_expr: str) -> str:
    extract_expr = rf"regexp_extract_all(concat({record_expr}, ','), r'\G({CELL}),')"
    unquote_expr = f"transform({extract_expr}, cell -> {_build_unquote_sql('cell')})"
    return f"""if(contains({record_expr}, '"'), {unquote_expr}, split({record_expr}, ','))"""


def _build_unquote_sql(cell: str) -> str:
    inner_expr = f"substring({cell}, 2, length({cell}) - 2)"
    is_quoted = f"""startswith({cell}, '"') AND endswith({cell}, '"')"""
    return f"""if({is_quoted}, replace({inner_expr}, '""', '"'), {cell})"""


def parse_csv_records(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each file's `content` into one row per CSV record, allowing multiline quoted values.

    `fields` are resolved by name from the file's header. Text is preserved exactly; only empty or
    missing cells become null. Adds `record_no`, the raw `record`, and a `reason` if the file is
    missing a field or the record's cell count differs from the header's.
    """
    split_df = with_columns(
        in_pieces(files_df), _records=_build_split_records_sql("content")
    )
    with_header_df = with_columns(split_df, _header=_cells("_records[0]"))
    indexed_df = with_columns(
        with_header_df,
        _places=_build_field_indices_sql("_header", {name: name for name in fields}),
        _width="size(_header)",
    )
    # Split records inside the generator. If done after it, Spark would repeat the split for every
    # cell reference in a filter on `reason`.
    field_exprs = {f: f"nullif(get(cells, _places.{f}), '')" for f in fields}
    record_struct = named_struct(
        record="text", _cell_count="size(cells)", **field_exprs
    )
    cells_expr = f"transform(_records, text -> {_cells('text')})"
    explode_expr = f"posexplode_outer(zip_with(_records, {cells_expr}, (text, cells) -> {record_struct}))"
    records_df = (
        indexed_df.selectExpr("*", f"{explode_expr} AS (record_no, _parsed)")
        .selectExpr("*", "_parsed.*")
        .filter("record_no > 0 AND record != ''")
    )
    has_missing_field = " OR ".join(f"_places.{name} < 0" for name in fields)
    reason = f"""CASE WHEN {has_missing_field} THEN 'missing_column'
                      WHEN _cell_count != _width THEN 'bad_cell_count' END"""
    metadata_columns = files_df.drop("content", "skipped").columns
    validated_df = with_columns(
        records_df, record_no="skipped + record_no", reason=reason
    )
    return validated_df.select(
        *metadata_columns, "record_no", "record", *fields, "reason"
    )


def scan_csv(spark: SparkSession, path: str, declared_schema: StructType) -> DataFrame:
    """Read external CSV files with headers, allowing multiline values and extra columns.

    Declared columns are resolved by name from the header or COLUMN=VALUE partition directories.
    Empty values, failed casts and non-finite numbers become null. Large files are split across
    tasks. A directory with no files returns an empty DataFrame.
    """
    with temporary_default_setting(spark, _PARTITION_TYPE_INFERENCE_CONF, False):
        chunks_df = (
            scan_pieces(spark, path)
            .drop("fetched_at")
            .withColumnRenamed("path", "_path")
        )
    source_columns = {
        column.lower(): column for column in _infer_column_names(chunks_df)
    }
    if not source_columns:
        return create_small_dataframe(spark, [], declared_schema)
    if missing := [
        name for name in declared_schema.names if name.lower() not in source_columns
    ]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing)}")
    required_columns = [source_columns[name.lower()] for name in declared_schema.names]
    records_df = parse_csv_records(
        chunks_df,
        [column for column in required_columns if column not in chunks_df.columns],
    )
    error_expr = "raise_error(_path || ' lacks columns that the other files have')"
    validated_df = records_df.filter(
        f"if(reason = 'missing_column', {error_expr}, true)"
    )
    # Cast in a separate projection so the finiteness check does not parse each number again.
    typed_df = validated_df.selectExpr(*map(_build_try_cast_sql, declared_schema))
    double_columns = [
        field.name for field in declared_schema if field.dataType == DOUBLE
    ]
    return with_columns(
        typed_df, **{name: finite_or_null(f"`{name}`") for name in double_columns}
    )


def _infer_column_names(chunks_df: DataFrame) -> list[str]:
    """Return the first file's header columns plus partition columns, or [] if there are no files."""
    if not (first_row := chunks_df.select("_path").first()):
        return []
    # Given the whole directory, Spark would inspect every file sequentially to find one header.
    reader = chunks_df.sparkSession.read.options(
        header=True, multiLine=True, escape='"'
    )
    header = reader.csv(filesystem.literal(first_row["_path"])).columns
    return [*header, *chunks_df.drop("_path", "content", "skipped").columns]


def _build_try_cast_sql(field: StructField) -> str:
    return (
        f"try_cast(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
    )


def parse_news_files(files_df: DataFrame) -> DataFrame:
    """Parse news files with `parse_csv_records`, also flagging invalid dates with a `reason`."""
    records_df = parse_csv_records(
        with_symbol_from_filename(files_df, NEWS_FILE_SUFFIX), NEWS_FIELDS
    )
    validated_df = with_columns(
        records_df.withColumn("ts", parse_timestamp("date")),
        reason="coalesce(reason, if(ts IS NULL, 'bad_date', NULL))",
    )
    return validated_df.select(
        "path", "symbol", "record_no", "record", "ts", "title", "description", "reason"
    )
