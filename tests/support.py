"""Test helpers for building small tables and comparing results regardless of row order."""

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.schemas import INPUT_SCHEMAS
from tickertone.sources.tables import create_small_dataframe

NAN, INF = math.nan, math.inf
LEXICON = [
    *({"term": term, "tone": "positive"} for term in ("gain", "gains", "strong")),
    *({"term": term, "tone": "negative"} for term in ("loss", "weak", "gainsaid")),
]


def day(number: int) -> dt.date:
    """Return the date `number` days after Monday, 2 January 2023."""
    return dt.date(2023, 1, 2) + dt.timedelta(days=int(number))


def make_timestamp(number: int, minutes: float = 600) -> dt.datetime:
    """Return a naive timestamp `minutes` after midnight on `day(number)`."""
    return dt.datetime.combine(day(number), dt.time()) + dt.timedelta(
        minutes=float(minutes)
    )


def random_bars(symbol: str, days: int, first_day: int = 0) -> list[dict]:
    """Generate valid daily OHLCV bars from a random walk seeded by the symbol."""
    rng = np.random.default_rng(list(symbol.encode()))
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, days)))
    return [
        {
            "symbol": symbol,
            "date": day(first_day + offset),
            "close": close,
            "high": close * 1.02,
            "low": close * 0.97,
            "open": close * 0.99,
            "volume": 1000 + offset * 37 % 101,
        }
        for offset, close in enumerate(closes.tolist())
    ]


def make_articles(*rows: tuple) -> list[dict]:
    """Build synthetic news records from (symbol, ts, title[, description[, hand_label]])."""
    columns = ("symbol", "ts", "title", "description", "hand_label")
    return [
        {"article_id": article_id, "fetched_on": day(0), **dict(zip(columns, row))}
        for article_id, row in enumerate(rows)
    ]


def make_universe(*symbols: str) -> list[dict]:
    """Build universe records for the symbols, with ordinals in argument order."""
    return [
        {"symbol": symbol, "ordinal": ordinal} for ordinal, symbol in enumerate(symbols)
    ]


def create_arrow_table(name: str, records: list[dict]) -> pa.Table:
    """Create an Arrow table with the named input schema; missing fields become null."""
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))


def create_input_df(spark, name: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, records), INPUT_SCHEMAS[name])


def create_df(spark, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def table(spark, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to `folder` and return its path; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str):
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def column(df: DataFrame, name: str, *order: str) -> list:
    return [record[name] for record in collect_records(df, *(order or ["date"]))]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        arrays = (values.drop_null().to_numpy() for values in (actual, expected))
        np.testing.assert_allclose(*arrays, rtol=1e-11, atol=tolerance, err_msg=name)
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist())
        raise AssertionError(
            f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
        )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def get_input_files(df: DataFrame) -> list[Path]:
    """Return the local paths of the DataFrame's input files."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list populated on exit with the final plan of each query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_latest_execution_id()
    yield plans
    runs = (
        status_store.execution(i)
        for i in range(baseline_id + 1, get_latest_execution_id() + 1)
    )
    plans.extend(run.get().physicalPlanDescription() for run in runs if run.isDefined())
