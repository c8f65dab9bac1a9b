"""Row filtering, column selection and missing value handling."""

import datetime as dt
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scalars import has_text
from tickertone.functions.sql import (
    with_columns,
    finite_or_null,
    is_finite,
    alias_columns,
)
from tickertone.functions.windows import DAILY, SeriesWindow
from tickertone.operators.skew import join_lookup
from tickertone.schemas import BAR_KEY, OHLCV_COLUMNS, PRICE_COLUMNS

NO_SECTOR = "(none)"


class Period(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive); None means unbounded."""

    start: dt.date | None = None
    end: dt.date | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `date` is within the period."""
        if self.start:
            df = df.filter(F.col("date") >= self.start)
        return df.filter(F.col("date") < self.end) if self.end else df


ALL_TIME = Period()


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities with null, the only value that operators treat as missing."""
    return with_columns(df, **{name: finite_or_null(name) for name in columns})


def clean_bars(bars: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Deduplicate bars by series key and time, replacing non-finite prices with null.

    Duplicates are dropped before the shuffle, so even millions of copies add no downstream cost.
    """
    return nullify_non_finite(bars, PRICE_COLUMNS).dropDuplicates(
        [*series.keys, series.order]
    )


def clean_bars_with_counts(bars: DataFrame) -> DataFrame:
    """Clean daily bars as `clean_bars` does, adding each bar's input row count as `copies`."""
    agg_exprs = alias_columns(
        **{name: f"first({name})" for name in OHLCV_COLUMNS}, copies="count(*)"
    )
    return nullify_non_finite(bars, PRICE_COLUMNS).groupBy(*BAR_KEY).agg(*agg_exprs)


def select_universe(
    df: DataFrame,
    universe: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Filter to symbols in `universe` and dates from `start` (inclusive) to `end` (exclusive)."""
    filtered_df = (
        Period(start, end)
        .select(df)
        .join(universe.select("symbol"), "symbol", "left_semi")
    )
    return filtered_df.select(*df.columns)


def select_raw_rows(
    df: DataFrame, universe: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Filter like `select_universe`, for unaggregated input that may be skewed by symbol."""
    lookup_df = universe.selectExpr("symbol", "true AS _listed")
    joined_df = join_lookup(period.select(df), lookup_df, "symbol", spread_by="*")
    return joined_df.filter("_listed").select(*df.columns)


def attach_sector(
    df: DataFrame, universe: DataFrame, default: str | None = None
) -> DataFrame:
    """Add each symbol's `sector`, using `default` if it has none or is not in `universe`."""
    joined_df = df.join(universe.select("symbol", "sector"), "symbol", "left")
    return (
        joined_df if default is None else fill_missing(joined_df, {"sector": default})
    )


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and reorder columns using a `mapping` of old names to new names."""
    return df.selectExpr(*(f"`{old}` AS `{new}`" for old, new in mapping.items()))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill missing values with each column's default, preserving the column's type."""
    return df.fillna(dict(defaults))


def coerce_numeric(
    df: DataFrame, exclude: Sequence[str] = ("symbol", "date")
) -> DataFrame:
    """Cast string columns not in `exclude` to double; invalid or non-finite values become null."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    return with_columns(
        df,
        **{
            name: finite_or_null(f"try_cast(`{name}` AS DOUBLE)")
            for name in string_cols
        },
    )


def all_finite(columns: Sequence[str]) -> str:
    """Build a SQL predicate that checks that all the numeric `columns` are finite."""
    return " AND ".join(is_finite(f"double({name})") for name in columns)


def is_complete(columns: Sequence[str]) -> str:
    """Build an equivalent of the `all_finite` predicate for wide tables.

    `forall` keeps the predicate out of whole-stage codegen, where the generated method would exceed
    the JVM's JIT size limit and run many times slower. Spark interprets everything inside `forall`,
    including column expressions, so only the first column is passed to it. The remaining columns
    are multiplied by 0 and summed, which gives 0 unless one is null, NaN or infinite.
    """
    first_is_finite = (
        f"forall(array({', '.join(columns[:1])}), x -> {is_finite('double(x)')})"
    )
    zero_terms = ["0D", *(f"double({name}) * 0D" for name in columns[1:])]
    # Parenthesize in chunks so the expression tree does not get too deep for Spark on wide tables.
    sum_expr = " + ".join(f"({' + '.join(chunk)})" for chunk in batched(zero_terms, 32))
    return f"if({sum_expr} = 0D, {first_is_finite}, false)"


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the numeric `columns` is null, NaN or infinite."""
    return df.filter(is_complete(columns))


def filter_blank_text(df: DataFrame, column: str = "full_text") -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return df.filter(has_text(column))


def take_first_rows(
    df: DataFrame, n_rows: int, series: SeriesWindow = DAILY
) -> DataFrame:
    """Return the first `n_rows` rows of each series, with the row number in `place`.

    Each task applies the limit before the shuffle.
    """
    return with_columns(df, place=series.row_number()).filter(f"place <= {n_rows}")
