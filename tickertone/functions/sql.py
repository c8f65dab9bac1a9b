"""Helpers for defining columns as SQL expressions.

Feature tables have dozens of columns. One SQL string per column keeps formulas readable and
needs a single JVM call, whereas a tree of `Column` operators needs several per node.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select` and `agg`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def with_columns_in_steps(df: DataFrame, *steps: Mapping[str, str]) -> DataFrame:
    """Add the last step's columns. Earlier steps define temporary columns for later steps."""
    *temp_steps, final_step = steps
    for step in filter(None, temp_steps):
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return with_columns(df, **final_step).drop(
        *(name for step in temp_steps for name in step)
    )


def named_struct(**fields: str) -> str:
    """Build a `named_struct` expression with the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def explode_records(*records: str) -> str:
    """Build a generator expression that explodes each input row into one row per record."""
    return f"inline(array({', '.join(records)}))"


def double_literal(value: float) -> str:
    """Format a literal that Spark parses as exactly this double rather than as a decimal."""
    return f"{float(value)!r}D"


def is_finite(value: str) -> str:
    """Build a predicate that is false for NaN and infinities, and null for null input.

    Relies on Spark ordering NaN above infinity.
    """
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces NaN and infinities with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 for a zero denominator or null operand."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent(part: str, total: str) -> str:
    """Build an expression for `part` as a percentage of `total`, or null if `total` is 0."""
    return f"try_divide(100D * ({part}), {total})"


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null where `corr` would divide by zero."""
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"CASE WHEN {r} > 1 THEN 1D WHEN {r} < -1 THEN -1D ELSE {r} END"


def grid_point(low: str, high: str, index: str, steps: int) -> str:
    """Return SQL for point `index` on a grid of `steps` equal intervals from `low` to `high`.

    The last point is exactly `high`.
    """
    return f"if({index} = {steps}, {high}, {low} + ({index}) * (({high} - {low}) / {steps}))"
