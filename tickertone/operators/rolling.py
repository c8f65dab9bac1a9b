"""Rolling means and standard deviations over trailing row windows.

Spark re-aggregates a sliding frame for every row, so a 20-row frame costs 20 steps per row. This
module builds each window from shorter, adjacent blocks, e.g. a 5-row frame and three lags of its
result. Windows of 5, 10 and 20 rows all share that frame, which makes them three times faster.
"""

from collections.abc import Mapping
from itertools import combinations
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns_in_steps, double_literal
from tickertone.functions.windows import DAILY, SeriesWindow


class RollingStat(NamedTuple):
    """A column's mean or sample standard deviation over a window ending at the current row."""

    statistic: Literal["mean", "deviation"]
    column: str
    rows: int

    @property
    def piece(self) -> int:
        """The number of rows in each of the window's equal-sized blocks."""
        return next(
            n
            for n in range(1, self.rows + 1)
            if self.rows % n == 0 and n * n >= self.rows
        )


def rolling(
    frame: DataFrame, windows: Mapping[str, RollingStat], series: SeriesWindow = DAILY
) -> DataFrame:
    """Add one column per window; the result is null if the window is incomplete or has nulls."""
    block_exprs, lag_exprs, result_exprs = {}, {}, {}
    # Skip no-op casts: Spark carries every cast through the window as an extra column.
    double_columns = {name for name, dtype in frame.dtypes if dtype == "double"}

    def register_block_aggs(aggregate: str, window: RollingStat) -> list[str]:
        current_block = f"_{aggregate}_{window.column}_{window.piece}"
        value = (
            window.column
            if window.column in double_columns
            else f"double({window.column})"
        )
        block_exprs[current_block] = series.trailing(aggregate, value, window.piece)
        offsets = range(window.piece, window.rows, window.piece)
        lagged_blocks = {
            f"{current_block}_{offset}": series.lag(current_block, offset)
            for offset in offsets
        }
        lag_exprs.update(lagged_blocks)
        return [current_block, *lagged_blocks]

    for name, window in windows.items():
        sums = register_block_aggs("sum", window)
        if window.statistic == "deviation":
            result_exprs[name] = _combined_stddev(
                sums, register_block_aggs("var_pop", window), window
            )
        else:
            result_exprs[name] = f"({' + '.join(sums)}) / {window.rows}"
    return with_columns_in_steps(frame, block_exprs, lag_exprs, result_exprs)


def _combined_stddev(sums: list[str], variances: list[str], window: RollingStat) -> str:
    """Build stddev SQL from within- and between-block sums of squares; exactly 0 if constant."""
    if window.rows < 2:
        raise ValueError("A sample deviation needs at least two rows")
    ss_within = f"{window.piece} * ({' + '.join(variances)})"
    squared_diffs = " + ".join(
        f"pow({left} - {right}, 2)" for left, right in combinations(sums, 2)
    )
    ss_between = f"({squared_diffs or 0}) * {double_literal(1 / window.rows)}"
    return (
        f"sqrt(({ss_within} + {ss_between}) * {double_literal(1 / (window.rows - 1))})"
    )
