"""Window expressions over keyed time series."""

from collections.abc import Sequence
from dataclasses import dataclass

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class SeriesWindow:
    """Window specification holding the partition keys and sort order of a time series.

    Every method returns SQL with the same partitioning and ordering, so the expressions share
    one shuffle and one sort.
    """

    keys: Sequence[str] = ("symbol",)
    order: str = "date"

    def over(self, function: str, frame: str = "") -> str:
        """Apply `function` over this window, with an optional frame."""
        partition = f"PARTITION BY {', '.join(self.keys)}" if self.keys else ""
        return f"{function} OVER ({partition} ORDER BY {self.order} {frame})"

    def row_number(self) -> str:
        """Return SQL for the 1-based row number within the series."""
        return self.over("row_number()")

    def lag(self, value: str, offset: int = 1) -> str:
        """Return SQL for the value `offset` rows before the current row."""
        return self.over(f"lag({value}, {offset})")

    def lead(self, value: str) -> str:
        """Return SQL for the value in the next row."""
        return self.over(f"lead({value})")

    def trailing(self, aggregate: str, value: str, window_size: int) -> str:
        """Return SQL for a rolling aggregate, null unless it has `window_size` non-null values."""
        frame = f"ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
        non_null_count = self.over(f"count({value})", frame)
        return f"if({non_null_count} = {window_size}, {self.over(f'{aggregate}({value})', frame)}, NULL)"


# A deduplicated daily series has at most 366 rows a year regardless of input skew, so it fits in
# one window partition. Higher-frequency series use `operators.skew.apply_in_segments`.
DAILY = SeriesWindow()
INTRADAY = SeriesWindow(order="ts")
