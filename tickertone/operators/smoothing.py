"""Exponential moving averages (EMAs) implemented as window aggregates.

An EMA with span n is seeded with the first value and then follows e = d * e + a * x, with
a = 2 / (n + 1) and d = 1 - a. Unrolled, this is a running sum of the values weighted by powers of
d. The powers would exceed the range of a double on a long series, so the sum is computed in blocks
of a few thousand values, carrying forward every earlier block whose weight has not underflowed to
zero. The result matches the iterative recurrence over the full history to about 15 digits.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns_in_steps, double_literal, named_struct
from tickertone.functions.windows import DAILY, CUMULATIVE_FRAME, SeriesWindow

EmaSpecs = Mapping[str, tuple[str, float]]
"""EMA name -> (SQL expression to average, span)."""

_MIN_WEIGHT = 1e-150


def _decay_factor(span: float) -> float:
    if span <= 1:
        raise ValueError(f"span must be above 1, got {span}")
    return 1 - 2 / (span + 1)


def underflow_horizon(span: float) -> int:
    """Return the number of observations after which a value's weight underflows a double."""
    return math.ceil(
        math.log(sys.float_info.min * sys.float_info.epsilon, _decay_factor(span))
    )


def exponential_averages(
    df: DataFrame,
    layers: Sequence[EmaSpecs],
    output_exprs: Mapping[str, str],
    presence_col: str = "close",
    series: SeriesWindow = DAILY,
) -> DataFrame:
    """Add the columns in `output_exprs`, which are SQL expressions over the EMAs in `layers`.

    A layer may reference EMAs from earlier layers. Rows where `presence_col` is null get null
    EMAs and do not affect later values.
    """
    min_decay = min(
        _decay_factor(span) for layer in layers for _, span in layer.values()
    )
    block_size = int(math.log(_MIN_WEIGHT, min_decay))
    steps = [
        {"_seen": series.over(f"count({presence_col})", CUMULATIVE_FRAME)},
        {
            "_block": f"(_seen - 1) div {block_size}",
            "_left": f"if({presence_col} IS NULL, NULL, pmod(-_seen, {block_size}))",
        },
    ]
    for layer in layers:
        steps += _layer_steps(layer, series, block_size)
    return with_columns_in_steps(df, *steps, output_exprs)


def _layer_steps(
    layer: EmaSpecs, series: SeriesWindow, block_size: int
) -> list[dict[str, str]]:
    """Build a layer's projections, decaying each value by `_left`, its distance to the block end."""
    block_window = SeriesWindow((*series.keys, "_block"), series.order)
    lookback_blocks = math.ceil(
        max(underflow_horizon(span) for _, span in layer.values()) / block_size
    )
    history_col = f"_blocks{next(iter(layer))}"
    weights, sums, averages = {}, {}, {}
    for name, (value, span) in layer.items():
        decay, weight_col, sum_col = (
            _decay_factor(span),
            f"_weight{name}",
            f"_sum{name}",
        )
        alpha = f"if(_seen = 1, 1D, {double_literal(2 / (span + 1))})"
        weights[weight_col] = f"pow({double_literal(decay)}, _left)"
        sums[sum_col] = block_window.over(
            f"sum({alpha} * ({value}) * {weight_col})", CUMULATIVE_FRAME
        )
        merge_expr = f"(older, block) -> (older + block.{sum_col}) * {double_literal(decay**block_size)}"
        carryover = f"if(_block = 0, 0D, aggregate({history_col}, 0D, {merge_expr}))"
        averages[name] = (
            f"if(_seen = 1, {value}, ({sum_col} + {carryover}) / {weight_col})"
        )
    block_totals = (
        f"if(_left = 0, {named_struct(**{sum_col: sum_col for sum_col in sums})}, NULL)"
    )
    history = SeriesWindow(series.keys, "_block").over(
        f"collect_list({block_totals})",
        f"RANGE BETWEEN {lookback_blocks} PRECEDING AND 1 PRECEDING",
    )
    return [weights, sums, {history_col: history}, averages]
