"""Exact distribution profiles of a `value` column for box plots, density plots and histograms.

No group is collected into a single task. Quantiles are computed from distributed ranks, and group
statistics are attached to the rows slice by slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    double_literal,
    grid_point,
    alias_columns,
)
from tickertone.operators.skew import running_total, with_salt, with_group_stats

# Values within these tolerances of an outlier fence or bin edge are treated as on the boundary.
FENCE_TOLERANCE = 1e-12
EDGE_TOLERANCE = 1e-14


def _cumulative_value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each distinct value's occurrences (`times`) and the rows preceding it in its group."""
    value_counts = df.groupBy(*by, "value").agg(*alias_columns(times="count(*)"))
    return running_total(value_counts, by, ["value"], "times")


def _quantile(probability: float) -> str:
    """Build a SQL aggregate for a linearly interpolated quantile over `_cumulative_value_counts`."""
    position = f"{double_literal(probability)} * (total - 1)"
    lower = f"max(if(preceding <= floor({position}), value, NULL))"
    upper = f"max(if(preceding <= ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


_QUARTILES = {
    "n": "max(total)",
    "q25": _quantile(0.25),
    "q50": _quantile(0.5),
    "q75": _quantile(0.75),
}


def box_stats(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: quartiles, 1.5 * IQR whiskers and the outlier count."""
    fence_offset = f"1.5D * (q75 - q25) + {double_literal(FENCE_TOLERANCE)}"
    is_inlier = f"value >= q25 - ({fence_offset}) AND value <= q75 + ({fence_offset})"
    return (
        with_group_stats(_cumulative_value_counts(df, by), by, **_QUARTILES)
        .groupBy(*by, *_QUARTILES)
        .agg(
            *alias_columns(
                whisker_low=f"least(min(if({is_inlier}, value, NULL)), q25)",
                whisker_high=f"greatest(max(if({is_inlier}, value, NULL)), q75)",
                outliers=f"sum(if({is_inlier}, 0, times))",
            )
        )
    )


def density_profile(
    df: DataFrame, by: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate on a uniform grid over each group's range.

    The bandwidth follows Scott's rule. Constant groups have no density and produce no rows.
    """
    # Use the row hash as a tie-breaker so a frequent value can be spread across several slices.
    hashed = df.selectExpr(*by, "value", "xxhash64(*) AS _row")
    values_with_stats = with_group_stats(
        running_total(hashed, by, ["value", "_row"]),
        by,
        _low="min(value)",
        _high="max(value)",
        _bandwidth="stddev_samp(value) * pow(count(*), -0.2D)",
        mean_value="avg(value)",
        median_value=_quantile(0.5),
    ).filter("_low < _high")
    grid = with_columns(
        values_with_stats.selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) AS point"
        ),
        _x=grid_point("_low", "_high", "point", num_points - 1),
    )
    z = "((_x - value) / _bandwidth)"
    return grid.groupBy(*by, "point").agg(
        *alias_columns(
            x="first(_x)",
            density=f"avg(exp(-0.5D * {z} * {z})) / (first(_bandwidth) * sqrt(2 * pi()))",
            mean_value="first(mean_value)",
            median_value="first(median_value)",
        )
    )


def histogram(df: DataFrame, by: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute an equal-width histogram and the mean for each group, including empty bins.

    The last bin includes its upper edge. A constant group uses a range of width 1.
    """
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    value_counts = df.groupBy(*by, "value").agg(*alias_columns(times="count(*)"))
    counts_with_range = with_group_stats(
        with_salt(value_counts, "value"),
        by,
        _low=f"min(value) - {padding}",
        _high=f"max(value) + {padding}",
    )
    bin_index = f"floor((value + {double_literal(EDGE_TOLERANCE)} - _low) / ((_high - _low) / {bins}))"
    count_exprs = ", ".join(f"sum(if(_bin = {i}, times, 0))" for i in range(bins))
    bin_counts = (
        with_columns(counts_with_range, _bin=f"least({bin_index}, {bins - 1})")
        .groupBy(*by, "_low", "_high")
        .agg(
            *alias_columns(
                _counts=f"array({count_exprs})",
                mean_value="sum(value * times) / sum(times)",
            )
        )
    )
    return bin_counts.selectExpr(
        "*", "posexplode(_counts) AS (bin, value_count)"
    ).selectExpr(
        *by,
        "bin",
        f"{grid_point('_low', '_high', 'bin', bins)} AS bin_low",
        f"{grid_point('_low', '_high', 'bin + 1', bins)} AS bin_high",
        "value_count",
        "mean_value",
    )
