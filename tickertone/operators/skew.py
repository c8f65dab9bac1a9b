"""Skew-handling utilities for groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import with_columns, alias_columns
from tickertone.functions.windows import PRECEDING_FRAME, UNBOUNDED_FRAME, SeriesWindow
from tickertone.session import checkpointed, task_count

SLICE = "_slice"
# One million narrow rows produce a hash table of about 64 MB.
BROADCAST_ROWS = 1_000_000


def spread(df: DataFrame, *keys: str, waves: int = 1) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions.

    Adaptive query execution (AQE) coalesces partitions by byte size, which leaves cores idle when
    the cost is dominated by training a model or opening a file per key. Increase `waves` to run
    more, smaller tasks and balance keys with very different costs.
    """
    return df.repartition(waves * task_count(df.sparkSession), *keys)


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by key for writing, splitting skewed keys across tasks.

    Splitting requires AQE, which Spark disables for stateful streaming queries.
    """
    is_adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", *keys) if is_adaptive else spread(df, *keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within `BROADCAST_ROWS`."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _join_on_partition_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Sort-merge join on the partition keys. Broadcasting `rows` would put each group in one task."""
    return spread(rows, *keys).join(lookup_df.hint("merge"), keys)


def running_total(
    df: DataFrame, by: Sequence[str], order: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Add per-group sums of `weight`: `preceding` over earlier rows and `total` over all rows.

    The `order` columns sort ascending and should be unique within a group. Rows are split into
    equal-sized range partitions, so a large group spans many. Each partition is summed
    independently, and only the subtotals are combined. The `SLICE` column holds the partition ID.
    """
    # Range boundaries are sampled; checkpoint so both branches below see the same partitioning.
    partitioned = checkpointed(
        df.repartitionByRange(*by, *order).withColumn(SLICE, F.spark_partition_id())
    )
    slice_window = SeriesWindow(by, SLICE)
    row_window = SeriesWindow((*by, SLICE), ", ".join(order))
    offsets = with_columns(
        partitioned.groupBy(*by, SLICE).agg(*alias_columns(_subtotal=f"sum({weight})")),
        _offset=f"coalesce({slice_window.over('sum(_subtotal)', PRECEDING_FRAME)}, 0)",
        total=slice_window.over("sum(_subtotal)", UNBOUNDED_FRAME),
    )
    return with_columns(
        _join_on_partition_keys(partitioned, offsets, [*by, SLICE]),
        preceding=f"_offset + coalesce({row_window.over(f'sum({weight})', PRECEDING_FRAME)}, 0)",
    ).drop("_subtotal", "_offset")


def with_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add the salt column `SLICE` from a hash of `columns`, for use with `with_group_stats`."""
    num_buckets = task_count(df.sparkSession)
    return with_columns(
        df, **{SLICE: f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"}
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Left-join `rows` to a narrow, materialised lookup table with one row per `key`.

    A small lookup table is broadcast. Otherwise `rows` is salted on `spread_by`, and each lookup
    row is replicated for every salt value of its key.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, "left")
    salted = with_salt(rows, spread_by)
    replicated = salted.select(key, SLICE).distinct().join(lookup_df.hint("merge"), key)
    return salted.join(replicated.hint("merge"), [key, SLICE], "left").drop(SLICE)


def with_group_stats(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a group into one partition.

    `df` must have the `SLICE` column from `with_salt` or `running_total`. The aggregates are
    replicated for each slice of their group, and `SLICE` is part of the join key.
    """
    stats = df.groupBy(*by).agg(
        *alias_columns(**aggregates), F.collect_set(SLICE).alias(SLICE)
    )
    return _join_on_partition_keys(
        df, stats.withColumn(SLICE, F.explode(SLICE)), [*by, SLICE]
    )


def apply_in_segments(
    df: DataFrame,
    series: SeriesWindow,
    operator: Callable[[DataFrame, SeriesWindow], DataFrame],
    *,
    value: str,
    memory: int,
    segment_rows: int = 50_000,
) -> DataFrame:
    """Apply a backward-looking window `operator` in parallel over series of any length.

    Each series is split on day boundaries into segments of about `segment_rows` rows. A segment
    also includes the days containing the preceding `memory` non-null `value`s. This overlap makes
    the result match the unsegmented series, provided the operator looks back no further.
    """
    keys = [*series.keys, "_day"]
    dated = with_columns(df, _day=f"to_date({series.order})")
    day_window = SeriesWindow(series.keys, "_day")
    days = with_columns(
        dated.groupBy(*keys).agg(*alias_columns(_values=f"count({value})")),
        _before=f"coalesce({day_window.over('sum(_values)', PRECEDING_FRAME)}, 0)",
    )
    days = with_columns(days, _home=f"_before div {segment_rows}")
    last_segment = f"(_before + _values + {memory}) div {segment_rows}"
    days = with_columns(
        days,
        _last=f"least({last_segment}, {day_window.over('max(_home)', UNBOUNDED_FRAME)})",
    )
    assigned = _join_on_partition_keys(
        dated, days.select(*keys, "_home", "_last"), keys
    )
    replicated = assigned.selectExpr("*", "explode(sequence(_home, _last)) AS _segment")
    segment_window = SeriesWindow((*series.keys, "_segment"), series.order)
    result = operator(spread(replicated, *segment_window.keys), segment_window)
    return result.filter("_segment = _home").drop("_day", "_home", "_last", "_segment")
