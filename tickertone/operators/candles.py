"""Resample minute candles into longer bars and compute indicators over full minute series."""

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns, alias_columns
from tickertone.functions.windows import INTRADAY
from tickertone.operators import indicators, smoothing
from tickertone.operators.cleaning import all_finite, clean_bars
from tickertone.operators.skew import apply_in_segments
from tickertone.schemas import PRICE_COLUMNS
from tickertone.session import checkpointed

# These aggregates are unaffected by duplicate candles.
_OHLC_AGGREGATES = {
    "open": "min_by(open, ts)",
    "high": "max(high)",
    "low": "min(low)",
    "close": "max_by(close, ts)",
}


def daily_bars(candles: DataFrame) -> DataFrame:
    """Aggregate deduplicated candles with finite prices into one bar per symbol and `date`."""
    valid_df = candles.filter(all_finite(PRICE_COLUMNS)).dropDuplicates(
        ["symbol", "ts"]
    )
    agg_exprs = alias_columns(
        **_OHLC_AGGREGATES, volume="coalesce(sum(volume), 0L)", candle_count="count(*)"
    )
    return valid_df.groupBy("symbol", *alias_columns(date="to_date(ts)")).agg(
        *agg_exprs
    )


def interval_bars(candles: DataFrame, minutes: int = 15) -> DataFrame:
    """Aggregate candles into one bar per symbol and `period_start`, aligned to wall-clock midnight.

    Each period tracks a small set of distinct timestamps, so duplicates are merged map-side and a
    streaming query needs only one state row per period.
    """
    offset_minutes = f"int((hour(ts) * 60 + minute(ts)) div {minutes} * {minutes})"
    period_start = (
        f"CAST(to_date(ts) AS TIMESTAMP_NTZ) + make_dt_interval(0, 0, {offset_minutes})"
    )
    bars_df = (
        candles.filter(all_finite(PRICE_COLUMNS))
        .groupBy("symbol", *alias_columns(period_start=period_start))
        .agg(
            *alias_columns(
                **_OHLC_AGGREGATES,
                _seen="collect_set(struct(ts, nvl(volume, 0L) AS shares))",
            )
        )
    )
    return with_columns(
        bars_df,
        volume="aggregate(_seen.shares, 0L, (total, shares) -> total + shares)",
        candle_count="bigint(size(_seen))",
    ).drop("_seen")


def intraday_macd(
    candles: DataFrame,
    spans: tuple[int, int, int] = indicators.MACD_SPANS,
    segment_rows: int = 50_000,
) -> DataFrame:
    """Compute the MACD lines over each symbol's continuous minute series.

    Long series are split across tasks. Each segment is prefixed with every earlier close whose
    weight is still nonzero in double precision, so splitting does not change the result.
    """
    fast, slow, signal = spans
    macd_df = apply_in_segments(
        checkpointed(clean_bars(candles, INTRADAY).select("symbol", "ts", "close")),
        INTRADAY,
        lambda closes, segment: indicators.macd(closes, spans, segment),
        value="close",
        memory=smoothing.underflow_horizon(max(fast, slow))
        + smoothing.underflow_horizon(signal),
        segment_rows=segment_rows,
    )
    return macd_df.select("symbol", "ts", "macd", "macd_signal", "macd_hist")
