"""Price jobs: individual indicators, the price feature table, quality checks and candle rollups."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import candles, indicators, quality
from tickertone.operators.cleaning import (
    ALL_TIME,
    Period,
    clean_bars,
    clean_bars_with_counts,
)
from tickertone.operators.skew import spread
from tickertone.schemas import (
    BAR_KEY,
    OHLCV_COLUMNS,
    PRICE_FEATURE_SCHEMA,
    PRICE_FEATURES,
)
from tickertone.session import checkpointed
from tickertone.sources.fingerprints import compute_fingerprint, list_input_files
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

__all__ = [
    "lagged_returns",
    "price_changes",
    "rolling_volatility",
    "volume_features",
    "moving_averages",
    "exponential_averages",
    "relative_strength",
    "macd_lines",
    "bollinger_bands",
    "next_day_target",
    "price_features",
    "feature_row_attrition",
    "null_profile",
    "candles_to_daily_bars",
    "intraday_macd",
]

PRICE_TABLE = "price_features"
# The log is stored under the table directory, so rebuilding the table also resets it.
REFRESH_LOG = f"{PRICE_TABLE}/_refreshed"


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the daily bars, partitioned by symbol for downstream window functions."""
    return spread(clean_bars(read_table(spark, data_dir, "bars")), "symbol")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's log return and its 1-, 2-, 3- and 5-bar lags."""
    return indicators.lagged_returns(read_clean_bars(spark, data_dir)).drop(
        *OHLCV_COLUMNS
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 10- and 20-bar momentum and each bar's high-low and open-close ratios."""
    changes_df = indicators.price_change(read_clean_bars(spark, data_dir))
    return indicators.intraday_ratios(changes_df).drop(*OHLCV_COLUMNS)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of log returns over 5, 10 and 20 bars."""
    return indicators.volatility(read_clean_bars(spark, data_dir)).drop(
        *OHLCV_COLUMNS, "log_return"
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume change, volume moving averages and ratios, and return-weighted volume."""
    return (
        read_clean_bars(spark, data_dir)
        .transform(indicators.log_return)
        .transform(indicators.volume_change)
        .transform(indicators.volume_ma)
        .transform(indicators.volume_ratio)
        .transform(indicators.price_volume_trend)
        .drop(*OHLCV_COLUMNS, "log_return")
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 10- and 20-bar SMAs, and the close relative to the 5- and 20-bar SMAs."""
    return indicators.price_to_sma(
        indicators.sma(read_clean_bars(spark, data_dir))
    ).drop(*OHLCV_COLUMNS)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs with spans 10 and 20 over each symbol's full history."""
    return indicators.ema(read_clean_bars(spark, data_dir)).drop(*OHLCV_COLUMNS)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.rsi(read_clean_bars(spark, data_dir)).drop(*OHLCV_COLUMNS)


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return indicators.macd(read_clean_bars(spark, data_dir)).drop(*OHLCV_COLUMNS)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands, their width and the close's position within them."""
    bands_df = indicators.bollinger_position(
        indicators.bollinger_bands(read_clean_bars(spark, data_dir))
    )
    return bands_df.select(
        *BAR_KEY, *(name for name in PRICE_FEATURES if name.startswith("bollinger"))
    )


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with whether the symbol's next bar closes higher."""
    return indicators.next_day_target(read_clean_bars(spark, data_dir)).drop(
        *OHLCV_COLUMNS
    )


def price_feature_rows(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Lazily build the price feature table from the bars in `period`, partitioned by symbol."""
    return indicators.price_features(period.select(read_clean_bars(spark, data_dir)))


def read_price_features(workspace: Workspace) -> DataFrame:
    """Read the stored price feature table, partitioned by symbol."""
    return workspace.read_series(PRICE_TABLE, PRICE_FEATURE_SCHEMA)


def _read_bars_with_counts(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    return spread(
        clean_bars_with_counts(period.select(read_table(spark, data_dir, "bars"))),
        "symbol",
    )


def compute_price_fingerprint(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> str:
    """Compute a fingerprint of the price feature table's input files and period."""
    return compute_fingerprint(list_input_files(spark, data_dir, "bars"), period)


def price_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_symbol: bool = True,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write the 40 price, volume and technical features and the label for each complete bar.

    Also write a per-symbol report of row counts before and after cleaning and up/down label counts.
    """
    workspace = Workspace(spark, output_dir)
    fingerprint = compute_price_fingerprint(spark, data_dir, period)
    # Checkpoint the narrow bars so the table and report share one scan and one shuffle by symbol.
    bars_df = checkpointed(
        _read_bars_with_counts(spark, data_dir, period), keep_partitioning=True
    )
    features_df = indicators.all_indicators(bars_df)
    report_df = quality.row_attrition(features_df)
    with workspace.meanwhile(workspace.write, "price_feature_rows", report_df, "csv"):
        stored_df = workspace.store_series(
            PRICE_TABLE, indicators.select_complete_rows(features_df), per_symbol
        )
    workspace.stamp(PRICE_TABLE, fingerprint)
    return stored_df


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feature table's dropped bar count and label distribution per symbol."""
    return quality.row_attrition(
        indicators.all_indicators(_read_bars_with_counts(spark, data_dir))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per symbol and price feature to show why bars are dropped."""
    features_df = indicators.all_indicators(read_clean_bars(spark, data_dir))
    profile_df = quality.null_profile(features_df, PRICE_FEATURES)
    return profile_df.withColumnRenamed("group_missing", "symbol_missing")


def candles_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute candles into daily bars with the `bars` columns plus a candle count."""
    bars_df = candles.daily_bars(read_table(spark, data_dir, "candles"))
    return bars_df.select(*BAR_KEY, *OHLCV_COLUMNS, "candle_count")


def intraday_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD over each symbol's minute candles without resetting at day boundaries."""
    return candles.intraday_macd(read_table(spark, data_dir, "candles"))
