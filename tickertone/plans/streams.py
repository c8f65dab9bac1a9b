"""Jobs that backfill the live tables of `streaming.live` from the stored inputs.

Each job streams its input in micro-batches and returns the table once it has caught up. A rerun
with the same output directory resumes the stream and ingests any new files in the inbox directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.news import build_lexicon_scorer
from tickertone.sources.workspace import Workspace
from tickertone.streaming import live
from tickertone.streaming.inbox import backfill

__all__ = [
    "stream_daily_sentiment",
    "stream_price_indicators",
    "stream_bars_with_news",
    "stream_candle_rollup",
    "stream_prediction_metrics",
]


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each symbol's daily article count and mean sentiment."""
    workspace = Workspace(spark, output_dir)
    news_stream = backfill(workspace, data_dir, "news")
    return live.daily_sentiment(
        news_stream, build_lexicon_scorer(spark, data_dir), workspace
    ).wait()


def stream_price_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update returns, moving averages, RSI, MACD and labels, handling late and duplicate bars."""
    workspace = Workspace(spark, output_dir)
    return live.price_indicators(
        backfill(workspace, data_dir, "bars"), workspace
    ).wait()


def stream_bars_with_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the bar and news streams on symbol and date."""
    workspace = Workspace(spark, output_dir)
    bars_stream, news_stream = (
        backfill(workspace, data_dir, table) for table in ("bars", "news")
    )
    return live.bars_with_news(
        bars_stream, news_stream, build_lexicon_scorer(spark, data_dir), workspace
    ).wait()


def stream_candle_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate a stream of minute candles into 15-minute bars."""
    workspace = Workspace(spark, output_dir)
    return live.candle_rollup(
        backfill(workspace, data_dir, "candles"), workspace
    ).wait()


def stream_prediction_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each variant's monthly accuracy, loss and single-class collapse flag."""
    workspace = Workspace(spark, output_dir)
    return live.prediction_metrics(
        backfill(workspace, data_dir, "predictions"), workspace
    ).wait()
