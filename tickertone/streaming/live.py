"""Tables updated incrementally from streams of bars, candles, news and predictions.

The streams use the same operators as the batch jobs. Late data is never dropped, so there are no
watermarks and state holds one entry per key on disk, either in RocksDB or in a keyed table.
Articles are scored per micro-batch, so any batch scorer is supported.
Writes are idempotent: batch N writes revision N of its table, so a batch replayed after a restart
overwrites its own output without double counting. Each batch reads only the months it affects.

`interval` is the trigger interval, such as '1 minute'. If it is omitted, the query processes all
available input and terminates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertone.operators import candles, evaluation, indicators, sentiment
from tickertone.operators.cleaning import clean_bars
from tickertone.operators.scoring import Scorer
from tickertone.schemas import (
    OHLCV_SCHEMA,
    BAR_KEY,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    NEWS_TOTALS_SCHEMA,
    SYMBOL_DATE_SCHEMA,
    schema,
)
from tickertone.session import (
    SHUFFLE_PARTITIONS_CONF,
    checkpointed,
    temporary_default_setting,
    task_count,
    temporary_setting,
)
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.workspace import Workspace
from tickertone.streaming.bar_history import BarHistory

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_INDICATOR_COLUMNS = (
    *("log_return", "sma_20", "ema_10", "ema_20", "rsi_14"),
    *("macd", "macd_signal", "macd_hist"),
)
INDICATOR_SCHEMA = schema(
    SYMBOL_DATE_SCHEMA, **dict.fromkeys(_INDICATOR_COLUMNS, DOUBLE), target=INT
)
_SENTIMENT_MEANS_SCHEMA = schema(avg_polarity=DOUBLE, avg_confidence=DOUBLE)
DAILY_NEWS_SCHEMA = schema(
    SYMBOL_DATE_SCHEMA,
    schema(news_article_count=LONG, scored_count=LONG),
    _SENTIMENT_MEANS_SCHEMA,
)
_DAILY_BAR_SCHEMA = schema(
    SYMBOL_DATE_SCHEMA, close=DOUBLE, volume=LONG, news_article_count=LONG
)
BARS_WITH_NEWS_SCHEMA = schema(_DAILY_BAR_SCHEMA, _SENTIMENT_MEANS_SCHEMA)


@dataclass(frozen=True)
class LiveTable:
    """A table and the active streaming queries that update it."""

    table: KeyedTable
    streams: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the table's rows."""
        try:
            for query in self.streams:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting in the same workspace resumes from their checkpoints."""
        for query in self.streams:
            query.stop()


def _start_query(
    writer: DataStreamWriter, workspace: Workspace, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = workspace.path("stream_progress", name)
    spark = workspace.spark
    # A streaming query copies the session configuration when it starts.
    with (
        temporary_setting(spark, SHUFFLE_PARTITIONS_CONF, task_count(spark)),
        temporary_default_setting(
            spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        temporary_default_setting(
            spark,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
            True,
        ),
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def _start_live_table(
    stream_df: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> LiveTable:
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(
        table, [_start_query(writer, table.workspace, table.name, interval)]
    )


def materialize_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    name: str,
    interval: str | None = None,
    time: str | None = None,
) -> LiveTable:
    """Materialize a streaming aggregate in a keyed table, upserting each batch's changed rows."""
    table = KeyedTable(workspace, name, aggregate_df.schema, keys, time)
    return _start_live_table(aggregate_df, table, table.upsert, interval)


def _update_daily_totals(
    totals_table: KeyedTable, batch_totals_df: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's daily totals into the stored totals and return the updated rows with means."""
    batch_totals_df = checkpointed(batch_totals_df)
    previous_df = totals_table.read(before=batch_id, near=batch_totals_df)
    updated_df = checkpointed(sentiment.merge_totals(previous_df, batch_totals_df))
    totals_table.upsert(updated_df, batch_id)
    return sentiment.with_means(updated_df)


def daily_sentiment(
    news: DataFrame, scorer: Scorer, workspace: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain article counts and mean sentiment per symbol and day.

    Articles without a timestamp are written to a separate table.
    """
    totals_table = KeyedTable(
        workspace, "live_sentiment_totals", NEWS_TOTALS_SCHEMA, BAR_KEY, "date"
    )
    table = KeyedTable(workspace, "live_sentiment", DAILY_NEWS_SCHEMA, BAR_KEY, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _update_daily_totals(
                totals_table, sentiment.daily_totals(batch_df, scorer), batch_id
            ),
            batch_id,
        )

    live_table = _start_live_table(news, table, process_batch, interval)
    parquet_writer = news.filter("ts IS NULL").writeStream.format("parquet")
    undated_writer = parquet_writer.option("path", workspace.path("live_undated_news"))
    return LiveTable(
        live_table.table,
        [
            *live_table.streams,
            _start_query(undated_writer, workspace, "undated", interval),
        ],
    )


def bars_with_news(
    bars: DataFrame,
    news: DataFrame,
    scorer: Scorer,
    workspace: Workspace,
    interval: str | None = None,
) -> LiveTable:
    """Enrich each bar with the same day's news, regardless of arrival order.

    Both streams update one totals table, which stores a few aggregates per symbol and day, whereas
    a stream-stream join would keep every article in state. A day is emitted once its bar arrives.
    """
    totals_schema = schema(NEWS_TOTALS_SCHEMA, OHLCV_SCHEMA, has_bar=BOOLEAN)
    totals_table = KeyedTable(
        workspace, "live_bar_and_news_totals", totals_schema, BAR_KEY, "date"
    )
    table = KeyedTable(
        workspace, "live_bars_with_news", BARS_WITH_NEWS_SCHEMA, BAR_KEY, "date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bars_df = batch_df.filter("date IS NOT NULL").select(*bars.columns)
        articles_df = batch_df.filter("ts IS NOT NULL").select(*news.columns)
        updated_df = _update_daily_totals(
            totals_table,
            sentiment.bar_and_news_totals(new_bars_df, articles_df, scorer),
            batch_id,
        )
        table.upsert(updated_df.filter("has_bar"), batch_id)

    return _start_live_table(
        bars.unionByName(news, allowMissingColumns=True), table, process_batch, interval
    )


def candle_rollup(
    minute_candles: DataFrame,
    workspace: Workspace,
    minutes: int = 15,
    interval: str | None = None,
) -> LiveTable:
    """Aggregate minute candles into `minutes`-minute bars. A late candle updates its bar."""
    bars = candles.interval_bars(minute_candles, minutes)
    time_column = "period_start"
    return materialize_aggregate(
        bars, ("symbol", time_column), workspace, "live_candles", interval, time_column
    )


def prediction_metrics(
    predictions: DataFrame, workspace: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain accuracy, loss and single-class collapse metrics per experiment, variant and month.

    The query keeps one state row per run and month. For each run-month that changes, a batch adds
    the new totals to the monthly sums and subtracts the previous ones, so it never has to
    re-aggregate the experiment's other runs.
    """
    run_months_df = evaluation.group_by_run_month(predictions)
    month_key = evaluation.MONTH_KEY
    run_totals_df = evaluation.run_month_totals(run_months_df)
    monthly_totals_df = evaluation.sum_monthly_totals(run_totals_df)
    metrics_df = evaluation.monthly_metrics(monthly_totals_df)
    create_monthly_table = partial(KeyedTable, workspace, time="month_start")
    # Using symbol as the first key distributes a large experiment across all buckets.
    run_totals_table = create_monthly_table(
        "live_run_totals", run_totals_df.schema, ("symbol", *month_key)
    )
    monthly_totals_table = create_monthly_table(
        "live_metric_sums", monthly_totals_df.schema, month_key
    )
    table = create_monthly_table("live_metrics", metrics_df.schema, month_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_totals_table.upsert(evaluation.run_month_totals(batch_df), batch_id)
        changes_df = run_totals_table.changes(batch_id)
        previous_dfs = (
            totals_table.read(before=batch_id, near=changes_df)
            for totals_table in (monthly_totals_table, run_totals_table)
        )
        monthly_totals_table.upsert(
            evaluation.update_monthly_totals(*previous_dfs, changes_df), batch_id
        )
        table.upsert(
            evaluation.monthly_metrics(monthly_totals_table.changes(batch_id)), batch_id
        )

    return _start_live_table(run_months_df, table, process_batch, interval)


def price_indicators(
    bars: DataFrame, workspace: Workspace, interval: str | None = None
) -> LiveTable:
    """Maintain returns, moving averages, RSI, MACD and the target label for every bar.

    For each symbol, a batch resumes from the state stored at the end of the month before its
    earliest incoming bar, and rewrites rows starting one row before that bar. See `BarHistory`.
    """
    history = BarHistory(workspace, "live_closes", ["close"])
    table = KeyedTable(workspace, "live_indicators", INDICATOR_SCHEMA, BAR_KEY, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        indicators_df = (
            history.advance(clean_bars(batch_df), batch_id)
            .transform(indicators.log_return)
            .transform(indicators.sma, windows=[20])
            .transform(indicators.next_day_target)
            .transform(indicators.rsi)
        )
        table.upsert(indicators_df.filter("revised"), batch_id)

    return _start_live_table(bars, table, process_batch, interval)
