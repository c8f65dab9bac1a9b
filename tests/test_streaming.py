"""Streaming output must match batch output despite late data, duplicates, crashes and restarts."""

from itertools import islice, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LEXICON,
    NAN,
    create_arrow_table,
    make_articles,
    assert_same_rows,
    make_timestamp,
    day,
    connect_duckdb,
    create_input_df,
    random_bars,
    write_inputs,
)
from tickertone.operators import scoring, sentiment
from tickertone.plans import streams, streams_sql
from tickertone.plans.news import build_lexicon_scorer
from tickertone.sources.keyed_table import KeyedTable
from tickertone.streaming import live
from tickertone.streaming.inbox import read_inbox

BARS = random_bars("A", 40) + random_bars("B", 3)
NEWS = make_articles(
    *(("A", make_timestamp(offset), "strong gain") for offset in (5, 30, 300)),
    *(
        ("A", make_timestamp(offset), title)
        for offset, title in ((5, "weak"), (6, " "), (-400, "loss"))
    ),
    ("A", None, "gain"),
)
CANDLES = [
    {
        "symbol": "A",
        "ts": make_timestamp(0, minute),
        "open": minute,
        "high": 99,
        "low": 1,
        "close": close,
        "volume": 1,
    }
    for minute, close in [(5, 7.0), (9000, 8.0), (1, 2.0), (14, NAN), (15, 3.0)]
]
PREDICTIONS = [
    {
        "experiment_id": 1,
        "symbol": "A",
        "variant": "baseline",
        "date": day(n),
        "target": 1,
        "prob": prob,
    }
    for n, prob in [(1, 0.9), (400, 0.5), (2, 0.0), (3, NAN)]
]

# Two micro-batches per table. The second contains a duplicate row and late-arriving rows.
MICRO_BATCHES = {
    "bars": (BARS[:30] + BARS[31:], [BARS[30], BARS[35]]),
    "news": (NEWS[:3], NEWS[3:] + NEWS[:1]),
    "candles": (CANDLES[:2], CANDLES[2:] + CANDLES[:1]),
    "predictions": (PREDICTIONS[:2], PREDICTIONS[2:] + PREDICTIONS[:1]),
}

STREAMS = [
    (live.daily_sentiment, ["news"], streams_sql.NEWS_DAY_MEANS),
    (live.price_indicators, ["bars"], streams_sql.PRICE_INDICATORS),
    (live.bars_with_news, ["bars", "news"], streams_sql.BARS_WITH_NEWS),
    (live.candle_rollup, ["candles"], streams_sql.QUARTER_HOUR_BARS),
    (live.prediction_metrics, ["predictions"], streams_sql.MONTHLY_PREDICTION_METRICS),
]


def write_micro_batch(input_dir: Path, table: str, batch_id: int) -> None:
    (input_dir / table).mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(table, MICRO_BATCHES[table][batch_id]),
        input_dir / table / f"{batch_id}.parquet",
    )


@pytest.mark.parametrize(
    "follow, tables, sql", STREAMS, ids=[s[0].__name__ for s in STREAMS]
)
def test_batch_replay_after_post_write_crash_is_idempotent(
    spark, workspace, tmp_path, monkeypatch, follow, tables, sql
):
    all_inputs = {
        table: first + second for table, (first, second) in MICRO_BATCHES.items()
    }
    data_dir = write_inputs(tmp_path / "all", lexicon=LEXICON, **all_inputs)
    scorer_args = [build_lexicon_scorer(spark, data_dir)] if "news" in tables else []
    original_upsert = KeyedTable.upsert

    def process_available():
        inputs = [read_inbox(spark, tmp_path / table, table) for table in tables]
        return follow(*inputs, *scorer_args, workspace).wait()

    def write_and_crash(table, rows, revision):
        original_upsert(table, rows, revision)
        raise InterruptedError

    for table in tables:
        write_micro_batch(tmp_path, table, 0)
    process_available()
    for table in tables:
        write_micro_batch(tmp_path, table, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", write_and_crash)
        process_available()

    assert_same_rows(
        process_available(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
    if follow is live.daily_sentiment:
        assert spark.read.parquet(workspace.path("live_undated_news")).count() == 1


def test_late_bar_rewrites_only_from_preceding_bar_onward(spark, workspace, tmp_path):
    write_micro_batch(tmp_path, "bars", 0)
    bars_df = read_inbox(spark, tmp_path / "bars", "bars")
    live_table = live.price_indicators(bars_df, workspace, interval="100 milliseconds")
    try:
        live_table.streams[0].processAllAvailable()
        pq.write_table(
            create_arrow_table("bars", MICRO_BATCHES["bars"][1]), tmp_path / "draft"
        )
        (tmp_path / "draft").rename(tmp_path / "bars" / "late.parquet")
        while live_table.table.revisions() != [0, 1]:
            live_table.streams[0].processAllAvailable()
    finally:
        live_table.stop()
    rewritten = live_table.table.changes(since=1).select("symbol", "date").collect()
    assert sorted(rewritten) == [("A", day(offset)) for offset in range(29, 40)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (streams.stream_daily_sentiment, streams_sql.NEWS_DAY_MEANS),
        (streams.stream_bars_with_news, streams_sql.BARS_WITH_NEWS),
    ],
    ids=["news", "bars_with_news"],
)
def test_news_streams_support_large_lexicon(spark, tmp_path, job, sql):
    terms = islice(product("jkqvxz", repeat=6), 10_001 - len(LEXICON))
    lexicon = LEXICON + [{"term": "".join(term), "tone": "negative"} for term in terms]
    data_dir = write_inputs(tmp_path, lexicon=lexicon, news=NEWS, bars=BARS)
    assert_same_rows(
        job(spark, data_dir), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def test_stream_scoring_supports_model_above_max_copied_tokens(
    spark, workspace, tmp_path
):
    weights = [{"token": token, "w_positive": 1.0} for token in ("gain", "strong")]
    weights_df = create_input_df(spark, "scorer_weights", weights)
    in_memory_scorer, join_scorer = (
        scoring.token_weight_scorer(weights_df, max_copied_tokens=n) for n in (2, 1)
    )
    write_micro_batch(tmp_path, "news", 0)
    stream_df = read_inbox(spark, tmp_path / "news", "news")
    expected_df = sentiment.daily_totals(
        create_input_df(spark, "news", MICRO_BATCHES["news"][0]), in_memory_scorer
    )
    actual_df = live.daily_sentiment(stream_df, join_scorer, workspace).wait()
    assert_same_rows(actual_df, sentiment.with_means(expected_df))


@pytest.mark.parametrize(
    "follow, table, periods",
    [(live.candle_rollup, "candles", 3), (live.prediction_metrics, "predictions", 2)],
)
def test_state_store_has_one_row_per_period(
    spark, workspace, tmp_path, follow, table, periods
):
    for batch_id in (0, 1):
        write_micro_batch(tmp_path, table, batch_id)
    live_table = follow(read_inbox(spark, tmp_path / table, table), workspace)
    live_table.wait()
    (state,) = live_table.streams[0].lastProgress.stateOperators
    assert state.numRowsTotal == periods
