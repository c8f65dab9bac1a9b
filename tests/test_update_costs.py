"""Incremental updates must match batch output and scan only the affected month partitions."""

import random
import re
from collections import defaultdict
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from tests.support import (
    LEXICON,
    create_arrow_table,
    make_articles,
    assert_same_rows,
    make_timestamp,
    column,
    day,
    connect_duckdb,
    get_input_files,
    create_df,
    create_input_df,
    random_bars,
    write_inputs,
)
from tickertone.operators.scoring import LexiconScorer
from tickertone.plans import streams_sql
from tickertone.schemas import BAR_KEY, LONG, SYMBOL_DATE_SCHEMA, schema
from tickertone.sources.keyed_table import KeyedTable
from tickertone.streaming import live
from tickertone.streaming.inbox import read_inbox

SYMBOLS = [f"S{i}" for i in range(12)]
# Day 130 is 12 May 2023, and day 70 is 13 March.
JAN, FEB, MAR, APR, MAY = range(202301, 202306)


@contextmanager
def months_read():
    """Record the month partitions of each keyed table's scan inputs within the block."""
    original_load = KeyedTable._load
    months = defaultdict(set)

    def load_and_record(table, paths):
        df = original_load(table, paths)
        for month in re.findall(r"key_month=(\d+)", " ".join(df.inputFiles())):
            months[table.name].add(int(month))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "_load", load_and_record)
        yield months


def run_reference_sql(base_dir, sql, **tables):
    data_dir = write_inputs(base_dir / "everything", lexicon=LEXICON, **tables)
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a function that adds a Parquet file to a table's inbox and streams all its files."""

    def append_batch(table, rows):
        (input_dir := tmp_path / table).mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(table, rows),
            input_dir / f"{len([*input_dir.iterdir()])}.parquet",
        )
        return read_inbox(spark, input_dir, table)

    return append_batch


@pytest.fixture
def scorer(spark):
    return LexiconScorer(create_input_df(spark, "lexicon", LEXICON))


def test_time_partitioned_table_reads_and_snapshots_only_affected_months(
    spark, workspace
):
    table = KeyedTable(
        workspace, "days", schema(SYMBOL_DATE_SCHEMA, value=LONG), BAR_KEY, "date", 2
    )

    def make_batch(value, *days):
        symbols, dates = zip(
            *((symbol, day(offset)) for symbol in SYMBOLS for offset in days)
        )
        return create_df(spark, symbol=symbols, date=dates, value=[value] * len(dates))

    for value, days in enumerate([(0, 40, 70), (0,), (70,), (71,), (71,), (72,)]):
        table.upsert(make_batch(value, *days))
    assert column(table.read().filter("symbol = 'S0'"), "value") == [1, 0, 2, 4, 5]
    pruned_df = table.read(near=make_batch(0, 73))
    assert column(pruned_df.filter("symbol = 'S0'"), "value") == [2, 4, 5]
    scanned_dirs = {file.parts[-4:-2] for file in get_input_files(pruned_df)}
    assert scanned_dirs == {
        ("snapshot-4", f"key_month={MAR}"),
        ("revision-5", f"key_month={MAR}"),
    }
    assert spark.read.parquet(workspace.path("days", "snapshot-4")).count() == 2 * len(
        SYMBOLS
    )
    assert table.read(near=make_batch(0, 500)).collect() == []
    history_df = table.read(near=create_df(spark, symbol=["S0"]))
    assert history_df.filter(
        "symbol = 'S0'"
    ).count() == 5 and history_df.count() < 5 * len(SYMBOLS)
    with pytest.raises(ValueError, match="must be a key"):
        KeyedTable(workspace, "days", SYMBOL_DATE_SCHEMA, ["symbol"], "date")


def test_daily_news_and_bars_update_reads_one_month_partition(workspace, inbox, scorer):
    def process_days(days):
        news_df = inbox(
            "news",
            make_articles(
                *((s, make_timestamp(n), "gain") for s in SYMBOLS for n in days)
            ),
        )
        bars_df = inbox(
            "bars", [bar for s in SYMBOLS for n in days for bar in random_bars(s, 1, n)]
        )
        with months_read() as months:
            tables = [
                live.daily_sentiment(news_df, scorer, workspace),
                live.bars_with_news(bars_df, news_df, scorer, workspace),
            ]
            for query in (query for table in tables for query in table.streams):
                query.awaitTermination()
        return months, [table.wait().count() for table in tables]

    process_days(range(0, 130, 5))
    months, row_counts = process_days([130])
    assert months == {"live_sentiment_totals": {MAY}, "live_bar_and_news_totals": {MAY}}
    assert row_counts == [27 * len(SYMBOLS)] * 2


def test_indicators_resume_from_previous_month_state(workspace, inbox, tmp_path):
    bars = [bar for symbol in SYMBOLS for bar in random_bars(symbol, 131)]

    def process_bars(date_filter):
        with months_read() as months:
            stream_df = inbox("bars", [bar for bar in bars if date_filter(bar["date"])])
            live_table = live.price_indicators(stream_df, workspace)
            live_table.streams[0].awaitTermination()
        return months, live_table.wait()

    process_bars(lambda date: date not in (day(70), day(130)))
    assert process_bars(lambda date: date == day(130))[0] == {
        "live_closes/months": {APR, MAY}
    }
    months, actual_df = process_bars(lambda date: date == day(70))
    assert months == {"live_closes/months": {FEB, MAR, APR, MAY}}
    assert_same_rows(
        actual_df, run_reference_sql(tmp_path, streams_sql.PRICE_INDICATORS, bars=bars)
    )


def test_metrics_update_reads_only_affected_run_partition(workspace, inbox, tmp_path):
    run = {"experiment_id": 1, "variant": "baseline", "target": 1}
    predictions = [
        run | {"symbol": symbol, "date": day(offset), "prob": 1 / (2 + offset)}
        for symbol in SYMBOLS
        for offset in range(0, 130, 10)
    ]
    live.prediction_metrics(inbox("predictions", predictions), workspace).wait()
    totals_files = list(tmp_path.glob("output/live_run_totals/*/*/*/*.parquet"))
    march_files = [file for file in totals_files if f"key_month={MAR}" in file.parts]
    required_files = [
        file
        for file in march_files
        if "S0" in pq.read_table(file)["symbol"].to_pylist()
    ]
    assert len(required_files) == 1 and len(totals_files) == 10
    for file in set(totals_files) - set(required_files):
        # Deliberately corrupt these files so that any attempt to read them fails.
        file.write_bytes(b"PAR1")
    late_rows = [run | {"symbol": "S0", "date": day(71), "prob": 0.9}, predictions[7]]
    actual_df = live.prediction_metrics(
        inbox("predictions", late_rows), workspace
    ).wait()
    sql = streams_sql.MONTHLY_PREDICTION_METRICS
    assert_same_rows(
        actual_df, run_reference_sql(tmp_path, sql, predictions=predictions + late_rows)
    )
