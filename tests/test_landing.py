"""Test raw file ingestion. All file contents, including the malformed ones, are synthetic."""

import csv
import datetime as dt
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    create_arrow_table,
    make_articles,
    assert_same_rows,
    make_timestamp,
    column,
    get_input_files,
    create_df,
    create_input_df,
    physical_plan,
    collect_records,
)
from tickertone.sources import downloads, feeds

EDGE_CASE_SYMBOLS = [
    "M&M",
    "A-B",
    "_X",
    ".Y",
    "A B",
    "A+B",
    "50%",
    "%41",
    "A/B",
    "A=B",
    "007",
    "[*]",
    "",
]
EDGE_CASE_TEXTS = [
    *(
        'say "hi", twice',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
    ),
    *(
        "  padded\t",
        " ",
        "\n",
        "NA",
        "null",
        "#1",
        "\ufeffmark",
        "nul\0",
        "相場 📈",
        "",
        None,
    ),
]


def parse_texts(spark, parser, texts):
    texts_df = create_df(spark, place=range(len(texts)), text=list(texts))
    return column(texts_df.withColumn("value", parser("text")), "value", "place")


def test_parse_bar_files_reads_precomputed_features(spark):
    content = "Price,Close,rsi_14\nTicker,A.NS,A.NS\nDate,,\n2024-01-02,10,55.5\n"
    files_df = create_df(spark, path=["A_daily_data.csv"], content=[content])
    parsed_df = downloads.parse_bar_files(files_df, further_fields=["rsi_14", "macd"])
    assert parsed_df.select("close", "rsi_14", "macd").collect() == [(10, 55.5, None)]


def reference_parse_articles(content):
    """Yield the valid records of a news file using the standard library CSV parser."""
    header, *rows = list(csv.reader(io.StringIO(content, newline=""))) or [[]]
    if not set(downloads.NEWS_FIELDS) <= set(header):
        return
    for row in (row for row in rows if len(row) == len(header)):
        date, title, description = (
            row[header.index(name)] for name in downloads.NEWS_FIELDS
        )
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?)?", date
        ):
            try:
                yield dt.datetime.fromisoformat(
                    date[:19]
                ), title or None, description or None
            except ValueError:
                continue


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(' a,"\n\\é'), max_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_news_csv_round_trips_arbitrary_text(spark, texts, quoting, line_terminator):
    texts, buffer = [
        *texts,
        *EDGE_CASE_TEXTS,
        'long "quoted",\n' * 20_000,
    ], io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator=line_terminator)
    writer.writerows(
        [
            ("title", "date", "x", "description"),
            *((t, "2024-01-02", t, t) for t in texts),
        ]
    )
    files_df = create_input_df(
        spark, "news_files", [{"path": "A_news.csv", "content": buffer.getvalue()}]
    )
    result = collect_records(downloads.parse_news_files(files_df), "record_no")
    expected = [(text or None, text or None, None) for text in texts]
    assert [
        (row["title"], row["description"], row["reason"]) for row in result
    ] == expected


def test_scan_feed_accepts_uri_and_ignores_other_vendor_files(spark, tmp_path):
    candles = [{"symbol": "M&M", "ts": make_timestamp(0), "close": 1.0}]
    root = f"file://{tmp_path}/the feed"
    assert (
        feeds.publish_feed(
            create_input_df(spark, "candles", candles), root, feeds.CANDLE_FEED
        )
        == 1
    )
    symbol_dir = tmp_path / "the feed" / "M&M"
    (symbol_dir / "FUTEQ.parquet.gz").write_bytes(
        (symbol_dir / "EQ.parquet.gz").read_bytes()
    )
    assert_same_rows(
        feeds.scan_feed(spark, root, feeds.CANDLE_FEED),
        create_arrow_table("candles", candles),
    )


def test_unlisted_files_do_not_affect_physical_plan(spark, tmp_path):
    root = tmp_path / "feed [1]"
    news = make_articles(("A", make_timestamp(0), "title"))
    feeds.publish_feed(create_input_df(spark, "news", news), str(root), feeds.NEWS_FEED)

    def get_normalized_plan():
        files_df = feeds.list_feed_files(spark, str(root), feeds.NEWS_FEED).filter(
            "symbol = 'A'"
        )
        (batch_df,) = feeds.scan_in_batches(files_df, feeds.NEWS_FEED)
        assert (
            get_input_files(batch_df) == [root / "A.parquet.gz"]
            and batch_df.count() == 1
        )
        return re.sub(r"#\d+", "", physical_plan(batch_df))

    original_plan = get_normalized_plan()
    for i in range(500):
        (root / f"OTHER{i}.parquet.gz").write_bytes(b"not Parquet")
    assert get_normalized_plan() == original_plan
