import datetime as dt

import pytest

from tests.support import (
    LEXICON,
    make_articles,
    make_timestamp,
    column,
    day,
    collect_records,
    write_inputs,
)
from tickertone.plans.news import align_news_to_sessions

MARKET_CLOSE_MINUTE = 15 * 60 + 30


def test_articles_are_assigned_to_next_session_close(spark, tmp_path):
    # Days 3, 4 and 7 are a Thursday, a Friday and a Monday.
    bars = [{"symbol": "A", "date": day(offset)} for offset in (3, 4, 4, 7, 8)]
    news = make_articles(
        ("A", make_timestamp(-300), "gain"),
        (
            "A",
            make_timestamp(3, MARKET_CLOSE_MINUTE) - dt.timedelta(microseconds=1),
            "gain",
        ),
        ("A", make_timestamp(3, MARKET_CLOSE_MINUTE), "loss"),
        *[("A", make_timestamp(4, 0), " ")] * 2,
        *(
            ("A", ts, "plain")
            for ts in (
                make_timestamp(4, 1200),
                make_timestamp(5),
                make_timestamp(6, 1439),
                make_timestamp(7),
            )
        ),
        *(
            ("A", make_timestamp(8, MARKET_CLOSE_MINUTE), "gain"),
            ("A", None, "gain"),
            ("a", make_timestamp(3), "gain"),
        ),
    )
    data_dir = write_inputs(tmp_path, bars=bars, news=news, lexicon=LEXICON)
    rows = collect_records(align_news_to_sessions(spark, data_dir), "date")
    assert [list(row.values())[2:] for row in rows] == [
        pytest.approx([2, 1, 2, 2 / 3, 2 / 3]),
        pytest.approx([3, 1, 1, -2 / 3, 2 / 3]),
        [4, 3, 4, 0, 0.5],
        [0, 0, 0, 0, 0],
    ]
    late_close_df = align_news_to_sessions(spark, data_dir, close=dt.time(22))
    assert column(late_close_df, "news_article_count") == [3, 3, 3, 1]
