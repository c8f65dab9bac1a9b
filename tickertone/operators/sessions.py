"""Aggregate news by trading session, assigning each article to the next market close."""

import datetime as dt

from pyspark.sql import DataFrame

from tickertone.functions.sql import with_columns
from tickertone.functions.windows import CUMULATIVE_FRAME, SeriesWindow
from tickertone.operators.scoring import Scorer
from tickertone.operators.sentiment import sum_totals, article_totals, with_means
from tickertone.operators.skew import spread
from tickertone.schemas import BAR_KEY

MARKET_CLOSE = dt.time(15, 30)


def aggregate_session_news(
    bars: DataFrame, news: DataFrame, scorer: Scorer, close_time: dt.time = MARKET_CLOSE
) -> DataFrame:
    """Compute per-bar counts and means of the articles since the symbol's previous close.

    Articles published exactly at the close go to the next bar, and those after the last close are
    dropped. `carried_count` is the number of articles published before the bar's date.

    The as-of join runs on daily totals rather than articles. Articles are pre-aggregated by their
    earliest possible session date, so even a heavily skewed symbol has only one row per day.
    """
    close_offset = f"make_dt_interval(0, {close_time.hour}, {close_time.minute}, {close_time:%S.%f})"
    is_after_close = f"ts >= CAST(to_date(ts) AS TIMESTAMP_NTZ) + {close_offset}"
    articles = article_totals(
        news,
        scorer,
        date=f"to_date(ts) + int({is_after_close})",
        same_day=f"bigint(NOT {is_after_close})",
    )
    bar_dates = bars.selectExpr(*BAR_KEY, "date AS bar_date")
    events = articles.unionByName(bar_dates, allowMissingColumns=True)
    days = sum_totals(events, same_day="sum(same_day)", bar_date="max(bar_date)")
    next_bar_date = SeriesWindow(order="date DESC").over(
        "min(bar_date)", CUMULATIVE_FRAME
    )
    assigned = with_columns(spread(days, "symbol"), date=next_bar_date).filter(
        "date IS NOT NULL"
    )
    carried_count = "sum(news_article_count - if(bar_date IS NULL, 0, same_day))"
    count_columns = ["news_article_count", "carried_count", "scored_count"]
    sessions = with_means(
        sum_totals(assigned, carried_count=carried_count).fillna(0, count_columns)
    )
    return sessions.select(*BAR_KEY, *count_columns, "avg_polarity", "avg_confidence")
