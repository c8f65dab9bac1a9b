"""Aggregate articles into daily news features and join them to the price features.

Articles are first pre-aggregated into additive totals per key and day. This happens before the
shuffle, so a symbol with most of the news causes no skew, and totals can later be summed across
batches or across the symbols of a sector.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.scalars import has_text, polarity
from tickertone.functions.sql import (
    with_columns,
    alias_columns,
    explode_records,
    ratio_or_zero,
    named_struct,
)
from tickertone.functions.windows import DAILY, UNBOUNDED_FRAME, SeriesWindow
from tickertone.operators import indicators
from tickertone.operators.cleaning import NO_SECTOR, attach_sector, nullify_non_finite
from tickertone.operators.scoring import Scorer, filter_dated_articles
from tickertone.operators.skew import spread
from tickertone.schemas import BAR_KEY, OHLCV_COLUMNS, NEWS_FEATURES, PRICE_COLUMNS

TOTAL_COLUMNS = ("news_article_count", "scored_count", "polarity_sum", "confidence_sum")
MOMENTUM_DAYS = (3, 5)


def article_totals(
    news: DataFrame, scorer: Scorer, date: str = "to_date(ts)", **extra_columns: str
) -> DataFrame:
    """Return `TOTAL_COLUMNS` per dated article. Blank articles are counted but not scored."""
    scored = scorer(filter_dated_articles(news))
    return scored.withColumns(
        {"_usable": has_text("full_text"), "polarity": polarity()}
    ).select(
        *alias_columns(
            symbol="symbol",
            date=date,
            news_article_count="1L",
            scored_count="bigint(_usable)",
            polarity_sum="if(_usable, polarity, 0D)",
            confidence_sum="if(_usable, confidence, 0D)",
            **extra_columns,
        )
    )


def sum_totals(
    totals: DataFrame, keys: Sequence[str] = BAR_KEY, **extra_aggs: str
) -> DataFrame:
    """Sum `TOTAL_COLUMNS` per key and compute any `extra_aggs`."""
    return totals.groupBy(*keys).agg(
        *alias_columns(**{name: f"sum({name})" for name in TOTAL_COLUMNS}, **extra_aggs)
    )


def daily_totals(news: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute `TOTAL_COLUMNS` for every symbol and day with news."""
    return sum_totals(article_totals(news, scorer))


def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return updated totals for the days in `incoming`; other columns keep their one non-null value."""
    matched = existing.join(incoming, list(BAR_KEY), "left_semi")
    other_columns = [
        name for name in incoming.columns if name not in (*BAR_KEY, *TOTAL_COLUMNS)
    ]
    return sum_totals(
        matched.unionByName(incoming),
        **{name: f"max({name})" for name in other_columns},
    )


def with_means(totals: DataFrame) -> DataFrame:
    """Add `avg_polarity` and `avg_confidence`; both are 0 without a scored article."""
    return with_columns(
        totals,
        avg_polarity=ratio_or_zero("polarity_sum", "scored_count"),
        avg_confidence=ratio_or_zero("confidence_sum", "scored_count"),
    ).drop("polarity_sum", "confidence_sum")


def daily_article_count(news: DataFrame) -> DataFrame:
    """Compute `news_article_count` per symbol and day with news, without reading text columns."""
    days = news.filter("ts IS NOT NULL").selectExpr("symbol", "to_date(ts) AS date")
    return days.groupBy(*BAR_KEY).agg(*alias_columns(news_article_count="count(*)"))


def fill_calendar(daily: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Fill date gaps within each series, setting all value columns to 0 on the inserted days."""
    date_column = series.order
    value_columns = [
        name for name in daily.columns if name not in (*series.keys, date_column)
    ]
    ranges = with_columns(
        daily,
        _until=f"coalesce(date_sub({series.lead(date_column)}, 1), {date_column})",
    )
    days = ranges.selectExpr(
        "*", f"explode(sequence(0, datediff(_until, {date_column}))) AS _offset"
    )
    return days.selectExpr(
        *series.keys,
        f"date_add({date_column}, _offset) AS {date_column}",
        *(f"if(_offset = 0, {name}, 0) AS {name}" for name in value_columns),
    )


def _with_news_span(totals: DataFrame, series: SeriesWindow) -> DataFrame:
    """Add `_first` and `_last`: the series' first and last day with a scored article."""
    scored_day = f"if(scored_count > 0, {series.order}, NULL)"
    return with_columns(
        totals,
        _first=series.over(f"min({scored_day})", UNBOUNDED_FRAME),
        _last=series.over(f"max({scored_day})", UNBOUNDED_FRAME),
    )


def daily_sentiment(totals: DataFrame, series: SeriesWindow = DAILY) -> DataFrame:
    """Return means and counts for every calendar day from the first scored article to the last."""
    in_span = _with_news_span(totals, series).filter(
        f"{series.order} BETWEEN _first AND _last"
    )
    return fill_calendar(with_means(in_span.drop("_first", "_last")), series)


def _polarity_sum(series: SeriesWindow, from_days_back: int, to_days_back: int) -> str:
    """Build SQL summing polarity over a calendar-day range frame; missing days count as 0."""
    window_frame = (
        f"RANGE BETWEEN {from_days_back} PRECEDING AND {to_days_back} PRECEDING"
    )
    return f"coalesce({series.over('sum(avg_polarity)', window_frame)}, 0D)"


def _days_since_start(series: SeriesWindow, first_day: str | None) -> str:
    return f"datediff({series.order}, {first_day or series.over(f'min({series.order})', UNBOUNDED_FRAME)})"


def sentiment_change(
    daily: DataFrame, series: SeriesWindow = DAILY, first_day: str | None = None
) -> DataFrame:
    """Add `sentiment_change`: the polarity minus the previous calendar day's; 0 on the first day.

    The first day is read from the `first_day` column if given, else from the series' first row.
    """
    change = f"avg_polarity - {_polarity_sum(series, 1, 1)}"
    return with_columns(
        daily,
        sentiment_change=f"if({_days_since_start(series, first_day)} > 0, {change}, 0D)",
    )


def sentiment_momentum(
    daily: DataFrame,
    windows: Sequence[int] = MOMENTUM_DAYS,
    series: SeriesWindow = DAILY,
    first_day: str | None = None,
) -> DataFrame:
    """Add `momentum_Nd`: mean polarity of the last N calendar days; 0 until the window is full."""
    elapsed_days = _days_since_start(series, first_day)
    momentum_exprs = {
        f"momentum_{n}d": f"if({elapsed_days} >= {n - 1}, {_polarity_sum(series, n - 1, 0)} / {n}, 0D)"
        for n in windows
    }
    return with_columns(daily, **momentum_exprs)


def news_features(
    daily: DataFrame, series: SeriesWindow = DAILY, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the six news features from daily means and counts."""
    with_momentum = sentiment_momentum(sentiment_change(daily, series), series=series)
    return with_momentum.selectExpr(*series.keys, series.order, *NEWS_FEATURES, *carry)


def extend_news_spans(existing_spans: DataFrame, incoming: DataFrame) -> DataFrame:
    """Update the `first_day` and `last_day` with a scored article for each symbol in `incoming`.

    The previous bounds from `existing_spans` are retained as `former_first` and `former_last`.
    """
    scored_day = "if(scored_count > 0, date, NULL)"
    incoming_spans = incoming.groupBy("symbol").agg(
        *alias_columns(low=f"min({scored_day})", high=f"max({scored_day})")
    )
    span_columns = alias_columns(
        first_day="least(low, first_day)",
        last_day="greatest(high, last_day)",
        former_first="first_day",
        former_last="last_day",
    )
    extended_spans = incoming_spans.join(existing_spans, "symbol", "left").select(
        "symbol", *span_columns
    )
    return extended_spans.filter("first_day IS NOT NULL")


def find_days_to_recompute(spans: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the days affected by the `incoming` totals, flagged `revised`, plus their lookback days.

    New articles affect later days up to the longest momentum window. So does an earlier first day,
    because momentum was 0 at the start of the previous span. `spans` comes from `extend_news_spans`.
    """
    lookback = max(MOMENTUM_DAYS) - 1
    boundary_ranges = explode_records(
        named_struct(
            start="nullif(first_day, former_first)",
            until=f"nvl(former_first + {lookback - 1}, last_day)",
        ),
        named_struct(start="former_last + 1", until="last_day"),
    )
    late_arrivals = incoming.join(spans, "symbol").filter(
        "date BETWEEN former_first AND former_last"
    )
    late_ranges = late_arrivals.selectExpr(
        *spans.columns, "date AS start", f"date + {lookback} AS until"
    )
    ranges = with_columns(
        spans.selectExpr("*", boundary_ranges).union(late_ranges),
        until="least(until, last_day)",
    )
    dates_expr = (
        f"explode(sequence(greatest(start - {lookback}, first_day), until)) AS date"
    )
    days = ranges.filter("start <= until").selectExpr("*", dates_expr)
    return days.groupBy(*BAR_KEY, "first_day").agg(
        *alias_columns(revised="any(date >= start)")
    )


def recompute_news_features(days: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute the `revised` rows of `find_days_to_recompute`; `totals` must cover all `days`."""
    means = with_means(
        days.join(totals, list(BAR_KEY), "left").fillna(0, list(TOTAL_COLUMNS))
    )
    changes = sentiment_change(spread(means, "symbol"), first_day="first_day")
    features = sentiment_momentum(changes, first_day="first_day")
    return features.filter("revised").select(*BAR_KEY, *NEWS_FEATURES)


def join_sentiment_counts(daily: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join article counts to the daily means, filling missing counts with 0."""
    return daily.join(counts, list(BAR_KEY), "left").fillna(0, ["news_article_count"])


def sector_news_features(totals: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute sector-level news features and the number of symbols covered each day."""
    sector_window = SeriesWindow(("sector",))
    sector_totals = sum_totals(
        attach_sector(totals, universe, NO_SECTOR),
        ("sector", "date"),
        symbols_covered="count(*)",
    )
    return news_features(
        daily_sentiment(sector_totals, sector_window),
        sector_window,
        carry=["symbols_covered"],
    )


def join_price_sentiment(prices: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join same-day news features to each trading day, filling missing values with 0."""
    # Force a sort-merge join: size estimates miss the rows `fill_calendar` adds, so broadcast is unsafe.
    joined = prices.join(features.hint("merge"), list(BAR_KEY), "left")
    return joined.fillna(0, list(NEWS_FEATURES))


def bar_and_news_totals(bars: DataFrame, news: DataFrame, scorer: Scorer) -> DataFrame:
    """Return `TOTAL_COLUMNS`, the cleaned bar and `has_bar` per symbol and day with a bar or news.

    A single aggregation deduplicates the bars, sums the article totals and aligns the two by key.
    """
    cleaned_bars = with_columns(nullify_non_finite(bars, PRICE_COLUMNS), has_bar="true")
    events = article_totals(news, scorer).unionByName(
        cleaned_bars, allowMissingColumns=True
    )
    days = sum_totals(
        events, **{name: f"max({name})" for name in (*OHLCV_COLUMNS, "has_bar")}
    )
    return with_columns(days, news_article_count="coalesce(news_article_count, 0L)")


def merged_features(bars: DataFrame, news: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute all 46 features and the label directly from raw bars and news.

    Returns the same rows as `join_price_sentiment`, using two shuffles of narrow rows and no date
    gap filling. The result is partitioned by symbol for downstream stages.
    """
    means = with_means(bar_and_news_totals(bars, news, scorer))
    days = _with_news_span(spread(means, "symbol"), DAILY)
    with_momentum = sentiment_momentum(
        sentiment_change(days, first_day="_first"), first_day="_first"
    )
    masked_features = {
        name: f"if(date >= _first AND date <= _last, {name}, 0)"
        for name in NEWS_FEATURES
    }
    trading_days = with_columns(with_momentum.filter("has_bar"), **masked_features)
    return indicators.price_features(trading_days, carry=NEWS_FEATURES)


def filter_news_days(merged: DataFrame) -> DataFrame:
    """Return the trading days with at least one article."""
    return merged.filter("news_article_count > 0")
