"""Feature tables must use few window passes over narrow rows. All data is synthetic."""

import re

import pytest

from tests.support import day, create_df, create_input_df, physical_plan, random_bars
from tickertone.operators import indicators, quality
from tickertone.schemas import NEWS_FEATURES


def test_detects_duplicate_news_dates_without_per_day_window(spark):
    prices_df = indicators.price_features(
        create_input_df(spark, "bars", random_bars("A", 23))
    )

    def merge_with_news(*days):
        values = {name: [1] * len(days) for name in NEWS_FEATURES}
        news_df = create_df(
            spark, symbol=["A"] * len(days), date=[*map(day, days)], **values
        )
        return quality.merge_with_validation(prices_df, news_df)

    valid_df = merge_with_news(5, 5, 20, 21)
    assert not re.search(
        r"Window .*\], \[symbol#\d+, date#\d+\]", physical_plan(valid_df)
    )
    assert len(valid_df.collect()) == 3
    with pytest.raises(Exception, match="would repeat a trading day"):
        merge_with_news(21, 20, 21).collect()


def test_lagged_features_share_one_window_operator(spark):
    features_df = indicators.price_features(
        create_input_df(spark, "bars", random_bars("A", 23))
    )
    assert physical_plan(features_df).count("- Window ") == 7
