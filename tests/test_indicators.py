import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_timestamp,
    column,
    day,
    create_input_df,
    random_bars,
    collect_records,
)
from tickertone.operators import candles, indicators, smoothing
from tickertone.operators.cleaning import clean_bars
from tickertone.operators.rolling import RollingStat, rolling
from tickertone.schemas import BAR_KEY, PRICE_FEATURES


def create_bars_df(spark, closes=(), volumes=()):
    values = [{"close": c} for c in closes] or [{"volume": v} for v in volumes]
    rows = [
        {"symbol": "A", "date": day(3 * i), **value} for i, value in enumerate(values)
    ]
    return clean_bars(create_input_df(spark, "bars", rows))


def reference_ema(values, span):
    alpha, ema, averages = 2 / (span + 1), None, []
    for value in values:
        if value is not None:
            ema = value if ema is None else (1 - alpha) * ema + alpha * value
        averages.append(None if value is None else ema)
    return averages


def reference_macd(closes, spans=(12, 26, 9)):
    fast, slow = (reference_ema(closes, span) for span in spans[:2])
    macd_line = [None if f is None else f - s for f, s in zip(fast, slow)]
    return macd_line, reference_ema(macd_line, spans[2])


def assert_close(actual, expected, rtol):
    assert [value is None for value in actual] == [value is None for value in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=rtol
    )


def random_walk_with_nulls(length):
    rng = np.random.default_rng(length)
    closes = (5000 * np.exp(np.cumsum(rng.normal(0, 0.01, length)))).tolist()
    return [
        None if is_null else close
        for close, is_null in zip(closes, rng.random(length) < 0.05)
    ]


def test_ema_starts_at_first_close_and_skips_invalid_values(spark):
    ema_df = indicators.ema(
        create_bars_df(spark, [None, 10, 11, NAN, 12, 11, INF, 13]), spans=[3]
    )
    expected = [None, 10, 10.5, None, 11.25, 11.125, None, 12.0625]
    assert_close(column(ema_df, "ema_3"), expected, 1e-15)


def test_ema_and_macd_match_reference_across_blocks(spark):
    closes = random_walk_with_nulls(15_000)
    result = collect_records(
        indicators.macd(create_bars_df(spark, closes), ema_spans=[2, 2000]), "date"
    )
    macd_line, signal_line = reference_macd(closes)
    for span in (2, 2000):
        averages = [row[f"ema_{span}"] for row in result]
        assert_close(averages, reference_ema(closes, span), 1e-13)
    assert [row["macd"] for row in result] == pytest.approx(macd_line, abs=1e-9)
    assert [row["macd_signal"] for row in result] == pytest.approx(
        signal_line, abs=1e-9
    )


def test_ema_does_not_truncate_history(spark):
    closes = [1e200] + [1.0] * 5000
    last_ema = column(
        indicators.ema(create_bars_df(spark, closes), spans=[9, 26]), "ema_26"
    )[-1]
    assert last_ema > 1e30
    assert last_ema == pytest.approx(reference_ema(closes, 26)[-1], rel=1e-12)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.none() | st.floats(-1e4, 1e4), min_size=1, max_size=9),
    st.integers(2, 18),
)
def test_rolling_windows_match_numpy(spark, initial_closes, window_size):
    closes = initial_closes + random_walk_with_nulls(40)
    stats = {
        name: RollingStat(name, "close", window_size) for name in ("mean", "deviation")
    }
    for end, row in enumerate(
        collect_records(rolling(create_bars_df(spark, closes), stats), "date"), start=1
    ):
        window = closes[end - window_size : end] if end >= window_size else [None]
        expected = (
            (None, None)
            if None in window
            else (np.mean(window), np.std(window, ddof=1))
        )
        assert (row["mean"], row["deviation"]) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("step, expected", [(0.1, 100), (-0.1, 0), (0, None)])
def test_rsi_for_monotonic_and_constant_prices(spark, step, expected):
    rsi_df = indicators.rsi(create_bars_df(spark, [50.1 + step * i for i in range(15)]))
    assert column(rsi_df, "rsi_14") == [None] * 13 + [expected] * 2


def test_bollinger_width_is_exactly_zero_for_constant_prices(spark):
    bands_df = indicators.bollinger_bands(
        create_bars_df(spark, [17.3, 99.9] + [123456.7] * 20)
    )
    last_row = collect_records(indicators.bollinger_position(bands_df), "date")[-1]
    assert (last_row["bollinger_width"], last_row["bollinger_position"]) == (0, None)


def test_volume_change_is_null_on_division_by_zero(spark):
    changes_df = indicators.volume_change(create_bars_df(spark, volumes=[100, 0, 50]))
    assert column(changes_df, "volume_change") == [None, -1, None]


def test_target_uses_fallback_when_next_return_is_unknown(spark):
    bars_df = create_bars_df(spark, [10, 11, 11, 0, 5, None, 7])
    assert column(indicators.next_day_target(bars_df), "target") == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    nullable_target_df = indicators.next_day_target(bars_df, unknown=None)
    assert column(nullable_target_df, "target") == [1, 0, 0, None, None, None, None]


def test_price_features_drop_only_warmup_rows_from_clean_series(spark):
    bars_df = create_input_df(
        spark, "bars", random_bars("A", 20) + random_bars("B", 21)
    )
    features_df = indicators.price_features(clean_bars(bars_df)).select(
        *BAR_KEY, "target"
    )
    assert collect_records(features_df) == [
        {"symbol": "B", "date": day(20), "target": 0}
    ]


def test_price_features_keep_only_complete_rows(spark):
    bad_prices = [
        (name, value)
        for name in ("close", "high", "low", "open")
        for value in (None, 0, -3)
    ]
    rows = []
    for case_id, (name, value) in enumerate(
        [*bad_prices, ("volume", None), ("volume", 0)]
    ):
        for length in (1, 6, 22):
            bars = random_bars(f"{case_id}-{length}", 75)
            rows += bars[:25] + [bar | {name: value} for bar in bars[25 : 25 + length]]
            rows += bars[25 + length :]
    bars = clean_bars(create_input_df(spark, "bars", rows))
    unfiltered_df = indicators.all_indicators(bars).select(
        *BAR_KEY, *PRICE_FEATURES, "target"
    )
    assert_same_rows(
        indicators.price_features(bars), unfiltered_df.toArrow().drop_null(), 0
    )


def test_price_features_ignore_row_order_duplicates_other_symbols_and_future_bars(
    spark,
):
    bars = random_bars("A", 60)
    noisy_bars = [*reversed(bars), *random_bars("B", 60), *[bars[30]] * 500]
    clean_result, noisy_result = (
        indicators.price_features(clean_bars(create_input_df(spark, "bars", rows)))
        .filter(f"symbol = 'A' AND date < '{day(44)}'")
        .toArrow()
        for rows in (bars[:45], noisy_bars)
    )
    assert clean_result.num_rows == 24
    assert_same_rows(clean_result, noisy_result, 0)


def test_segmented_intraday_macd_matches_reference(spark):
    spans = (3, 5, 2)
    closes = random_walk_with_nulls(20_000)
    closes[9000:13_000] = [None] * 4000
    assert smoothing.underflow_horizon(5) + smoothing.underflow_horizon(2) < 3000
    rows = [
        {"symbol": "A", "ts": make_timestamp(i // 375, i % 375), "close": c}
        for i, c in enumerate(closes)
    ]
    rows += rows[::7] + [{"symbol": "B", "ts": make_timestamp(0), "close": NAN}]
    macd_df = candles.intraday_macd(
        create_input_df(spark, "candles", rows), spans, segment_rows=2000
    )
    result = collect_records(macd_df, "symbol", "ts")
    macd_line, signal_line = reference_macd(closes, spans)
    assert [row["macd"] for row in result] == pytest.approx(
        [*macd_line, None], abs=1e-9
    )
    assert [row["macd_signal"] for row in result] == pytest.approx(
        [*signal_line, None], abs=1e-9
    )


def test_interval_bars_use_wall_clock_time_across_dst_transition(spark):
    # In the session time zone, daylight saving time skips the hour from 02:00 on this day.
    prices = {"open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5}
    rows = [
        {"symbol": "A", "ts": make_timestamp(69, minute), **prices}
        for minute in (134, 135, 149.5, 150)
    ]
    bars = collect_records(
        candles.interval_bars(create_input_df(spark, "candles", rows)), "period_start"
    )
    assert [
        (bar["period_start"], bar["candle_count"], bar["volume"]) for bar in bars
    ] == [
        (make_timestamp(69, 120), 1, 0),
        (make_timestamp(69, 135), 2, 0),
        (make_timestamp(69, 150), 1, 0),
    ]
