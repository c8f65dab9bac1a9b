"""Test saved and retrained models on simple series with hand-computed expected results."""

import math

import pytest

from tests.support import (
    column,
    day,
    create_df,
    random_bars,
    collect_records,
    write_inputs,
)
from tickertone.operators import drift, samples
from tickertone.plans import datasets, prices, runs


@pytest.fixture
def zigzag(tmp_path):
    """Write 50 closes alternating between 100 and 150, and a model that uses only the latest close.

    The closes scale to -1 and 1, so the model predicts 1/4 or 3/4. Days 46 to 49 are held out.
    """
    bars = [
        bar | {"close": 100.0 + i % 2 * 50}
        for i, bar in enumerate(random_bars("A", 50))
    ]
    weights = [0.0] * 360 + [math.log(3)] + [0.0] * 39
    model = {
        "symbol": "A",
        "variant": "baseline",
        "val_acc": 0.5,
        "bias": 0.0,
        "weights": weights,
    }
    return write_inputs(
        tmp_path, bars=bars, checkpoints=[model | {"checkpoint_id": 1, "epoch": 1}]
    )


def test_checkpoint_predictions_match_expected_values(spark, zigzag):
    rows = collect_records(runs.predict_from_checkpoints(spark, zigzag), "date")
    assert [
        (row["date"], row["target"], round(row["prob"], 9), row["pred"]) for row in rows
    ] == [
        (day(46), 1, 0.75, 1),
        (day(47), 0, 0.25, 0),
        (day(48), 1, 0.75, 1),
        (day(49), 0, 0.25, 0),
    ]


def test_class_balance_and_null_counts(spark, zigzag):
    test, train = collect_records(datasets.class_balance(spark, zigzag), "split")
    assert (train["ups"], train["downs"], train["weight_up"], train["pos_weight"]) == (
        8,
        8,
        1,
        1,
    )
    assert (test["samples"], test["up_pct"], test["weight_up"]) == (4, 50, None)
    null_counts = dict(
        prices.null_profile(spark, zigzag).select("column_name", "missing").collect()
    )
    columns = (
        "close",
        "ema_20",
        "log_return",
        "return_lag_5",
        "rsi_14",
        "sma_20",
        "volatility_20d",
    )
    assert [null_counts.get(name) for name in columns] == [None, None, 1, 6, 13, 19, 20]


def test_drift_compares_test_split_with_all_prior_rows(spark):
    # Rows 1 to 4 precede the first test sample. The second feature is constant.
    vectors = [[value, 0.0] for value in (1.0, 2.0, 2.0, 3.0, 0.5, 3.0000001, 4.0, 4.5)]
    df = create_df(
        spark, symbol=["A"] * 8, date=list(map(day, range(8))), features=vectors
    )
    drift_df = drift.feature_drift(
        samples.mark_splits(df, samples.SamplingConfig(1, 0.5))
    )
    assert sorted(drift_df.collect()) == [
        ("A", 1, 4, 4, 1, 0.75, 0.5),
        ("A", 2, 4, 4, 0, 0, 0),
    ]
