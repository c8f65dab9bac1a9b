import math

import pytest

from tests.support import (
    NAN,
    column,
    day,
    create_input_df,
    collect_records,
    write_inputs,
)
from tickertone.operators import evaluation
from tickertone.plans import runs

RUN = {"experiment_id": 1, "symbol": "A", "variant": "baseline"}


def predictions(*targets_and_probs, **run_overrides):
    return [
        RUN | run_overrides | {"date": day(offset), "target": target, "prob": prob}
        for offset, (target, prob) in enumerate(targets_and_probs)
    ]


def make_epoch_log(accuracies, **run_overrides):
    """Build a training log in which every other epoch is missing."""
    return [
        RUN | run_overrides | {"epoch": 2 * i + 1, "val_acc": accuracy, "val_loss": NAN}
        for i, accuracy in enumerate(accuracies)
    ]


def test_constant_half_probability_collapses_to_negative_class(spark):
    predictions_df = create_input_df(
        spark, "predictions", predictions((1, 0.5), (0, 0.5), (0, 0.5))
    )
    metrics = evaluation.classification_metrics(predictions_df).first()
    assert (metrics.precision, metrics.recall, metrics.f1_score) == (0, 0, 0)
    assert (metrics.accuracy, metrics.loss) == pytest.approx((2 / 3, math.log(2)))
    assert evaluation.prediction_diagnostics(predictions_df).first().collapsed


def test_log_loss_is_capped_at_100_and_invalid_rows_are_counted(spark, tmp_path):
    rows = predictions(
        (1, 0.0), (1, 1.0), (None, 0.5), (2, 0.5), (1, NAN), (0, -1.0), (0, None)
    )
    data_dir = write_inputs(tmp_path / "in", predictions=rows + rows)
    metrics = runs.classification_metrics(spark, data_dir, tmp_path).first()
    assert (metrics.samples, metrics.loss) == (2, 50)
    skipped_df = spark.read.csv(str(tmp_path / "skipped_predictions"), header=True)
    assert skipped_df.first().skipped_rows == "5"
    percentages = column(
        runs.confusion_matrix(spark, data_dir), "pct_of_actual", "actual", "predicted"
    )
    assert percentages == [None, None, 50, 50]


def test_run_without_predictions_or_epoch_history_fails_with_null_metrics(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path / "in",
        predictions=[
            *predictions((1, 0.9)),
            *predictions((1, 0.9), symbol="B"),
            *predictions((1, NAN), symbol="C"),
        ],
        epoch_history=make_epoch_log([0.5]) + make_epoch_log([0.5], symbol="D"),
    )
    results = collect_records(
        runs.assemble_run_results(spark, data_dir, tmp_path), "symbol"
    )
    assert [(row["accuracy"], row["best_epoch"], row["error"]) for row in results] == [
        (1, 1, None),
        (None, None, "no_best_epoch"),
        (None, None, "no_predictions"),
        (None, None, "no_predictions"),
    ]
    status_counts_df = spark.read.csv(str(tmp_path / "runs_per_status"), header=True)
    assert column(status_counts_df, "runs", "status") == ["3", "1"]
