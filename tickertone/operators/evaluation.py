"""Evaluation metrics for up/down predictions, computed for any number of models in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.scalars import cross_entropy, threshold_prediction
from tickertone.functions.sql import (
    with_columns,
    alias_columns,
    explode_records,
    percent,
    ratio_or_zero,
    named_struct,
)
from tickertone.schemas import METRICS, RUN_KEY

MONTH_KEY = ("experiment_id", "variant", "month_start")
IS_VALID_PREDICTION = "target IN (0, 1) AND prob >= 0 AND prob <= 1"

_MONTH_TOTAL_COLUMNS = ("samples", "predicted_ups", "correct", "loss_sum")
# Maps each confusion matrix cell to (actual class, predicted class).
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def filter_valid_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a probability in [0, 1], deduplicated by run and date."""
    return prediction_log.filter(IS_VALID_PREDICTION).dropDuplicates([*RUN_KEY, "date"])


def skipped_predictions(prediction_log: DataFrame) -> DataFrame:
    """Count each run's distinct dates with a row that `filter_valid_predictions` rejects as invalid."""
    invalid = prediction_log.filter(f"({IS_VALID_PREDICTION}) IS NOT TRUE")
    return invalid.groupBy(*RUN_KEY).agg(
        *alias_columns(skipped_rows="count(DISTINCT date)")
    )


def _summarise(
    predictions: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    scored = predictions.withColumns(
        {"pred": threshold_prediction(), "_loss": cross_entropy()}
    )
    return scored.groupBy(*by).agg(*alias_columns(samples="count(*)", **aggregates))


def _confusion_counts(
    predictions: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    cells = {
        name: f"count_if(target = {actual} AND pred = {predicted})"
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    }
    return _summarise(
        predictions, by, **cells, accuracy="avg(int(pred = target))", **extra_aggs
    )


def _class_scores(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1_score": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def classification_metrics(
    predictions: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute confusion counts, accuracy, mean loss, and the up class's precision, recall and F1."""
    counts = _confusion_counts(predictions, by, loss="avg(_loss)")
    scored = with_columns(counts, **_class_scores("tp", "fp", "fn"))
    return scored.select(*by, "samples", *_CONFUSION_CELLS, *METRICS)


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return all four confusion matrix cells, as counts and as percentages of the actual class."""
    support = {0: "tn + fp", 1: "tp + fn"}
    cells = [
        named_struct(
            actual=str(actual),
            predicted=str(predicted),
            samples=count_column,
            pct_of_actual=percent(count_column, support[actual]),
        )
        for count_column, (actual, predicted) in _CONFUSION_CELLS.items()
    ]
    return _confusion_counts(predictions, by).selectExpr(*by, explode_records(*cells))


def classification_report(
    predictions: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus macro and weighted averages."""
    down = _class_scores("tn", "fn", "fp")
    up = _class_scores("tp", "fp", "fn")
    macro = {score: f"({down[score]} + {up[score]}) / 2" for score in up}
    weighted = {
        score: f"({down[score]} * (tn + fp) + {up[score]} * (tp + fn)) / samples"
        for score in up
    }
    report_rows = explode_records(
        named_struct(line="'down'", **down, support="tn + fp"),
        named_struct(line="'up'", **up, support="tp + fn"),
        named_struct(line="'macro'", **macro, support="samples"),
        named_struct(line="'weighted'", **weighted, support="samples"),
    )
    return _confusion_counts(predictions, by).selectExpr(*by, report_rows, "accuracy")


def prediction_diagnostics(
    predictions: DataFrame, by: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute up rates and probability statistics, and flag models that predict only one class."""
    return _summarise(
        predictions,
        by,
        predicted_up_pct=percent("sum(pred)", "count(*)"),
        actual_up_pct=percent("sum(target)", "count(*)"),
        mean_prob="avg(prob)",
        std_prob="stddev_pop(prob)",
        collapsed="min(pred) = max(pred)",
    )


def group_by_run_month(prediction_log: DataFrame) -> DataFrame:
    """Collect distinct valid predictions into `days` per run and month.

    In a streaming query, this keeps one state row per group.
    """
    grouped = prediction_log.filter(IS_VALID_PREDICTION).groupBy(
        *RUN_KEY, *alias_columns(month_start="trunc(date, 'month')")
    )
    return grouped.agg(*alias_columns(days="collect_set(struct(date, target, prob))"))


def run_month_totals(monthly_predictions: DataFrame) -> DataFrame:
    """Compute additive counts and total loss for each row of `group_by_run_month`.

    Loss is summed as a decimal so that adding and retracting totals causes no rounding error.
    """
    return _summarise(
        monthly_predictions.selectExpr(*RUN_KEY, "month_start", "inline(days)"),
        (*RUN_KEY, "month_start"),
        predicted_ups="sum(pred)",
        correct="count_if(pred = target)",
        loss_sum="sum(CAST(_loss AS DECIMAL(38, 20)))",
    )


def sum_monthly_totals(run_totals: DataFrame) -> DataFrame:
    """Sum `run_month_totals` by experiment, variant and month."""
    return run_totals.groupBy(*MONTH_KEY).agg(
        *alias_columns(**{name: f"sum({name})" for name in _MONTH_TOTAL_COLUMNS})
    )


def update_monthly_totals(
    monthly_totals: DataFrame, previous: DataFrame, current: DataFrame
) -> DataFrame:
    """Incrementally update `sum_monthly_totals` output, returning only the affected rows.

    Adds the `current` run-month totals and retracts the `previous` totals they replace.
    """
    superseded = previous.join(current, [*RUN_KEY, "month_start"], "left_semi")
    retractions = with_columns(
        superseded, **{name: f"-{name}" for name in _MONTH_TOTAL_COLUMNS}
    )
    affected = monthly_totals.join(
        current.select(*MONTH_KEY).distinct(), list(MONTH_KEY), "left_semi"
    )
    return sum_monthly_totals(union_results(affected, retractions, current))


def monthly_metrics(monthly_totals: DataFrame) -> DataFrame:
    """Derive accuracy, mean loss and the `collapsed` flag for each row of `sum_monthly_totals`."""
    return monthly_totals.selectExpr(
        *(*MONTH_KEY, "samples", "predicted_ups"),
        "correct / samples AS accuracy",
        "double(loss_sum) / samples AS loss",
        "predicted_ups IN (0, samples) AS collapsed",
    )


def loss_differences(predictions: DataFrame) -> DataFrame:
    """Pivot losses by variant for each experiment, symbol and date that has both variants.

    Accepts the raw prediction log, since grouping by date deduplicates it in the same shuffle.
    """
    losses = predictions.filter(IS_VALID_PREDICTION).withColumn(
        "_loss", cross_entropy()
    )
    paired = losses.groupBy("experiment_id", "symbol", "date").agg(
        *alias_columns(
            baseline="max(_loss) FILTER (WHERE variant = 'baseline')",
            sentiment="max(_loss) FILTER (WHERE variant = 'sentiment')",
        )
    )
    return paired.filter("baseline IS NOT NULL AND sentiment IS NOT NULL")


def build_run_results(prediction_log: DataFrame, best_epochs: DataFrame) -> DataFrame:
    """Build one result row for each run in `prediction_log` or `best_epochs`.

    A run with no valid predictions or no `best_epoch` is marked 'failed' and has null metrics, so
    it is excluded from averages.
    """
    metrics = classification_metrics(filter_valid_predictions(prediction_log))
    partial_results = [
        prediction_log.select(*RUN_KEY),
        metrics,
        best_epochs.select(*RUN_KEY, "best_epoch"),
    ]
    value_columns = [
        "accuracy",
        "loss",
        "precision",
        "recall",
        "f1_score",
        "samples",
        "best_epoch",
    ]
    runs = (
        union_results(*partial_results)
        .groupBy(*RUN_KEY)
        .agg(*alias_columns(**{c: f"max({c})" for c in value_columns}))
    )
    validated = with_columns(
        runs,
        error="CASE WHEN samples IS NULL THEN 'no_predictions' "
        "WHEN best_epoch IS NULL THEN 'no_best_epoch' END",
    )
    return validated.selectExpr(
        *RUN_KEY,
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in value_columns),
        "if(error IS NULL, 'ok', 'failed') AS status",
        "error",
    ).withColumnRenamed("samples", "test_samples")


def union_results(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union result DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
