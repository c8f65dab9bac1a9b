"""Tune the decision threshold for predicting 'up' and evaluate it on later, held-out dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.scalars import DECISION_THRESHOLD
from tickertone.functions.sql import with_columns, double_literal, alias_columns
from tickertone.functions.windows import UNBOUNDED_FRAME, SeriesWindow
from tickertone.operators.skew import running_total, with_group_stats
from tickertone.session import checkpointed

_DEFAULT_THRESHOLD = double_literal(DECISION_THRESHOLD)


def _outcomes_by_probability(
    predictions: DataFrame, by: list[str], tune_percent: int
) -> DataFrame:
    """Count `ups` and `downs` per group, `is_test` and `prob`, adding tuning candidates 0 and 0.5."""
    day_window = SeriesWindow(by)
    num_tuning_days = (
        f"{day_window.over('count(*)', UNBOUNDED_FRAME)} * {tune_percent} div 100"
    )
    days = predictions.select(*by, "date").distinct()
    days = with_columns(days, is_test=f"{day_window.row_number()} > {num_tuning_days}")
    default_candidates = (
        days.select(*by)
        .distinct()
        .selectExpr(
            "*", "false AS is_test", f"explode(array(0D, {_DEFAULT_THRESHOLD})) AS prob"
        )
    )
    # Including the date in the join key keeps a large group distributed across partitions.
    joined = predictions.join(days.hint("merge"), [*by, "date"])
    return (
        joined.unionByName(default_candidates, allowMissingColumns=True)
        .groupBy(*by, "is_test", "prob")
        .agg(*alias_columns(ups="count_if(target = 1)", downs="count_if(target = 0)"))
    )


def tune_thresholds(
    predictions: DataFrame, by: Sequence[str], tune_percent: int = 80
) -> DataFrame:
    """Select each group's most accurate threshold on its earliest dates and evaluate on the rest.

    The candidates are 0, 0.5 and every probability in the first `tune_percent` percent of dates.
    Ties prefer 0.5, then the lowest candidate. `test_auc` gives tied probabilities half credit.

    Raising the threshold past a probability changes the number of correct predictions by
    `downs - ups`, so one running total over the distinct probabilities scores every candidate and
    also yields the AUC. It is range-partitioned, so no group has to fit in a single task.
    """
    by = list(by)
    outcomes = checkpointed(_outcomes_by_probability(predictions, by, tune_percent))
    cumulative = running_total(
        outcomes, [*by, "is_test"], ["prob"], "if(is_test, downs, downs - ups)"
    )
    ranking_key = f"struct(preceding + downs - ups, prob = {_DEFAULT_THRESHOLD}, -prob)"
    best_threshold = f"max_by(prob, {ranking_key}) FILTER (WHERE NOT is_test)"

    def sum_if(value: str, condition: str = "is_test") -> str:
        return f"sum(if({condition}, {value}, 0))"

    def accuracy_expr(threshold: str, condition: str = "is_test") -> str:
        correct = sum_if(f"if(prob > {threshold}, ups, downs)", condition)
        return f"try_divide({correct}, {sum_if('ups + downs', condition)})"

    concordant_pairs = sum_if("ups * (preceding + downs / 2)")
    metrics = alias_columns(
        tune_samples=sum_if("ups + downs", "NOT is_test"),
        test_samples=sum_if("ups + downs"),
        threshold="max(best)",
        tune_accuracy=accuracy_expr("best", "NOT is_test"),
        test_accuracy=accuracy_expr("best"),
        default_accuracy=accuracy_expr(_DEFAULT_THRESHOLD),
        test_auc=f"try_divide({concordant_pairs}, double({sum_if('ups')}) * {sum_if('downs')})",
    )
    return (
        with_group_stats(cumulative, by, best=best_threshold).groupBy(*by).agg(*metrics)
    )
