"""Jobs that test the statistical significance of differences between the two model variants."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.sql import with_columns
from tickertone.operators import evaluation, significance
from tickertone.operators.comparison import difference, unpivot_metrics
from tickertone.plans.comparison import result_pairs
from tickertone.schemas import EXPERIMENT_KEY, SCORE_METRICS
from tickertone.sources.tables import read_table

__all__ = [
    "paired_t_test",
    "wilcoxon_test",
    "sign_test",
    "significance_report",
    "sample_loss_tests",
]

_METRIC_KEY = (*EXPERIMENT_KEY, "metric")


def paired_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test on each metric, with a 95% confidence interval and effect size."""
    return significance.paired_t_test(
        unpivot_metrics(result_pairs(spark, data_dir)), _METRIC_KEY
    )


def wilcoxon_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sided Wilcoxon signed-rank test on each metric's paired differences."""
    return significance.wilcoxon_test(
        unpivot_metrics(result_pairs(spark, data_dir)), _METRIC_KEY
    )


def sign_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per score metric if the sentiment model wins on more symbols than expected by chance."""
    return significance.sign_test(
        unpivot_metrics(result_pairs(spark, data_dir), SCORE_METRICS), _METRIC_KEY
    )


def significance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether news features significantly changed accuracy.

    Includes the paired t-test, Wilcoxon test, sign test, effect size and confidence interval.
    """
    accuracy_diffs_df = result_pairs(spark, data_dir).selectExpr(
        *EXPERIMENT_KEY, "acc_diff AS diff"
    )
    return significance.significance_report(accuracy_diffs_df, EXPERIMENT_KEY)


def sample_loss_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the paired t-test and Wilcoxon test on each experiment's per-sample losses."""
    losses_df = evaluation.loss_differences(read_table(spark, data_dir, "predictions"))
    loss_diffs_df = with_columns(losses_df, diff=difference("sentiment", "baseline"))
    return significance.significance_report(loss_diffs_df, EXPERIMENT_KEY).selectExpr(
        *(*EXPERIMENT_KEY, "pairs", "wins + losses AS nonzero_pairs", "mean_diff"),
        *("t_statistic", "t_p_value", "w_statistic", "w_p_value"),
    )
