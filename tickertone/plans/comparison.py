"""Jobs that compare the two model variants in each experiment's `model_results`.

Only completed runs with five finite metrics are included. Gain is sentiment minus baseline.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import comparison, findings, profiles
from tickertone.schemas import EXPERIMENT_KEY, RUN_KEY, SCORE_METRICS
from tickertone.session import checkpointed
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

__all__ = [
    "compare_models",
    "comparison_report",
    "summary_report",
    "key_insights",
    "attach_baseline",
    "improvement_ranking",
    "convergence_by_symbol",
    "metric_summary",
    "win_loss_tie",
    "uplift_summary",
    "sector_summary",
    "convergence_summary",
    "dataset_totals",
    "rank_shift",
    "top_movers",
    "baseline_gain_correlation",
    "gain_trend_line",
    "metric_box_stats",
    "metric_density",
    "difference_histogram",
    "improvement_matrix",
]

_SCORE_GROUP_KEY = (*EXPERIMENT_KEY, "variant", "metric")


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_results")


def result_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both variants' results side by side."""
    return comparison.pair_results(_read_results(spark, data_dir))


def _load_pairs_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    universe = read_table(spark, data_dir, "universe")
    return comparison.with_listing_order(result_pairs(spark, data_dir), universe)


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_results = comparison.filter_valid_results(_read_results(spark, data_dir))
    return valid_results.unpivot(list(RUN_KEY), list(SCORE_METRICS), "metric", "value")


def store_comparison(workspace: Workspace, results: DataFrame) -> DataFrame:
    """Write the side-by-side metrics and the runs excluded from the comparison."""
    excluded = comparison.find_excluded_runs(results)
    with workspace.meanwhile(workspace.write, "excluded_runs", excluded, "csv"):
        comparison_df = comparison.pair_results(results).selectExpr(
            *comparison.COMPARISON_COLUMNS
        )
        return workspace.store("comparison", comparison_df, "csv")


def store_comparison_report(
    workspace: Workspace, results: DataFrame, universe: DataFrame
) -> DataFrame:
    """Write the full comparison, with sectors, sample counts and best epochs."""
    report = comparison.comparison_report(comparison.pair_results(results), universe)
    return workspace.store("comparison_report", report, "csv")


def store_most_changed(
    workspace: Workspace, results: DataFrame, universe: DataFrame
) -> None:
    """Write the symbols with the largest accuracy gains and losses from news features."""
    with_listing = comparison.with_listing_order(
        comparison.attach_baseline(results), universe
    )
    workspace.write("most_changed", comparison.select_most_changed(with_listing), "csv")


def store_summary(
    workspace: Workspace, results: DataFrame, universe: DataFrame
) -> DataFrame:
    """Write one nested JSON record per experiment."""
    pairs = checkpointed(
        comparison.with_listing_order(comparison.pair_results(results), universe)
    )
    return workspace.store("summary", findings.summary_report(pairs), "json")


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both variants' five metrics side by side, with their differences."""
    return store_comparison(
        Workspace(spark, output_dir), _read_results(spark, data_dir)
    )


def comparison_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the comparison per symbol with its sector, sample counts and best epochs."""
    results = _read_results(spark, data_dir)
    universe = read_table(spark, data_dir, "universe")
    return store_comparison_report(Workspace(spark, output_dir), results, universe)


def summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a JSON summary per experiment: data, models, comparison, tests, sectors, findings."""
    results = _read_results(spark, data_dir)
    universe = read_table(spark, data_dir, "universe")
    return store_summary(Workspace(spark, output_dir), results, universe)


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's findings and conclusion as subject, value and sentence."""
    return findings.key_insights(
        checkpointed(_load_pairs_with_listing(spark, data_dir))
    )


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the baseline accuracy to each sentiment result, defaulting to 0 if it is missing."""
    return comparison.attach_baseline(_read_results(spark, data_dir))


def improvement_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sentiment results within each experiment by percent improvement."""
    universe = read_table(spark, data_dir, "universe")
    with_listing = comparison.with_listing_order(
        attach_baseline(spark, data_dir), universe
    )
    return comparison.sort_report(with_listing, "round(improvement_pct, 6)").select(
        *(
            *EXPERIMENT_KEY,
            "rank",
            "symbol",
            "sector",
            "baseline_accuracy",
            "sentiment_accuracy",
        ),
        *("improvement", "improvement_pct", "outcome"),
    )


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each variant's mean metrics, accuracy spread, and best and worst symbols."""
    valid_results = comparison.filter_valid_results(_read_results(spark, data_dir))
    with_listing = comparison.with_listing_order(
        valid_results, read_table(spark, data_dir, "universe")
    )
    return comparison.metric_summary(with_listing)


def win_loss_tie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols where the sentiment model wins, loses or ties, per score metric."""
    return comparison.win_loss_tie(result_pairs(spark, data_dir))


def uplift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both variants' mean metrics, the absolute gain and two measures of percent gain."""
    return comparison.uplift_summary(result_pairs(spark, data_dir))


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by accuracy gain from news features."""
    return comparison.sector_summary(_load_pairs_with_listing(spark, data_dir))


def convergence_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment model's additional epochs and loss reduction for each symbol."""
    return comparison.convergence_by_symbol(result_pairs(spark, data_dir))


def convergence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the epochs to convergence and the resulting losses for both variants."""
    return comparison.convergence_summary(result_pairs(spark, data_dir))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each experiment's coverage: symbols, sectors, runs and samples."""
    return comparison.dataset_totals(_load_pairs_with_listing(spark, data_dir))


def rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's accuracy rank under both variants and the direction of the change."""
    return comparison.rank_shift(_load_pairs_with_listing(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols with the largest gains and losses from news features."""
    return comparison.top_movers(_load_pairs_with_listing(spark, data_dir))


def baseline_gain_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate baseline performance with gain to see if news features help weak models more."""
    return comparison.gain_correlation(result_pairs(spark, data_dir))


def gain_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of accuracy gain on baseline accuracy and evaluate it at 100 points."""
    return comparison.linear_trend(
        result_pairs(spark, data_dir), "baseline_acc", "acc_diff"
    )


def metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each score metric across symbols."""
    return profiles.box_stats(_load_scores(spark, data_dir), _SCORE_GROUP_KEY)


def metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot densities for each score metric across symbols."""
    return profiles.density_profile(_load_scores(spark, data_dir), _SCORE_GROUP_KEY)


def difference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each experiment's gains across all four score metrics."""
    gains = comparison.unpivot_metrics(result_pairs(spark, data_dir), SCORE_METRICS)
    return profiles.histogram(gains.withColumnRenamed("diff", "value"), EXPERIMENT_KEY)


def improvement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gains by score metric and symbol, for plotting as a heat map."""
    return comparison.improvement_matrix(_load_pairs_with_listing(spark, data_dir))
