"""Compare the sentiment model's results with the baseline's.

Results are pivoted by key into `pairs`, with a `baseline_`, a `sentiment_` and a `_diff` column
per metric. The remaining operators summarise pairs per experiment using partial aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    grid_point,
    alias_columns,
    explode_records,
    pearson,
    percent,
    named_struct,
)
from tickertone.functions.windows import SeriesWindow
from tickertone.operators.cleaning import all_finite, attach_sector, take_first_rows
from tickertone.operators.skew import running_total
from tickertone.schemas import EXPERIMENT_KEY, METRICS, RUN_KEY, SCORE_METRICS, VARIANTS

PAIR_KEY = ("experiment_id", "symbol")
IS_VALID_RESULT = f"status = 'ok' AND {all_finite(METRICS)}"

# Maps each result column to the short name used in the paired column names.
METRIC_SHORT_NAMES = {
    "accuracy": "acc",
    "precision": "precision",
    "recall": "recall",
    "f1_score": "f1",
    "loss": "loss",
    "best_epoch": "epochs",
}
DIFF_COLUMNS = tuple(f"{METRIC_SHORT_NAMES[metric]}_diff" for metric in METRICS)
COMPARISON_COLUMNS = (
    *PAIR_KEY,
    *(
        f"{variant}_{METRIC_SHORT_NAMES[metric]}"
        for variant in VARIANTS
        for metric in METRICS
    ),
    *DIFF_COLUMNS,
)
REPORT_COLUMNS = (
    *PAIR_KEY,
    "sector",
    "train_samples",
    "test_samples",
    *(
        f"{variant}_{short_name}"
        for variant in VARIANTS
        for short_name in METRIC_SHORT_NAMES.values()
    ),
    *DIFF_COLUMNS,
)

# Correlations with an absolute value at or below this threshold are considered weak.
WEAK_CORRELATION = 0.3


def difference(sentiment: str, baseline: str) -> str:
    """Build SQL for the difference, rounded to 12 decimals so float error does not break ties."""
    return f"round({sentiment} - {baseline}, 12)"


def percent_gain(gain: str = "acc_diff", baseline: str = "baseline_acc") -> str:
    """Build SQL for the gain as a percentage of the baseline; 0 unless the baseline is positive."""
    return f"if({baseline} > 0, {percent(gain, baseline)}, 0D)"


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Keep successful runs whose five metrics are all finite, deduplicated by run key."""
    return (
        results.filter(IS_VALID_RESULT)
        .drop("status", "error")
        .dropDuplicates(list(RUN_KEY))
    )


def _pivot_variants(results: DataFrame) -> DataFrame:
    """Deduplicate valid results and pivot both variants into one row, in a single shuffle."""

    def variant_value(variant: str, column: str) -> str:
        return f"max(if(variant = '{variant}', {column}, NULL))"

    metric_aggs = {
        f"{v}_{short_name}": variant_value(v, column)
        for v in VARIANTS
        for column, short_name in METRIC_SHORT_NAMES.items()
    }
    sample_counts = {
        column: variant_value("baseline", column)
        for column in ("train_samples", "test_samples")
    }
    return (
        results.filter(IS_VALID_RESULT)
        .groupBy(*PAIR_KEY)
        .agg(*alias_columns(**sample_counts, **metric_aggs))
    )


def _with_gains(pairs: DataFrame) -> DataFrame:
    short_names = [METRIC_SHORT_NAMES[metric] for metric in METRICS]
    gains = {
        f"{name}_diff": difference(f"sentiment_{name}", f"baseline_{name}")
        for name in short_names
    }
    return with_columns(pairs, **gains)


def pair_results(results: DataFrame) -> DataFrame:
    """Return one row per experiment and symbol that has a valid run for both variants."""
    complete_pairs = _pivot_variants(results).filter(
        "baseline_acc IS NOT NULL AND sentiment_acc IS NOT NULL"
    )
    return _with_gains(complete_pairs)


def pivot_variant_metrics(
    metrics: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Pivot the five metrics by variant for each group, adding their differences and `extra_aggs`."""
    metric_aggs = {
        f"{variant}_{METRIC_SHORT_NAMES[metric]}": f"max(if(variant = '{variant}', {metric}, NULL))"
        for variant in VARIANTS
        for metric in METRICS
    }
    return _with_gains(
        metrics.groupBy(*by).agg(*alias_columns(**extra_aggs, **metric_aggs))
    )


def compare_reported(reported_results: DataFrame) -> DataFrame:
    """Pair reported results that have no status column, and derive a state for each variant.

    The state is 'missing', 'failed' (no test samples), 'unusable' (a non-finite metric) or 'ok'.
    A variant's metrics are null unless its state is 'ok'.
    """
    state = f"""CASE WHEN test_samples = 0 THEN 'failed' WHEN {all_finite(METRICS)} THEN 'ok'
                     ELSE 'unusable' END"""
    validated = with_columns(
        reported_results,
        state=state,
        **{m: f"if({state} = 'ok', {m}, NULL)" for m in METRICS},
    )
    state_aggs = {
        f"{variant}_state": f"coalesce(max(if(variant = '{variant}', state, NULL)), 'missing')"
        for variant in VARIANTS
    }
    pivoted = pivot_variant_metrics(validated, PAIR_KEY, **state_aggs)
    return pivoted.select(
        *PAIR_KEY, *state_aggs, "baseline_acc", "sentiment_acc", *DIFF_COLUMNS
    )


def find_excluded_runs(results: DataFrame) -> DataFrame:
    """Return runs excluded from pairing, with a `reason` of 'failed', 'unusable' or 'unpaired'."""
    invalid_reason = f"""CASE WHEN status != 'ok' THEN 'failed'
                     WHEN ({IS_VALID_RESULT}) IS NOT TRUE THEN 'unusable' END"""
    runs = results.selectExpr(*RUN_KEY, f"{invalid_reason} AS _fault").distinct()
    is_pairable = f"_fault IS NULL AND variant IN {VARIANTS}"
    pairable_count = (
        f"count_if({is_pairable}) OVER (PARTITION BY {', '.join(PAIR_KEY)})"
    )
    excluded = with_columns(runs, _partners=pairable_count).filter(
        f"NOT ({is_pairable} AND _partners = 2)"
    )
    return excluded.selectExpr(*RUN_KEY, "coalesce(_fault, 'unpaired') AS reason")


def with_listing_order(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `sector` and the `listing` tie-breaker, which sorts by ordinal (nulls last), then symbol."""
    listing = named_struct(
        unlisted="ordinal IS NULL", ordinal="ordinal", symbol="symbol"
    )
    return with_columns(df.join(universe, "symbol", "left"), listing=listing).drop(
        "ordinal"
    )


def comparison_report(pairs: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the pairs with sector, sample counts and best epochs, in export column order."""
    return attach_sector(pairs, universe).selectExpr(*REPORT_COLUMNS)


def unpivot_metrics(pairs: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per pair and `metric`, with `baseline`, `sentiment` and `diff` columns."""
    stack_args = ", ".join(
        f"'{metric}', baseline_{METRIC_SHORT_NAMES[metric]}, sentiment_{METRIC_SHORT_NAMES[metric]}, {METRIC_SHORT_NAMES[metric]}_diff"
        for metric in metrics
    )
    stack_expr = (
        f"stack({len(metrics)}, {stack_args}) AS (metric, baseline, sentiment, diff)"
    )
    return pairs.selectExpr("*", stack_expr)


def with_improvement(df: DataFrame, accuracy: str) -> DataFrame:
    """Add the absolute and percentage improvement of `accuracy` over `baseline_accuracy`.

    A null baseline defaults to 0. If `accuracy` is null, so are the baseline and both improvements.
    """
    baseline = f"if({accuracy} IS NULL, NULL, coalesce(baseline_accuracy, 0D))"
    improvements = with_columns(
        df, baseline_accuracy=baseline, improvement=difference(accuracy, baseline)
    )
    gain_pct = percent_gain("improvement", "baseline_accuracy")
    return with_columns(
        improvements, improvement_pct=f"if({accuracy} IS NULL, NULL, {gain_pct})"
    )


def attach_baseline(results: DataFrame) -> DataFrame:
    """Return each valid sentiment run with its improvement and `outcome`, even without a baseline."""
    sentiment_runs = _pivot_variants(results).filter("sentiment_acc IS NOT NULL")
    accuracies = sentiment_runs.selectExpr(
        *PAIR_KEY,
        "baseline_acc IS NOT NULL AS has_baseline",
        "baseline_acc AS baseline_accuracy",
        "sentiment_acc AS sentiment_accuracy",
    )
    return with_columns(
        with_improvement(accuracies, "sentiment_accuracy"),
        outcome="CASE WHEN improvement > 0 THEN 'improved' "
        "WHEN improvement < 0 THEN 'degraded' ELSE 'unchanged' END",
    )


def filter_by_outcome(improvements: DataFrame, outcome: str) -> DataFrame:
    """Filter `attach_baseline` output by `outcome`: 'improved', 'degraded' or 'unchanged'."""
    return improvements.filter(improvements["outcome"] == outcome)


def value_at_max(value: str, measure: str) -> str:
    """Build a SQL aggregate for `value` at the highest `measure`, breaking ties by listing order."""
    return f"min_by({value}, struct(-{measure}, listing))"


def value_at_min(value: str, measure: str) -> str:
    """Build a SQL aggregate for `value` at the lowest `measure`, breaking ties by listing order."""
    return f"min_by({value}, struct({measure}, listing))"


def model_aggregates(variant: str | None = None) -> dict[str, str]:
    """Build cross-symbol summary aggregates for results, or for one `variant` of paired results."""
    columns = {
        metric: f"{variant}_{METRIC_SHORT_NAMES[metric]}" if variant else metric
        for metric in METRICS
    }
    accuracy = columns["accuracy"]
    return {
        "avg_accuracy": f"avg({accuracy})",
        "avg_precision": f"avg({columns['precision']})",
        "avg_recall": f"avg({columns['recall']})",
        "avg_f1": f"avg({columns['f1_score']})",
        "avg_loss": f"avg({columns['loss']})",
        "std_accuracy": f"stddev_samp({accuracy})",
        "best_symbol": value_at_max("symbol", accuracy),
        "best_accuracy": f"max({accuracy})",
        "worst_symbol": value_at_min("symbol", accuracy),
        "worst_accuracy": f"min({accuracy})",
    }


def metric_summary(results_with_listing: DataFrame) -> DataFrame:
    """Compute mean metrics and the best and worst symbol per experiment and variant."""
    aggregates = alias_columns(symbols="count(*)", **model_aggregates())
    return results_with_listing.groupBy(*EXPERIMENT_KEY, "variant").agg(*aggregates)


def win_loss_tie(pairs: DataFrame) -> DataFrame:
    """Count the symbols where the sentiment model wins, loses or ties, per experiment and score."""
    wins, losses, ties = (f"count_if(diff {op} 0)" for op in "><=")
    return (
        unpivot_metrics(pairs, SCORE_METRICS)
        .groupBy(*EXPERIMENT_KEY, "metric")
        .agg(
            *alias_columns(
                wins=wins,
                losses=losses,
                ties=ties,
                win_pct=percent(wins, "count(*)"),
                loss_pct=percent(losses, "count(*)"),
                tie_pct=percent(ties, "count(*)"),
            )
        )
    )


def uplift_summary(pairs: DataFrame) -> DataFrame:
    """Compute each metric's variant means and uplift: absolute, ratio of means and mean of ratios."""
    return (
        unpivot_metrics(pairs)
        .groupBy(*EXPERIMENT_KEY, "metric")
        .agg(
            *alias_columns(
                baseline_mean="avg(baseline)",
                sentiment_mean="avg(sentiment)",
                mean_diff="avg(diff)",
                pct_of_means=percent("avg(diff)", "avg(baseline)"),
                mean_pct=f"avg({percent_gain('diff', 'baseline')})",
            )
        )
    )


def sector_summary(pairs_with_listing: DataFrame) -> DataFrame:
    """Rank each experiment's sectors by mean accuracy gain.

    Percentages and ranks are derived from the reported values, which are rounded to four decimals.
    """
    sector_stats = (
        pairs_with_listing.filter("sector IS NOT NULL")
        .groupBy(*EXPERIMENT_KEY, "sector")
        .agg(
            *alias_columns(
                symbol_count="count(*)",
                avg_improvement="bround(avg(acc_diff), 4)",
                std_improvement="bround(stddev_samp(acc_diff), 4)",
                avg_baseline="bround(avg(baseline_acc), 4)",
                avg_sentiment="bround(avg(sentiment_acc), 4)",
            )
        )
    )
    return with_columns(
        sector_stats,
        improvement_pct=f"bround({percent('avg_improvement', 'avg_baseline')}, 2)",
        place=SeriesWindow(EXPERIMENT_KEY, "avg_improvement DESC, sector").row_number(),
    )


def convergence_by_symbol(pairs: DataFrame) -> DataFrame:
    """Compare best epochs and losses per pair; `loss_reduction` is positive if sentiment is better."""
    return pairs.selectExpr(
        *PAIR_KEY,
        *(
            f"{variant}_{metric}"
            for metric in ("epochs", "loss")
            for variant in VARIANTS
        ),
        "sentiment_epochs - baseline_epochs AS extra_epochs",
        "baseline_loss - sentiment_loss AS loss_reduction",
    )


def convergence_summary(pairs: DataFrame) -> DataFrame:
    """Compute means and standard deviations of `convergence_by_symbol` per experiment."""
    stats = {
        f"{variant}_{metric}_{suffix}": f"{agg_func}({variant}_{metric})"
        for metric in ("epochs", "loss")
        for variant in VARIANTS
        for suffix, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
    }
    aggregates = alias_columns(
        pairs="count(*)", **stats, loss_reduction="avg(loss_reduction)"
    )
    return convergence_by_symbol(pairs).groupBy(*EXPERIMENT_KEY).agg(*aggregates)


# The output requires the collected symbol list, which is bounded at one small entry per symbol
# in the experiment.
DATASET_TOTALS = {
    "total_symbols": "count(*)",
    "total_runs": "2 * count(*)",
    "symbol_list": "sort_array(collect_list(listing)).symbol",
    "sectors": "bigint(size(collect_set(sector)))",
    "total_train_samples": "coalesce(sum(train_samples), 0L)",
    "total_test_samples": "coalesce(sum(test_samples), 0L)",
}


def dataset_totals(pairs_with_listing: DataFrame) -> DataFrame:
    """Summarise the symbols, sectors, runs and samples in each experiment."""
    return pairs_with_listing.groupBy(*EXPERIMENT_KEY).agg(
        *alias_columns(**DATASET_TOTALS)
    )


def improvement_matrix(pairs_with_listing: DataFrame) -> DataFrame:
    """Return one row per experiment and score, with `symbols` and `diffs` arrays in listing order.

    The arrays grow with the experiment's symbol count. `unpivot_metrics` returns the same values
    in long format.
    """
    cell = named_struct(
        listing="listing",
        **{score: f"{METRIC_SHORT_NAMES[score]}_diff" for score in SCORE_METRICS},
    )
    rows = [
        named_struct(
            metric=f"'{score}'", symbols="cells.listing.symbol", diffs=f"cells.{score}"
        )
        for score in SCORE_METRICS
    ]
    wide = pairs_with_listing.groupBy(*EXPERIMENT_KEY).agg(
        *alias_columns(cells=f"sort_array(collect_list({cell}))")
    )
    return wide.selectExpr(*EXPERIMENT_KEY, explode_records(*rows))


def rank_symbols(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Add a consecutive `rank` per group by descending `measure`, breaking ties by `listing`."""
    cumulative = running_total(
        with_columns(df, _cost=f"-{measure}"), by, ["_cost", "listing"]
    )
    return cumulative.selectExpr(*df.columns, "int(preceding + 1) AS rank")


def rank_shift(pairs_with_listing: DataFrame) -> DataFrame:
    """Compute each symbol's accuracy rank under both variants and the change between them."""
    variant_structs = [
        named_struct(variant=f"'{variant}'", accuracy=f"{variant}_acc")
        for variant in VARIANTS
    ]
    runs = pairs_with_listing.selectExpr(
        *PAIR_KEY, "listing", explode_records(*variant_structs)
    )
    rank_aggs = {f"{v}_rank": f"max(if(variant = '{v}', rank, NULL))" for v in VARIANTS}
    ranked = rank_symbols(runs, "accuracy", (*EXPERIMENT_KEY, "variant"))
    return with_columns(
        ranked.groupBy(*PAIR_KEY).agg(*alias_columns(**rank_aggs)),
        places_gained="baseline_rank - sentiment_rank",
        movement="CASE WHEN sentiment_rank < baseline_rank THEN 'up' "
        "WHEN sentiment_rank > baseline_rank THEN 'down' ELSE 'unchanged' END",
    )


def sort_report(
    df: DataFrame, measure: str, by: Sequence[str] = EXPERIMENT_KEY
) -> DataFrame:
    """Add `rank` and sort by group, then descending `measure`, breaking ties by `listing`."""
    return rank_symbols(df, measure, by).orderBy(*by, "rank")


def top_k(
    df: DataFrame, measure: str, k: int, by: Sequence[str] = EXPERIMENT_KEY
) -> DataFrame:
    """Return the top `k` rows per group by `measure`, ranked in `place`; `listing` breaks ties."""
    return take_first_rows(df, k, SeriesWindow(by, f"{measure} DESC, listing"))


def bottom_k(
    df: DataFrame, measure: str, k: int, by: Sequence[str] = EXPERIMENT_KEY
) -> DataFrame:
    """Return the bottom `k` rows per group by `measure`, ranked in `place`; `listing` breaks ties."""
    return top_k(df, f"-({measure})", k, by)


def select_most_changed(improvements_with_listing: DataFrame, k: int = 3) -> DataFrame:
    """Select each experiment's `k` most improved and `k` most degraded `attach_baseline` rows."""
    improved = top_k(
        filter_by_outcome(improvements_with_listing, "improved"), "improvement_pct", k
    )
    degraded = bottom_k(
        filter_by_outcome(improvements_with_listing, "degraded"), "improvement_pct", k
    )
    return improved.union(degraded).drop("listing")


def top_movers(
    pairs_with_listing: DataFrame, pct_limit: int = 3, diff_limit: int = 5
) -> DataFrame:
    """Build four top-k rankings per experiment in a single shuffle.

    'best_pct' and 'worst_pct' rank the improved and degraded symbols by percentage change in
    accuracy; 'best_diff' and 'worst_diff' rank all symbols by accuracy difference.
    """

    def build_entry(name: str, measure: str, condition: str, limit: int) -> str:
        return named_struct(
            list_name=f"'{name}'",
            _measure=measure,
            _eligible=condition,
            _size=str(limit),
        )

    entries = explode_records(
        build_entry("best_pct", "improvement_pct", "acc_diff > 0", pct_limit),
        build_entry("worst_pct", "-improvement_pct", "acc_diff < 0", pct_limit),
        build_entry("best_diff", "acc_diff", "true", diff_limit),
        build_entry("worst_diff", "-acc_diff", "true", diff_limit),
    )
    improvements = with_columns(
        pairs_with_listing, improvement_pct=f"round({percent_gain()}, 6)"
    )
    candidates = improvements.selectExpr("*", entries).filter("_eligible")
    ranked = top_k(
        candidates,
        "_measure",
        max(pct_limit, diff_limit),
        (*EXPERIMENT_KEY, "list_name"),
    )
    return ranked.filter("place <= _size").select(
        *EXPERIMENT_KEY, "list_name", "place", "symbol", "acc_diff", "improvement_pct"
    )


def gain_correlation(pairs: DataFrame) -> DataFrame:
    """Correlate the accuracy gain with baseline accuracy and recall, per experiment."""
    correlations = pairs.groupBy(*EXPERIMENT_KEY).agg(
        *alias_columns(
            n="count(*)",
            corr_accuracy=_correlation("baseline_acc", "acc_diff"),
            corr_recall=_correlation("baseline_recall", "acc_diff"),
        )
    )
    return with_columns(
        correlations,
        reading=f"CASE WHEN corr_accuracy < -{WEAK_CORRELATION} THEN 'helps weak baselines' "
        f"WHEN corr_accuracy > {WEAK_CORRELATION} THEN 'helps strong baselines' "
        "ELSE 'no strong link' END",
    )


def _correlation(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), {pearson(x, y)}, NULL)"


def linear_trend(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = EXPERIMENT_KEY,
    num_points: int = 100,
) -> DataFrame:
    """Fit a least-squares line of `y` on `x` per group and sample it evenly over the range of `x`."""
    fits = df.groupBy(*by).agg(
        *alias_columns(
            _low=f"min({x})",
            _high=f"max({x})",
            slope=f"regr_slope({y}, {x})",
            intercept=f"regr_intercept({y}, {x})",
        )
    )
    grid = with_columns(
        fits.filter("_low < _high"), point=f"explode(sequence(0, {num_points - 1}))"
    )
    grid_x = grid_point("_low", "_high", "point", num_points - 1)
    return grid.selectExpr(
        *by,
        "point",
        f"{grid_x} AS x",
        f"intercept + slope * {grid_x} AS y",
        "slope",
        "intercept",
    )
