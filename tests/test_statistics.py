import itertools
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    NAN,
    column,
    connect_duckdb,
    create_df,
    create_input_df,
    collect_records,
    write_inputs,
)
from tickertone.operators import comparison, profiles
from tickertone.operators.skew import SLICE, running_total
from tickertone.plans import comparison as reports
from tickertone.plans import merged, merged_sql
from tickertone.plans import significance as tests
from tickertone.plans.comparison_sql import GAINS
from tickertone.plans.runs_sql import SCORED_PREDICTIONS
from tickertone.session import temporary_default_setting


def student_t_p_value(t, dof):
    """Return the two-sided p-value using the finite series for integer degrees of freedom."""
    angle = math.atan(abs(t) / math.sqrt(dof))
    odd = dof % 2
    term, total = math.cos(angle) if odd else 1.0, 0.0
    for power in range(odd, dof - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    scaled_sum = math.sin(angle) * total
    return 1 - (2 / math.pi * (angle + scaled_sum) if odd else scaled_sum)


def t_test(diffs):
    if len(set(diffs)) == 1:
        return None, None
    t = np.mean(diffs) / np.std(diffs, ddof=1) * math.sqrt(len(diffs))
    return t, student_t_p_value(t, len(diffs) - 1)


def signed_rank_test(diffs):
    diffs = np.array([diff for diff in diffs if diff])
    if not len(diffs):
        return None, None
    abs_diffs = np.sort(abs(diffs))
    ranks = (
        abs_diffs.searchsorted(abs(diffs))
        + abs_diffs.searchsorted(abs(diffs), "right")
        + 1
    ) / 2
    w = min(ranks[diffs > 0].sum(), ranks[diffs < 0].sum())
    if len(diffs) > 50:
        return w, math.erfc((ranks.sum() / 2 - w) / math.sqrt(ranks @ ranks / 2))
    sums = Counter([0.0])
    for rank in ranks:
        sums += {total + rank: count for total, count in sums.items()}
    return w, min(
        1, 2 * sum(count for total, count in sums.items() if total <= w) / sums.total()
    )


def assert_t_test(row, diffs, level=0.95):
    assert (row["n"], row["mean_diff"]) == pytest.approx(
        (len(diffs), np.mean(diffs)), abs=1e-12
    )
    assert (row["t_statistic"], row["p_value"]) == pytest.approx(
        t_test(diffs), abs=1e-9
    )
    if row["t_statistic"] is None:
        assert {
            row[name] for name in ("ci_lower", "ci_upper", "cohens_d", "effect")
        } == {None}
        return
    stddev = np.std(diffs, ddof=1)
    t_critical = (
        (row["ci_upper"] - row["ci_lower"]) / 2 / stddev * math.sqrt(len(diffs))
    )
    assert student_t_p_value(t_critical, len(diffs) - 1) == pytest.approx(
        1 - level, abs=1e-11
    )
    assert row["cohens_d"] == pytest.approx(np.mean(diffs) / stddev, abs=1e-9)


def query_groups(data_dir, sql):
    groups = defaultdict(list)
    for *key, value in connect_duckdb(data_dir).sql(sql).fetchall():
        groups[tuple(key)].append(value)
    return groups


def test_paired_tests_match_brute_force_on_all_experiments(spark, data_dir):
    gains = query_groups(data_dir, f"SELECT experiment_id, metric, d FROM ({GAINS})")
    t_rows, w_rows = (
        collect_records(job(spark, data_dir))
        for job in (tests.paired_t_test, tests.wilcoxon_test)
    )
    assert len(t_rows) == len(w_rows) == len(gains)
    for row in t_rows:
        assert_t_test(row, gains[row["experiment_id"], row["metric"]])
    for row in w_rows:
        expected = signed_rank_test(gains[row["experiment_id"], row["metric"]])
        assert (row["w_statistic"], row["p_value"]) == pytest.approx(
            expected, abs=1e-12
        )
    for row in collect_records(tests.significance_report(spark, data_dir)):
        accuracy = gains[row["experiment_id"], "accuracy"]
        for name, (_, p) in {
            "t": t_test(accuracy),
            "w": signed_rank_test(accuracy),
        }.items():
            assert row[f"{name}_p_value"] == pytest.approx(p, abs=1e-9)
            assert row[f"{name}_significant"] == (p is not None and p < 0.05)


def test_loss_tests_match_brute_force_on_all_predictions(spark, data_dir):
    loss_diffs = query_groups(
        data_dir,
        f"""WITH judged AS ({SCORED_PREDICTIONS})
            SELECT experiment_id, round(s.row_loss - b.row_loss, 12)
            FROM judged b JOIN judged s USING (experiment_id, symbol, date)
            WHERE b.variant = 'baseline' AND s.variant = 'sentiment'""",
    )
    rows = collect_records(tests.sample_loss_tests(spark, data_dir))
    assert len(rows) == len(loss_diffs)
    for experiment_id, *actual in (row.values() for row in rows):
        d = loss_diffs[experiment_id,]
        expected = [
            len(d),
            np.count_nonzero(d),
            np.mean(d),
            *t_test(d),
            *signed_rank_test(d),
        ]
        assert actual == pytest.approx(expected, abs=1e-9)


@pytest.fixture
def groups():
    """Return skewed test data: one hot key plus tied, constant and very small groups."""
    rng = np.random.default_rng(1)
    return {
        "hot": rng.normal(0.001, 1, 30_000).round(3).tolist(),
        "exact limit": [0.0, *rng.choice([-2.0, -1.0, 1.0, 2.0, 3.0], 50).tolist()],
        "past the limit": rng.choice([-1.0, 1.0, 2.0], 51).tolist(),
        "balanced": [-1.0, 1.0],
        "constant": [0.1] * 7,
        "zeros": [0.0] * 60,
        "single": [0.3],
    }


@pytest.fixture
def values(spark, groups):
    names, samples = zip(*((name, value) for name in groups for value in groups[name]))
    with temporary_default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        yield create_df(
            spark, name=names, value=samples, diff=samples, place=range(len(names))
        )


def test_running_total_splits_hot_key_across_slices(values, groups):
    ranked = collect_records(
        running_total(values, ["name"], ["place"]).filter("name = 'hot'"), "place"
    )
    assert [row["preceding"] for row in ranked] == list(range(len(groups["hot"])))
    assert max(Counter(row[SLICE] for row in ranked).values()) < len(ranked) / 4


def test_profiles_on_skewed_tied_and_constant_groups(values, groups):
    for box in collect_records(profiles.box_stats(values, ["name"])):
        data = np.array(groups[box["name"]])
        q1, median, q3 = np.quantile(data, [0.25, 0.5, 0.75])
        assert (box["q25"], box["q50"], box["q75"]) == pytest.approx((q1, median, q3))
        is_outlier = np.maximum(q1 - data, data - q3) > 1.5 * (q3 - q1) + 1e-12
        assert box["outliers"] == is_outlier.sum()
    bins = collect_records(profiles.histogram(values, ["name"], bins=7), "name", "bin")
    for name, rows in itertools.groupby(bins, key=lambda row: row["name"]):
        edges = np.histogram_bin_edges(groups[name], 7)
        bin_ids = np.searchsorted(edges[1:-1] - 1e-14, groups[name])
        assert [row["value_count"] for row in rows] == np.bincount(
            bin_ids, minlength=7
        ).tolist()


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    table = connect_duckdb(data_dir).sql(merged_sql.MERGED_FEATURES).to_arrow_table()
    profile = collect_records(merged.approx_feature_quartiles(spark, data_dir))
    assert len(profile) == 46
    for row in profile:
        data = np.sort(table[row["feature"]].to_numpy())
        n = table.num_rows
        assert (row["n"], row["min_value"], row["max_value"]) == pytest.approx(
            (n, data[0], data[-1])
        )
        for q in (25, 50, 75):
            low = data[math.floor((q / 100 - 0.001) * n) - 1]
            high = data[math.ceil((q / 100 + 0.001) * n)]
            assert low - 1e-9 <= row[f"q{q}"] <= high + 1e-9


# Worked example: the sector, followed by each variant's confusion matrix (tp, fp, fn, tn).
TEN_SYMBOLS = [
    ("Energy", (121, 112, 25, 33), (116, 108, 30, 37)),
    ("Banking", (114, 93, 45, 39), (112, 78, 47, 54)),
    ("IT", (110, 89, 38, 54), (85, 64, 63, 79)),
    ("Telecom", (110, 112, 34, 35), (98, 92, 46, 55)),
    ("Banking", (139, 121, 13, 18), (99, 73, 53, 66)),
    ("Banking", (106, 71, 54, 60), (115, 76, 45, 55)),
    ("IT", (120, 124, 21, 26), (113, 104, 28, 46)),
    ("Banking", (91, 79, 54, 67), (100, 83, 45, 63)),
    ("Financial Services", (99, 116, 38, 38), (88, 85, 49, 69)),
    ("FMCG", (73, 68, 68, 82), (64, 53, 77, 97)),
]


def make_run(experiment_id, symbol, variant, tp, fp, fn, tn):
    return {
        "experiment_id": experiment_id,
        "symbol": symbol,
        "variant": variant,
        "accuracy": (tp + tn) / (tp + fp + fn + tn),
        "precision": tp / (tp + fp),
        "recall": tp / (tp + fn),
        "f1_score": 2 * tp / (2 * tp + fp + fn),
        "loss": 0.7,
        "train_samples": 1160,
        "test_samples": tp + fp + fn + tn,
        "status": "ok",
    }


@pytest.fixture
def worked_example(tmp_path):
    """Write experiment 1 (`TEN_SYMBOLS`) and 2 (one unchanged symbol outside the universe)."""
    results = [
        make_run(2, "X", variant, 1, 1, 1, 1) for variant in ("baseline", "sentiment")
    ]
    universe = []
    for ordinal, (sector, baseline, sentiment) in enumerate(TEN_SYMBOLS):
        symbol = f"S{9 - ordinal}"
        universe.append({"symbol": symbol, "ordinal": ordinal, "sector": sector})
        results += [
            make_run(1, symbol, "baseline", *baseline),
            make_run(1, symbol, "sentiment", *sentiment),
        ]
    return write_inputs(tmp_path / "in", model_results=results, universe=universe)


def test_summary_report_matches_worked_example(spark, worked_example, tmp_path):
    full, minimal = collect_records(
        reports.summary_report(spark, worked_example, tmp_path), "experiment_id"
    )

    def approx_fields(section, *names):
        return pytest.approx([full[section][name] for name in names], abs=1e-9)

    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", full["report_generated"])
    assert list(full["dataset_info"].values()) == [
        10,
        [f"S{9 - n}" for n in range(10)],
        11600,
        2910,
    ]
    model_fields = ("avg_accuracy", "std_accuracy", "best_symbol", "worst_symbol")
    assert approx_fields("baseline_model", *model_fields) == [
        0.527491409,
        0.030360500,
        "S4",
        "S1",
    ]
    assert approx_fields("sentiment_model", *model_fields) == [
        0.553608247,
        0.019266474,
        "S4",
        "S9",
    ]
    assert approx_fields("comparison", "mean_diff", "improved", "degraded") == [
        0.026116838,
        8,
        1,
    ]
    assert approx_fields("statistical_tests", "t_statistic", "t_p_value") == [
        3.766666023,
        0.004439189,
    ]
    assert approx_fields("statistical_tests", "w_statistic", "w_p_value") == [
        1,
        0.0078125,
    ]
    assert approx_fields("statistical_tests", "cohens_d", "effect") == [
        1.191124382,
        "large",
    ]
    assert approx_fields("statistical_tests", "ci_lower", "ci_upper") == [
        0.010431776,
        0.041801901,
    ]
    assert list(dict(full["sector_analysis"])["Banking"].values()) == [
        0.0258,
        4,
        0.5447,
        0.5704,
    ]
    assert (len(full["key_insights"]), len(minimal["key_insights"])) == (7, 5)

    lines = [
        line
        for file in tmp_path.glob("summary/*.json")
        for line in file.read_text().splitlines()
    ]
    written = {record["experiment_id"]: record for record in map(json.loads, lines)}
    assert written[2]["statistical_tests"]["t_p_value"] is None
    assert written[2]["sector_analysis"] == {}


def test_key_insights_match_worked_example(spark, worked_example):
    insights = collect_records(
        reports.key_insights(spark, worked_example), "experiment_id", "finding"
    )
    assert all(row["sentence"] and "null" not in row["sentence"] for row in insights)
    assert [
        pytest.approx((r["finding"], r["subject"], r["value"]), abs=1e-6)
        for r in insights
    ] == [
        (1, "gain", 5.140798),
        (2, "significant", 0.004439189),
        (3, "improved_share", 80),
        (4, "Financial Services", 0.0687),
        (5, "large", 1.191124382),
        (6, "S1", 100 * 20 / 137),
        (7, "S9", -100 / 154),
        (8, "significant_gain", None),
        (1, "no_gain", 0),
        (2, "not_significant", None),
        (3, "improved_share", 0),
        (5, None, None),
        (6, "X", 0),
        (8, "no_gain", None),
    ]


def test_excluded_runs_are_reported_with_reason(spark):
    runs = [
        make_run(1, symbol, v, 1, 2, 3, 4)
        for symbol in "ABC"
        for v in ("baseline", "sentiment")
    ]
    runs[0]["status"], runs[3]["loss"] = "failed", NAN
    results_df = create_input_df(
        spark, "model_results", runs + runs + [make_run(1, "C", "other", 1, 2, 3, 4)]
    )
    reasons = column(
        comparison.find_excluded_runs(results_df), "reason", "symbol", "variant"
    )
    assert reasons == ["failed", "unpaired", "unpaired", "unusable", "unpaired"]
    improved_df = comparison.filter_by_outcome(
        comparison.attach_baseline(results_df), "improved"
    )
    assert improved_df.select(
        "symbol", "has_baseline", "improvement_pct"
    ).collect() == [
        ("A", False, 0),
    ]


def test_top_k_and_bottom_k_break_ties_by_listing_order(spark):
    scores_df = create_df(
        spark, experiment_id=[1] * 4, symbol=list("ABCD"), score=[1.0, 1.0, 1.0, 0.0]
    )
    universe_df = create_input_df(spark, "universe", [{"symbol": "C", "ordinal": 5}])
    ranked_df = comparison.with_listing_order(scores_df, universe_df)
    assert column(comparison.top_k(ranked_df, "score", 2), "symbol", "place") == [
        "C",
        "A",
    ]
    assert column(comparison.bottom_k(ranked_df, "score", 2), "symbol", "place") == [
        "D",
        "C",
    ]


def approx_accuracy_stats(job, spark, data_dir, *columns):
    accuracy_df = job(spark, data_dir).filter(
        "experiment_id = 1 AND metric = 'accuracy'"
    )
    return pytest.approx(list(accuracy_df.select(*columns).first()), abs=1e-6)


def test_sign_test_win_rate_and_uplift_match_worked_example(spark, worked_example):
    job_args = (spark, worked_example)
    assert approx_accuracy_stats(
        tests.sign_test, *job_args, "wins", "losses", "p_value"
    ) == [8, 1, 10 / 512]
    assert approx_accuracy_stats(
        reports.win_loss_tie, *job_args, "win_pct", "loss_pct", "ties"
    ) == [80, 10, 1]
    uplift = approx_accuracy_stats(
        reports.uplift_summary, *job_args, "mean_diff", "pct_of_means", "mean_pct"
    )
    assert uplift == [76 / 2910, 100 * 76 / 1535, 5.140798]


def test_baseline_gain_correlation_and_trend_match_worked_example(
    spark, worked_example
):
    minimal, full = collect_records(
        reports.baseline_gain_correlation(spark, worked_example), "n"
    )
    assert full["corr_accuracy"] == pytest.approx(-0.774625, abs=1e-6)
    assert (full["reading"], minimal["corr_accuracy"]) == ("helps weak baselines", None)
    trend_line = collect_records(
        reports.gain_trend_line(spark, worked_example), "point"
    )
    assert (len(trend_line), trend_line[0]["x"], trend_line[-1]["x"]) == (
        100,
        137 / 291,
        166 / 291,
    )
    first_point = [trend_line[0][name] for name in ("slope", "intercept", "y")]
    assert first_point == pytest.approx([-0.559431, 0.321212, 0.057837], abs=1e-6)


def test_ranks_and_top_movers_match_worked_example(spark, worked_example):
    # Correct predictions out of 291 days for S9 to S0: 154 153 164 145 157 166 146 158 137 155
    # for the baseline, and 153 166 164 153 165 170 159 163 157 161 with news sentiment.
    def run_for_first_experiment(job):
        return job(spark, worked_example).filter("experiment_id = 1")

    ranks = collect_records(run_for_first_experiment(reports.rank_shift), "symbol")[
        ::-1
    ]
    assert [row["baseline_rank"] for row in ranks] == [6, 7, 2, 9, 4, 1, 8, 3, 10, 5]
    assert [row["sentiment_rank"] for row in ranks] == [9, 2, 4, 10, 3, 1, 7, 5, 8, 6]
    assert [ranks[n]["movement"] for n in (0, 1, 5)] == ["down", "up", "unchanged"]

    movers = collect_records(
        run_for_first_experiment(reports.top_movers), "list_name", "place"
    )
    assert {
        name: " ".join(row["symbol"] for row in rows)
        for name, rows in itertools.groupby(movers, key=lambda row: row["list_name"])
    } == {
        "best_diff": "S1 S8 S3 S6 S5",
        "best_pct": "S1 S3 S8",
        "worst_diff": "S9 S7 S4 S2 S0",
        "worst_pct": "S9",
    }
    matrix = (
        run_for_first_experiment(reports.improvement_matrix)
        .filter("metric = 'accuracy'")
        .first()
    )
    assert matrix.symbols == [f"S{9 - ordinal}" for ordinal in range(10)]
    assert [round(291 * diff, 6) for diff in matrix.diffs] == [
        -1,
        13,
        0,
        8,
        8,
        4,
        13,
        5,
        20,
        6,
    ]


def test_kernel_density_of_two_values_matches_manual_calculation(spark, tmp_path):
    results = [
        make_run(1, "A", "baseline", 1, 1, 2, 0),
        make_run(1, "B", "baseline", 2, 1, 0, 1),
    ]
    density_df = reports.metric_density(
        spark, write_inputs(tmp_path, model_results=results)
    )
    first, *_, last = collect_records(density_df.filter("metric = 'accuracy'"), "point")
    # Stddev 0.353553 gives Scott's bandwidth 0.307786; the other point's kernel weight is 0.267267.
    expected_density = (1 + 0.267267) / 2 / (0.307786 * 2.506628)
    for point, x in ((first, 0.25), (last, 0.75)):
        actual = [point[name] for name in ("x", "density", "median_value")]
        assert actual == pytest.approx([x, expected_density, 0.5], abs=1e-5)
