"""Physical plan checks for performance at scale: shuffles, scans, Python UDFs and codegen."""

import re

import pytest

from tests.support import assert_same_rows, executed_plans, physical_plan
from tickertone.operators import samples, scoring, skew
from tickertone.plans import (
    comparison,
    datasets,
    merged,
    news,
    prices,
    runs,
    significance,
)
from tickertone.session import checkpointed, temporary_default_setting
from tickertone.sources.tables import read_table


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (prices.price_feature_rows, 2),
        (prices.feature_row_attrition, 2),
        (news.align_news_to_sessions, 2),
        (merged.merged_rows, 2),
        (merged.describe_sentiment_features, 2),
        (datasets.sequence_samples, 2),
        (datasets.class_balance, 2),
        (news.score_news, 0),
        (runs.early_stopping, 2),
        (comparison.attach_baseline, 1),
        (significance.paired_t_test, 2),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(
    spark, small_data_dir, job, shuffles
):
    plan = physical_plan(job(spark, small_data_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Pandas|Arrow|SinglePartition|Join|Cartesian", plan)


def test_daily_article_counts_prunes_text_columns(spark, small_data_dir):
    plan = physical_plan(news.daily_article_counts(spark, small_data_dir))
    assert "ReadSchema: struct<symbol:string,ts:timestamp_ntz>" in plan


def test_top_movers_applies_window_group_limit_before_shuffle(spark, small_data_dir):
    plan = physical_plan(comparison.top_movers(spark, small_data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_unused_ema_columns_are_pruned(spark, small_data_dir):
    assert "_block" not in physical_plan(
        datasets.chronological_split(spark, small_data_dir)
    )


def test_feature_table_codegen_stays_below_jit_method_size_limit(spark, small_data_dir):
    with temporary_default_setting(spark, "spark.sql.adaptive.enabled", False):
        query_execution = merged.merged_rows(
            spark, small_data_dir
        )._jdf.queryExecution()
        stages = query_execution.debug().codegenToSeq()
    assert (
        max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
        < 8000
    )


def test_unlisted_symbols_are_filtered_before_scoring_and_aggregation(
    spark, small_data_dir
):
    plan = physical_plan(merged.listed_merged_rows(spark, small_data_dir))
    first_join_pos = plan.index("BroadcastHashJoin")
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        plan.rindex("Aggregate") < first_join_pos
        and plan.rindex("regexp_extract_all") < first_join_pos
    )


def test_lexicon_join_for_training_data_is_filtered_salted_and_adaptive(
    spark, small_data_dir, monkeypatch
):
    plans = []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr(scoring, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    scorer = scoring.LexiconScorer(
        read_table(spark, small_data_dir, "lexicon"), max_inline_terms=1
    )
    dataset = datasets.prepare_from_features(
        merged.merged_rows(spark, small_data_dir, scorer)
    )
    (plan,) = [plan for plan in plans if "SortMergeJoin" in plan]
    assert plan.startswith("AdaptiveSparkPlan") and "getbit" in plan
    assert re.search(r"hashpartitioning\(token#\d+, _slice", plan)
    assert "Exchange" not in physical_plan(dataset.scaled)
    assert_same_rows(
        dataset.rows,
        datasets.prepare_from_features(merged.merged_rows(spark, small_data_dir)).rows,
    )


def test_price_features_and_report_scan_bars_once(spark, small_data_dir):
    with executed_plans(spark) as plans:
        prices.price_features(spark, small_data_dir)
    scans = re.findall(
        r"Scan parquet.*\n.*\n.*\nLocation: .*bars\.parquet", "".join(plans)
    )
    assert len(scans) == 1


def test_fit_scaler_aggregates_unexploded_vectors_without_shuffle(
    spark, small_data_dir
):
    df = datasets.prepare_from_features(merged.merged_rows(spark, small_data_dir)).rows
    plan = physical_plan(samples.fit_scaler(df))
    assert "Exchange" not in plan and "Generate" not in plan[plan.index("Aggregate") :]
