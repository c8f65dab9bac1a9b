"""Test that persisted daily tables use bucketed joins without a shuffle."""

import pytest

from tests.support import (
    assert_same_rows,
    day,
    connect_duckdb,
    executed_plans,
    create_df,
    physical_plan,
    random_bars,
    write_inputs,
)
from tickertone.plans import merged, merged_sql, news, prices
from tickertone.sources import workspace as workspaces
from tickertone.sources.workspace import Workspace


@pytest.mark.parametrize("per_symbol", [False, True])
def test_merge_reads_joins_and_writes_without_shuffle(
    spark, small_data_dir, tmp_path, per_symbol
):
    prices.price_features(spark, small_data_dir, tmp_path, per_symbol)
    news.sentiment_features(spark, small_data_dir, tmp_path, per_symbol=per_symbol)
    assert spark.catalog.listTables() == []
    with executed_plans(spark) as plans:
        merged_df = merged.merged_features(spark.newSession(), small_data_dir, tmp_path)
    (plan,) = [plan for plan in plans if "SortMergeJoin" in plan]
    assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan
    expected = connect_duckdb(small_data_dir).sql(merged_sql.MERGED_FEATURES)
    assert_same_rows(merged_df, expected.to_arrow_table())


def create_daily_df(spark, symbols, value):
    rows = [(symbol, day(offset), value) for symbol in symbols for offset in (2, 0, 1)]
    return create_df(spark, **dict(zip(("symbol", "date", "value"), zip(*rows))))


def test_bucketing_is_preserved_after_symbol_overwrite_and_cluster_resize(
    spark, tmp_path, monkeypatch
):
    workspace = Workspace(spark, tmp_path / "it's 100%")
    symbols = ["", "M&M", "A/B", *"abcdefg"]
    df = create_daily_df(spark, symbols, 1)
    workspace.write_series("first", df, per_symbol=True)
    monkeypatch.setattr(workspaces, "task_count", lambda spark: 3)
    workspace.replace_symbols("first", create_daily_df(spark, ["M&M", "new"], 2))
    workspace.empty_symbols("first", create_df(spark, symbol=["a"]), df.schema)

    first_df = workspace.read_series("first", df.schema)
    totals_df = first_df.groupBy("symbol").sum("value")
    assert "Exchange" not in physical_plan(totals_df)
    assert dict(totals_df.collect()) == {s: 3 for s in symbols if s != "a"} | {
        "M&M": 6,
        "new": 6,
    }
    workspace.write("plain", df)
    other_dfs = workspace.store_series("second", df), workspace.read_series(
        "plain", df.schema
    )
    assert [
        first_df.join(other_df.hint("merge"), "symbol").count()
        for other_df in other_dfs
    ] == [81, 81]


def test_store_series_accepts_empty_dataframe(spark, workspace):
    assert (
        workspace.store_series(
            "empty", create_daily_df(spark, "a", 1).limit(0)
        ).collect()
        == []
    )


@pytest.mark.parametrize("job", [merged.export_merged_csv, merged.merge_summary])
def test_rejects_stale_merged_table(spark, tmp_path, job):
    data_dir = write_inputs(tmp_path / "in", bars=random_bars("A", 25))
    job(spark, data_dir, tmp_path)
    write_inputs(tmp_path / "in", bars=random_bars("A", 22))
    with pytest.raises(ValueError, match="other input or settings"):
        job(spark, data_dir, tmp_path)
    merged.merged_features(spark, data_dir, tmp_path)
    assert merged.export_merged_csv(spark, data_dir, tmp_path).count() == 2
