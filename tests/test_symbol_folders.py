"""Tests for writing symbol partitions directly from tasks. All data is synthetic."""

from tests.support import assert_same_rows, executed_plans
from tests.test_buckets import create_daily_df
from tickertone.sources import mounted


def test_direct_write_matches_spark_partitions_and_buckets(
    spark, workspace, tmp_path, monkeypatch
):
    symbols = ["", "M&M", "é", "..", "a\tb", "".join(map(chr, range(32, 128)))]
    df = create_daily_df(spark, symbols, 0.5)
    workspace.write_series(
        "direct", create_daily_df(spark, ["GONE"], 0.5), per_symbol=True
    )
    with executed_plans(spark) as plans:
        workspace.write_series("direct", df, per_symbol=True)
    assert not any("WriteFiles" in plan and "value#" in plan for plan in plans)
    monkeypatch.setattr(mounted, "local_path", lambda spark, path: None)
    workspace.write_series("committed", df, per_symbol=True)

    def get_layout(name):
        files = tmp_path.glob(f"output/{name}/symbol=*/*")
        return sorted(
            (file.parent.name, file.name.rpartition("_")[2]) for file in files
        )

    assert len(get_layout("direct")) == len(symbols) and get_layout(
        "direct"
    ) == get_layout("committed")
    assert workspace.is_complete("direct")
    assert_same_rows(workspace.read_series("direct", df.schema), df)
    assert_same_rows(workspace.verify("direct", df.schema), df)


def test_empty_partitioned_table_is_marked_complete(spark, workspace):
    stored_df = workspace.store_series(
        "empty", create_daily_df(spark, "a", 1).limit(0), per_symbol=True
    )
    assert stored_df.collect() == [] and workspace.is_complete("empty")
