import sys
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest

from tests.support import NAN, column, day, create_df, collect_records
from tickertone import session
from tickertone.operators import cleaning
from tickertone.schemas import DATE, DOUBLE, INPUT_SCHEMAS, LONG, STRING, schema
from tickertone.sources.downloads import scan_csv
from tickertone.sources.keyed_table import KeyedTable
from tickertone.sources.tables import SchemaError, conform_to_schema

JOB_GROUP = "spark.jobGroup.id"


def test_schema_error_lists_all_mismatches(spark):
    with pytest.raises(
        SchemaError, match="ordinal is string instead of bigint; sector is missing"
    ):
        conform_to_schema(
            create_df(spark, symbol=["A"], ordinal=["1"]),
            INPUT_SCHEMAS["universe"],
            "universe",
        )


def test_conform_to_schema_widens_numeric_types_and_drops_extra_columns(spark):
    source_df = spark.sql(
        "SELECT 'x' AS note, 'S' AS sector, 1 AS ordinal, 'A' AS symbol"
    )
    conformed_df = conform_to_schema(source_df, INPUT_SCHEMAS["universe"], "universe")
    assert conformed_df.dtypes == [
        ("symbol", "string"),
        ("ordinal", "bigint"),
        ("sector", "string"),
    ]


def test_verify_checks_schema_of_stored_files(spark, workspace):
    workspace.write(
        "table", create_df(spark, symbol=["007"], close=[1.0]), folders=["symbol"]
    )
    assert workspace.verify("table", schema(symbol=STRING, close=DOUBLE)).first() == (
        "007",
        1.0,
    )
    with pytest.raises(SchemaError, match="open is missing"):
        workspace.verify("table", schema(symbol=STRING, open=DOUBLE))


def test_write_does_not_overwrite_unmanaged_files(spark, workspace):
    notes = Path(workspace.path("report", "notes.txt"))
    notes.parent.mkdir(parents=True)
    notes.write_text("keep me")
    with pytest.raises(FileExistsError):
        workspace.write("report", spark.range(1))
    assert notes.read_text() == "keep me"


def test_replace_symbols_rejects_unpartitioned_table(spark, workspace):
    df = create_df(spark, symbol=["A"], close=[1.0])
    workspace.write("table", df)
    with pytest.raises(ValueError, match="not stored per symbol"):
        workspace.replace_symbols("table", df)


def test_scan_csv_resolves_columns_by_name_and_nulls_invalid_values(spark, tmp_path):
    # Synthetic data with deliberately malformed values.
    content = 'note,Close,Date\r\n"two\nlines",1.5,2023-01-02\r\nx,n/a,2023-01-03\r\nx,inf,never\r\n'
    (tmp_path / "prices.csv").write_bytes(content.encode())
    df = scan_csv(spark, tmp_path / "prices.csv", schema(date=DATE, close=DOUBLE))
    assert df.collect() == [(day(0), 1.5), (day(1), None), (None, None)]
    with pytest.raises(SchemaError, match="lacks the columns open"):
        scan_csv(spark, tmp_path / "prices.csv", schema(open=DOUBLE))


def test_text_columns_are_coerced_filled_and_renamed(spark):
    raw_df = create_df(
        spark,
        symbol=["1", "2", "3"],
        price=["1.5", "junk", "NaN"],
        count=[None, NAN, 2.0],
    )
    cleaned_df = cleaning.coerce_numeric(cleaning.fill_missing(raw_df, {"count": 0}))
    renamed_df = cleaning.project_columns(
        cleaned_df, {"count": "articles", "price": "close", "symbol": "id"}
    )
    assert renamed_df.columns == ["articles", "close", "id"]
    assert renamed_df.collect() == [(0, 1.5, "1"), (0, None, "2"), (2, None, "3")]


@pytest.fixture
def table(workspace):
    return KeyedTable(
        workspace, "table", schema(key=STRING, value=LONG), ["key"], snapshot_every=2
    )


def test_keyed_table_returns_latest_row_per_key(spark, table):
    assert collect_records(table.read()) == []
    for revision, keys in enumerate(["ab", "bc", "c", "d", "a"]):
        table.upsert(create_df(spark, key=list(keys), value=[revision] * len(keys)))
    assert column(table.read(), "value", "key") == [4, 1, 2, 3]
    assert column(table.read(before=2), "value", "key") == [0, 1, 1]
    assert column(table.changes(since=3), "key", "key") == ["a", "d"]
    scanned_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-2", "revision-3", "revision-4"}


def test_single_key_read_and_snapshot_are_pruned_to_one_bucket(spark, table):
    keys = [f"key {i}" for i in range(200)]
    for revision, batch_keys in enumerate(
        [keys, keys, keys, keys[:1], keys[:1], keys[:1]]
    ):
        table.upsert(
            create_df(spark, key=batch_keys, value=[revision] * len(batch_keys))
        )
    assert column(table.read(), "value", "key") == [5] + [2] * 199

    pruned_df = table.read(near=create_df(spark, key=keys[:1]))
    assert pruned_df.filter("key = 'key 0'").collect() == [("key 0", 5)]
    snapshot_dirs = Path(table.workspace.path("table", "snapshot-4")).glob("*=*")
    (bucket,) = {Path(file).parent.name for file in pruned_df.inputFiles()} | {
        f.name for f in snapshot_dirs
    }
    assert {Path(file).parent.name for file in table.read().inputFiles()} > {bucket}


def test_upsert_is_atomic_and_retry_is_idempotent(spark, table):
    table.upsert(create_df(spark, key=["a"], value=[1]))
    failing_expr = "if(id < 7, id, raise_error('lost power')) AS value"
    with pytest.raises(Exception, match="lost power"):
        table.upsert(spark.range(8).selectExpr("'a' AS key", failing_expr))
    assert table.read().collect() == [("a", 1)]
    for _ in range(2):
        table.upsert(create_df(spark, key=["a"], value=[2]), revision=1)
    assert table.read().collect() == [("a", 2)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_default_respects_user_config_and_is_unset_on_exit(spark):
    with session.temporary_default_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with session.temporary_default_setting(spark, "spark.sql.pivotMaxValues", 3):
        assert spark.conf.get("spark.sql.pivotMaxValues") == "3"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_concurrent_writes_share_job_group_and_do_not_leak_config(spark, workspace):
    df = create_df(spark, symbol=["A"], date=[day(0)])
    barrier = Barrier(2, timeout=60)
    context = spark.sparkContext
    original_conf = spark.conf.getAll

    def store(name):
        barrier.wait()
        return workspace.store_series(name, df).count(), context.getLocalProperty(
            JOB_GROUP
        )

    context.setLocalProperty(JOB_GROUP, "nightly")
    try:
        with workspace.meanwhile(store, "beside") as future:
            foreground_result = store("own")
    finally:
        context.setLocalProperty(JOB_GROUP, None)
    assert foreground_result == future.result() == (1, "nightly")
    assert spark.conf.getAll == original_conf


def test_error_in_either_thread_propagates_after_both_finish(spark, workspace):
    df = create_df(spark, symbol=["A"])
    with pytest.raises(ZeroDivisionError), workspace.meanwhile(divmod, 1, 0):
        workspace.write("own", df)
    with pytest.raises(InterruptedError), workspace.meanwhile(
        workspace.write, "beside", df
    ):
        raise InterruptedError
    assert workspace.is_complete("own") and workspace.is_complete("beside")
