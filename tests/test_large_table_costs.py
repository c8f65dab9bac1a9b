"""Test that wide rows avoid needless copies and shuffles, and per-symbol files have low overhead.

All rows and file contents are synthetic.
"""

import re

import numpy as np
import pytest

from tests.support import (
    make_articles,
    assert_same_rows,
    make_timestamp,
    column,
    day,
    executed_plans,
    create_df,
    create_input_df,
    physical_plan,
    random_bars,
    collect_records,
    write_inputs,
)
from tickertone.operators import drift, samples
from tickertone.plans import datasets, merged
from tickertone.schemas import BAR_KEY, LONG, SYMBOL_DATE_SCHEMA, schema
from tickertone.session import temporary_setting
from tickertone.sources import feeds
from tickertone.sources.keyed_table import KeyedTable


@pytest.fixture(autouse=True)
def joins_as_on_large_tables(spark):
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def count_shuffles_with_column(column_name, plans):
    """Count the shuffles captured by `executed_plans` whose input includes the given column."""
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return sum(
        bool(re.search(rf"\b{column_name}#", columns)) for columns in shuffle_inputs
    )


def test_wide_table_upsert_preserves_unmatched_rows(spark, workspace):
    table = KeyedTable(
        workspace,
        "t",
        schema(SYMBOL_DATE_SCHEMA, value=LONG),
        BAR_KEY,
        "date",
        wide=True,
    )
    for value, (symbols, day_offsets) in enumerate(
        [("AB", range(5)), ("A", (1, 3)), ("AC", (3, 6))]
    ):
        rows = [
            (symbol, day(offset), value) for symbol in symbols for offset in day_offsets
        ]
        table.upsert(create_df(spark, **dict(zip(table.declared.names, zip(*rows)))))
    assert column(table.read(), "value", *BAR_KEY) == [0, 1, 0, 2, 0, 2, *[0] * 5, 2, 2]


@pytest.fixture
def feature_copies(spark, monkeypatch):
    """Record every checkpointed DataFrame that contains feature columns."""
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        if {"features", "rsi_14"} & set(df.columns):
            checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def write_draft_inputs(staging_dir, symbols):
    for symbol in symbols:
        (partition_dir := staging_dir / f"symbol=x{symbol.encode().hex()}").mkdir(
            parents=True
        )
        (partition_dir / "part-0").write_text(symbol)
    return str(staging_dir)


def test_commit_symbol_files_makes_few_py4j_calls_per_file(
    spark, tmp_path, monkeypatch
):
    symbols = [f"S{i}" for i in range(100)]
    client = spark._jvm._gateway_client
    calls = []
    staging_dir = write_draft_inputs(tmp_path / "_draft", symbols)
    original_send = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert feeds.commit_symbol_files(spark, staging_dir, str(tmp_path), ".csv") == len(
        symbols
    )
    # Exclude Py4J object release commands, since garbage collection can trigger them at any time.
    assert sum(not call.startswith("m\n") for call in calls) < 4 * len(symbols)
    assert [(tmp_path / f"{symbol}.csv").read_text() for symbol in symbols] == symbols


def test_csv_export_is_sorted_by_date_without_shuffling_features(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", bars=random_bars("A", 25)[::-1])
    with executed_plans(spark) as plans:
        merged.export_merged_csv(spark, data_dir, tmp_path)
    (file,) = tmp_path.glob("merged_csv/symbol=A/*.csv")
    dates = [line[:10] for line in file.read_text().splitlines()[1:]]
    assert dates == [str(day(offset)) for offset in range(20, 25)]
    assert not count_shuffles_with_column("rsi_14", plans)


def test_publish_feed_writes_one_file_per_symbol(spark, tmp_path):
    news_df = create_input_df(
        spark,
        "news",
        make_articles(
            ("A", make_timestamp(0), "gain"), ("B", make_timestamp(1), "loss")
        ),
    )
    feeds.publish_feed(news_df, str(tmp_path), feeds.NEWS_FEED)
    assert sorted(file.name for file in tmp_path.glob("*.gz*")) == [
        "A.parquet.gz",
        "B.parquet.gz",
    ]
    assert_same_rows(feeds.scan_feed(spark, str(tmp_path), feeds.NEWS_FEED), news_df)


def random_vectors(spark, **lengths):
    symbols, dates = zip(
        *((s, day(offset)) for s in lengths for offset in range(lengths[s]))
    )
    values = np.random.default_rng(0).normal([1e6, 0, 7], [2, 1, 0], (len(dates), 3))
    labels = (values[:, 1] > 0).astype(np.int32)
    return create_df(
        spark, symbol=symbols, date=dates, features=values.tolist(), target=labels
    )


def test_drift_avoids_explode_and_matches_sql_rounding(spark):
    shifts = [
        0.0078125,
        -0.0078125,
        5e-7,
        4.9e-7,
        1.0000005,
        2.0000025,
        0.1234565,
        1e22,
        1e10 / 3,
    ]
    vectors = [[0.0] * len(shifts)] * 2 + [shifts]
    df = create_df(
        spark,
        symbol=["A"] * 3,
        date=[day(offset) for offset in range(3)],
        features=vectors,
    )
    drift_df = drift.feature_drift(
        samples.mark_splits(df, samples.SamplingConfig(1, 0.5))
    )
    assert "Generate" not in physical_plan(drift_df)
    rounded = [
        value
        for (value,) in create_df(spark, x=shifts).selectExpr("round(x, 6)").collect()
    ]
    assert column(drift_df, "mean_shift", "feature_no") == rounded
    assert column(drift_df, "ks_statistic", "feature_no") == [
        value != 0 for value in rounded
    ]


def test_fit_scaler_avoids_sort_window_and_hash_aggregate_on_sorted_input(spark):
    vectors_df = random_vectors(spark, **{f"S{i}": 12 + i for i in range(5)})
    dataset = datasets.prepare_from_vectors(vectors_df)
    assert not re.search(
        "Sort|Window|HashAggregate", physical_plan(samples.fit_scaler(dataset.rows))
    )
    matrix = np.array(column(vectors_df.filter("symbol = 'S4'"), "features"))
    train_matrix = np.concatenate([matrix[start : start + 10] for start in range(4)])
    scaler_rows = collect_records(dataset.scaler.filter("symbol = 'S4'"), "feature_no")
    assert [row["mean_value"] for row in scaler_rows] == pytest.approx(
        train_matrix.mean(0), rel=1e-13
    )
    assert [row["scale"] for row in scaler_rows] == pytest.approx(
        [*train_matrix.std(0)[:2], 1], rel=1e-12
    )
