"""Test that persisted tables are identical however updates are batched, replayed or interrupted."""

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    LEXICON,
    NAN,
    make_articles,
    make_timestamp,
    column,
    create_input_df,
    random_bars,
    write_inputs,
)
from tickertone.operators.scoring import LexiconScorer
from tickertone.plans import runs
from tickertone.plans.merged import merged_features
from tickertone.plans.news import sentiment_features
from tickertone.sources.workspace import Workspace


@contextmanager
def stopped_before_writing(table):
    original_write = Workspace.write

    def failing_write(workspace, name, *args, **kwargs):
        if name.startswith(table):
            raise InterruptedError
        original_write(workspace, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workspace, "write", failing_write)
        yield


def make_download(symbol, hour, *lines):
    content = "\n".join(["Price,Close,High,Low,Open,Volume", "Ticker", "Date", *lines])
    return {
        "path": f"{hour}/{symbol}_daily_data.csv",
        "fetched_at": make_timestamp(99, hour * 60),
        "content": content,
    }


@pytest.mark.parametrize(
    "job, reused",
    [(sentiment_features, "daily_sentiment"), (merged_features, "sentiment_features")],
)
def test_persisted_tables_are_reused_only_for_same_input_and_scorer(
    spark, tmp_path, job, reused
):
    def collect_polarities(**kwargs):
        return column(job(spark, data_dir, tmp_path, **kwargs), "avg_polarity")

    def negative_scorer(texts_df):
        return texts_df.selectExpr("*", "'negative' AS label", "0.5D AS confidence")

    news = make_articles(
        ("A", make_timestamp(20), "gain"), ("A", make_timestamp(21), "gain")
    )
    inputs = {"folder": tmp_path / "in", "lexicon": LEXICON}
    data_dir = write_inputs(**inputs, bars=random_bars("A", 21), news=news[:1])
    assert collect_polarities() == [2 / 3]
    part_files = set(tmp_path.glob(f"{reused}/part-*"))
    assert (
        collect_polarities() == [2 / 3]
        and set(tmp_path.glob(f"{reused}/part-*")) == part_files != set()
    )
    write_inputs(**inputs, bars=random_bars("A", 22), news=news)
    assert collect_polarities() == [2 / 3, 2 / 3]
    assert collect_polarities(scorer=negative_scorer) == [-0.5, -0.5]


def test_upsert_replaces_model_only_with_better_valid_checkpoint(spark, workspace):
    def upsert_models(*models):
        defaults = {
            "symbol": "A",
            "variant": "baseline",
            "epoch": 5,
            "bias": 0,
            "weights": [0.5] * 400,
        }
        checkpoints_df = create_input_df(
            spark, "checkpoints", [defaults | model for model in models]
        )
        return column(
            runs.upsert_best_models(workspace, checkpoints_df),
            "checkpoint_id",
            "criterion",
        )

    assert upsert_models({"checkpoint_id": 2, "val_acc": 0.6, "val_loss": NAN}) == [2]
    assert upsert_models({"checkpoint_id": 3, "val_acc": 0.6, "val_loss": 0.7}) == [
        2,
        3,
    ]
    assert upsert_models(
        {"checkpoint_id": 4, "val_acc": 0.6, "val_loss": 0.8, "epoch": 4}
    ) == [4, 3]
    defects = {
        "bad_bias": {"bias": None},
        "bad_weight": {"weights": [0.5] * 399 + [None]},
        "no_weights": {"weights": None},
        "unknown_variant": {"variant": "Baseline"},
        "wrong_size": {"variant": "sentiment"},
    }
    invalid_models = [
        {"checkpoint_id": 9, "val_acc": 1, **overrides}
        for overrides in defects.values()
    ]
    assert upsert_models(*invalid_models) == [4, 3]
    quarantined_df = spark.read.parquet(workspace.path("unsound_models"))
    assert column(quarantined_df, "defect", "defect") == list(defects)
