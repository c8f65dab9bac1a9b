"""Jobs that prepare model input: sequences, the chronological split and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import samples
from tickertone.operators.samples import DEFAULT_SAMPLING, SamplingConfig
from tickertone.plans.merged import merged_rows
from tickertone.plans.prices import price_feature_rows
from tickertone.schemas import ALL_FEATURES, BAR_KEY
from tickertone.session import checkpointed
from tickertone.sources.workspace import Workspace

__all__ = [
    "sequence_samples",
    "chronological_split",
    "class_balance",
    "fit_scaler",
    "scaled_features",
]


@dataclass(frozen=True)
class TrainingData:
    """Feature vectors with split assignments, their scaler, scaled vectors and sampling config.

    `model_input` is `scaled` with scaling deferred, for operators that process each symbol as a
    matrix.
    """

    rows: DataFrame
    scaler: DataFrame
    scaled: DataFrame
    model_input: DataFrame
    sampling: SamplingConfig


def prepare_from_vectors(
    vectors_df: DataFrame,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    *,
    stored: bool = False,
) -> TrainingData:
    """Build training data from feature vectors, computed once and kept partitioned by symbol.

    Set `stored` if the input is already persisted by symbol. It is then re-read on each use
    instead of being checkpointed.
    """
    split_df = samples.mark_splits(vectors_df, sampling)
    if not stored:
        split_df = checkpointed(split_df, keep_partitioning=True, release_shuffles=True)
    scaler = checkpointed(
        samples.fit_scaler(split_df, sampling), keep_partitioning=True
    )
    model_input = samples.apply_scaler(split_df, scaler, deferred=True)
    return TrainingData(
        split_df, scaler, samples.apply_scaler(split_df, scaler), model_input, sampling
    )


def prepare_from_features(
    features_df: DataFrame,
    feature_cols: Sequence[str] = ALL_FEATURES,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    *,
    stored: bool = False,
) -> TrainingData:
    """Build training data from the given columns of a feature table."""
    data = prepare_from_vectors(
        samples.assemble_features(features_df, feature_cols), sampling, stored=stored
    )
    return replace(data, scaler=samples.with_feature_names(data.scaler, feature_cols))


def sequence_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's label with the unscaled 46-feature vectors of the ten preceding rows."""
    vectors_df = samples.assemble_features(merged_rows(spark, data_dir), ALL_FEATURES)
    return samples.make_sequences(vectors_df).select(
        *BAR_KEY, "from_date", "to_date", "lookback", "target"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's samples chronologically into train (first 80%) and test sets."""
    return samples.chronological_split(price_feature_rows(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count up and down labels per symbol and split, with balanced class weights for training."""
    balance_df = samples.class_balance(
        chronological_split(spark, data_dir), ["symbol", "split"]
    )
    return samples.class_weights(balance_df)


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-symbol feature means and standard deviations, fitted on training windows only."""
    vectors_df = samples.assemble_features(merged_rows(spark, data_dir), ALL_FEATURES)
    scaler = samples.fit_scaler(samples.mark_splits(vectors_df))
    return Workspace(spark, output_dir).store(
        "scaler", samples.with_feature_names(scaler, ALL_FEATURES)
    )


def scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all feature rows, standardised with each symbol's training set statistics."""
    data = prepare_from_features(merged_rows(spark, data_dir))
    scaled_df = data.scaled.select(*BAR_KEY, "features", "target")
    return Workspace(spark, output_dir).store("scaled_features", scaled_df)
