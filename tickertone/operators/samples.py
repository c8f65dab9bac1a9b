"""Build model samples from daily features: lookback windows, chronological split and scaling.

A sample pairs a row's label with the feature vectors of the preceding rows. Windows overlap, so
materialising them takes ten times the size of the table. Splitting and scaling therefore operate
on the flat rows, and the windows are built last, at the point of use.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import (
    with_columns,
    double_literal,
    alias_columns,
    percent,
    named_struct,
)
from tickertone.functions.windows import DAILY, UNBOUNDED_FRAME
from tickertone.schemas import VECTOR

# A feature is treated as constant if its stddev is below this fraction of its magnitude.
CONSTANT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SamplingConfig:
    """Lookback window and train/test split settings.

    By default a window ends on the row before the labelled one; `include_current` shifts it
    forward to end on the labelled row.
    """

    length: int = 10
    train_share: float = 0.8
    include_current: bool = False

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 < self.train_share < 1:
            raise ValueError("length must be positive and train_share between 0 and 1")

    @property
    def lead_in(self) -> int:
        """The number of warm-up rows before a series' first sample."""
        return self.length - self.include_current


DEFAULT_SAMPLING = SamplingConfig()


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Select `symbol`, `date`, the `features` as one array of doubles, and `target`."""
    elements = ", ".join(f"double({name})" for name in features)
    return df.selectExpr("symbol", "date", f"array({elements}) AS features", "target")


def mark_splits(
    df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Add `sample_no`, the symbol's `train_samples`, and `split`.

    Warm-up rows are retained, with a `sample_no` of 0 or less and a null `split`.
    """
    sample_count = (
        f"greatest({DAILY.over('count(*)', UNBOUNDED_FRAME)} - {sampling.lead_in}, 0)"
    )
    numbered = with_columns(
        df,
        sample_no=f"{DAILY.row_number()} - {sampling.lead_in}",
        train_samples=f"bigint(floor({sampling.train_share} * {sample_count}))",
    )
    split = "CASE WHEN sample_no > train_samples THEN 'test' WHEN sample_no > 0 THEN 'train' END"
    return with_columns(numbered, split=split)


def chronological_split(
    df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Return one row per sample, with each symbol's earlier ones in 'train', the rest in 'test'."""
    samples = mark_splits(df, sampling).filter("sample_no > 0")
    return samples.select("symbol", "date", "sample_no", "split", "target")


def select_held_out_rows(
    split_df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Return the test samples and the preceding rows needed for their lookback windows."""
    return split_df.filter(f"sample_no + {sampling.lead_in} > train_samples")


def hold_out_latest_sample(
    df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Number rows like `mark_splits`, but hold out only each symbol's last row."""
    sample_no = f"{DAILY.row_number()} - {sampling.lead_in}"
    sample_count = f"{DAILY.over('count(*)', UNBOUNDED_FRAME)} - {sampling.lead_in}"
    return with_columns(df, sample_no=sample_no, train_samples=f"{sample_count} - 1")


def make_sequences(
    df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Collect `lookback` vectors (oldest first) and their date range; drop incomplete windows."""
    end_offset = sampling.lead_in - sampling.length + 1
    window_frame = (
        f"ROWS BETWEEN {sampling.lead_in} PRECEDING AND {end_offset} PRECEDING"
    )
    windowed = with_columns(
        df,
        from_date=DAILY.lag("date", sampling.lead_in),
        to_date=DAILY.lag("date", end_offset),
        lookback=DAILY.over("collect_list(features)", window_frame),
    )
    return windowed.filter("from_date IS NOT NULL").drop("features")


def class_balance(df: DataFrame, by: Sequence[str], label: str = "target") -> DataFrame:
    """Count up and down rows per group; `label` may also be a prediction column."""
    ups = f"count_if({label} = 1)"
    downs = f"count_if({label} = 0)"
    return df.groupBy(*by).agg(
        *alias_columns(
            samples="count(*)",
            ups=ups,
            downs=downs,
            up_pct=percent(ups, "count(*)"),
            up_down_ratio=f"try_divide({ups}, {downs})",
        )
    )


def class_weights(class_counts: DataFrame) -> DataFrame:
    """Add balanced class weights to the 'train' rows of a `class_balance` result."""
    samples_per_class = (
        "if(split = 'train', try_divide(samples, int(ups > 0) + int(downs > 0)), NULL)"
    )
    weighted = with_columns(
        class_counts,
        weight_up=f"try_divide({samples_per_class}, ups)",
        weight_down=f"try_divide({samples_per_class}, downs)",
    )
    return with_columns(weighted, pos_weight="weight_up / weight_down")


def vector_moments(
    df: DataFrame, by: Sequence[str], vector: str, weight: str = "1L"
) -> DataFrame:
    """Compute total `weight` and element-wise weighted `means` and population `variances` by group.

    Avoids exploding the vectors: each task keeps one mergeable running summary per group.
    """
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(F.expr(vector)), F.expr(f"double({weight})")
    )
    weight_sums = alias_columns(
        weight=f"sum({weight})", _squares=f"sum({weight} * {weight})"
    )
    aggregated = df.groupBy(*by).agg(summary.alias("_summary"), *weight_sums)
    # Summarizer returns the unbiased weighted variance; convert it to the population variance.
    population_factor = F.expr("1 - _squares / weight / weight")
    variances = F.transform(
        vector_to_array(F.col("_summary.variance")), lambda v: v * population_factor
    )
    means = vector_to_array(F.col("_summary.mean"))
    return aggregated.select(
        *by, "weight", means.alias("means"), variances.alias("variances")
    )


def _compute_scaler_params(
    features: pa.Array, weights: pa.Array, places: pa.Array
) -> list[float]:
    """Return one symbol's total weight, followed by each feature's weighted mean and scale."""
    order = np.argsort(places)
    matrix = np.asarray(features.flatten()).reshape(len(features), -1)[order]
    offsets = matrix - matrix[0]
    weights = np.asarray(weights)[order]
    mean_offsets = np.average(offsets, axis=0, weights=weights)
    variances = np.average((offsets - mean_offsets) ** 2, axis=0, weights=weights)
    moments = Moments(int(weights.sum()), matrix[0] + mean_offsets, variances)
    return np.append(
        moments.weight, np.column_stack([moments.means, moments.scales])
    ).tolist()


def fit_scaler(
    split_df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Compute the mean and population stddev over training windows, per symbol and `feature_no`.

    Expects the output of `mark_splits`. To avoid materialising the windows, each row is weighted
    by the number of training windows containing it. Values are shifted by the symbol's first row
    to preserve precision for large, nearly constant features. Constant features get a scale of 1.

    Symbols are aggregated sequentially, so input already ordered by symbol is not sorted again.
    """
    row_no = f"(sample_no + {sampling.lead_in})"
    weight = (
        f"least({row_no}, train_samples) - greatest({row_no} - {sampling.length}, 0)"
    )
    weighted = with_columns(split_df, _weight=weight).filter("_weight > 0")
    scaler_params = F.arrow_udf(_compute_scaler_params, VECTOR)(
        "features", "_weight", "sample_no"
    )
    fitted = weighted.groupBy("symbol").agg(scaler_params.alias("fitted"))
    feature_struct = named_struct(
        feature_no="n",
        value_count="bigint(fitted[0])",
        mean_value="fitted[2 * n - 1]",
        scale="fitted[2 * n]",
    )
    feature_indices = "sequence(1, int(size(fitted) div 2))"
    return fitted.selectExpr(
        "symbol", f"inline(transform({feature_indices}, n -> {feature_struct}))"
    )


def feature_name(features: Sequence[str]) -> str:
    """Return a SQL expression that maps `feature_no` to the feature's name."""
    names = ", ".join(f"'{name}'" for name in features)
    return f"element_at(array({names}), feature_no)"


def with_feature_names(scaler: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each feature's name to a fitted scaler."""
    name_expr = f"{feature_name(features)} AS feature"
    return scaler.selectExpr(
        "symbol", name_expr, "feature_no", "value_count", "mean_value", "scale"
    )


def apply_scaler(
    df: DataFrame, scaler: DataFrame, *, deferred: bool = False
) -> DataFrame:
    """Standardise `features` with their symbol's scaler. Symbols without one are dropped.

    `deferred` leaves scaling to `training.feature_matrix`, which processes a whole symbol at once.
    The means and scales are then stored in `scaling` on both the last training row and the first
    test row of `mark_splits`, so either split can be used on its own.
    """
    sorted_params = "array_sort(collect_list(struct(feature_no, mean_value, scale)))"
    vectors = scaler.groupBy("symbol").agg(
        *alias_columns(
            _means=f"{sorted_params}.mean_value", _scales=f"{sorted_params}.scale"
        )
    )
    standardised = "transform(features, (value, i) -> (value - _means[i]) / _scales[i])"
    # Re-alias the columns to avoid an ambiguous self-join when the scaler was fitted on `df`.
    joined = df.join(vectors.toDF(*vectors.columns).hint("merge"), "symbol")
    scaling_expr = (
        "if(sample_no - train_samples IN (0, 1), concat(_means, _scales), NULL)"
    )
    output_exprs = {"scaling": scaling_expr} if deferred else {"features": standardised}
    return with_columns(joined, **output_exprs).drop("_means", "_scales")


class Moments(NamedTuple):
    """The total weight, means and variances of one `vector_moments` group."""

    weight: int
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def pooled(cls, groups: Sequence[Self]) -> Self:
        """Combine per-group moments into the moments of all their rows."""
        weights, means, variances = map(np.array, zip(*groups, strict=True))
        mean = np.average(means, axis=0, weights=weights)
        variance = np.average(variances + (means - mean) ** 2, axis=0, weights=weights)
        return cls(int(weights.sum()), mean, variance)

    @property
    def scales(self) -> np.ndarray:
        """The standard deviation of each feature, or 1 for a constant feature."""
        stddevs = np.sqrt(self.variances)
        return np.where(
            stddevs < CONSTANT_TOLERANCE * np.maximum(1, abs(self.means)), 1, stddevs
        )


def market_moments(
    split_df: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> dict[int, Moments]:
    """Compute moments across symbols, grouping rows by the first `era` whose windows include them.

    Each symbol's eras must be non-decreasing over time. Pooling the moments up to an era gives
    that era's market-wide scaler.
    """
    first_sample_era = DAILY.over("min(if(sample_no > 0, era, NULL))", UNBOUNDED_FRAME)
    next_window_era = "era" if sampling.include_current else DAILY.lead("era")
    with_era = with_columns(
        split_df, era=f"if(sample_no > 0, {next_window_era}, {first_sample_era})"
    )
    moments = vector_moments(
        with_era.filter("era IS NOT NULL"), ["era"], "features"
    ).collect()
    return {
        era: Moments(weight, *map(np.array, vectors))
        for era, weight, *vectors in moments
    }
