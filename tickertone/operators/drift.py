"""Feature drift metrics between a model's training and test periods."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickertone.operators.training import feature_columns, feature_matrix
from tickertone.schemas import DOUBLE, INT, LONG, STRING, schema

# Scaled values equal to this many decimals differ only by rounding error and are treated as ties.
DECIMAL_PLACES = 6

_DRIFT_SCHEMA = schema(
    schema(symbol=STRING, feature_no=INT, train_rows=LONG, test_rows=LONG),
    mean_shift=DOUBLE,
    outside_share=DOUBLE,
    ks_statistic=DOUBLE,
)


def _round_half_up(values: np.ndarray) -> np.ndarray:
    """Round with SQL semantics: use the decimal representation and round halves away from zero."""
    scaled = abs(values) * 10**DECIMAL_PLACES
    rounded = np.copysign(np.rint(scaled), values) / 10**DECIMAL_PLACES
    is_near_half = abs(scaled - np.floor(scaled) - 0.5) <= scaled * 2**-50
    rounded[is_near_half] = [
        float(
            Decimal(repr(value))
            .scaleb(DECIMAL_PLACES)
            .to_integral(ROUND_HALF_UP)
            .scaleb(-DECIMAL_PLACES)
        )
        for value in values[is_near_half].tolist()
    ]
    return rounded


def _deterministic_means(values: np.ndarray) -> np.ndarray:
    """Compute column means, summing in ascending order so the result is independent of row order."""
    return np.sort(values, axis=0).cumsum(axis=0)[-1] / len(values)


def _ks_statistics(values: np.ndarray, is_test: np.ndarray) -> np.ndarray:
    """Compute the Kolmogorov-Smirnov statistic between test and training rows for each column."""
    sort_indices = np.argsort(values, axis=0)
    sorted_values = np.take_along_axis(values, sort_indices, axis=0)
    sorted_is_test = is_test[sort_indices]
    train_cum_counts = np.cumsum(~sorted_is_test, axis=0)
    test_cum_counts = np.cumsum(sorted_is_test, axis=0)
    cdf_diffs = abs(
        train_cum_counts / train_cum_counts[-1] - test_cum_counts / test_cum_counts[-1]
    )
    # For tied values, compare the CDFs only at the last occurrence.
    return np.where(sorted_values[:-1] != sorted_values[1:], cdf_diffs[:-1], 0).max(
        axis=0
    )


def feature_drift(scaled_features: DataFrame) -> DataFrame:
    """Measure drift between the test rows and all earlier rows, per symbol and `feature_no`.

    Expects scaled rows from `mark_splits`. `mean_shift` is the difference in means,
    `outside_share` is the fraction of test values outside the training range, and `ks_statistic`
    is the maximum distance between the two empirical CDFs (Kolmogorov-Smirnov).

    Each task loads one symbol at a time (at most one row per day) and sorts its feature columns.
    Input already partitioned by symbol is not shuffled.
    """
    arrow_schema = to_arrow_schema(_DRIFT_SCHEMA)

    def compute_symbol_drift(table: pa.Table) -> pa.Table:
        values = _round_half_up(feature_matrix(table))
        is_test = table["is_test"].to_numpy()
        train = values[~is_test]
        test = values[is_test]
        num_features = values.shape[1]
        if not len(train) or not len(test):
            return arrow_schema.empty_table()
        metrics = {
            "symbol": [table["symbol"][0].as_py()] * num_features,
            "feature_no": range(1, num_features + 1),
            "train_rows": [len(train)] * num_features,
            "test_rows": [len(test)] * num_features,
            "mean_shift": _deterministic_means(test) - _deterministic_means(train),
            "outside_share": (
                (test < train.min(axis=0)) | (test > train.max(axis=0))
            ).mean(axis=0),
            "ks_statistic": _ks_statistics(values, is_test),
        }
        return pa.table(metrics, arrow_schema)

    is_test = "sample_no > train_samples AS is_test"
    projected = scaled_features.selectExpr(
        "symbol", *feature_columns(scaled_features), is_test
    )
    return projected.groupBy("symbol").applyInArrow(compute_symbol_drift, _DRIFT_SCHEMA)
