"""Parallel training and inference with one independent direction model per symbol.

Spark splits, scales and groups the rows. A symbol has at most one row per day. Each task processes
its symbols in bounded batches and builds sliding windows over each symbol's rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, groupby, pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from tickertone.functions.scalars import threshold_prediction
from tickertone.functions.sql import with_columns, alias_columns
from tickertone.functions.windows import DAILY
from tickertone.models.direction import LogisticStack
from tickertone.models.fitting import Run, Samples, Setup, train_together
from tickertone.operators.evaluation import classification_metrics
from tickertone.operators.samples import (
    DEFAULT_SAMPLING,
    SamplingConfig,
    select_held_out_rows,
)
from tickertone.operators.skew import spread
from tickertone.schemas import (
    BASELINE_RESULTS_SCHEMA,
    DATE,
    DOUBLE,
    INT,
    LONG,
    METRICS,
    STRING,
    schema,
)

# Approximate rows buffered per task, so that symbols of similar length can be trained together.
GATHERED_ROWS = 200_000
# Buffered rows materialised as windows at a time: about 45 MB for ten-day windows of 46 features.
STACKED_ROWS = 25_000
# Number of symbols per prediction batch returned to Spark.
ANSWERED_SYMBOLS = 100

FIT_KEY = ("symbol", "variant")
PREDICTION_SCHEMA = schema(
    symbol=STRING, variant=STRING, date=DATE, target=INT, prob=DOUBLE
)
FIT_SCHEMA = schema(
    symbol=STRING,
    variant=STRING,
    error=STRING,
    best_epoch=INT,
    history=ArrayType(
        schema(
            epoch=INT,
            train_loss=DOUBLE,
            train_acc=DOUBLE,
            val_loss=DOUBLE,
            val_acc=DOUBLE,
            lr=DOUBLE,
            val_samples=LONG,
            actual_ups=LONG,
            predicted_ups=LONG,
            mean_prob=DOUBLE,
            std_prob=DOUBLE,
        )
    ),
    models=ArrayType(schema(criterion=STRING, epoch=INT, parameters=BinaryType())),
    answers=ArrayType(schema(target=INT, prob=DOUBLE)),
)


def feature_columns(df: DataFrame) -> list[str]:
    """Return the columns that `feature_matrix` reads."""
    return [name for name in ("features", "scaling") if name in df.columns]


def sort_by_date(table: pa.Table) -> pa.Table:
    """Sort one symbol's rows by date, avoiding a copy in the common already-sorted case."""
    dates = table["date"].to_numpy()
    return table if (dates[:-1] <= dates[1:]).all() else table.sort_by("date")


def matrix_and_scaling(table: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """Return one symbol's `features` matrix (one row per day) and its deferred `scaling`, if any."""
    matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    is_deferred = "scaling" in table.column_names
    return matrix, (
        table["scaling"].drop_null()[0].values.to_numpy() if is_deferred else None
    )


def standardise(matrix: np.ndarray, scaling: Sequence[float] | None) -> np.ndarray:
    """Apply a deferred `scaling`. With multiple scalers, concatenate their outputs column-wise."""
    if scaling is None:
        return matrix
    means, scales = np.reshape(scaling, (2, -1))
    return (np.tile(matrix, len(means) // matrix.shape[1]) - means) / scales


def feature_matrix(table: pa.Table) -> np.ndarray:
    """Return one symbol's model inputs as a matrix with one row per day."""
    return standardise(*matrix_and_scaling(table))


def sliding_windows(matrix: np.ndarray, sampling: SamplingConfig) -> np.ndarray:
    """Return a (samples, days, features) view with one window per row after the lead-in."""
    windows = sliding_window_view(matrix, sampling.length, axis=0).swapaxes(1, 2)
    return windows[: len(matrix) - sampling.lead_in]


def _partition_and_sort_by_symbol(df: DataFrame) -> DataFrame:
    """Partition by symbol and sort by symbol and date. Input with this layout is not reshuffled."""
    return spread(df, "symbol").sortWithinPartitions("symbol", "date")


def _iter_symbol_tables(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Table]]:
    """Yield (symbol, table) pairs from one partition of `_partition_and_sort_by_symbol` output."""

    def iter_chunks() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            symbols = pc.run_end_encode(batch["symbol"])
            bounds = pairwise([0, *symbols.run_ends.to_pylist()])
            for symbol, (start, stop) in zip(symbols.values.to_pylist(), bounds):
                yield symbol, batch.slice(start, stop - start)

    for symbol, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield symbol, pa.Table.from_batches(chunk for _, chunk in chunks)


class _SymbolData(NamedTuple):
    """Training data for one symbol: one `matrix` row per day and one label per sample."""

    name: str
    matrix: np.ndarray
    labels: np.ndarray
    train_samples: int


def _batch_symbols(
    symbols: Iterable[_SymbolData], target_rows: int
) -> Iterator[list[_SymbolData]]:
    """Batch symbols in order, emitting each batch once it reaches `target_rows` rows."""
    batch, row_count = [], 0
    for symbol in symbols:
        batch.append(symbol)
        row_count += len(symbol.matrix)
        if row_count >= target_rows:
            yield batch
            batch, row_count = [], 0
    if batch:
        yield batch


@contextmanager
def _record_failure(fits: list[dict], symbol: str, *setups: Setup) -> Iterator[None]:
    """Catch an exception and append it to `fits` as the symbol's result for each setup."""
    try:
        yield
    except (MemoryError, ImportError):
        # These are executor problems rather than data errors, so let Spark retry the task.
        raise
    except Exception as error:
        failure = {"symbol": symbol, "error": f"{type(error).__name__}: {error}"}
        fits.extend({**failure, "variant": setup.variant} for setup in setups)


def _build_fit_result(run: Run, test: Samples) -> dict:
    history, best = run.finish()
    run.model.load(best["accuracy"].parameters)
    predictions = zip(
        test.labels.astype(int).tolist(), run.model.predict(test.windows).tolist()
    )
    return {
        "variant": run.setup.variant,
        "best_epoch": best["accuracy"].epoch,
        "history": history,
        "models": [
            (name, best[name].epoch, best[name].parameters) for name in run.setup.keep
        ],
        "answers": list(predictions),
    }


def _fit_group(
    symbols: Sequence[_SymbolData], setup: Setup, sampling: SamplingConfig
) -> list[dict]:
    """Train one setup for each symbol and return `FIT_SCHEMA` records.

    Built-in models train as a batch. Other models train one at a time, as their size is unknown.
    """
    fits, pending = [], []
    for name, matrix, labels, split_index in symbols:
        with _record_failure(fits, name, setup):
            samples = Samples(
                sliding_windows(matrix[:, : setup.width].copy(), sampling),
                labels.copy(),
            )
            model, test = setup.new_model(
                name, *samples.windows.shape[1:]
            ), samples.part(split_index, None)
            run = Run(model, samples.part(0, split_index), test, setup)
            if LogisticStack.suits([model]):
                pending.append((name, run, test))
            else:
                fits.append({"symbol": name, **_build_fit_result(run, test)})
    train_together([run for _, run, _ in pending])
    for name, run, test in pending:
        with _record_failure(fits, name, setup):
            fits.append({"symbol": name, **_build_fit_result(run, test)})
    return fits


def _fit_partition(
    setups: Sequence[Setup], sampling: SamplingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(FIT_SCHEMA)
    load_failures = []

    def iter_symbol_data() -> Iterator[_SymbolData]:
        for name, table in _iter_symbol_tables(batches):
            with _record_failure(load_failures, name, *setups):
                matrix = feature_matrix(table).astype(np.float32)
                labels = (
                    table["target"].to_numpy()[sampling.lead_in :].astype(np.float32)
                )
                yield _SymbolData(
                    name, matrix, labels, table["train_samples"][0].as_py()
                )

    for buffered in _batch_symbols(iter_symbol_data(), GATHERED_ROWS):
        buffered.sort(key=lambda symbol: -len(symbol.matrix))
        for group, setup in product(_batch_symbols(buffered, STACKED_ROWS), setups):
            yield pa.RecordBatch.from_pylist(
                _fit_group(group, setup, sampling), arrow_schema
            )
    if load_failures:
        yield pa.RecordBatch.from_pylist(load_failures, arrow_schema)


def fit_per_symbol(
    scaled: DataFrame,
    setups: Sequence[Setup],
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Train every setup for every symbol, given scaled rows with train/test splits assigned.

    Each output row holds the per-epoch `history`, the best `models`, and the most accurate model's
    test predictions in `answers`. If training fails, the row holds only its key and the `error`,
    and the other symbols continue.
    """
    inputs = scaled.select(
        "symbol", "date", *feature_columns(scaled), "target", "train_samples"
    )
    return _partition_and_sort_by_symbol(inputs).mapInArrow(
        partial(_fit_partition, setups, sampling), FIT_SCHEMA
    )


def training_history(fits: DataFrame) -> DataFrame:
    """Explode the training history into one row per model and epoch."""
    return fits.selectExpr(*FIT_KEY, "inline(history)")


def answer_table(
    table: pa.Table,
    predictors: Mapping[str, Callable[[np.ndarray], np.ndarray]],
    sampling: SamplingConfig,
) -> pa.Table:
    """Run each variant's predictor on one symbol's rows from `select_held_out_rows`.

    Returns a table with `PREDICTION_SCHEMA`.
    """
    arrow_schema = to_arrow_schema(PREDICTION_SCHEMA)
    if table.num_rows <= sampling.lead_in or not predictors:
        return arrow_schema.empty_table()
    table = sort_by_date(table)
    windows = sliding_windows(feature_matrix(table), sampling)
    samples = table.slice(sampling.lead_in)
    passthrough = {name: samples[name] for name in ("symbol", "date", "target")}
    return pa.concat_tables(
        pa.table(
            {
                **passthrough,
                "variant": [variant] * len(windows),
                "prob": predictor(windows),
            },
            arrow_schema,
        )
        for variant, predictor in predictors.items()
    )


def predict(
    scaled: DataFrame,
    fits: DataFrame,
    setups: Sequence[Setup],
    criterion: str = "accuracy",
    sampling: SamplingConfig = DEFAULT_SAMPLING,
) -> DataFrame:
    """Compute `prob` and `pred` for every test sample using the saved models in `fits`.

    Models are joined to rows on symbol, so each model is shuffled once and none is broadcast.
    """
    setups_by_variant = {setup.variant: setup for setup in setups}

    def apply_model(saved_model: dict, windows: np.ndarray) -> np.ndarray:
        setup = setups_by_variant[saved_model["variant"]]
        windows = windows[..., : setup.width].astype(np.float32)
        model = setup.new_model(saved_model["symbol"], *windows.shape[1:])
        model.load(saved_model["parameters"])
        return model.predict(windows)

    def predict_symbol(table: pa.Table) -> pa.Table:
        num_models = table.num_rows - table["variant"].null_count
        models = table.select([*FIT_KEY, "parameters"]).slice(0, num_models).to_pylist()
        predictors = {
            saved_model["variant"]: partial(apply_model, saved_model)
            for saved_model in models
        }
        return answer_table(table.slice(max(num_models - 1, 0)), predictors, sampling)

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prediction_tables = (
            predict_symbol(table) for _, table in _iter_symbol_tables(batches)
        )
        for tables in batched(prediction_tables, ANSWERED_SYMBOLS):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    saved_models = fits.where(fits["variant"].isin(*setups_by_variant)).selectExpr(
        *FIT_KEY, "inline(models)"
    )
    selected_models = saved_models.where(saved_models["criterion"] == criterion)
    models = selected_models.selectExpr(
        "symbol AS _owner", "variant", "parameters"
    ).hint("merge")
    held_out = select_held_out_rows(scaled, sampling)[
        "symbol", "date", *feature_columns(scaled), "target"
    ]
    # Join models to each symbol's first row only, which duplicates that row once per model.
    numbered = with_columns(
        _partition_and_sort_by_symbol(held_out), _place=DAILY.row_number()
    )
    joined = numbered.join(models, F.expr("symbol = _owner AND _place = 1"), "left")
    ordered = _partition_and_sort_by_symbol(joined.drop("_owner", "_place"))
    predictions = ordered.mapInArrow(predict_partition, PREDICTION_SCHEMA)
    return predictions.withColumn("pred", threshold_prediction())


def build_result_table(
    universe: DataFrame,
    split_df: DataFrame,
    fits: DataFrame,
    predictions: DataFrame,
    setups: Sequence[Setup],
) -> DataFrame:
    """Return sample counts, test metrics and status per `variant` for every symbol in `universe`.

    Failed symbols get null metrics rather than zeros, so they do not bias averages.
    """
    sample_counts = split_df.groupBy("symbol").agg(
        *alias_columns(
            train_samples="count_if(split = 'train')",
            test_samples="count_if(split = 'test')",
            test_ups="count_if(split = 'test' AND target = 1)",
        )
    )
    variants = F.explode(F.lit([setup.variant for setup in setups]))
    joined = (
        universe.join(sample_counts, "symbol", "left")
        .fillna(0)
        .withColumn("variant", variants)
        .join(fits.select(*FIT_KEY, "best_epoch", "error"), list(FIT_KEY), "left")
        .join(
            classification_metrics(predictions, FIT_KEY)[*FIT_KEY, *METRICS],
            list(FIT_KEY),
            "left",
        )
    )
    with_errors = with_columns(
        joined, error="if(train_samples = 0, 'no training samples', error)"
    )
    results = with_columns(with_errors, status="if(error IS NULL, 'ok', 'failed')")
    return results.selectExpr(*FIT_KEY, *BASELINE_RESULTS_SCHEMA.names[1:])
