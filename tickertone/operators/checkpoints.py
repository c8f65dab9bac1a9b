"""Validation, model selection and inference for linear model checkpoints."""

from pyspark.sql import DataFrame

from tickertone.functions.scalars import threshold_prediction
from tickertone.functions.sql import (
    with_columns,
    is_finite,
    explode_records,
    named_struct,
)
from tickertone.functions.windows import SeriesWindow
from tickertone.operators.cleaning import take_first_rows
from tickertone.operators.samples import (
    DEFAULT_SAMPLING,
    SamplingConfig,
    select_held_out_rows,
    make_sequences,
)
from tickertone.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    VARIANT_FEATURE_COUNTS,
    VECTOR,
    schema,
)

MODEL_KEY = ("symbol", "variant", "criterion")
MODEL_SCHEMA = schema(
    symbol=STRING,
    variant=STRING,
    criterion=STRING,
    checkpoint_id=LONG,
    epoch=INT,
    score=DOUBLE,
    bias=DOUBLE,
    weights=VECTOR,
)

_VARIANT_WIDTH_SQL = "CASE variant {} END".format(
    " ".join(
        f"WHEN '{variant}' THEN {width}"
        for variant, width in VARIANT_FEATURE_COUNTS.items()
    )
)
# Lower keys rank first: best score, then earliest epoch, then lowest id.
_RANKING_KEY = named_struct(
    cost="if(criterion = 'loss', score, -score)", epoch="epoch", id="checkpoint_id"
)


def validate_checkpoints(
    checkpoints: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Add a `defect` column with the reason a checkpoint is invalid, or null if it is valid."""
    return with_columns(
        checkpoints,
        defect=f"""
            CASE WHEN {_VARIANT_WIDTH_SQL} IS NULL THEN 'unknown_variant'
                 WHEN weights IS NULL THEN 'no_weights'
                 WHEN size(weights) != {sampling.length} * {_VARIANT_WIDTH_SQL} THEN 'wrong_size'
                 WHEN ({is_finite("bias")}) IS NOT TRUE THEN 'bad_bias'
                 WHEN exists(weights, w -> ({is_finite("w")}) IS NOT TRUE) THEN 'bad_weight'
            END""",
    )


def best_models(valid_checkpoints: DataFrame) -> DataFrame:
    """Select the highest-accuracy model and the lowest-loss model for each symbol and variant."""
    criteria = explode_records(
        named_struct(criterion="'accuracy'", score="val_acc"),
        named_struct(criterion="'loss'", score="val_loss"),
    )
    scored_df = valid_checkpoints.selectExpr("*", criteria).filter(is_finite("score"))
    return take_first_rows(scored_df, 1, SeriesWindow(MODEL_KEY, _RANKING_KEY)).select(
        *MODEL_SCHEMA.names
    )


def select_improved_models(
    candidates: DataFrame, stored_models: DataFrame
) -> DataFrame:
    """Keep the `best_models` candidates whose key is new or that outrank the stored model."""
    stored_ranks_df = stored_models.selectExpr(*MODEL_KEY, f"{_RANKING_KEY} AS _holder")
    joined_df = candidates.join(stored_ranks_df, list(MODEL_KEY), "left")
    return joined_df.filter(f"_holder IS NULL OR {_RANKING_KEY} < _holder").drop(
        "_holder"
    )


def predict_held_out(
    scaled_df: DataFrame, models: DataFrame, sampling: SamplingConfig = DEFAULT_SAMPLING
) -> DataFrame:
    """Compute `prob` and `pred` for each test sample with every model for its symbol.

    `scaled_df` must have all 46 features and the split labels from `mark_splits`. Lookback windows
    are built only for the test samples.
    """
    sequences_df = make_sequences(select_held_out_rows(scaled_df, sampling), sampling)
    joined_df = sequences_df.join(models.hint("merge"), "symbol")
    inputs = f"flatten(transform(lookback, day -> slice(day, 1, {_VARIANT_WIDTH_SQL})))"
    logit = f"aggregate(zip_with(weights, {inputs}, (w, x) -> w * x), bias, (z, term) -> z + term)"
    scored_df = with_columns(joined_df, prob=f"1 / (1 + exp(-{logit}))").withColumn(
        "pred", threshold_prediction()
    )
    return scored_df.select("symbol", "variant", "date", "target", "prob", "pred")
