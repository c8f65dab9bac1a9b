"""Schemas for the input tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
VECTOR = ArrayType(DOUBLE)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts` followed by `columns`, preserving order."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Model inputs, in the order in which they appear in a feature vector.
PRICE_COLUMNS = ("close", "high", "low", "open")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
PRICE_FEATURES = (
    *OHLCV_COLUMNS,
    "log_return",
    "return_lag_1",
    "return_lag_2",
    "return_lag_3",
    "return_lag_5",
    "price_change_5d",
    "price_change_10d",
    "price_change_20d",
    "high_low_ratio",
    "open_close_ratio",
    "volatility_5d",
    "volatility_10d",
    "volatility_20d",
    "volume_change",
    "volume_ma_5",
    "volume_ma_20",
    "volume_ratio_5d",
    "volume_ratio_20d",
    "price_volume_trend",
    "sma_5",
    "sma_10",
    "sma_20",
    "ema_10",
    "ema_20",
    "price_to_sma_5",
    "price_to_sma_20",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
    "bollinger_upper",
    "bollinger_lower",
    "bollinger_mid",
    "bollinger_width",
    "bollinger_position",
)
NEWS_FEATURES = (
    "avg_polarity",
    "avg_confidence",
    "news_article_count",
    "sentiment_change",
    "momentum_3d",
    "momentum_5d",
)
ALL_FEATURES = PRICE_FEATURES + NEWS_FEATURES

# Number of leading feature vector elements that each model variant uses.
VARIANT_FEATURE_COUNTS = {
    "baseline": len(PRICE_FEATURES),
    "sentiment": len(ALL_FEATURES),
}
VARIANTS = tuple(VARIANT_FEATURE_COUNTS)

SCORE_METRICS = ("accuracy", "precision", "recall", "f1_score")
METRICS = (*SCORE_METRICS, "loss")

BAR_KEY = ("symbol", "date")
EXPERIMENT_KEY = ("experiment_id",)
RUN_KEY = ("experiment_id", "symbol", "variant")

_PRICE_SCHEMA = schema(**dict.fromkeys(PRICE_COLUMNS, DOUBLE))
_RUN_KEY_SCHEMA = schema(experiment_id=LONG, symbol=STRING, variant=STRING)
_METRICS_SCHEMA = schema(
    accuracy=DOUBLE, loss=DOUBLE, precision=DOUBLE, recall=DOUBLE, f1_score=DOUBLE
)

SYMBOL_DATE_SCHEMA = schema(symbol=STRING, date=DATE)
OHLCV_SCHEMA = schema(_PRICE_SCHEMA, volume=LONG)

INPUT_SCHEMAS = {
    "universe": schema(symbol=STRING, ordinal=LONG, sector=STRING),
    "bars": schema(SYMBOL_DATE_SCHEMA, OHLCV_SCHEMA),
    "bar_files": schema(path=STRING, fetched_at=TIMESTAMP_NTZ, content=STRING),
    "candles": schema(
        symbol=STRING,
        ts=TIMESTAMP_NTZ,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=LONG,
    ),
    "news": schema(
        article_id=LONG,
        symbol=STRING,
        ts=TIMESTAMP_NTZ,
        title=STRING,
        description=STRING,
        fetched_on=DATE,
        hand_label=STRING,
    ),
    "news_files": schema(path=STRING, content=STRING),
    "lexicon": schema(term=STRING, tone=STRING),
    "scorer_weights": schema(
        token=STRING, w_positive=DOUBLE, w_negative=DOUBLE, w_neutral=DOUBLE
    ),
    "checkpoints": schema(
        checkpoint_id=LONG,
        symbol=STRING,
        variant=STRING,
        epoch=INT,
        val_acc=DOUBLE,
        val_loss=DOUBLE,
        bias=DOUBLE,
        weights=VECTOR,
    ),
    "predictions": schema(_RUN_KEY_SCHEMA, date=DATE, target=INT, prob=DOUBLE),
    "epoch_history": schema(
        _RUN_KEY_SCHEMA,
        epoch=INT,
        train_loss=DOUBLE,
        train_acc=DOUBLE,
        val_loss=DOUBLE,
        val_acc=DOUBLE,
        lr=DOUBLE,
    ),
    "model_results": schema(
        _RUN_KEY_SCHEMA,
        _METRICS_SCHEMA,
        train_samples=LONG,
        test_samples=LONG,
        best_epoch=INT,
        status=STRING,
        error=STRING,
    ),
}

_INDICATOR_FIELDS = schema(
    **{name: DOUBLE for name in PRICE_FEATURES if name not in OHLCV_COLUMNS}
)
_NEWS_FEATURE_FIELDS = schema(
    **(dict.fromkeys(NEWS_FEATURES, DOUBLE) | {"news_article_count": LONG})
)

PRICE_FEATURE_SCHEMA = schema(
    SYMBOL_DATE_SCHEMA, OHLCV_SCHEMA, _INDICATOR_FIELDS, target=INT
)
DAILY_SENTIMENT_SCHEMA = schema(
    SYMBOL_DATE_SCHEMA, avg_polarity=DOUBLE, avg_confidence=DOUBLE
)
NEWS_TOTALS_SCHEMA = schema(
    schema(SYMBOL_DATE_SCHEMA, news_article_count=LONG, scored_count=LONG),
    polarity_sum=DOUBLE,
    confidence_sum=DOUBLE,
)
NEWS_FEATURE_SCHEMA = schema(SYMBOL_DATE_SCHEMA, _NEWS_FEATURE_FIELDS)
MERGED_SCHEMA = schema(PRICE_FEATURE_SCHEMA, _NEWS_FEATURE_FIELDS)
SCALER_SCHEMA = schema(
    symbol=STRING,
    feature=STRING,
    feature_no=INT,
    value_count=LONG,
    mean_value=DOUBLE,
    scale=DOUBLE,
)
BASELINE_RESULTS_SCHEMA = schema(
    schema(symbol=STRING, train_samples=LONG, test_samples=LONG, test_ups=LONG),
    _METRICS_SCHEMA,
    best_epoch=INT,
    status=STRING,
    error=STRING,
)
SENTIMENT_RESULTS_SCHEMA = schema(
    BASELINE_RESULTS_SCHEMA,
    baseline_accuracy=DOUBLE,
    improvement=DOUBLE,
    improvement_pct=DOUBLE,
)
