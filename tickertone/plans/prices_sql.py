"""DuckDB SQL equivalents of the jobs in `plans.prices`."""

from tickertone.schemas import PRICE_FEATURES, PRICE_COLUMNS

FINITE_PRICES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PRICE_COLUMNS
)
CLEAN_BARS = f"SELECT DISTINCT symbol, date, {FINITE_PRICES}, volume FROM bars"
_FEATURES = ", ".join(PRICE_FEATURES)


def _build_rolling_agg_sql(agg_func: str, expr: str, window_size: int) -> str:
    window = f"OVER (series ROWS {window_size - 1} PRECEDING)"
    agg_sql = f"{agg_func}({expr}) {window}"
    if agg_func == "stddev_samp":
        agg_sql = f"if(min({expr}) {window} = max({expr}) {window}, 0, {agg_sql})"
    return f"if(count({expr}) {window} = {window_size}, {agg_sql}, NULL)"


def _build_ema_sql(expr: str, span: int) -> str:
    history_sql = f"list({expr}) FILTER ({expr} IS NOT NULL) OVER (series ROWS UNBOUNDED PRECEDING)"
    reducer_sql = f"lambda e, x: (1 - 2 / {span + 1}) * e + 2 / {span + 1} * x"
    return f"if({expr} IS NULL, NULL, list_reduce({history_sql}, {reducer_sql}))"


def _build_macd_sql(prices_sql: str, time: str) -> str:
    window_clause = f"WINDOW series AS (PARTITION BY symbol ORDER BY {time})"
    return f"""
        SELECT *, {_build_ema_sql("macd", 9)} AS macd_signal, macd - macd_signal AS macd_hist
        FROM (SELECT *, {_build_ema_sql("close", 12)} - {_build_ema_sql("close", 26)} AS macd
              FROM ({prices_sql}) {window_clause})
        {window_clause}"""


def build_indicators_sql(bars_sql: str) -> str:
    """Build a query that adds all indicators to the given cleaned bars."""
    return f"""
        SELECT *,
            lag(log_return, 1) OVER series AS return_lag_1,
            lag(log_return, 2) OVER series AS return_lag_2,
            lag(log_return, 3) OVER series AS return_lag_3,
            lag(log_return, 5) OVER series AS return_lag_5,
            close / nullif(lag(close, 5) OVER series, 0) - 1 AS price_change_5d,
            close / nullif(lag(close, 10) OVER series, 0) - 1 AS price_change_10d,
            close / nullif(lag(close, 20) OVER series, 0) - 1 AS price_change_20d,
            (high - low) / nullif(close, 0) AS high_low_ratio,
            (close - open) / nullif(open, 0) AS open_close_ratio,
            {_build_rolling_agg_sql("stddev_samp", "log_return", 5)} AS volatility_5d,
            {_build_rolling_agg_sql("stddev_samp", "log_return", 10)} AS volatility_10d,
            {_build_rolling_agg_sql("stddev_samp", "log_return", 20)} AS volatility_20d,
            volume / nullif(lag(volume) OVER series, 0) - 1 AS volume_change,
            {_build_rolling_agg_sql("avg", "volume", 5)} AS volume_ma_5,
            {_build_rolling_agg_sql("avg", "volume", 20)} AS volume_ma_20,
            volume / nullif(volume_ma_5, 0) AS volume_ratio_5d,
            volume / nullif(volume_ma_20, 0) AS volume_ratio_20d,
            volume * log_return AS price_volume_trend,
            {_build_rolling_agg_sql("avg", "close", 5)} AS sma_5,
            {_build_rolling_agg_sql("avg", "close", 10)} AS sma_10,
            {_build_rolling_agg_sql("avg", "close", 20)} AS sma_20,
            {_build_ema_sql("close", 10)} AS ema_10,
            {_build_ema_sql("close", 20)} AS ema_20,
            close / nullif(sma_5, 0) - 1 AS price_to_sma_5,
            close / nullif(sma_20, 0) - 1 AS price_to_sma_20,
            100 * {_build_rolling_agg_sql("sum", "greatest(change, 0)", 14)}
                / nullif({_build_rolling_agg_sql("sum", "abs(change)", 14)}, 0) AS rsi_14,
            sma_20 + 2 * {_build_rolling_agg_sql("stddev_samp", "close", 20)} AS bollinger_upper,
            sma_20 - 2 * {_build_rolling_agg_sql("stddev_samp", "close", 20)} AS bollinger_lower,
            sma_20 AS bollinger_mid,
            (bollinger_upper - bollinger_lower) / nullif(sma_20, 0) AS bollinger_width,
            (close - bollinger_lower) / nullif(bollinger_upper - bollinger_lower, 0)
                AS bollinger_position,
            if(lead(close) OVER series / nullif(close, 0) > 1, 1, 0) AS target
        FROM (SELECT *,
                  close / nullif(lag(close) OVER series, 0) AS growth,
                  if(growth > 0, ln(growth), NULL) AS log_return,
                  coalesce(close - lag(close) OVER series, 0) AS change
              FROM ({_build_macd_sql(bars_sql, "date")})
              WINDOW series AS (PARTITION BY symbol ORDER BY date))
        WINDOW series AS (PARTITION BY symbol ORDER BY date)"""


def build_price_features_sql(bars_sql: str) -> str:
    """Build the price feature table query for the given cleaned bars."""
    all_finite_sql = " AND ".join(f"isfinite({name})" for name in PRICE_FEATURES)
    return f"SELECT symbol, date, {_FEATURES}, target FROM ({build_indicators_sql(bars_sql)}) WHERE {all_finite_sql}"


def build_indicator_select_sql(columns: str) -> str:
    """Build a query that selects the given indicator columns for every bar."""
    return f"SELECT symbol, date, {columns} FROM ({build_indicators_sql(CLEAN_BARS)})"


LAGGED_RETURNS = build_indicator_select_sql("log_return, COLUMNS('^return_lag')")
PRICE_CHANGES = build_indicator_select_sql(
    "COLUMNS('^price_change'), high_low_ratio, open_close_ratio"
)
ROLLING_VOLATILITY = build_indicator_select_sql("COLUMNS('^volatility')")
VOLUME_FEATURES = build_indicator_select_sql("COLUMNS('^volume_'), price_volume_trend")
MOVING_AVERAGES = build_indicator_select_sql("COLUMNS('sma_')")
EXPONENTIAL_AVERAGES = build_indicator_select_sql("ema_10, ema_20")
RELATIVE_STRENGTH = build_indicator_select_sql("rsi_14")
MACD_LINES = build_indicator_select_sql("macd, macd_signal, macd_hist")
BOLLINGER_BANDS = build_indicator_select_sql("COLUMNS('^bollinger')")
NEXT_DAY_TARGET = build_indicator_select_sql("target")
PRICE_FEATURE_ROWS = build_price_features_sql(CLEAN_BARS)

FEATURE_ROW_ATTRITION = f"""
    SELECT symbol, any_value(raw_rows) AS raw_rows, any_value(rows_before) AS rows_before,
        count(date) AS rows_after, any_value(rows_before) - count(date) AS rows_removed,
        count(*) FILTER (target = 1) AS ups, count(*) FILTER (target = 0) AS downs,
        100 * avg(target) AS up_pct
    FROM (SELECT symbol, count(*) AS raw_rows, count(DISTINCT date) AS rows_before
          FROM bars GROUP BY symbol)
    LEFT JOIN ({PRICE_FEATURE_ROWS}) USING (symbol)
    GROUP BY symbol"""

NULL_PROFILE = f"""
    SELECT symbol, column_name, missing, total_rows,
        (sum(missing) OVER (PARTITION BY symbol))::BIGINT AS symbol_missing
    FROM (SELECT symbol, count(*) AS total_rows,
              {", ".join(f"count(*) - count({name}) AS {name}" for name in PRICE_FEATURES)}
          FROM ({build_indicators_sql(CLEAN_BARS)}) GROUP BY symbol)
    UNPIVOT (missing FOR column_name IN ({_FEATURES}))
    WHERE missing > 0"""

CLEAN_CANDLES = f"""
    SELECT DISTINCT * FROM candles WHERE {" AND ".join(f"isfinite({name})" for name in PRICE_COLUMNS)}"""

CANDLES_TO_DAILY_BARS = f"""
    SELECT symbol, ts::DATE AS date, arg_max(close, ts) AS close, max(high) AS high,
        min(low) AS low, arg_min(open, ts) AS open, coalesce(sum(volume), 0)::BIGINT AS volume,
        count(*) AS candle_count
    FROM ({CLEAN_CANDLES}) GROUP BY ALL"""

INTRADAY_MACD = f"""
    SELECT symbol, ts, macd, macd_signal, macd_hist
    FROM ({_build_macd_sql(f"SELECT DISTINCT symbol, ts, {FINITE_PRICES} FROM candles", "ts")})"""
