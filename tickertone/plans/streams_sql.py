"""DuckDB SQL equivalents of the final tables produced by `plans.streams`."""

from tickertone.plans.news_sql import SCORED_ARTICLES, build_daily_means_sql
from tickertone.plans.prices_sql import (
    CLEAN_BARS,
    CLEAN_CANDLES,
    build_indicator_select_sql,
)
from tickertone.plans.runs_sql import SCORED_PREDICTIONS

NEWS_DAY_MEANS = f"SELECT * EXCLUDE (symbols_covered) FROM ({build_daily_means_sql(SCORED_ARTICLES, 'symbol')})"

PRICE_INDICATORS = build_indicator_select_sql(
    "log_return, sma_20, ema_10, ema_20, rsi_14, macd, macd_signal, macd_hist, target"
)

BARS_WITH_NEWS = f"""
    SELECT symbol, date, close, volume, coalesce(news_article_count, 0) AS news_article_count,
        coalesce(avg_polarity, 0) AS avg_polarity, coalesce(avg_confidence, 0) AS avg_confidence
    FROM ({CLEAN_BARS}) LEFT JOIN ({NEWS_DAY_MEANS}) USING (symbol, date)"""

QUARTER_HOUR_BARS = f"""
    SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) AS period_start, arg_min(open, ts) AS open,
        max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
        coalesce(sum(volume), 0)::BIGINT AS volume, count(*) AS candle_count
    FROM ({CLEAN_CANDLES}) GROUP BY ALL"""

MONTHLY_PREDICTION_METRICS = f"""
    SELECT experiment_id, variant, date_trunc('month', date)::DATE AS month_start,
        count(*) AS samples, sum(pred)::BIGINT AS predicted_ups,
        avg((pred = target)::INTEGER) AS accuracy, avg(row_loss) AS loss,
        count(DISTINCT pred) = 1 AS collapsed
    FROM ({SCORED_PREDICTIONS}) GROUP BY ALL"""
