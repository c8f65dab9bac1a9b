"""DuckDB SQL equivalents of the jobs in `plans.refresh`."""

from tickertone.plans.landing_sql import DOWNLOADED_BARS
from tickertone.plans.news_sql import (
    SCORED_ARTICLES,
    SENTIMENT_FEATURES,
    build_news_features_sql,
)
from tickertone.plans.prices_sql import CLEAN_BARS, build_price_features_sql
from tickertone.schemas import OHLCV_COLUMNS

_UNCHANGED = " AND ".join(
    f"fresh.{name} IS NOT DISTINCT FROM held.{name}" for name in OHLCV_COLUMNS
)

UPSERTED_BARS = f"""
    WITH held AS ({CLEAN_BARS}),
    fresh AS (
        SELECT * FROM ({DOWNLOADED_BARS}) JOIN bar_files USING (path)
        QUALIFY row_number() OVER (
            PARTITION BY symbol, date ORDER BY fetched_at DESC, path DESC, line_no DESC) = 1)
    SELECT symbol, date,
        {", ".join(f"if(path IS NULL, held.{name}, fresh.{name}) AS {name}" for name in OHLCV_COLUMNS)},
        fetched_at,
        CASE WHEN path IS NULL THEN 'kept' WHEN held.symbol IS NULL THEN 'inserted'
             WHEN {_UNCHANGED} THEN 'confirmed' ELSE 'updated' END AS outcome
    FROM held FULL JOIN fresh USING (symbol, date)"""

REFRESHED_PRICE_FEATURES = f"""
    WITH store AS ({UPSERTED_BARS})
    SELECT *, symbol IN (SELECT symbol FROM store WHERE outcome IN ('inserted', 'updated'))
        AS refreshed
    FROM ({build_price_features_sql("FROM store")})"""

_INITIAL_LOAD = f"FROM ({SCORED_ARTICLES}) WHERE fetched_on < DATE '2023-07-01'"

REFRESHED_SENTIMENT_FEATURES = f"""
    SELECT latest.*, first_load.news_article_count AS first_load_count
    FROM ({SENTIMENT_FEATURES}) latest
    LEFT JOIN ({build_news_features_sql(_INITIAL_LOAD, "symbol")}) first_load USING (symbol, date)"""
