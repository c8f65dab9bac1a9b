"""DuckDB SQL equivalents of the `plans.from_files` results derivable from the input tables."""

from tickertone.plans.merged_sql import MERGED_FEATURES
from tickertone.plans.news_sql import DAILY_SENTIMENT, SENTIMENT_FEATURES
from tickertone.plans.prices_sql import PRICE_FEATURE_ROWS

HANDOFF_FILES = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, symbol, symbol || '{suffix}' AS file_name, data_rows, date_from,
        date_to, {column_count} AS column_count,
        list_value(*COLUMNS(* EXCLUDE (symbol, data_rows, date_from, date_to))) AS control_totals
    FROM (SELECT symbol, count(*) AS data_rows, min(date) AS date_from, max(date) AS date_to,
              sum(abs(COLUMNS(* EXCLUDE (symbol, date))::DOUBLE))
          FROM ({source_sql}) GROUP BY symbol)"""
    for stage, suffix, column_count, source_sql in (
        ("price_features", "_daily_data.csv", 42, PRICE_FEATURE_ROWS),
        ("daily_sentiment", "_sentiment.csv", 3, DAILY_SENTIMENT),
        ("sentiment_features", "_features.csv", 7, SENTIMENT_FEATURES),
        ("merged_features", "_merged_data.csv", 48, MERGED_FEATURES),
    )
)
