"""DuckDB SQL equivalents of the jobs in `plans.merged`."""

from tickertone.plans.news_sql import SENTIMENT_FEATURES, build_sector_join_sql
from tickertone.plans.prices_sql import PRICE_FEATURE_ROWS
from tickertone.schemas import NEWS_FEATURES

MERGED_FEATURES = f"""
    SELECT prices.*, {", ".join(f"coalesce({name}, 0) AS {name}" for name in NEWS_FEATURES)}
    FROM ({PRICE_FEATURE_ROWS}) prices LEFT JOIN ({SENTIMENT_FEATURES}) USING (symbol, date)"""

MERGE_SUMMARY = f"""
    SELECT symbol, count(date) AS total_rows, min(date) AS date_from, max(date) AS date_to,
        count(*) FILTER (news_article_count > 0) AS news_days,
        coalesce(sum(news_article_count), 0)::BIGINT AS articles, 48 AS total_features,
        if(total_rows > 0, 'Success', 'No data') AS status
    FROM universe LEFT JOIN ({MERGED_FEATURES}) USING (symbol) GROUP BY symbol"""

FIRST_NEWS_DAYS = f"""
    SELECT symbol, date, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INTEGER AS place,
        close, volume, log_return, target, avg_polarity, avg_confidence, news_article_count
    FROM ({MERGED_FEATURES}) WHERE news_article_count > 0 QUALIFY place <= 10"""

_UNPIVOTED_NEWS_FEATURES = f"""
    SELECT symbol, log_return, target, unnest({list(NEWS_FEATURES)}) AS feature,
        unnest([{", ".join(NEWS_FEATURES)}]) AS value
    FROM ({MERGED_FEATURES})"""

SENTIMENT_FEATURE_DESCRIPTION = f"""
    SELECT symbol, feature, count(*) AS n, avg(value) AS mean_value,
        stddev_samp(value) AS std_value, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
        quantile_cont(value, 0.75) AS q75, max(value) AS max_value
    FROM ({_UNPIVOTED_NEWS_FEATURES}) GROUP BY ALL"""

SENTIMENT_RETURN_CORRELATION = f"""
    SELECT symbol, feature, count(*) AS n,
        if(least(stddev_pop(value), stddev_pop(log_return)) < 1e-9, NULL, corr(value, log_return))
            AS corr_return,
        if(least(stddev_pop(value), stddev_pop(target)) < 1e-9, NULL, corr(value, target))
            AS corr_target
    FROM ({_UNPIVOTED_NEWS_FEATURES}) GROUP BY ALL"""

DIRECTION_BY_NEWS_TONE = f"""
    SELECT sector,
        CASE WHEN news_article_count = 0 THEN 'no_news'
             WHEN abs(avg_polarity) <= 1e-9 THEN 'neutral'
             WHEN avg_polarity > 0 THEN 'positive' ELSE 'negative' END AS tone,
        count(*) AS days, count(DISTINCT symbol) AS symbols, count(*) FILTER (target = 1) AS ups,
        100 * avg(target) AS up_pct, avg(log_return) AS mean_return
    FROM ({build_sector_join_sql(MERGED_FEATURES)}) GROUP BY ALL"""
