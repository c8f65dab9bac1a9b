"""DuckDB SQL equivalents of the jobs in `plans.news`."""

from tickertone.plans.prices_sql import CLEAN_BARS

_ARTICLES = r"""
    SELECT *, ts::DATE AS date,
        coalesce(title, 'nan') || ' ' || coalesce(description, '') AS full_text,
        regexp_matches(full_text, '[^\pZ\x09-\x0D\x85]') AS usable,
        list_transform(regexp_extract_all(full_text, '[A-Za-z]+'), lambda w: lower(w)) AS words
    FROM news WHERE ts IS NOT NULL"""

SCORED_ARTICLES = f"""
    SELECT *,
        len(list_filter(words, lambda w: list_contains(positive, w))) AS p,
        len(list_filter(words, lambda w: list_contains(negative, w))) AS n,
        if(usable, (greatest(p, n) + 1) / (p + n + 2), NULL) AS confidence,
        confidence * sign(p - n) AS polarity
    FROM (SELECT *,
              (SELECT list(term) FROM lexicon WHERE tone = 'positive') AS positive,
              (SELECT list(term) FROM lexicon WHERE tone = 'negative') AS negative
          FROM ({_ARTICLES}))"""

LEXICON_SCORES = f"""
    SELECT article_id, symbol, ts, full_text,
        CASE WHEN p > n THEN 'positive' WHEN n > p THEN 'negative' ELSE 'neutral' END AS label,
        confidence, polarity
    FROM ({SCORED_ARTICLES}) WHERE usable"""

MODEL_SCORES = f"""
    WITH articles AS (SELECT * FROM ({_ARTICLES}) WHERE usable),
    tokens AS (
        SELECT article_id, unnest(words[1:512] || ['']) AS token
        FROM (SELECT DISTINCT article_id, words FROM articles)),
    scores AS (
        SELECT article_id,
            sum(if(isfinite(w_positive), w_positive, 0)) AS good,
            sum(if(isfinite(w_negative), w_negative, 0)) AS bad,
            sum(if(isfinite(w_neutral), w_neutral, 0)) AS level,
            greatest(good, bad, level) AS best
        FROM tokens LEFT JOIN scorer_weights USING (token) GROUP BY article_id)
    SELECT article_id, symbol, len(words) > 512 AS truncated,
        CASE best WHEN level THEN 'neutral' WHEN bad THEN 'negative' ELSE 'positive' END AS label,
        1 / (exp(good - best) + exp(bad - best) + exp(level - best)) AS confidence,
        confidence * CASE label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END
            AS polarity
    FROM articles JOIN scores USING (article_id)"""


def _build_date_spine_sql(table: str, key: str, condition: str) -> str:
    return f"""
        SELECT {key}, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM {table} WHERE {condition} GROUP BY {key}"""


def build_daily_means_sql(articles_sql: str, key: str) -> str:
    """Build a query for counts and means of scored articles per `key` and day with news."""
    return f"""
        SELECT {key}, date, count(*) AS news_article_count, count(confidence) AS scored_count,
            coalesce(avg(polarity), 0) AS avg_polarity,
            coalesce(avg(confidence), 0) AS avg_confidence,
            count(DISTINCT symbol) AS symbols_covered
        FROM ({articles_sql}) GROUP BY {key}, date"""


def build_news_features_sql(articles_sql: str, key: str) -> str:
    """Build a query that computes daily news features per `key` from scored articles."""
    return f"""
        WITH days AS ({build_daily_means_sql(articles_sql, key)}),
        filled AS (
            SELECT {key}, date, coalesce(COLUMNS('^avg_|_count$|_covered$'), 0)
            FROM ({_build_date_spine_sql("days", key, "scored_count > 0")}) LEFT JOIN days USING ({key}, date))
        SELECT {key}, date, avg_polarity, avg_confidence, news_article_count,
            coalesce(avg_polarity - lag(avg_polarity) OVER series, 0) AS sentiment_change,
            if(row_number() OVER series < 3, 0, avg(avg_polarity) OVER (series ROWS 2 PRECEDING))
                AS momentum_3d,
            if(row_number() OVER series < 5, 0, avg(avg_polarity) OVER (series ROWS 4 PRECEDING))
                AS momentum_5d,
            symbols_covered
        FROM filled WINDOW series AS (PARTITION BY {key} ORDER BY date)"""


def build_sector_join_sql(source_sql: str) -> str:
    """Build a query that joins each row to its symbol's sector, defaulting to '(none)'."""
    return f"""
        SELECT * REPLACE (coalesce(sector, '(none)') AS sector)
        FROM ({source_sql}) LEFT JOIN universe USING (symbol)"""


SENTIMENT_FEATURES = f"""
    SELECT * EXCLUDE (symbols_covered) FROM ({build_news_features_sql(SCORED_ARTICLES, "symbol")})"""
DAILY_SENTIMENT = (
    f"SELECT symbol, date, avg_polarity, avg_confidence FROM ({SENTIMENT_FEATURES})"
)
SECTOR_DAILY_SENTIMENT = build_news_features_sql(
    build_sector_join_sql(SCORED_ARTICLES), "sector"
)

SESSION_NEWS = f"""
    WITH closes AS (SELECT symbol, date, date + TIME '15:30:00' AS closing FROM ({CLEAN_BARS})),
    assigned AS (
        SELECT c.symbol, c.date, ts, polarity, confidence
        FROM ({SCORED_ARTICLES}) a ASOF JOIN closes c ON a.symbol = c.symbol AND ts < closing)
    SELECT symbol, date, count(ts) AS news_article_count,
        count(*) FILTER (ts::DATE < date) AS carried_count, count(confidence) AS scored_count,
        coalesce(avg(polarity), 0) AS avg_polarity, coalesce(avg(confidence), 0) AS avg_confidence
    FROM closes LEFT JOIN assigned USING (symbol, date) GROUP BY symbol, date"""

DAILY_ARTICLE_COUNTS = f"""
    WITH dated AS (SELECT symbol, ts, ts::DATE AS date FROM news)
    SELECT symbol, date, count(ts) AS news_article_count
    FROM ({_build_date_spine_sql("dated", "symbol", "ts IS NOT NULL")}) LEFT JOIN dated USING (symbol, date)
    GROUP BY ALL"""

NEWS_COVERAGE = f"""
    SELECT sector, date_trunc('month', ts)::DATE AS month_start, count(*) AS articles,
        count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, ts::DATE)) AS symbol_days
    FROM ({build_sector_join_sql("FROM news")}) WHERE ts IS NOT NULL GROUP BY ALL"""

SYMBOL_INPUT_STATUS = f"""
    WITH s AS (
        SELECT symbol FROM universe UNION SELECT symbol FROM bars UNION SELECT symbol FROM news),
    counts AS (
        SELECT symbol,
            (SELECT count(DISTINCT date) FROM bars WHERE symbol = s.symbol) AS bar_days,
            (SELECT count(*) FROM news WHERE symbol = s.symbol) AS news_rows,
            (SELECT count(*) FROM news WHERE symbol = s.symbol AND ts IS NULL) AS undated_rows,
            (SELECT count(*) FROM ({_ARTICLES}) WHERE symbol = s.symbol AND usable) AS scorable_rows
        FROM s)
    SELECT *,
        CASE WHEN symbol NOT IN (SELECT symbol FROM universe) THEN 'unlisted'
             WHEN bar_days = 0 THEN 'no_bars'
             WHEN news_rows = 0 THEN 'no_news'
             WHEN scorable_rows = 0 THEN 'no_text'
             ELSE 'ready' END AS status
    FROM counts"""
