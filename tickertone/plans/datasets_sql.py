"""DuckDB SQL equivalents of the jobs in `plans.datasets`."""

from tickertone.plans.merged_sql import MERGED_FEATURES
from tickertone.plans.prices_sql import PRICE_FEATURE_ROWS
from tickertone.schemas import ALL_FEATURES

_VECTORS = f"""
    SELECT symbol, date, [{", ".join(ALL_FEATURES)}] AS features, target FROM ({MERGED_FEATURES})"""


def build_sequences_sql(vectors_sql: str) -> str:
    """Build a query for ten-row lookback sequences, dropping rows without a full window."""
    return f"""
        SELECT symbol, date, min(date) OVER earlier AS from_date, max(date) OVER earlier AS to_date,
            list(features) OVER earlier AS lookback, target
        FROM ({vectors_sql})
        WINDOW earlier AS (
            PARTITION BY symbol ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
        QUALIFY len(lookback) = 10"""


SEQUENCE_SAMPLES = build_sequences_sql(_VECTORS)

CHRONOLOGICAL_SPLIT = f"""
    SELECT symbol, date,
        (row_number() OVER (PARTITION BY symbol ORDER BY date) - 10)::INTEGER AS sample_no,
        if(5 * sample_no <= 4 * (count(*) OVER (PARTITION BY symbol) - 10), 'train', 'test')
            AS split,
        target
    FROM ({PRICE_FEATURE_ROWS}) QUALIFY sample_no > 0"""

CLASS_BALANCE = f"""
    SELECT symbol, split, count(*) AS samples, count(*) FILTER (target = 1) AS ups,
        samples - ups AS downs, 100 * ups / samples AS up_pct,
        ups / nullif(downs, 0) AS up_down_ratio,
        if(split = 'train', samples / nullif(count(DISTINCT target) * ups, 0), NULL) AS weight_up,
        if(split = 'train', samples / nullif(count(DISTINCT target) * downs, 0), NULL)
            AS weight_down,
        weight_up / weight_down AS pos_weight
    FROM ({CHRONOLOGICAL_SPLIT}) GROUP BY symbol, split"""

SCALER = f"""
    WITH seen AS (
        SELECT symbol, unnest(lookback) AS features
        FROM ({SEQUENCE_SAMPLES}) JOIN ({CHRONOLOGICAL_SPLIT}) USING (symbol, date)
        WHERE split = 'train')
    SELECT symbol, {list(ALL_FEATURES)}[feature_no] AS feature, feature_no::INTEGER AS feature_no,
        count(*) AS value_count, avg(value) AS mean_value,
        if(stddev_pop(value) < 1e-9 * greatest(1, abs(mean_value)), 1, stddev_pop(value)) AS scale
    FROM (SELECT symbol, generate_subscripts(features, 1) AS feature_no, unnest(features) AS value
          FROM seen)
    GROUP BY symbol, feature_no"""

SCALED_FEATURES = f"""
    SELECT symbol, date,
        list_transform(features, lambda x, i: (x - means[i]) / scales[i]) AS features, target
    FROM ({_VECTORS})
    JOIN (SELECT symbol, list(mean_value ORDER BY feature_no) AS means,
              list(scale ORDER BY feature_no) AS scales
          FROM ({SCALER}) GROUP BY symbol) USING (symbol)"""
