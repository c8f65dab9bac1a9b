"""DuckDB reference queries for the `plans.appraisal` jobs that do not require training."""

from tickertone.plans.datasets_sql import (
    CHRONOLOGICAL_SPLIT,
    SCALED_FEATURES,
    build_sequences_sql,
)
from tickertone.plans.prices_sql import CLEAN_BARS
from tickertone.plans.runs_sql import (
    BEST_MODELS,
    CHECKPOINT_PREDICTIONS,
    SCORED_PREDICTIONS,
)
from tickertone.schemas import ALL_FEATURES

BACKTEST = f"""
    WITH moves AS (
        SELECT symbol, date, close, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS later
        FROM ({CLEAN_BARS})),
    days AS (
        SELECT variant, date, count(*) AS symbols, count(*) FILTER (pred = 1) AS positions,
            coalesce(avg(later / close - 1) FILTER (pred = 1), 0) AS strategy_return,
            avg(later / close - 1) AS market_return
        FROM ({CHECKPOINT_PREDICTIONS}) JOIN moves USING (symbol, date)
        WHERE close > 0 AND later > 0 GROUP BY ALL),
    valued AS (
        SELECT *, product(1 + strategy_return) OVER so_far AS strategy_value,
            product(1 + market_return) OVER so_far AS market_value
        FROM days WINDOW so_far AS (PARTITION BY variant ORDER BY date))
    SELECT *, 1 - strategy_value
        / greatest(1, max(strategy_value) OVER (PARTITION BY variant ORDER BY date)) AS drawdown
    FROM valued"""

_LOG_LOSS_TEMPLATE = "-ln(greatest(if(target = 1, {0}, 1 - {0}), exp(-100)))"

BLANKING_EFFECTS = f"""
    WITH inputs AS (
        SELECT symbol, variant, date, samples.target, bias, unnest(weights) AS weight,
            unnest(flatten(list_transform(lookback, lambda v: v[1:len(weights) // 10]))) AS input,
            (generate_subscripts(weights, 1) - 1) % (len(weights) // 10) + 1 AS place
        FROM ({build_sequences_sql(SCALED_FEATURES)}) samples
        JOIN ({CHRONOLOGICAL_SPLIT}) USING (symbol, date)
        JOIN ({BEST_MODELS}) USING (symbol)
        WHERE split = 'test' AND criterion = 'accuracy'),
    shares AS (
        SELECT symbol, variant, date, target, bias, place, sum(weight * input) AS share
        FROM inputs GROUP BY ALL),
    judged AS (
        SELECT *, 1 / (1 + exp(least(700, -z))) AS prob,
            1 / (1 + exp(least(700, share - z))) AS blanked
        FROM (SELECT *, bias + sum(share) OVER (PARTITION BY symbol, variant, date) AS z
              FROM shares))
    SELECT variant, {list(ALL_FEATURES)}[place] AS feature, count(*) AS samples,
        avg(((prob > 0.5) = (target = 1))::INT) AS accuracy, avg({_LOG_LOSS_TEMPLATE.format("prob")}) AS loss,
        accuracy - avg(((blanked > 0.5) = (target = 1))::INT) AS accuracy_drop,
        avg({_LOG_LOSS_TEMPLATE.format("blanked")}) - loss AS loss_increase,
        avg(abs(blanked - prob)) AS mean_prob_shift
    FROM judged GROUP BY variant, place"""

FEATURE_DRIFT = f"""
    WITH points AS (
        SELECT symbol, date >= first_test AS is_test, unnest({list(ALL_FEATURES)}) AS feature,
            round(unnest(features), 6) AS value
        FROM ({SCALED_FEATURES})
        JOIN (SELECT symbol, min(date) AS first_test FROM ({CHRONOLOGICAL_SPLIT})
              WHERE split = 'test' GROUP BY symbol) USING (symbol)),
    curves AS (
        SELECT *, min(value) FILTER (NOT is_test) OVER whole AS lowest,
            max(value) FILTER (NOT is_test) OVER whole AS highest,
            count(*) FILTER (is_test) OVER so_far / count(*) FILTER (is_test) OVER whole
            - count(*) FILTER (NOT is_test) OVER so_far / count(*) FILTER (NOT is_test) OVER whole
                AS gap
        FROM points WINDOW whole AS (PARTITION BY symbol, feature),
            so_far AS (PARTITION BY symbol, feature ORDER BY value))
    SELECT symbol, feature, count(*) FILTER (NOT is_test) AS train_rows,
        count(*) FILTER (is_test) AS test_rows,
        avg(value) FILTER (is_test) - avg(value) FILTER (NOT is_test) AS mean_shift,
        avg((value NOT BETWEEN lowest AND highest)::INT) FILTER (is_test) AS outside_share,
        max(abs(gap)) AS ks_statistic
    FROM curves GROUP BY symbol, feature"""

# Evaluate every candidate threshold on every row, and compute AUC from the test rows' mid-ranks.
TUNED_THRESHOLDS = f"""
    WITH marked AS (
        SELECT experiment_id, variant, target, prob,
            dense_rank() OVER (whole ORDER BY date) > count(DISTINCT date) OVER whole * 80 // 100
                AS is_test
        FROM ({SCORED_PREDICTIONS}) WINDOW whole AS (PARTITION BY experiment_id, variant)),
    tried AS (
        SELECT experiment_id, variant, threshold, count(*) FILTER (NOT is_test) AS tune_samples,
            count(*) FILTER (is_test) AS test_samples,
            avg(((prob > threshold) = (target = 1))::INT) FILTER (NOT is_test) AS tune_accuracy,
            avg(((prob > threshold) = (target = 1))::INT) FILTER (is_test) AS test_accuracy,
            avg(((prob > 0.5) = (target = 1))::INT) FILTER (is_test) AS default_accuracy
        FROM (SELECT DISTINCT experiment_id, variant,
                  unnest([0, 0.5, if(is_test, 0, prob)]) AS threshold FROM marked)
        JOIN marked USING (experiment_id, variant) GROUP BY ALL),
    areas AS (
        SELECT experiment_id, variant, sum(target) AS ups,
            (sum(target * place) - ups * (ups + 1) / 2) / nullif(ups * (count(*) - ups), 0)
                AS test_auc
        FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS place FROM marked
              WHERE is_test WINDOW rising AS (PARTITION BY experiment_id, variant ORDER BY prob))
        GROUP BY experiment_id, variant)
    SELECT experiment_id, variant, tune_samples, test_samples, threshold, tune_accuracy,
        test_accuracy, default_accuracy, test_auc
    FROM tried JOIN areas USING (experiment_id, variant)
    QUALIFY row_number() OVER (PARTITION BY experiment_id, variant
                               ORDER BY tune_accuracy DESC, threshold != 0.5, threshold) = 1"""
