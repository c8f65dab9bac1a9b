"""DuckDB SQL equivalents of the jobs in `plans.runs`."""

from tickertone.plans.datasets_sql import (
    CHRONOLOGICAL_SPLIT,
    SCALED_FEATURES,
    build_sequences_sql,
)

_RUN_KEY = "experiment_id, symbol, variant"

BEST_MODELS = """
    SELECT symbol, variant, criterion, checkpoint_id, epoch, score, bias, weights
    FROM (SELECT *, unnest(['accuracy', 'loss']) AS criterion, unnest([val_acc, val_loss]) AS score
          FROM checkpoints)
    WHERE isfinite(score) AND isfinite(bias)
        AND len(weights) = CASE variant WHEN 'baseline' THEN 400 WHEN 'sentiment' THEN 460 END
        AND len(weights) = len(list_filter(weights, lambda w: isfinite(w)))
    QUALIFY row_number() OVER (
        PARTITION BY symbol, variant, criterion
        ORDER BY if(criterion = 'loss', score, -score), epoch, checkpoint_id) = 1"""

CHECKPOINT_PREDICTIONS = f"""
    SELECT symbol, variant, date, samples.target,
        1 / (1 + exp(least(700, -bias - list_dot_product(
            weights, flatten(list_transform(lookback, lambda v: v[1:len(weights) // 10]))))))
            AS prob,
        (prob > 0.5)::INTEGER AS pred
    FROM ({build_sequences_sql(SCALED_FEATURES)}) samples
    JOIN ({CHRONOLOGICAL_SPLIT}) USING (symbol, date)
    JOIN ({BEST_MODELS}) USING (symbol)
    WHERE split = 'test' AND criterion = 'accuracy'"""

TRAINING_HISTORY_FLAGS = f"""
    SELECT {_RUN_KEY}, epoch,
        coalesce(val_loss < coalesce(min(val_loss) OVER earlier, 'inf'), false) AS new_best_loss,
        coalesce(val_acc > greatest(max(val_acc) OVER earlier, 0), false) AS new_best_acc,
        coalesce(lr < lag(lr) OVER run, false) AS lr_dropped,
        min(val_loss) OVER run AS best_val_loss, max(val_acc) OVER run AS best_val_acc
    FROM (SELECT DISTINCT {_RUN_KEY}, epoch, if(isfinite(val_loss), val_loss, NULL) AS val_loss,
              if(isfinite(val_acc), val_acc, NULL) AS val_acc, if(isfinite(lr), lr, NULL) AS lr
          FROM epoch_history)
    WINDOW run AS (PARTITION BY {_RUN_KEY} ORDER BY epoch),
        earlier AS (PARTITION BY {_RUN_KEY} ORDER BY epoch
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Encode each run as one character per epoch ('+' if it improved, '.' otherwise). The run stops
# after the first `patience` consecutive epochs without improvement.
EARLY_STOPPING = f"""
    WITH walks AS (
        SELECT {_RUN_KEY}, criterion, if(variant = 'sentiment', 20, 10) AS patience,
            string_agg(if(gains, '+', '.'), '' ORDER BY epoch) AS marks,
            list(epoch ORDER BY epoch) AS epochs, list(best ORDER BY epoch) AS bests
        FROM (SELECT *, unnest(['accuracy', 'loss']) AS criterion,
                  unnest([new_best_acc, new_best_loss]) AS gains,
                  unnest([best_val_acc, best_val_loss]) AS best
              FROM ({TRAINING_HISTORY_FLAGS}))
        GROUP BY ALL),
    ends AS (
        SELECT *, nullif(strpos(marks, repeat('.', patience)), 0) AS drought,
            coalesce(drought + patience - 1, length(marks)) AS last_step,
            length(rtrim(left(marks, last_step), '.')) AS best_step
        FROM walks)
    SELECT {_RUN_KEY}, criterion, patience, drought IS NOT NULL AS stopped,
        epochs[last_step] AS stop_epoch, epochs[best_step] AS best_epoch,
        bests[best_step] AS best_value
    FROM ends"""

# Check for NaN as a string: Parquet statistics exclude NaN, and DuckDB optimizes away numeric
# predicates that the statistics appear to satisfy.
SCORED_PREDICTIONS = """
    SELECT *, (prob > 0.5)::INTEGER AS pred,
        -ln(greatest(if(target = 1, prob, 1 - prob), exp(-100))) AS row_loss
    FROM (SELECT DISTINCT * FROM predictions)
    WHERE target IN (0, 1) AND prob BETWEEN 0 AND 1 AND prob::VARCHAR != 'nan'"""

CLASSIFICATION_METRICS = f"""
    SELECT {_RUN_KEY}, count(*) AS samples,
        count(*) FILTER (pred = 1 AND target = 1) AS tp,
        count(*) FILTER (pred = 1 AND target = 0) AS fp,
        count(*) FILTER (pred = 0 AND target = 1) AS fn,
        count(*) FILTER (pred = 0 AND target = 0) AS tn,
        (tp + tn) / samples AS accuracy, tp / greatest(tp + fp, 1) AS precision,
        tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
        avg(row_loss) AS loss
    FROM ({SCORED_PREDICTIONS}) GROUP BY {_RUN_KEY}"""

CONFUSION_MATRIX = f"""
    SELECT {_RUN_KEY}, actual, predicted,
        count(*) FILTER (target = actual AND pred = predicted) AS samples,
        100 * samples / nullif(count(*) FILTER (target = actual), 0) AS pct_of_actual
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
          FROM ({SCORED_PREDICTIONS}))
    GROUP BY {_RUN_KEY}, actual, predicted"""

CLASSIFICATION_REPORT = f"""
    WITH classes AS (
        SELECT {_RUN_KEY}, if(class = 1, 'up', 'down') AS line,
            coalesce(avg((target = class)::INTEGER) FILTER (pred = class), 0) AS precision,
            coalesce(avg((pred = class)::INTEGER) FILTER (target = class), 0) AS recall,
            coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
            count(*) FILTER (target = class) AS support, avg((pred = target)::INTEGER) AS accuracy
        FROM (SELECT *, unnest([0, 1]) AS class FROM ({SCORED_PREDICTIONS}))
        GROUP BY {_RUN_KEY}, class)
    SELECT * FROM classes
    UNION ALL
    SELECT {_RUN_KEY}, 'macro', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT,
        max(accuracy)
    FROM classes GROUP BY {_RUN_KEY}
    UNION ALL
    SELECT {_RUN_KEY}, 'weighted', sum(precision * support) / sum(support),
        sum(recall * support) / sum(support), sum(f1_score * support) / sum(support),
        sum(support)::BIGINT, max(accuracy)
    FROM classes GROUP BY {_RUN_KEY}"""

PREDICTION_DIAGNOSTICS = f"""
    SELECT {_RUN_KEY}, count(*) AS samples, 100 * avg(pred) AS predicted_up_pct,
        100 * avg(target) AS actual_up_pct, avg(prob) AS mean_prob, stddev_pop(prob) AS std_prob,
        count(DISTINCT pred) = 1 AS collapsed
    FROM ({SCORED_PREDICTIONS}) GROUP BY {_RUN_KEY}"""

RUN_RESULTS = f"""
    WITH runs AS (
        SELECT *
        FROM (SELECT {_RUN_KEY} FROM predictions UNION SELECT {_RUN_KEY} FROM epoch_history)
        LEFT JOIN ({CLASSIFICATION_METRICS}) USING ({_RUN_KEY})
        LEFT JOIN (FROM ({EARLY_STOPPING}) WHERE criterion = 'accuracy') USING ({_RUN_KEY}))
    SELECT {_RUN_KEY}, accuracy, loss, precision, recall, f1_score, samples AS test_samples,
        best_epoch, 'ok' AS status, NULL::VARCHAR AS error
    FROM runs WHERE samples IS NOT NULL AND best_epoch IS NOT NULL
    UNION ALL BY NAME
    SELECT {_RUN_KEY}, 'failed' AS status,
        if(samples IS NULL, 'no_predictions', 'no_best_epoch') AS error
    FROM runs WHERE samples IS NULL OR best_epoch IS NULL"""
