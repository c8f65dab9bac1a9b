"""DuckDB SQL equivalents of the jobs in `plans.comparison`."""

_VALID_RESULTS = """
    SELECT * FROM (SELECT DISTINCT * FROM model_results) LEFT JOIN universe USING (symbol)
    WHERE status = 'ok' AND isfinite(accuracy) AND isfinite(precision) AND isfinite(recall)
        AND isfinite(f1_score) AND isfinite(loss)"""

_LISTING_ORDER = "ordinal NULLS LAST, symbol"

_PAIRS = f"""
    WITH usable AS ({_VALID_RESULTS})
    SELECT experiment_id, symbol, b.sector, b.train_samples, b.test_samples,
        b.accuracy AS baseline_acc, b.precision AS baseline_precision, b.recall AS baseline_recall,
        b.f1_score AS baseline_f1, b.loss AS baseline_loss, b.best_epoch AS baseline_epochs,
        s.accuracy AS sentiment_acc, s.precision AS sentiment_precision,
        s.recall AS sentiment_recall, s.f1_score AS sentiment_f1, s.loss AS sentiment_loss,
        s.best_epoch AS sentiment_epochs,
        round(s.accuracy - b.accuracy, 12) AS acc_diff,
        round(s.precision - b.precision, 12) AS precision_diff,
        round(s.recall - b.recall, 12) AS recall_diff,
        round(s.f1_score - b.f1_score, 12) AS f1_diff, round(s.loss - b.loss, 12) AS loss_diff,
        b.ordinal
    FROM usable b JOIN usable s USING (experiment_id, symbol)
    WHERE b.variant = 'baseline' AND s.variant = 'sentiment'"""

GAINS = f"""
    SELECT experiment_id, symbol, ordinal,
        unnest(['accuracy', 'precision', 'recall', 'f1_score', 'loss']) AS metric,
        unnest([baseline_acc, baseline_precision, baseline_recall, baseline_f1, baseline_loss])
            AS baseline,
        unnest([sentiment_acc, sentiment_precision, sentiment_recall, sentiment_f1, sentiment_loss])
            AS sentiment,
        unnest([acc_diff, precision_diff, recall_diff, f1_diff, loss_diff]) AS d
    FROM ({_PAIRS})"""

_SCORES = f"""
    SELECT experiment_id, variant,
        unnest(['accuracy', 'precision', 'recall', 'f1_score']) AS metric,
        unnest([accuracy, precision, recall, f1_score]) AS value
    FROM ({_VALID_RESULTS})"""

COMPARISON_REPORT = f"SELECT * EXCLUDE (ordinal) FROM ({_PAIRS})"

MODEL_COMPARISON = f"""
    SELECT * EXCLUDE (sector, train_samples, test_samples, baseline_epochs, sentiment_epochs)
    FROM ({COMPARISON_REPORT})"""

ATTACHED_BASELINE = f"""
    WITH usable AS ({_VALID_RESULTS})
    SELECT experiment_id, symbol, b.accuracy IS NOT NULL AS has_baseline,
        coalesce(b.accuracy, 0) AS baseline_accuracy, s.accuracy AS sentiment_accuracy,
        round(s.accuracy - baseline_accuracy, 12) AS improvement,
        if(baseline_accuracy > 0, 100 * improvement / baseline_accuracy, 0) AS improvement_pct,
        ['degraded', 'unchanged', 'improved'][sign(improvement) + 2] AS outcome
    FROM (FROM usable WHERE variant = 'sentiment') s
    LEFT JOIN (FROM usable WHERE variant = 'baseline') b USING (experiment_id, symbol)"""

IMPROVEMENT_RANKING = f"""
    SELECT experiment_id,
        (row_number() OVER (PARTITION BY experiment_id
                            ORDER BY round(improvement_pct, 6) DESC, {_LISTING_ORDER}))::INTEGER AS rank,
        symbol, sector, baseline_accuracy, sentiment_accuracy, improvement, improvement_pct, outcome
    FROM ({ATTACHED_BASELINE}) LEFT JOIN universe USING (symbol)"""

METRIC_SUMMARY = f"""
    SELECT experiment_id, variant, count(*) AS symbols, avg(accuracy) AS avg_accuracy,
        avg(precision) AS avg_precision, avg(recall) AS avg_recall, avg(f1_score) AS avg_f1,
        avg(loss) AS avg_loss, stddev_samp(accuracy) AS std_accuracy,
        first(symbol ORDER BY accuracy DESC, {_LISTING_ORDER}) AS best_symbol,
        max(accuracy) AS best_accuracy,
        first(symbol ORDER BY accuracy, {_LISTING_ORDER}) AS worst_symbol, min(accuracy) AS worst_accuracy
    FROM ({_VALID_RESULTS}) GROUP BY ALL"""

WIN_LOSS_TIE = f"""
    SELECT experiment_id, metric,
        count(*) FILTER (d > 0) AS wins, count(*) FILTER (d < 0) AS losses,
        count(*) FILTER (d = 0) AS "ties", 100 * wins / count(*) AS win_pct,
        100 * losses / count(*) AS loss_pct, 100 * "ties" / count(*) AS tie_pct
    FROM ({GAINS}) WHERE metric != 'loss' GROUP BY experiment_id, metric"""

UPLIFT_SUMMARY = f"""
    SELECT experiment_id, metric, avg(baseline) AS baseline_mean, avg(sentiment) AS sentiment_mean,
        avg(d) AS mean_diff, 100 * avg(d) / nullif(avg(baseline), 0) AS pct_of_means,
        avg(if(baseline > 0, 100 * d / baseline, 0)) AS mean_pct
    FROM ({GAINS}) GROUP BY ALL"""

SECTOR_SUMMARY = f"""
    SELECT experiment_id, sector, count(*) AS symbol_count,
        round_even(avg(acc_diff), 4) AS avg_improvement,
        round_even(stddev_samp(acc_diff), 4) AS std_improvement,
        round_even(avg(baseline_acc), 4) AS avg_baseline,
        round_even(avg(sentiment_acc), 4) AS avg_sentiment,
        round_even(100 * avg_improvement / nullif(avg_baseline, 0), 2) AS improvement_pct,
        (row_number() OVER (PARTITION BY experiment_id ORDER BY avg_improvement DESC, sector))
            ::INTEGER AS place
    FROM ({_PAIRS}) WHERE sector IS NOT NULL GROUP BY experiment_id, sector"""

CONVERGENCE_BY_SYMBOL = f"""
    SELECT experiment_id, symbol, baseline_epochs, sentiment_epochs, baseline_loss, sentiment_loss,
        sentiment_epochs - baseline_epochs AS extra_epochs, -loss_diff AS loss_reduction
    FROM ({_PAIRS})"""

CONVERGENCE_SUMMARY = f"""
    SELECT experiment_id, count(*) AS pairs,
        avg(baseline_epochs) AS baseline_epochs_mean,
        stddev_samp(baseline_epochs) AS baseline_epochs_std,
        avg(sentiment_epochs) AS sentiment_epochs_mean,
        stddev_samp(sentiment_epochs) AS sentiment_epochs_std,
        avg(baseline_loss) AS baseline_loss_mean, stddev_samp(baseline_loss) AS baseline_loss_std,
        avg(sentiment_loss) AS sentiment_loss_mean,
        stddev_samp(sentiment_loss) AS sentiment_loss_std,
        avg(baseline_loss - sentiment_loss) AS loss_reduction
    FROM ({_PAIRS}) GROUP BY ALL"""

DATASET_TOTALS = f"""
    SELECT experiment_id, count(*) AS total_symbols, 2 * count(*) AS total_runs,
        list(symbol ORDER BY {_LISTING_ORDER}) AS symbol_list, count(DISTINCT sector) AS sectors,
        coalesce(sum(train_samples), 0)::BIGINT AS total_train_samples,
        coalesce(sum(test_samples), 0)::BIGINT AS total_test_samples
    FROM ({_PAIRS}) GROUP BY ALL"""

RANK_SHIFT = f"""
    SELECT experiment_id, symbol,
        (row_number() OVER (PARTITION BY experiment_id ORDER BY baseline_acc DESC, {_LISTING_ORDER}))
            ::INTEGER AS baseline_rank,
        (row_number() OVER (PARTITION BY experiment_id ORDER BY sentiment_acc DESC, {_LISTING_ORDER}))
            ::INTEGER AS sentiment_rank,
        baseline_rank - sentiment_rank AS places_gained,
        ['down', 'unchanged', 'up'][sign(places_gained) + 2] AS movement
    FROM ({_PAIRS})"""

TOP_MOVERS = f"""
    WITH gains AS (
        SELECT *, round(if(baseline_acc > 0, 100 * acc_diff / baseline_acc, 0), 6) AS pct
        FROM ({_PAIRS}))
    SELECT experiment_id, list_name,
        (row_number() OVER (PARTITION BY experiment_id, list_name ORDER BY cost, {_LISTING_ORDER}))
            ::INTEGER AS place,
        symbol, acc_diff, pct AS improvement_pct
    FROM (SELECT *, 'best_pct' AS list_name, -pct AS cost FROM gains WHERE acc_diff > 0
          UNION ALL SELECT *, 'worst_pct', pct FROM gains WHERE acc_diff < 0
          UNION ALL SELECT *, 'best_diff', -acc_diff FROM gains
          UNION ALL SELECT *, 'worst_diff', acc_diff FROM gains)
    QUALIFY place <= if(ends_with(list_name, 'pct'), 3, 5)"""

BASELINE_GAIN_CORRELATION = f"""
    SELECT experiment_id, count(*) AS n,
        if(least(count(DISTINCT baseline_acc), count(DISTINCT acc_diff)) > 1,
           corr(baseline_acc, acc_diff), NULL) AS corr_accuracy,
        if(least(count(DISTINCT baseline_recall), count(DISTINCT acc_diff)) > 1,
           corr(baseline_recall, acc_diff), NULL) AS corr_recall,
        CASE WHEN corr_accuracy < -0.3 THEN 'helps weak baselines'
             WHEN corr_accuracy > 0.3 THEN 'helps strong baselines'
             ELSE 'no strong link' END AS reading
    FROM ({_PAIRS}) GROUP BY experiment_id"""

GAIN_TREND_LINE = f"""
    SELECT experiment_id, point::INTEGER AS point, low + (high - low) * point / 99 AS x,
        intercept + slope * x AS y, slope, intercept
    FROM (SELECT experiment_id, min(baseline_acc) AS low, max(baseline_acc) AS high,
              regr_slope(acc_diff, baseline_acc) AS slope,
              regr_intercept(acc_diff, baseline_acc) AS intercept, unnest(range(100)) AS point
          FROM ({_PAIRS}) GROUP BY experiment_id HAVING low < high)"""

METRIC_BOX_STATS = f"""
    WITH placed AS (
        SELECT *, quantile_cont(value, 0.25) OVER scores AS q25,
            quantile_cont(value, 0.5) OVER scores AS q50,
            quantile_cont(value, 0.75) OVER scores AS q75,
            greatest(q25 - value, value - q75) <= 1.5 * (q75 - q25) + 1e-12 AS inside
        FROM ({_SCORES}) WINDOW scores AS (PARTITION BY experiment_id, variant, metric))
    SELECT experiment_id, variant, metric, count(*) AS n, q25, q50, q75,
        least(min(value) FILTER (inside), q25) AS whisker_low,
        greatest(max(value) FILTER (inside), q75) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers
    FROM placed GROUP BY experiment_id, variant, metric, q25, q50, q75"""

METRIC_DENSITY = f"""
    WITH scores AS ({_SCORES}),
    grids AS (
        SELECT experiment_id, variant, metric, min(value) AS low, max(value) AS high,
            stddev_samp(value) * pow(count(*), -0.2) AS h, unnest(range(100)) AS point
        FROM scores GROUP BY experiment_id, variant, metric HAVING low < high)
    SELECT experiment_id, variant, metric, point::INTEGER AS point, x,
        avg(exp(-0.5 * pow((x - value) / h, 2)) / (h * sqrt(2 * pi()))) AS density,
        avg(value) AS mean_value, median(value) AS median_value
    FROM (SELECT *, low + (high - low) * point / 99 AS x FROM grids)
    JOIN scores USING (experiment_id, variant, metric)
    GROUP BY ALL"""

DIFFERENCE_HISTOGRAM = f"""
    WITH gains AS (FROM ({GAINS}) WHERE metric != 'loss'),
    ranges AS (
        SELECT experiment_id, if(min(d) = max(d), 0.5, 0) AS margin, min(d) - margin AS low,
            (max(d) + margin - low) / 20 AS width, unnest(range(20)) AS bin
        FROM gains GROUP BY experiment_id)
    SELECT experiment_id, bin::INTEGER AS bin, bin_low, bin_high,
        count(*) FILTER (d + 1e-14 > bin_low AND (d + 1e-14 <= bin_high OR bin = 19))
            AS value_count,
        avg(d) AS mean_value
    FROM (SELECT *, low + bin * width AS bin_low, low + (bin + 1) * width AS bin_high FROM ranges)
    JOIN gains USING (experiment_id)
    GROUP BY ALL"""

IMPROVEMENT_MATRIX = f"""
    SELECT experiment_id, metric, list(symbol ORDER BY {_LISTING_ORDER}) AS symbols,
        list(d ORDER BY {_LISTING_ORDER}) AS diffs
    FROM ({GAINS}) WHERE metric != 'loss' GROUP BY ALL"""
