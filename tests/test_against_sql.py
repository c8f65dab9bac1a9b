"""Compare every job that has a SQL equivalent with DuckDB on full datasets."""

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tickertone.plans import (
    comparison,
    comparison_sql,
    datasets,
    datasets_sql,
    merged,
    merged_sql,
    news,
    news_sql,
    prices,
    prices_sql,
    runs,
    runs_sql,
    significance,
    significance_sql,
    streams,
    streams_sql,
)

JOBS_AND_SQL = [
    (prices.lagged_returns, prices_sql.LAGGED_RETURNS),
    (prices.price_changes, prices_sql.PRICE_CHANGES),
    (prices.rolling_volatility, prices_sql.ROLLING_VOLATILITY),
    (prices.volume_features, prices_sql.VOLUME_FEATURES),
    (prices.moving_averages, prices_sql.MOVING_AVERAGES),
    (prices.exponential_averages, prices_sql.EXPONENTIAL_AVERAGES),
    (prices.relative_strength, prices_sql.RELATIVE_STRENGTH),
    (prices.macd_lines, prices_sql.MACD_LINES),
    (prices.bollinger_bands, prices_sql.BOLLINGER_BANDS),
    (prices.next_day_target, prices_sql.NEXT_DAY_TARGET),
    (prices.price_features, prices_sql.PRICE_FEATURE_ROWS),
    (prices.feature_row_attrition, prices_sql.FEATURE_ROW_ATTRITION),
    (prices.null_profile, prices_sql.NULL_PROFILE),
    (prices.candles_to_daily_bars, prices_sql.CANDLES_TO_DAILY_BARS),
    (prices.intraday_macd, prices_sql.INTRADAY_MACD),
    (news.score_news, news_sql.LEXICON_SCORES),
    (news.score_news_with_model, news_sql.MODEL_SCORES),
    (news.daily_article_counts, news_sql.DAILY_ARTICLE_COUNTS),
    (news.daily_sentiment, news_sql.DAILY_SENTIMENT),
    (news.sentiment_features, news_sql.SENTIMENT_FEATURES),
    (news.sector_daily_sentiment, news_sql.SECTOR_DAILY_SENTIMENT),
    (news.approx_news_coverage, news_sql.NEWS_COVERAGE),
    (news.symbol_input_status, news_sql.SYMBOL_INPUT_STATUS),
    (merged.merged_features, merged_sql.MERGED_FEATURES),
    (merged.export_merged_csv, merged_sql.MERGED_FEATURES),
    (merged.merge_summary, merged_sql.MERGE_SUMMARY),
    (merged.first_news_days, merged_sql.FIRST_NEWS_DAYS),
    (merged.describe_sentiment_features, merged_sql.SENTIMENT_FEATURE_DESCRIPTION),
    (merged.sentiment_return_correlation, merged_sql.SENTIMENT_RETURN_CORRELATION),
    (merged.direction_by_news_tone, merged_sql.DIRECTION_BY_NEWS_TONE),
    (datasets.sequence_samples, datasets_sql.SEQUENCE_SAMPLES),
    (datasets.chronological_split, datasets_sql.CHRONOLOGICAL_SPLIT),
    (datasets.class_balance, datasets_sql.CLASS_BALANCE),
    (datasets.fit_scaler, datasets_sql.SCALER),
    (datasets.scaled_features, datasets_sql.SCALED_FEATURES),
    (runs.best_model_store, runs_sql.BEST_MODELS),
    (runs.predict_from_checkpoints, runs_sql.CHECKPOINT_PREDICTIONS),
    (runs.training_history_flags, runs_sql.TRAINING_HISTORY_FLAGS),
    (runs.early_stopping, runs_sql.EARLY_STOPPING),
    (runs.classification_metrics, runs_sql.CLASSIFICATION_METRICS),
    (runs.confusion_matrix, runs_sql.CONFUSION_MATRIX),
    (runs.classification_report, runs_sql.CLASSIFICATION_REPORT),
    (runs.prediction_diagnostics, runs_sql.PREDICTION_DIAGNOSTICS),
    (runs.assemble_run_results, runs_sql.RUN_RESULTS),
    (comparison.compare_models, comparison_sql.MODEL_COMPARISON),
    (comparison.comparison_report, comparison_sql.COMPARISON_REPORT),
    (comparison.attach_baseline, comparison_sql.ATTACHED_BASELINE),
    (comparison.improvement_ranking, comparison_sql.IMPROVEMENT_RANKING),
    (comparison.convergence_by_symbol, comparison_sql.CONVERGENCE_BY_SYMBOL),
    (comparison.metric_summary, comparison_sql.METRIC_SUMMARY),
    (comparison.win_loss_tie, comparison_sql.WIN_LOSS_TIE),
    (comparison.uplift_summary, comparison_sql.UPLIFT_SUMMARY),
    (comparison.sector_summary, comparison_sql.SECTOR_SUMMARY),
    (comparison.convergence_summary, comparison_sql.CONVERGENCE_SUMMARY),
    (comparison.dataset_totals, comparison_sql.DATASET_TOTALS),
    (comparison.rank_shift, comparison_sql.RANK_SHIFT),
    (comparison.top_movers, comparison_sql.TOP_MOVERS),
    (comparison.baseline_gain_correlation, comparison_sql.BASELINE_GAIN_CORRELATION),
    (comparison.gain_trend_line, comparison_sql.GAIN_TREND_LINE),
    (comparison.metric_box_stats, comparison_sql.METRIC_BOX_STATS),
    (comparison.metric_density, comparison_sql.METRIC_DENSITY),
    (comparison.difference_histogram, comparison_sql.DIFFERENCE_HISTOGRAM),
    (comparison.improvement_matrix, comparison_sql.IMPROVEMENT_MATRIX),
    (significance.sign_test, significance_sql.SIGN_TEST),
    (streams.stream_daily_sentiment, streams_sql.NEWS_DAY_MEANS),
    (streams.stream_price_indicators, streams_sql.PRICE_INDICATORS),
    (streams.stream_bars_with_news, streams_sql.BARS_WITH_NEWS),
    (streams.stream_candle_rollup, streams_sql.QUARTER_HOUR_BARS),
    (streams.stream_prediction_metrics, streams_sql.MONTHLY_PREDICTION_METRICS),
    (news.align_news_to_sessions, news_sql.SESSION_NEWS),
]


@pytest.mark.parametrize(
    "job, sql", JOBS_AND_SQL, ids=[job.__name__ for job, _ in JOBS_AND_SQL]
)
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(
        job(spark, data_dir), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )
