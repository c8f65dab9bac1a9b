"""Jobs that build, validate and profile the merged table of price and news features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import quality, sentiment
from tickertone.operators.cleaning import (
    ALL_TIME,
    Period,
    take_first_rows,
    select_raw_rows,
)
from tickertone.operators.scoring import Scorer
from tickertone.plans import news, prices
from tickertone.schemas import (
    ALL_FEATURES,
    BAR_KEY,
    MERGED_SCHEMA,
    NEWS_FEATURE_SCHEMA,
    NEWS_FEATURES,
)
from tickertone.session import joins_on_partial_keys
from tickertone.sources.downloads import scan_csv
from tickertone.sources.fingerprints import compute_fingerprint
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

__all__ = [
    "merged_features",
    "export_merged_csv",
    "merge_summary",
    "first_news_days",
    "describe_sentiment_features",
    "approx_feature_quartiles",
    "sentiment_return_correlation",
    "direction_by_news_tone",
]

MERGED = "merged_features"


def merged_rows(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Build the merged table as a single query plan, without writing intermediate tables."""
    return sentiment.merged_features(
        period.select(read_table(spark, data_dir, "bars")),
        news.read_news_for_scoring(spark, data_dir),
        scorer or news.build_lexicon_scorer(spark, data_dir),
    )


def listed_merged_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = ALL_TIME,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Return `merged_rows` for listed symbols' bars in `period`, scoring only their news."""
    universe_df = read_table(spark, data_dir, "universe")
    return sentiment.merged_features(
        select_raw_rows(read_table(spark, data_dir, "bars"), universe_df, period),
        select_raw_rows(news.read_news_for_scoring(spark, data_dir), universe_df),
        scorer or news.build_lexicon_scorer(spark, data_dir),
    )


def ensure_price_features(
    workspace: Workspace, data_dir: str, period: Period = ALL_TIME
) -> str:
    """Write the price features if missing or stale, and return their fingerprint."""
    fingerprint = prices.compute_price_fingerprint(workspace.spark, data_dir, period)
    build = partial(prices.price_feature_rows, workspace.spark, data_dir, period)
    workspace.ensure(prices.PRICE_TABLE, fingerprint, build, series=True)
    return fingerprint


def ensure_news_features(workspace: Workspace, data_dir: str, scorer: Scorer) -> str:
    """Write the news features if missing or stale, and return their fingerprint."""

    def build() -> DataFrame:
        return sentiment.news_features(
            news.build_daily_sentiment(workspace.spark, data_dir, scorer)
        )

    fingerprint = news.compute_news_fingerprint(workspace.spark, data_dir, scorer)
    workspace.ensure(news.FEATURE_TABLE, fingerprint, build, series=True)
    return fingerprint


def join_feature_tables(workspace: Workspace) -> DataFrame:
    """Join the stored price and news features using a bucketed join, with validation."""
    news_features_df = workspace.read_series(news.FEATURE_TABLE, NEWS_FEATURE_SCHEMA)
    return quality.merge_with_validation(
        prices.read_price_features(workspace), news_features_df
    )


def write_merged_features(workspace: Workspace, per_symbol: bool) -> DataFrame:
    """Write the result of `join_feature_tables`, with no shuffle between read and write."""
    with joins_on_partial_keys(workspace.spark):
        return workspace.store_series(
            MERGED, join_feature_tables(workspace), per_symbol
        )


def merged_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    per_symbol: bool = True,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write the model input: price features, label and news features for each trading day.

    Joins the two stored feature tables, building them first unless they already exist for the same
    inputs and scorer. A missing value or row count mismatch fails the job before the table is
    marked complete.
    """
    workspace = Workspace(spark, output_dir)
    scorer = scorer or news.build_lexicon_scorer(spark, data_dir)
    with workspace.meanwhile(
        ensure_price_features, workspace, data_dir, period
    ) as price_future:
        news_fingerprint = ensure_news_features(workspace, data_dir, scorer)
    merged_df = write_merged_features(workspace, per_symbol)
    workspace.stamp(
        MERGED, compute_fingerprint(price_future.result(), news_fingerprint)
    )
    return merged_df


def _get_or_build_merged_table(
    workspace: Workspace, data_dir: str, scorer: Scorer | None, period: Period
) -> DataFrame:
    """Return the merged table, building it if missing and raising on a fingerprint mismatch.

    A table merged from files has no fingerprint, so the check is skipped.
    """
    spark = workspace.spark
    is_stored = workspace.is_complete(MERGED)
    if workspace.origin(MERGED) or not is_stored:
        scorer = scorer or news.build_lexicon_scorer(spark, data_dir)
        price_fingerprint = prices.compute_price_fingerprint(spark, data_dir, period)
        fingerprint = compute_fingerprint(
            price_fingerprint, news.compute_news_fingerprint(spark, data_dir, scorer)
        )
        if is_stored and workspace.origin(MERGED) != fingerprint:
            raise ValueError(
                f"{workspace.path(MERGED)} was made from other input or settings; "
                "run merged_features again"
            )
        build = partial(merged_rows, spark, data_dir, scorer, period)
        workspace.ensure(MERGED, fingerprint, build, series=True)
    return workspace.verify(MERGED, MERGED_SCHEMA)


def export_merged_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Export the merged table as CSV partitioned by symbol, for use in external tools.

    Builds the table if missing, and raises `ValueError` if it was built with a different input,
    scorer or period. Returns the export read back using only its header and the column types. For
    training files, see `hand_over_study_files`.
    """
    workspace = Workspace(spark, output_dir)
    _get_or_build_merged_table(workspace, data_dir, scorer, period)
    with joins_on_partial_keys(spark):
        merged_df = workspace.read_series(MERGED, MERGED_SCHEMA).sortWithinPartitions(
            *BAR_KEY
        )
        workspace.write("merged_csv", merged_df, "csv", folders=["symbol"])
    return scan_csv(spark, workspace.path("merged_csv"), MERGED_SCHEMA)


def merge_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Validate the merged table and write a summary row for each listed symbol.

    Builds the table if missing, and raises `ValueError` if it was built with a different input,
    scorer or period.
    """
    workspace = Workspace(spark, output_dir)
    merged_df = _get_or_build_merged_table(workspace, data_dir, scorer, period)
    summary_df = quality.table_summary(
        merged_df, read_table(spark, data_dir, "universe")
    )
    sorted_df = summary_df.orderBy("ordinal", "symbol").drop("ordinal")
    return workspace.store("merge_summary", sorted_df, "csv")


def first_news_days(spark: SparkSession, data_dir: str, days: int = 10) -> DataFrame:
    """Return each symbol's first trading days with news, to spot-check price and news alignment."""
    earliest_df = take_first_rows(
        sentiment.filter_news_days(merged_rows(spark, data_dir)), days
    )
    return earliest_df.select(
        *(*BAR_KEY, "place", "close", "volume", "log_return", "target"),
        *("avg_polarity", "avg_confidence", "news_article_count"),
    )


def describe_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact count, mean, stddev, min, max and quartiles per symbol and news feature."""
    return quality.describe_features(merged_rows(spark, data_dir), NEWS_FEATURES)


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 46 features across symbols, with approximate quartiles (0.1% max rank error)."""
    return quality.approximate_quartiles(merged_rows(spark, data_dir), ALL_FEATURES)


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each news feature with the same-day return and next-day direction, per symbol."""
    return quality.return_correlations(merged_rows(spark, data_dir), NEWS_FEATURES)


def direction_by_news_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often prices rise after positive, negative, neutral or no news, per sector."""
    universe_df = read_table(spark, data_dir, "universe")
    return quality.direction_by_tone(merged_rows(spark, data_dir), universe_df)
