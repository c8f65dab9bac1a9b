"""Jobs that score news articles and build the daily sentiment tables.

Jobs that accept a `scorer` default to a lexicon scorer built from the `lexicon` table.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import quality, scoring, sentiment, sessions, text_training
from tickertone.operators.cleaning import filter_blank_text
from tickertone.operators.scoring import Scorer
from tickertone.operators.skew import spread
from tickertone.schemas import DAILY_SENTIMENT_SCHEMA
from tickertone.session import checkpointed, joins_on_partial_keys
from tickertone.sources.fingerprints import compute_fingerprint, list_input_files
from tickertone.sources.tables import read_table
from tickertone.sources.workspace import Workspace

__all__ = [
    "score_news",
    "score_news_with_model",
    "train_news_scorer",
    "daily_article_counts",
    "daily_sentiment",
    "sentiment_features",
    "align_news_to_sessions",
    "sector_daily_sentiment",
    "approx_news_coverage",
    "symbol_input_status",
]

DAILY_TABLE = "daily_sentiment"
FEATURE_TABLE = "sentiment_features"
SCORER_TEST_START = dt.date(2023, 7, 1)

_SCORE_COLUMNS = ("label", "confidence", "polarity")


def build_lexicon_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build the default scorer from the `lexicon` table."""
    return scoring.LexiconScorer(read_table(spark, data_dir, "lexicon"))


def compute_news_fingerprint(spark: SparkSession, data_dir: str, scorer: Scorer) -> str:
    """Fingerprint the news files and scorer that the daily sentiment tables depend on."""
    return compute_fingerprint(list_input_files(spark, data_dir, "news"), scorer)


def read_news_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the news table, partitioned to use all cores for text processing."""
    return read_table(spark, data_dir, "news", all_cores=True)


def score_news(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Return a label, confidence and signed polarity for each dated article with text."""
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    scored_df = scoring.score_articles(read_news_for_scoring(spark, data_dir), scorer)
    return scored_df.select("article_id", "symbol", "ts", "full_text", *_SCORE_COLUMNS)


def score_news_with_model(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Predict each article's top label with batch inference and flag truncated text.

    The default model uses the `scorer_weights` table and reads the first 512 words.
    """
    scorer = scorer or scoring.token_weight_scorer(
        read_table(spark, data_dir, "scorer_weights")
    )
    scored_df = scoring.score_articles(read_news_for_scoring(spark, data_dir), scorer)
    return scored_df.select("article_id", "symbol", "truncated", *_SCORE_COLUMNS)


def train_news_scorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: dt.date = SCORER_TEST_START,
) -> DataFrame:
    """Train a scorer on hand-labelled articles dated before `test_from`, then score all news.

    The model is saved and reloaded for scoring, and its accuracy on the later labelled articles
    is reported.
    """
    workspace = Workspace(spark, output_dir)
    news_df = text_training.with_train_test_role(
        read_news_for_scoring(spark, data_dir), test_from
    )
    train_df = filter_blank_text(
        scoring.filter_dated_articles(news_df.filter("role = 'train'"))
    )
    model = text_training.fit_token_weights(
        train_df.select("article_id", "full_text", "hand_label").distinct()
    )
    scorer = scoring.token_weight_scorer(
        workspace.store("news_scorer", model), max_tokens=None
    )
    scored_df = scoring.score_articles(news_df, scorer)
    # Duplicate articles get identical scores, so deduplicate after dropping the text columns.
    predictions_df = scored_df.select(
        "article_id", "symbol", "role", *_SCORE_COLUMNS, "hand_label"
    ).distinct()
    stored_df = workspace.store("trained_scores", predictions_df)
    workspace.write(
        "news_scorer_accuracy", text_training.label_accuracy(stored_df), "csv"
    )
    return stored_df.drop("hand_label")


def daily_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's articles for every calendar day from its first article to its last."""
    return sentiment.fill_calendar(
        sentiment.daily_article_count(read_table(spark, data_dir, "news"))
    )


def build_daily_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Build gap-filled daily sentiment means and article counts, partitioned by symbol."""
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    totals_df = sentiment.daily_totals(read_news_for_scoring(spark, data_dir), scorer)
    return sentiment.daily_sentiment(spread(totals_df, "symbol"))


def daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    per_symbol: bool = True,
) -> DataFrame:
    """Write each symbol's mean polarity and confidence per calendar day in its news date range.

    Articles without a timestamp are quarantined. A status report counts them and lists which
    symbols were processed and which had no usable text.
    """
    workspace = Workspace(spark, output_dir)
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    fingerprint = compute_news_fingerprint(spark, data_dir, scorer)
    news_df = read_table(spark, data_dir, "news")
    workspace.write("undated_news", news_df.filter("ts IS NULL"))
    workspace.write("daily_sentiment_symbols", quality.news_status(news_df), "csv")
    daily_df = build_daily_sentiment(spark, data_dir, scorer).select(
        *DAILY_SENTIMENT_SCHEMA.names
    )
    stored_df = workspace.store_series(DAILY_TABLE, daily_df, per_symbol)
    workspace.stamp(DAILY_TABLE, fingerprint)
    return stored_df


def get_or_build_daily_sentiment(
    workspace: Workspace, data_dir: str, scorer: Scorer, fingerprint: str
) -> DataFrame:
    """Return the stored daily sentiment, building it if missing or stale.

    `fingerprint` is the expected value from `compute_news_fingerprint`.
    """

    def build() -> DataFrame:
        return build_daily_sentiment(workspace.spark, data_dir, scorer)[
            DAILY_SENTIMENT_SCHEMA.names
        ]

    workspace.ensure(DAILY_TABLE, fingerprint, build, series=True)
    return workspace.read_series(DAILY_TABLE, DAILY_SENTIMENT_SCHEMA)


def write_news_features(
    workspace: Workspace, daily_df: DataFrame, counts_df: DataFrame, per_symbol: bool
) -> DataFrame:
    """Compute and write the news features from daily sentiment means and article counts.

    `daily_df` must be gap-filled and partitioned by symbol.
    """
    joined_df = sentiment.join_sentiment_counts(daily_df, spread(counts_df, "symbol"))
    with joins_on_partial_keys(workspace.spark):
        return workspace.store_series(
            FEATURE_TABLE, sentiment.news_features(joined_df), per_symbol
        )


def sentiment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    per_symbol: bool = True,
) -> DataFrame:
    """Write the six daily news features.

    These are mean polarity and confidence, article count, sentiment change, and 3- and 5-day
    momentum. The means come from the stored daily sentiment, which is built unless it already
    exists for the same news and scorer. Symbols missing daily sentiment or raw news are skipped
    and reported.
    """
    workspace = Workspace(spark, output_dir)
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    counts_df = sentiment.daily_article_count(read_table(spark, data_dir, "news"))
    with workspace.meanwhile(checkpointed, counts_df) as counts_future:
        fingerprint = compute_news_fingerprint(spark, data_dir, scorer)
        daily_df = get_or_build_daily_sentiment(
            workspace, data_dir, scorer, fingerprint
        )
    status_df = quality.reconcile_inputs(
        sentiment=daily_df, news=counts_future.result()
    )
    with workspace.meanwhile(
        workspace.write, "sentiment_feature_symbols", status_df, "csv"
    ):
        stored_df = write_news_features(
            workspace, daily_df, counts_future.result(), per_symbol
        )
    workspace.stamp(FEATURE_TABLE, fingerprint)
    return stored_df


def align_news_to_sessions(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    close: dt.time = sessions.MARKET_CLOSE,
) -> DataFrame:
    """Aggregate the news published since the previous market close for each bar.

    Joining on calendar date instead would leak after-hours news into the features of a session
    that has already closed, and drop weekend news, which has no matching bar.
    """
    bars_df = read_table(spark, data_dir, "bars")
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    return sessions.aggregate_session_news(
        bars_df, read_news_for_scoring(spark, data_dir), scorer, close
    )


def sector_daily_sentiment(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Compute the six daily news features over all articles in each sector."""
    scorer = scorer or build_lexicon_scorer(spark, data_dir)
    totals_df = sentiment.daily_totals(read_news_for_scoring(spark, data_dir), scorer)
    return sentiment.sector_news_features(
        totals_df, read_table(spark, data_dir, "universe")
    )


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and symbol-days with news, per sector and month."""
    news_df, universe_df = (
        read_table(spark, data_dir, name) for name in ("news", "universe")
    )
    return quality.news_coverage(news_df, universe_df)


def symbol_input_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each symbol has all study inputs or what is missing, with counts by status."""
    workspace = Workspace(spark, output_dir)
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("universe", "bars", "news")
    )
    status_df = workspace.store("symbol_inputs", quality.input_status(*input_dfs))
    workspace.write("symbols_per_status", quality.status_counts(status_df), "csv")
    return status_df
