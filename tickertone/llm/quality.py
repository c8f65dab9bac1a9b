"""Score and filter documents by perplexity under a language model trained on trusted text."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sql import with_columns, double_literal, alias_columns
from tickertone.llm import kneser_ney
from tickertone.llm.joins import semi_join_ids, anti_join_ids
from tickertone.llm.lineage import settled
from tickertone.operators.skew import join_lookup

# Hold out 10% of trusted texts to calibrate thresholds. Hashing keeps duplicates in the same split.
_HOLDOUT_FILTER = "pmod(xxhash64(text), 10) = 0"


class QualitySettings(NamedTuple):
    """Settings for the language model and quality thresholds.

    Words and n-grams are counted over all training text. Every word is its own token, with no
    minimum frequency.

    Each language's perplexity threshold is `tolerance` times the `quantile` of its held-out trusted
    text. Averages over few words are noisy, so each document's threshold is multiplied by
    `exp(noise / sqrt(words))`.

    Perplexity mostly reflects word rarity and is insensitive to shuffled text, so documents must
    also meet a minimum word-order gain. The minimum is half the gain reached by the top `quantile`
    fraction of held-out text, capped at `enough_gain`, minus `gain_noise / sqrt(words)`.
    """

    order: int = 3
    quantile: float = 0.9
    tolerance: float = 2.0
    noise: float = 6.0
    enough_gain: float = 0.25
    gain_noise: float = 2.0


def _compute_baselines(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute per-language baselines for log-perplexity (`usual`) and order gain (`usual_gain`).

    Languages without held-out scores fall back to the global log-perplexity baseline.
    """

    def build_holdout_percentile(value_expr: str, fraction: float) -> str:
        # Rounding the log values limits the exact percentile's state to a few thousand counts.
        return f"percentile(if(role = 'held_out', round({value_expr}, 2), NULL), {double_literal(fraction)})"

    baseline_expr = build_holdout_percentile("ln(perplexity)", quantile)
    baseline = F.coalesce(
        F.expr(baseline_expr), F.lit(scores.selectExpr(baseline_expr).first()[0])
    )
    gain_aggs = alias_columns(
        usual_gain=build_holdout_percentile("order_gain", 1 - quantile)
    )
    return settled(scores.groupBy("language").agg(baseline.alias("usual"), *gain_aggs))


def _threshold_expressions(settings: QualitySettings) -> dict[str, str]:
    def scale_by_length(noise: float) -> str:
        return f"try_divide({double_literal(noise)}, sqrt(n_words))"

    gain_cap = double_literal(settings.enough_gain)
    gain_expr = (
        f"if(usual_gain / 2 > {gain_cap}, {gain_cap}, usual_gain - abs(usual_gain) / 2)"
    )
    perplexity_expr = f"exp(usual + {scale_by_length(settings.noise)})"
    return {
        "max_perplexity": f"{double_literal(settings.tolerance)} * {perplexity_expr}",
        "min_order_gain": f"{gain_expr} - {scale_by_length(settings.gain_noise)}",
    }


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return `lang`, `n_words`, `perplexity`, `order_gain`, thresholds and `kept` per `doc_id`.

    The model is trained on documents whose `doc_id` is in `trusted_ids`. Their `role` is 'held_out'
    or 'training'; scores on training documents are optimistically biased. `kept` is true if a
    document's full `text` meets both thresholds. Perplexity has no lower bound, because trusted
    text and its duplicates are what the model predicts best.

    Texts that are null or contain no words get null scores and are rejected. A null `lang` is
    treated as a separate language. Without held-out trusted text, the thresholds are null and all
    documents with words are kept. Duplicate rows count once, and different texts with the same ID
    are scored together. Rows with a null ID are dropped, other columns are ignored, and empty input
    produces an empty result.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text", "lang").filter(
        "doc_id IS NOT NULL"
    )
    trusted_ids = settled(
        trusted_ids.selectExpr("doc_id", "true AS trusted").distinct()
    )
    model = kneser_ney.train(
        semi_join_ids(docs.filter(f"NOT {_HOLDOUT_FILTER}"), trusted_ids),
        settings.order,
    )

    # Aggregating strings forces a sort-based aggregation, so drop the text column first.
    doc_metadata = (
        docs.selectExpr("doc_id", "lang", f"{_HOLDOUT_FILTER} AS held_out")
        .groupBy("doc_id")
        .agg(*alias_columns(lang="min(lang)", held_out="every(held_out)"))
        .join(trusted_ids.hint("merge"), "doc_id", "left")
    )
    scores = settled(
        with_columns(
            doc_metadata.join(
                kneser_ney.compute_perplexities(docs, model), "doc_id", "left"
            ),
            n_words="nvl(n_words, 0)",
            language="xxhash64(lang)",
            role="if(trusted, if(held_out, 'held_out', 'training'), NULL)",
        )
    )
    baselines = _compute_baselines(scores, settings.quantile)
    scores_with_baselines = join_lookup(
        scores, baselines, "language", spread_by="doc_id"
    )
    reject_condition = "perplexity > max_perplexity OR order_gain < min_order_gain"
    return with_columns(
        scores_with_baselines, **_threshold_expressions(settings)
    ).selectExpr(
        *("doc_id", "lang", "n_words", "perplexity", "max_perplexity"),
        f"n_words > 0 AND ({reject_condition}) IS NOT TRUE AS kept",
        *("order_gain", "min_order_gain", "role"),
    )


def filter_by_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Drop documents rejected by `score_quality`, keeping all columns and any rows with null IDs."""
    rejected_ids = settled(
        score_quality(docs, trusted_ids, settings).filter("NOT kept").select("doc_id")
    )
    return anti_join_ids(docs, rejected_ids)
