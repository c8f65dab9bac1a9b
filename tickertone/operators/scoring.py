"""Article-level sentiment scoring.

A scorer is any function that adds `label` and `confidence` to a DataFrame with a `full_text`
column and preserves its rows. The text is never null but can be blank.
"""

from collections.abc import Callable, Collection
from functools import cached_property, partial
from itertools import groupby

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scalars import full_text, polarity, words
from tickertone.functions.sql import (
    with_columns,
    double_literal,
    finite_or_null,
    alias_columns,
)
from tickertone.models.text import (
    LABELS,
    MAX_TOKENS,
    TextModel,
    TextScores,
    TokenWeightModel,
)
from tickertone.operators.cleaning import filter_blank_text
from tickertone.operators.skew import join_lookup
from tickertone.schemas import DOUBLE, INT, STRING, schema
from tickertone.session import checkpointed

Scorer = Callable[[DataFrame], DataFrame]

_BITMAP_WORDS = 1 << 16


def filter_dated_articles(news: DataFrame, missing_title: str = "nan") -> DataFrame:
    """Drop news rows without a timestamp and add `full_text`."""
    dated = news.filter("ts IS NOT NULL")
    return dated.withColumn("full_text", full_text(missing_title=missing_title))


def score_articles(
    news: DataFrame, scorer: Scorer, missing_title: str = "nan"
) -> DataFrame:
    """Add `full_text`, `label`, `confidence` and `polarity` to the dated articles with text."""
    articles = filter_blank_text(filter_dated_articles(news, missing_title))
    return scorer(articles).withColumn("polarity", polarity())


class LexiconScorer:
    """Scores a text by counting matches against a lexicon's positive and negative terms.

    The label is the class with more matches, and the confidence is that class's share of the
    matches with add-one smoothing. A lexicon of up to `max_inline_terms` terms is compiled into one
    regular expression and needs no shuffle. A larger one stays distributed and is joined to the
    tokens, with the same result.
    """

    def __init__(self, lexicon: DataFrame, max_inline_terms: int = 10_000):
        self.terms = lexicon.filter(
            r"tone IN ('positive', 'negative') AND term RLIKE r'\A[a-z]+\z'"
        ).selectExpr("term", "tone = 'positive' AS is_positive")
        self.max_inline_terms = max_inline_terms

    def __call__(self, articles: DataFrame) -> DataFrame:
        count_hits = self._hits_by_pattern if self._pattern else self._hits_by_join
        return with_columns(
            count_hits(articles),
            label="CASE WHEN _positive > _negative THEN 'positive' "
            "WHEN _negative > _positive THEN 'negative' ELSE 'neutral' END",
            confidence="(greatest(_positive, _negative) + 1) / (_positive + _negative + 2)",
        ).drop("_positive", "_negative")

    @cached_property
    def _pattern(self) -> str | None:
        """Regex for a non-letter plus a whole term, capturing positives; None if too many terms."""
        terms = self.terms.take(self.max_inline_terms + 1)
        if len(terms) > self.max_inline_terms:
            return None
        positive = _build_trie_regex(
            [term for term, is_positive in terms if is_positive]
        )
        negative = _build_trie_regex(
            [term for term, is_positive in terms if not is_positive]
        )
        # A lookahead on the leading characters rejects most words before any branch is tried.
        chars_by_position = zip(*(term for term, _ in terms))
        prefix_pattern = "".join(
            f"[{''.join(sorted(set(chars)))}]" for chars in chars_by_position
        )
        return f"(?i)[^a-z](?={prefix_pattern})(?:({positive})|{negative})(?![a-z])"

    def _hits_by_pattern(self, articles: DataFrame) -> DataFrame:
        padded = F.expr("concat(' ', full_text)")
        hits = articles.withColumn(
            "_hits", F.regexp_extract_all(padded, F.lit(self._pattern))
        )
        positive_count = "size(array_remove(_hits, ''))"
        return with_columns(
            hits, _positive=positive_count, _negative=f"size(_hits) - {positive_count}"
        ).drop("_hits")

    def _hits_by_join(self, articles: DataFrame) -> DataFrame:
        hit_columns = alias_columns(
            token="term", _positive="int(is_positive)", _negative="int(NOT is_positive)"
        )
        return _with_word_sums(articles, self.terms.select(*hit_columns))


def _with_word_sums(
    articles: DataFrame, token_lookup: DataFrame, max_tokens: int | None = None
) -> DataFrame:
    """Add the sum of each value column of `token_lookup` over each article's tokens.

    Used for vocabularies too large for a single expression or task. Most out-of-vocabulary tokens
    are filtered before the join, and frequent tokens are distributed by article to avoid skew.
    """
    value_columns = [name for name in token_lookup.columns if name != "token"]
    with_ids = checkpointed(
        articles.withColumn("_row", F.monotonically_increasing_id())
    )
    token_array = (
        words("full_text")
        if max_tokens is None
        else F.slice(words("full_text"), 1, max_tokens)
    )
    tokens = with_ids.select("_row", F.explode(token_array).alias("token")).filter(
        _might_contain_token(token_lookup)
    )
    sums = checkpointed(
        join_lookup(tokens, token_lookup, "token", spread_by="_row")
        .groupBy("_row")
        .agg(*alias_columns(**{name: f"sum({name})" for name in value_columns}))
    )
    return with_ids.join(sums, "_row", "left").drop("_row").fillna(0, value_columns)


def _might_contain_token(vocabulary: DataFrame) -> Column:
    """Test `token` against a fixed-size Bloom filter of the vocabulary; allows false positives."""
    word_index = f"pmod(xxhash64(token) >> 6, {_BITMAP_WORDS})"
    bit_index = "int(xxhash64(token) & 63)"
    nonzero_words = (
        vocabulary.groupBy(F.expr(word_index))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit_index}))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    bitmap_literal = F.from_json(F.lit(str(bitmap.tolist())), "array<long>")
    return (
        F.getbit(F.get(bitmap_literal, F.expr(f"int({word_index})")), F.expr(bit_index))
        == 1
    )


def _build_trie_regex(terms: Collection[str]) -> str:
    """Build a regex matching any of the terms, factoring out common prefixes for speed."""
    if len(terms) <= 1:
        return next(iter(terms), "(?!)")
    branches = [
        prefix + _build_trie_regex([term[1:] for term in group])
        for prefix, group in groupby(sorted(set(terms)), key=lambda term: term[:1])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


class ModelScorer:
    """Scores texts in batches with any model, and also adds a `truncated` column.

    `load` is called once per Python worker, which caches the model for subsequent tasks.
    Scoring needs no shuffle.
    """

    def __init__(self, load: Callable[[], TextModel], batch_size: int = 32):
        self.load = load
        self._score = predict_batch_udf(
            partial(_make_batch_scorer, load),
            return_type=schema(label=STRING, confidence=DOUBLE, truncated=INT),
            batch_size=batch_size,
        )

    def __call__(self, articles: DataFrame) -> DataFrame:
        scored = articles.withColumn("_score", self._score("full_text"))
        return with_columns(
            scored,
            label="_score.label",
            confidence="_score.confidence",
            truncated="_score.truncated = 1",
        ).drop("_score")


def _make_batch_scorer(load: Callable[[], TextModel]) -> Callable[[np.ndarray], dict]:
    try:
        model = load()
    except Exception as error:
        raise RuntimeError(
            f"The sentiment model could not be loaded: {error!r}"
        ) from error

    def score_batch(texts: np.ndarray) -> dict[str, np.ndarray]:
        labels, confidences, truncated = TextScores(*model(texts.tolist()))
        return {
            "label": np.asarray(labels, dtype=object),
            "confidence": np.asarray(confidences, dtype=float),
            "truncated": np.full(
                len(texts), 0 if truncated is None else truncated, np.int32
            ),
        }

    return score_batch


def token_weight_scorer(
    weights: DataFrame,
    max_tokens: int | None = MAX_TOKENS,
    max_copied_tokens: int = 250_000,
) -> Scorer:
    """Build a `TokenWeightModel` scorer from a table of `token` and one `w_LABEL` column per class.

    A row with a null token holds the bias, and non-finite weights are treated as 0. A table of up
    to `max_copied_tokens` rows is copied to the workers; a larger one is joined to the tokens.
    """
    finite_weights = alias_columns(
        **{
            f"_{label}": f"coalesce({finite_or_null(f'w_{label}')}, 0D)"
            for label in LABELS
        }
    )
    table = weights.select("token", *finite_weights)
    rows = table.take(max_copied_tokens + 1)
    if len(rows) > max_copied_tokens:
        return partial(_score_by_join, table, max_tokens)
    token_weights = {token: values for token, *values in rows}
    bias = np.array(token_weights.pop(None, 0.0))
    load = partial(
        TokenWeightModel,
        list(token_weights),
        np.array(list(token_weights.values())),
        bias,
        max_tokens,
    )
    return ModelScorer(load, batch_size=4096)


def _score_by_join(
    table: DataFrame, max_tokens: int | None, articles: DataFrame
) -> DataFrame:
    biases = table.filter("token IS NULL").drop("token").first() or [0] * len(LABELS)
    logits = ", ".join(
        f"_{label} + {double_literal(bias)}" for label, bias in zip(LABELS, biases)
    )
    with_logits = with_columns(
        _with_word_sums(articles, table, max_tokens), _logits=f"array({logits})"
    )
    is_truncated = (
        F.lit(False) if max_tokens is None else F.size(words("full_text")) > max_tokens
    )
    prediction_columns = alias_columns(
        label=f"array{LABELS}[int(array_position(_logits, array_max(_logits))) - 1]",
        confidence="1 / aggregate(_logits, 0D, (sum, z) -> sum + exp(z - array_max(_logits)))",
    )
    return with_logits.select(
        *articles.columns, *prediction_columns, is_truncated.alias("truncated")
    )
