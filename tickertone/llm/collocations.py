"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame

from tickertone.functions.sql import (
    with_columns,
    alias_columns,
    explode_records,
    named_struct,
)
from tickertone.functions.windows import SeriesWindow
from tickertone.llm.joins import join_group_aggregates
from tickertone.llm.phrase_counts import frequent_phrases
from tickertone.operators.cleaning import take_first_rows
from tickertone.operators.skew import SLICE, with_salt

# The score of a phrase whose two parts only occur together.
MAX_SCORE = 1_000_000
_PHRASE_KEY = ["lang", "phrase"]
_RANK_ORDER = "score DESC, a DESC, phrase"


def _subphrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def split_score(joint: str, left: str, right: str) -> str:
    """Build SQL for floor(MAX_SCORE * joint**2 / (left * right)), exact for counts below 10**16."""
    joint, left, right = (
        f"CAST({count} AS DECIMAL(16))" for count in (joint, left, right)
    )
    return f"({joint} * {joint} * {MAX_SCORE}) div ({left} * {right})"


def _drop_subsumed_phrases(candidates: DataFrame, subsumed_percent: int) -> DataFrame:
    """Drop a phrase if one longer candidate covers at least `subsumed_percent` of its count."""
    subphrases = (
        candidates.filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS first")
        .groupBy("lang", *alias_columns(phrase=_subphrase("first", "length")))
        .agg(*alias_columns(longer="max(a)"))
    )
    joined = candidates.join(subphrases.hint("merge"), _PHRASE_KEY, "left")
    return joined.filter(
        f"longer IS NULL OR 100 * longer < {subsumed_percent} * a"
    ).drop("longer")


def _min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum `score`, its split point `k` and part counts `l` and `r`."""
    parts_expr = explode_records(
        named_struct(
            is_left="true", part=named_struct(lang="lang", phrase=_subphrase("1", "k"))
        ),
        named_struct(
            is_left="false",
            part=named_struct(lang="lang", phrase=_subphrase("k + 1", "size(words)")),
        ),
    )
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
    parts = splits.selectExpr(*_PHRASE_KEY, "a", "k", parts_expr)
    count_lookup = counts.selectExpr("struct(lang, phrase) AS part", "count")
    # Common words are hot keys, so keep their phrases spread across partitions to avoid skew.
    combined = parts.unionByName(count_lookup, allowMissingColumns=True)
    part_counts = join_group_aggregates(
        combined, "part", spread_by="phrase", f="max(count)"
    ).filter("k IS NOT NULL")
    split_counts = part_counts.groupBy(*_PHRASE_KEY, "a", "k").agg(
        *alias_columns(
            l="max(f) FILTER (WHERE is_left)", r="max(f) FILTER (WHERE NOT is_left)"
        )
    )
    scored = with_columns(split_counts, score=split_score("a", "l", "r"))
    return take_first_rows(scored, 1, SeriesWindow(_PHRASE_KEY, "score, k")).drop(
        "place"
    )


def score_phrases(counts: DataFrame, subsumed_percent: int = 50) -> DataFrame:
    """Score the collocations in the output of `frequent_phrases`; see `mine_collocations`."""
    phrases = counts.selectExpr(
        *_PHRASE_KEY, "count AS a", "split(phrase, ' ') AS words"
    )
    return _min_split_scores(
        _drop_subsumed_phrases(phrases.filter("size(words) > 1"), subsumed_percent),
        counts,
    )


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    support: int = 10,
    max_words: int = 3,
    subsumed_percent: int = 50,
) -> DataFrame:
    """Return the `top` collocations for each language.

    The output columns are `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score` and `k`.

    Candidates are the `frequent_phrases` of 2 to `max_words` words. `a` is the phrase count and `n`
    is the language's total word count. Splitting a phrase after `k` words gives parts with counts
    `l` and `r`. Its score is the minimum `split_score`, with ties going to the earliest split. A
    candidate is dropped if a longer one containing it has at least `subsumed_percent` of its count.
    Results are ranked by descending score, then descending `a`, then phrase in byte order.

    Null or empty texts contribute no words, and a null `lang` is treated as 'und'. Rows are not
    deduplicated. No other columns are read, and empty input returns no rows.
    """
    counts = frequent_phrases(docs, support, max_words)
    scored = with_salt(score_phrases(counts, subsumed_percent), "phrase")
    # Take the top rows per salt bucket first to limit the size of each language's partition.
    top_per_bucket = take_first_rows(
        scored, top, SeriesWindow(("lang", SLICE), _RANK_ORDER)
    )
    ranked = take_first_rows(top_per_bucket, top, SeriesWindow(("lang",), _RANK_ORDER))
    word_totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return ranked.join(word_totals.hint("merge"), "lang").selectExpr(
        "lang",
        "bigint(place) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "bigint(k) AS k",
    )
