"""Allow or block URLs using explicit rules, falling back to logistic regression on character n-grams.

Classification is a single projection of SQL functions, with no shuffle or Python worker.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.expressions import collection_literal, first_matching_label, let
from tickertone.session import checkpointed

NGRAM_SIZES = (3, 4, 5)


class UrlRule(NamedTuple):
    """An `allow` or `block` rule matching a lowercase host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path together, such as `example.org/es/`."""
        return self.host + self.path


class UrlModel(NamedTuple):
    """Logistic model whose log-odds of blocking are `bias` plus the weights of a URL's hash buckets."""

    weights: Sequence[float]
    bias: float


def _with_host_and_path(df: DataFrame) -> DataFrame:
    def extract_url_part(group: int) -> Column:
        return F.coalesce(
            F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit("")
        )

    host = F.translate(
        extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    return df.withColumns({"host": host, "path": extract_url_part(2)})


def _hash_url_ngrams(buckets: int) -> Column:
    """Return the distinct hash buckets of `host` and `path` n-grams, including start and end markers."""

    def hash_ngrams(col_name: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(buckets))
        )

    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(col_name, size)
                for col_name in ("host", "path")
                for size in NGRAM_SIZES
            )
        )
    )


def _matches_rule(rule: UrlRule) -> Column:
    matches_host = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return matches_host & F.col("path").startswith(rule.path)


def apply_url_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict`.

    The host spans from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    continues to the next `?` or `#`. Both are empty if the URL is null or lacks `://`. Block rules
    take precedence on ties in length. If no rule matches, `rule` and `verdict` are null.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    return _with_host_and_path(pages_df).withColumns(
        {
            "rule": first_matching_label(
                (_matches_rule(rule), rule.name) for rule in sorted_rules
            ),
            "verdict": first_matching_label(
                (_matches_rule(rule), rule.verdict) for rule in sorted_rules
            ),
        }
    )


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 20_000,
    buckets: int = 1 << 16,
    penalty: float = 1e-3,
) -> UrlModel:
    """Fit an L2-regularised logistic regression that predicts `verdict` from `url`.

    Rows are deduplicated on host, path and verdict, then sampled by hash to at most `max_rows`.
    Rows without a host or with a verdict other than `allow` or `block` are ignored. With only one
    class the model always predicts that class, and with no rows it allows every URL.
    """
    train_df = checkpointed(
        _with_host_and_path(labelled_df.select("url", "verdict"))
        .filter("host != '' AND verdict IN ('allow', 'block')")
        .selectExpr("host", "path", "double(verdict = 'block') AS label")
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "label")
        .limit(max_rows)
        .select(
            "label", _hash_url_ngrams(buckets).cast("array<string>").alias("buckets")
        )
    )
    labels = train_df.agg(F.collect_set("label")).first()[0]
    if len(labels) < 2:
        return UrlModel([0.0], 10.0 if labels == [1.0] else -10.0)
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=buckets
    )
    vectorizer = vectorizer.fit(train_df)
    regression = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=1000
    )
    model = regression.fit(vectorizer.transform(train_df))
    weights = [0.0] * buckets
    for bucket, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray(), strict=True
    ):
        weights[int(bucket)] = round(float(weight), 6)
    return UrlModel(weights, model.intercept)


def filter_urls(
    pages_df: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add the `apply_url_rules` columns and the model's `block_probability` to every row.

    If no rule matches, `verdict` is `block` when the probability exceeds 0.5 and `allow` otherwise.
    A URL with no host or path is scored by the model's bias alone. Duplicate rows get the same
    result, and other columns are kept unless they clash with one of the five added columns.
    """
    bucket_ids = _hash_url_ngrams(len(model.weights))
    bias = F.lit(float(model.bias))
    log_odds = let(
        collection_literal(list(model.weights), "array<double>"),
        lambda weights: F.aggregate(
            bucket_ids, bias, lambda acc, bucket: acc + F.get(weights, bucket)
        ),
    )
    predicted_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise(
        "allow"
    )
    return (
        apply_url_rules(pages_df, rules)
        .withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )
