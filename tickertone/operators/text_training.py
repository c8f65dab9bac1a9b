"""Train and evaluate a sentiment scorer on hand-labelled articles."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.scalars import words
from tickertone.functions.sql import with_columns, alias_columns
from tickertone.models.text import LABELS
from tickertone.session import checkpointed


def with_train_test_role(articles: DataFrame, test_start: dt.date) -> DataFrame:
    """Add `role`: labelled articles are 'train' before `test_start` and 'test' on or after it."""
    return with_columns(
        articles,
        role=f"""CASE WHEN (hand_label IN {LABELS}) IS NOT TRUE THEN 'unlabelled'
                      WHEN to_date(ts) < DATE '{test_start}' THEN 'train'
                      ELSE 'test' END""",
    )


def fit_token_weights(labelled: DataFrame) -> DataFrame:
    """Fit a naive Bayes classifier for `hand_label` from `full_text` in a single counting pass.

    Returns a weight table for `scoring.token_weight_scorer`: each token's smoothed log-likelihood
    per class, plus a row with a null `token` holding the class log priors.
    """
    class_counts = alias_columns(
        **{label: f"count_if(hand_label = '{label}') + 1" for label in LABELS}
    )
    tokens = labelled.select("hand_label", F.explode(words("full_text")).alias("token"))
    counts = checkpointed(tokens.groupBy("token").agg(*class_counts))
    totals = counts.agg(
        *alias_columns(**{label: f"coalesce(sum({label}), 1)" for label in LABELS})
    ).first()
    weights = counts.selectExpr(
        "token", *(f"ln({label} / {totals[label]}) AS w_{label}" for label in LABELS)
    )
    priors = labelled.agg(*class_counts).selectExpr(
        "string(NULL) AS token",
        *(f"ln({label} / ({' + '.join(LABELS)})) AS w_{label}" for label in LABELS),
    )
    return weights.unionByName(priors)


def label_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the scorer's accuracy against the hand labels for the train and test splits."""
    metrics = alias_columns(
        articles="count(*)", accuracy="avg(int(label = hand_label))"
    )
    return scored.filter("role != 'unlabelled'").groupBy("role").agg(*metrics)
