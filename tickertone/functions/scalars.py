"""Scalar column expressions for article text, symbols and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.functions.sql import double_literal

DECISION_THRESHOLD = 0.5
MAX_ROW_LOSS = 100.0


def full_text(
    title: str = "title", description: str = "description", missing_title: str = "nan"
) -> Column:
    """Concatenate the title and description, separated by a space.

    A null title defaults to 'nan', matching data exported from pandas, so an article without
    any text is still scored. Pass `missing_title=""` to treat it as blank.
    """
    return F.concat(
        F.coalesce(title, F.lit(missing_title)),
        F.lit(" "),
        F.coalesce(description, F.lit("")),
    )


def has_text(text: Column | str) -> Column:
    """Check whether the text contains any character other than Unicode whitespace."""
    return F.rlike(text, F.lit(r"\P{IsWhite_Space}"))


def words(text: str) -> Column:
    """Tokenize the text into lowercase words of consecutive ASCII letters.

    Other characters are replaced first, because some of them lowercase to an ASCII letter.
    """
    letters = f"regexp_replace({text}, '[^A-Za-z]+', ' ')"
    return F.expr(f"array_remove(split(lower({letters}), ' '), '')")


def polarity(label: str = "label", confidence: str = "confidence") -> Column:
    """Return the confidence for 'positive', its negation for 'negative', and 0 otherwise."""
    return F.expr(
        f"CASE {label} WHEN 'positive' THEN {confidence} "
        f"WHEN 'negative' THEN -{confidence} ELSE 0D END"
    )


def exchange_symbol(symbol: str = "symbol", suffix: str = ".NS") -> Column:
    """Append the exchange suffix to the symbol to match the format used by price vendors."""
    return F.concat(symbol, F.lit(suffix))


def threshold_prediction(
    prob: str = "prob", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Binarize the probability, predicting class 1 only if it is strictly above the threshold."""
    return F.expr(f"int({prob} > {double_literal(threshold)})")


def cross_entropy(prob: str = "prob", target: str = "target") -> Column:
    """Compute per-row log loss, capped to stay finite for fully confident wrong predictions."""
    true_class_prob = f"if({target} = 1, {prob}, 1 - {prob})"
    # `ln(0)` returns null, which `least` skips.
    return F.expr(f"least(0 - ln({true_class_prob}), {double_literal(MAX_ROW_LOSS)})")
