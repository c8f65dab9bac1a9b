"""Column helpers for operators implemented as a single SQL expression."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per loop iteration in `func`."""
    return F.transform(F.array(value), func)[0]


def collection_literal(value: object, data_type: str) -> Column:
    """Build a large array or map as one constant-folded literal, avoiding a call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def first_matching_label(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for condition, label in cases:
        case_expr = case_expr.when(condition, label)
    return case_expr
