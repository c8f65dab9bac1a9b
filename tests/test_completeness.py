"""Test filtering incomplete rows without interpreted feature evaluation. All data is synthetic."""

import math
import re
import sys
from itertools import product

from tests.support import (
    INF,
    NAN,
    column,
    create_df,
    create_input_df,
    physical_plan,
    random_bars,
)
from tickertone.operators import indicators
from tickertone.operators.cleaning import drop_incomplete


def test_only_one_feature_expression_is_interpreted(spark):
    features_df = indicators.price_features(
        create_input_df(spark, "bars", random_bars("A", 23))
    )
    (interpreted_expr,) = re.findall(
        r"forall\(array\((.*?), lambdafunction", physical_plan(features_df)
    )
    assert interpreted_expr.count(" / ") == 1 and "SQRT" not in interpreted_expr


def test_drop_incomplete_keeps_only_finite_rows(spark):
    values = [None, NAN, INF, -INF, -0.0, 1.5, sys.float_info.max, -sys.float_info.max]
    rows = list(product(values, repeat=3))
    df = create_df(spark, place=range(len(rows)), **dict(zip("abc", zip(*rows))))
    for num_columns in (0, 1, 3):
        valid_mask = [
            all(x is not None and math.isfinite(x) for x in row[:num_columns])
            for row in rows
        ]
        actual_ids = column(
            drop_incomplete(df, ["a", "b", "c"][:num_columns]), "place", "place"
        )
        assert actual_ids == [
            row_id for row_id, is_valid in enumerate(valid_mask) if is_valid
        ]


def test_drop_incomplete_handles_wide_tables(spark):
    columns = {f"c{i}": [1.0, NAN if i == 700 else 2.0] for i in range(1000)}
    complete_df = drop_incomplete(create_df(spark, **columns), list(columns))
    assert complete_df.select("c0").collect() == [(1.0,)]
