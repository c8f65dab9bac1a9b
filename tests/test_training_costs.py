"""Per-symbol training must avoid redundant copies and evaluations. All data is synthetic."""

import numpy as np
import pyarrow as pa

from tests.support import day
from tickertone.operators import training


def test_sort_by_date_does_not_copy_sorted_input():
    table = pa.table(
        {"date": [day(0), day(1), day(2)], "features": [[0.0], [1.0], [2.0]]}
    )
    assert training.sort_by_date(table) is table
    assert training.sort_by_date(table.take([1, 2, 0])) == table
