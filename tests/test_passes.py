"""Tests that evaluating candidates in multiple passes gives the same results as a single pass."""

from pathlib import Path

import numpy as np
from rankloom.operators import metrics, pagerank
from tests.helpers import executed_plan, collect_sorted, table

CANDIDATES = [{"1": 1, "2": 4}, {"1": 4, "2": 1}, {"1": 1, "2": 1}]


def test_positions_are_shuffled_before_pivot(spark):
    rankings = spark.range(0, 6, 1, 2).selectExpr(
        "id % 2 AS id", "int(id DIV 2) AS scenario", "id * id AS position"
    )
    spread = metrics.position_spread(rankings, 2)
    assert executed_plan(spread).index("partial_max") < executed_plan(spread).index(
        "Exchange"
    )
    assert collect_sorted(spread) == [(0, 0, 0, 16, 2), (1, 1, 1, 25, 2)]
