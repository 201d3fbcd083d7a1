"""Tests for ranking score flows, with hand-computed expected values.

Vertex 1 contributes three quarters of its 0.1275 to vertex 2 and a quarter to vertex 3. Vertex 2 contributes its own
0.1275 to vertex 3, then 85% of the 0.095625 it received in the next iteration. Vertex 3 is a dangling vertex.
"""

import pytest
from rankloom.operators.metrics import position_spread
from rankloom.operators.pagerank import Scenario, propagate
from rankloom.sources.tables import create_small_df
from tests.helpers import make_graph, collect_sorted

SCENARIO = Scenario({"1": 3, "2": 1})
TO_TWO = 0.095625
TO_THREE = 0.031875
OWN = 0.1275
RELAYED = 0.08128125


@pytest.fixture(scope="module")
def triangle(spark):
    return make_graph(spark, [(1, 2, "1"), (1, 3, "2"), (2, 3, "1")])


def assert_rows(df, expected):
    assert collect_sorted(df) == [pytest.approx(row) for row in expected]


def test_position_spread_reports_first_scenario_with_largest_shift(spark):
    rankings = [[7, 8, 9, 6], [8, 7, 9, 6], [9, 7, 8, 6]]
    rows = [
        (scenario, vertex, position)
        for scenario, ranking in enumerate(rankings)
        for position, vertex in enumerate(ranking, 1)
    ]
    spread_df = position_spread(
        create_small_df(spark, rows, "scenario int, id bigint, position bigint"), 2
    )
    assert collect_sorted(spread_df) == [
        (6, 4, 4, 4, 0),
        (7, 1, 1, 2, 1),
        (8, 2, 1, 3, 1),
        (9, 3, 1, 3, 2),
    ]
