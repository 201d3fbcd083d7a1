"""Tests for tiled PageRank with fused tail rounds, checked against NumPy and hop-by-hop execution."""

from unittest.mock import Mock

import pytest

from rankloom.operators import layout, tail, tiles
from rankloom.operators import pagerank as pagerank_module
from rankloom.operators.pagerank import Scenario, propagate
from tests.brute_force import DenseGraph
from tests.helpers import EQUAL_WEIGHTS, collect_by_id, make_graph

RING = [
    (0, 1, "1"),
    (1, 2, "2"),
    (2, 0, "1"),
    *((leaf, 0, "1") for leaf in range(10, 70)),
]


@pytest.fixture(autouse=True)
def hops(monkeypatch):
    """Force small tiles and a short checkpoint interval, and record every hop."""
    calls, hop = [], tiles.TiledLinks.hop
    monkeypatch.setattr(layout, "MIN_TILED_LINKS", 1)
    monkeypatch.setattr(tiles, "BLOCK_VERTICES", 20)
    monkeypatch.setattr(pagerank_module, "MAX_ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        tiles.TiledLinks, "hop", lambda *args: calls.append(1) or hop(*args)
    )
    return calls


def run_and_verify(spark, edges, scenarios):
    dense = DenseGraph.of(edges)
    run = propagate(make_graph(spark, edges), scenarios)
    for i, scenario in enumerate(scenarios):
        expected = dense.keyed(
            dense.scores(
                scenario.weights, tol=scenario.tol, reset_prob=scenario.reset_prob
            )
        )
        assert collect_by_id(run.state, f"score_{i}") == pytest.approx(
            expected, rel=1e-12
        )
    assert run.finished
    return run


def test_long_tail_completes_in_one_hop(spark, hops):
    edges = [*RING, *((2, leaf, "2") for leaf in range(100, 160))]
    scenarios = [
        Scenario({"1": 1000, "2": 1}),
        Scenario({"1": 400, "2": 1}, 0.02, 0.3),
        Scenario({"1": 1, "2": 0}),
    ]
    assert run_and_verify(spark, edges, scenarios).rounds > 30 and len(hops) == 3


def test_vertex_activated_by_tail_is_added_to_core(spark, monkeypatch):
    leaf_edges = [(leaf, 0, "1") for leaf in range(10, 70)]
    sent_spy = Mock(wraps=tail._sent)
    monkeypatch.setattr(tail, "_sent", sent_spy)
    run = run_and_verify(
        spark,
        [(0, 1, "1"), (1, 2, "1"), (2, 3, "1"), *leaf_edges],
        [Scenario(EQUAL_WEIGHTS, 0.14)],
    )
    assert (run.rounds, sent_spy.call_count) == (4, 3)


def test_chain_falls_back_to_hops_after_max_attempts(spark):
    edges = [
        *((src, src + 1, "1") for src in range(5)),
        *((leaf, 0, "1") for leaf in range(10, 70)),
    ]
    assert run_and_verify(spark, edges, [Scenario(EQUAL_WEIGHTS, 0.14)]).rounds == 6


def test_core_over_link_limit_is_not_solved_in_single_task(spark, monkeypatch):
    monkeypatch.setattr(tail, "MAX_CORE_LINKS", 2)
    monkeypatch.setattr(tail, "_sent", Mock(side_effect=AssertionError))
    run_and_verify(spark, RING, [Scenario(EQUAL_WEIGHTS, 0.2, 0.5)])
