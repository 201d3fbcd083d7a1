"""Tests for PageRank on tiled links, checked against NumPy and the row-based implementation."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rankloom.operators import layout, tiles
from rankloom.operators import pagerank as pagerank_module
from rankloom.operators.graph import collapse_edges, vertices_with_degree_stats
from rankloom.operators.layout import prepare_graph, restore_graph
from rankloom.operators.lineage import to_planner_session
from rankloom.operators.pagerank import Scenario, pagerank, pagerank_many, propagate
from rankloom.sources.tables import create_small_df
from tests.brute_force import DenseGraph
from tests.helpers import (
    EQUAL_WEIGHTS,
    SAMPLE_EDGES,
    SAMPLE_VERTICES,
    collect_by_id,
    executed_plan,
    make_graph,
    collect_sorted,
    make_skewed_edges,
    table,
)


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(layout, "MIN_TILED_LINKS", 1)
    monkeypatch.setattr(tiles, "BLOCK_VERTICES", 20)


def assert_close_rows(actual, expected):
    assert actual.columns == expected.columns
    assert collect_sorted(actual) == [
        pytest.approx(row, rel=1e-12) for row in collect_sorted(expected)
    ]


def test_tiled_scores_match_numpy_for_each_scenario_on_skewed_graph(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_TARGET_LINKS", 100)
    edges = make_skewed_edges() + [(5, 6, "1")] * 300
    vertices = [(-(2**63), 1.0)]
    graph = make_graph(spark, edges, vertices)
    dense = DenseGraph.of(edges, vertices)
    candidates = [
        EQUAL_WEIGHTS,
        {"1": 1, "2": 0},
        {"1": 0, "2": 0},
        {"1": 1e-310, "2": 1},
    ]
    scores = pagerank_many(
        graph, [Scenario(weights, 0.1, 0.5) for weights in candidates]
    )
    for index, weights in enumerate(candidates):
        expected = dense.keyed(dense.scores(weights, tol=0.1, reset_prob=0.5))
        assert collect_by_id(
            scores.filter(col("scenario") == index), "score"
        ) == pytest.approx(expected, rel=1e-12)


def test_tiled_matches_row_based_when_resuming_from_negative_increments(
    spark, monkeypatch
):
    monkeypatch.setattr(pagerank_module, "MAX_ROUNDS_PER_CHECKPOINT", 2)
    graph = make_graph(spark, SAMPLE_EDGES, SAMPLE_VERTICES)
    initial_state = graph.vertices.selectExpr(
        "id", "1D AS score_0", "0.3D * id - 1 AS pending_0"
    )
    tiled, row_based = (
        propagate(
            variant,
            [Scenario(EQUAL_WEIGHTS)],
            start=initial_state,
            max_rounds=3,
            keep_increments=True,
        )
        for variant in (graph, replace(graph, tiled=None))
    )
    assert (
        (tiled.rounds, tiled.finished)
        == (row_based.rounds, row_based.finished)
        == (3, False)
    )
    assert_close_rows(tiled.state, row_based.state)
    assert_close_rows(tiled.increments, row_based.increments)


def test_tiles_support_versions_and_struct_ids(spark):
    rows = [("a", "b", "1", 1, 0), ("a", "c", "1", 3, 2**40), ("c", "d", "1", 0, 1)]
    edges = create_small_df(
        spark,
        rows,
        "src string, dst string, edge_type string, before bigint, after bigint",
    )
    edges = edges.withColumns(
        {endpoint: struct(col(endpoint).alias("name")) for endpoint in ("src", "dst")}
    )
    graph = prepare_graph(edges, None, ["1"], versions=["before", "after"])
    run = propagate(
        graph,
        [Scenario({"1": 1}, 0.1, version=version) for version in ("before", "after")],
    )
    expected = [
        ("a", 0.15, 0.15),
        ("b", 0.181875, 0.15),
        ("c", 0.245625, 0.2775),
        ("d", 0.15, 0.385875),
    ]
    assert collect_sorted(run.state, "id.name", "score_0", "score_1") == [
        pytest.approx(row) for row in expected
    ]
    assert (run.rounds, run.finished) == (2, True)
    assert (
        collect_sorted(
            pagerank_many(graph, [Scenario({"1": 1}, 0.15, version="after")]), "score"
        )
        == [(0.15,)] * 3
    )


def test_restored_graph_is_tiled_using_stored_degree_stats(spark):
    links = collapse_edges(table(spark, "typed_edges", SAMPLE_EDGES))
    graph = restore_graph(
        links,
        vertices_with_degree_stats(
            links, table(spark, "graph_vertices", SAMPLE_VERTICES)
        ),
        EQUAL_WEIGHTS,
    )
    dense = DenseGraph.of(SAMPLE_EDGES, SAMPLE_VERTICES)
    assert graph.tiled is not None
    assert collect_by_id(pagerank(graph, EQUAL_WEIGHTS, 0.1), "score") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS, tol=0.1))
    )


def test_hop_shuffles_bounded_packets_per_block_and_no_links(spark, monkeypatch):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 300)
    edges = make_skewed_edges(vertex_count=1000)
    plans = []
    cut_plan = tiles.cut_plan
    graph = make_graph(spark, edges)
    scenario = Scenario(EQUAL_WEIGHTS)

    def record_plan(packets):
        plans.append(executed_plan(to_planner_session(packets)))
        assert packets.count() <= graph.tiled.grid.blocks * graph.tiled.grid.rows
        return cut_plan(packets)

    monkeypatch.setattr(tiles, "cut_plan", record_plan)
    tiled, row_based = (
        propagate(variant, [scenario], max_rounds=2)
        for variant in (graph, replace(graph, tiled=None))
    )
    assert (
        graph.placed.sliced is not None and len(re.findall("Exchange", plans[-1])) == 2
    )
    assert_close_rows(tiled.state, row_based.state)


@pytest.mark.parametrize(
    ("vertices", "widths"),
    [(300_000, [24]), (3_000_000, [8] * 3), (30_000_000, [4] * 6)],
)
def test_scenarios_per_pass_decrease_as_graph_grows(spark, vertices, widths):
    graph = replace(make_graph(spark, SAMPLE_EDGES), vertex_count=vertices)
    scenarios = [Scenario({"1": 1, "2": weight}) for weight in range(24)]
    assert [
        len(columns) for columns in pagerank_module.split_into_passes(graph, scenarios)
    ] == widths


@pytest.fixture
def links_read(monkeypatch):
    """Record the number of input links for each batch of hops."""
    counts = []
    add_receipts = tiles.TiledLinks.add_receipts

    def record_link_count(links, *args):
        counts.append(links.tiles.agg(F.sum("size")).first()[0])
        return add_receipts(links, *args)

    monkeypatch.setattr(tiles.TiledLinks, "add_receipts", record_link_count)
    monkeypatch.setattr(pagerank_module, "MAX_ROUNDS_PER_CHECKPOINT", 3)
    return counts


def test_late_hops_read_only_packed_cycle_links(spark, links_read):
    edges = [
        (0, 1, "1"),
        (1, 2, "2"),
        (2, 0, "1"),
        *((leaf, 0, "1") for leaf in range(3, 15)),
    ]
    dense = DenseGraph.of(edges)
    scores = pagerank(make_graph(spark, edges), EQUAL_WEIGHTS, 0.1, 0.5)
    assert collect_by_id(scores, "score") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS, tol=0.1, reset_prob=0.5))
    )
    assert links_read[:2] == [len(edges), 3]


def test_reactivated_vertex_propagates_over_all_tiles(spark, links_read):
    edges = [
        *((src, src + 1, "1") for src in range(7)),
        *((leaf, 0, "2") for leaf in range(8, 108)),
    ]
    dense = DenseGraph.of(edges)
    run = propagate(
        make_graph(spark, edges), [Scenario(EQUAL_WEIGHTS, 0.14)], keep_increments=True
    )
    expected = pytest.approx(dense.keyed(dense.scores(EQUAL_WEIGHTS, tol=0.14)))
    assert collect_by_id(run.state, "score_0") == expected
    assert (
        collect_by_id(
            run.increments.groupBy("id").agg(F.sum("pending_0").alias("score")), "score"
        )
        == expected
    )
    assert links_read[:3] == [len(edges), 2, len(edges)] and run.rounds == 8


@pytest.mark.parametrize(
    ("most_bands", "tol", "keep_increments"), [(2, 0.01, False), (8, 0.1, True)]
)
def test_bands_share_one_copy_of_increments(
    spark, monkeypatch, most_bands, tol, keep_increments
):
    monkeypatch.setattr(tiles, "MIN_BANDED_LINKS", 1)
    monkeypatch.setattr(tiles, "MAX_BANDS", most_bands)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(pagerank_module, "MAX_ROUNDS_PER_CHECKPOINT", 3)
    edges = [
        (0, 1, "1"),
        (1, 2, "2"),
        (2, 0, "1"),
        (2, 3, "2"),
        *((leaf, leaf % 3, "1") for leaf in range(4, 150)),
    ]
    graph = make_graph(spark, edges)
    dense = DenseGraph.of(edges)
    run = propagate(
        graph, [Scenario(EQUAL_WEIGHTS, tol, 0.5)], keep_increments=keep_increments
    )
    assert collect_by_id(run.state, "score_0") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS, tol=tol, reset_prob=0.5))
    )
    grid = graph.tiled.grid
    packets = graph.tiled.even_packets([1.0], [tiles.PENDING])
    assert grid.columns == 4 and grid.along_rows(packets).count() == grid.blocks * max(
        4 // most_bands, 1
    )


def test_stacked_tiles_shuffle_one_partial_sum_per_task_not_per_row(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_ROW_VERTICES", 45)
    monkeypatch.setattr(tiles, "MIN_BANDED_LINKS", 1)
    monkeypatch.setattr(tiles, "MAX_BANDS", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(pagerank_module, "MAX_ROUNDS_PER_CHECKPOINT", 2)
    edges = [
        (0, 1, "1"),
        (1, 2, "2"),
        (2, 0, "1"),
        (2, 3, "2"),
        *((leaf, leaf % 3, "1") for leaf in range(4, 150)),
    ]
    graph = make_graph(spark, edges)
    dense = DenseGraph.of(edges)
    grid = graph.tiled.grid
    packets = graph.tiled.even_packets([1.0], [tiles.PENDING]).drop("step")
    with graph.pinned():
        received = graph.tiled.hop(
            grid.by_block(packets), [Scenario(EQUAL_WEIGHTS).sending(graph.edge_types)]
        )
    assert grid.rows == 4 and set(
        collect_sorted(received.groupBy("block").count(), "count")
    ) == {(2,)}
    assert collect_by_id(pagerank(graph, EQUAL_WEIGHTS), "score") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS)), rel=1e-12
    )
