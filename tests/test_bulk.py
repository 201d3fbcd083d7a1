"""Test graphs bulk-loaded directly into tiles against the same graphs prepared with joins."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, lit

from rankloom.jobs import inputs
from rankloom.operators import layout, seeded, skew, tiles
from rankloom.operators.layout import prepare_graph
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.operators.pagerank import Scenario, propagate, ranked_graph
from rankloom.sources.tables import create_small_df
from tests.helpers import (
    EQUAL_WEIGHTS,
    SAMPLE_EDGES,
    SAMPLE_VERTICES,
    executed_plan,
    make_graph,
    collect_sorted,
    make_skewed_edges,
    table,
)


@pytest.fixture(autouse=True)
def placing(six, monkeypatch):
    """Force small tiles for all graphs except ``six`` and return a spy that records when links are partitioned by source."""
    monkeypatch.setattr(layout, "MIN_TILED_LINKS", 1)
    monkeypatch.setattr(tiles, "BLOCK_VERTICES", 20)
    monkeypatch.setattr(layout, "_stored", partition_spy := Mock(wraps=layout._stored))
    return partition_spy


def test_edges_are_aggregated_and_ranked_without_partitioning_by_source(
    spark, monkeypatch, placing
):
    rows = [
        (*edge, i % 4 - 1, None if i % 3 else 300)
        for i, edge in enumerate(make_skewed_edges())
    ]
    rows += [
        (-(2**63), 2**63 - 1, "1", 2**40, 0),
        (900, 901, "2", 1, 1),
        (900, 901, "2", -2, -1),
        (None, 5, "1", 1, 1),
    ]
    edges = create_small_df(
        spark, rows, "src bigint, dst bigint, edge_type string, old bigint, new bigint"
    )
    labels = [
        (1, 7.0),
        (1, 2.5),
        (1, None),
        (2, float("nan")),
        (2**53 + 1, -1.0),
        (None, 1.0),
    ]
    graph_args = (
        edges,
        table(spark, "graph_vertices", labels),
        EQUAL_WEIGHTS,
        ["old", "new"],
    )

    def collect_snapshot_and_state(graph):
        run = propagate(
            graph,
            [Scenario({"1": 3, "2": 1}, version=name) for name in ("old", "new")],
            max_rounds=2,
        )
        snapshot = (
            graph.vertices.dtypes,
            collect_sorted(graph.vertices),
            graph.links.dtypes,
            collect_sorted(graph.links),
        )
        return (*snapshot, graph.link_count, graph.labelled_count), collect_sorted(
            run.state
        )

    snapshot, state = collect_snapshot_and_state(prepare_graph(*graph_args))
    assert not placing.called
    monkeypatch.setattr(layout, "MIN_TILED_LINKS", 10**6)
    expected_snapshot, expected_state = collect_snapshot_and_state(
        prepare_graph(*graph_args)
    )
    assert snapshot == expected_snapshot and state == [
        pytest.approx(row, rel=1e-12) for row in expected_state
    ]


def test_input_vertices_are_kept_when_all_edges_cancel_out(spark):
    edges = table(spark, "typed_edges", [(1, 2, "1")]).withColumn(
        "copies", explode(lit([1, -1]))
    )
    graph = prepare_graph(
        edges, table(spark, "graph_vertices", [(2, 1.0)]), EQUAL_WEIGHTS
    )
    assert graph.tiled is None and collect_sorted(graph.vertices) == [
        (2, 1.0, 0, 0, True)
    ]


def test_lazily_partitioned_links_survive_temporary_checkpoint_cleanup(
    spark, six, placing
):
    graph = make_graph(spark, SAMPLE_EDGES, SAMPLE_VERTICES)
    with temporary_checkpoints():
        graph.placed.rows().count()
    assert (
        collect_sorted(graph.placed.rows()) == collect_sorted(six.links)
        and placing.call_count == 1
    )


def test_tiled_warm_start_matches_untiled_without_partitioning_by_source(
    spark, six, placing
):
    previous_scores = create_small_df(
        spark,
        [(1, 40.0), (2, -1e-14), (3, 0.0), (5, None), (99, 5.0)],
        "id bigint, score double",
    )
    graphs = make_graph(spark, SAMPLE_EDGES, SAMPLE_VERTICES), six
    tiled, untiled = (
        collect_sorted(
            seeded._build_warm_start_state(
                graph, Scenario(EQUAL_WEIGHTS), previous_scores
            )
        )
        for graph in graphs
    )
    assert (
        tiled == [pytest.approx(row, rel=1e-12) for row in untiled]
        and not placing.called
    )


def test_links_join_endpoint_scores_without_sorting(six, monkeypatch):
    ranked = ranked_graph(six, Scenario(EQUAL_WEIGHTS, 0.1))
    expected = collect_sorted(ranked.scored_links())
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 3)
    links = ranked.scored_links()
    assert "Sort" not in executed_plan(links) and collect_sorted(links) == expected


def test_edge_tables_are_not_aggregated_before_tiling(
    spark, six, store, tmp_path, monkeypatch
):
    table(spark, "typed_edges", [*SAMPLE_EDGES, (1, 2, "x")]).write.parquet(
        f"{tmp_path}/edges"
    )
    table(spark, "graph_vertices", SAMPLE_VERTICES).write.parquet(
        f"{tmp_path}/vertices"
    )
    input_counts = []
    original_deal_links = layout.deal_links
    monkeypatch.setattr(
        layout,
        "deal_links",
        lambda edges, *args: input_counts.append(edges.count())
        or original_deal_links(edges, *args),
    )
    graph = inputs.ParquetTables(f"{tmp_path}/vertices", f"{tmp_path}/edges").prepare(
        store, EQUAL_WEIGHTS
    )
    assert input_counts == [len(SAMPLE_EDGES)] and collect_sorted(
        graph.placed.rows()
    ) == collect_sorted(six.links)
    assert collect_sorted(store.read("unweighted_types")) == [("x", 1)]
