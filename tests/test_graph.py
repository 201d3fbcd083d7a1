"""Tests for degrees, transition probabilities and data quality reports on small graphs with irregular rows."""

import logging
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rankloom.operators import graph, profiling, skew, weight_sets
from tests.helpers import (
    EQUAL_WEIGHTS,
    SAMPLE_EDGES,
    SAMPLE_VERTICES,
    collect_by_id,
    collect_sorted,
    make_skewed_edges,
    table,
)

WEIGHTS = {"1": 0.8, "2": 0.2}


@pytest.fixture(params=["repeated rows", "collapsed"])
def edges(request, spark):
    edges_df = table(spark, "typed_edges", SAMPLE_EDGES)
    return graph.collapse_edges(edges_df) if request.param == "collapsed" else edges_df


@pytest.fixture
def vertices(spark):
    return table(spark, "graph_vertices", SAMPLE_VERTICES)


def test_profiles_are_nested_pairs_and_empty_for_dangling_vertices(edges, vertices):
    profiles = collect_by_id(graph.vertices_with_profiles(edges, vertices), "profile")
    assert (profiles[1], profiles[5], profiles[4], profiles[6]) == (
        [("1", 2), ("2", 1)],
        [("2", 1)],
        [],
        [],
    )


def test_profiles_are_in_code_point_order(spark):
    edge_types = ["\U0001f600", "\uff12", "2", "10", "1 ", "1", "01"]
    profiles_df = graph.degree_profiles(
        table(spark, "typed_edges", [(1, 2, t) for t in edge_types])
    )
    assert profiles_df.select(graph.format_profile()).first()[0] == ",".join(
        f"{t}:1" for t in sorted(edge_types)
    )


def test_out_weight_defaults_to_one_without_out_edges(edges, vertices):
    expected = {1: 1.8, 2: 1.0, 3: 1.0, 4: 1.0, 5: 0.2, 6: 1.0}
    assert collect_by_id(
        graph.out_weights(edges, vertices, WEIGHTS), "out_weight"
    ) == pytest.approx(expected)


def test_transitions_are_zero_when_all_out_edges_have_zero_weight(edges):
    probabilities = {
        (src, dst): p
        for src, dst, *_, p in graph.with_transition_probabilities(
            edges, {"1": 3, "2": 0}
        ).collect()
    }
    assert probabilities == {
        (1, 2): 0.5,
        (1, 3): 0,
        (2, 3): 1,
        (2, 4): 0,
        (3, 1): 1,
        (3, 3): 0,
        (5, 1): 0,
    }


def test_transitions_reject_missing_and_invalid_weights(edges):
    with pytest.raises(PySparkException, match="no weight for edge type '2'"):
        graph.with_transition_probabilities(edges, {"1": 1.0})
    with pytest.raises(ValueError, match="finite"):
        graph.with_transition_probabilities(edges, {"1": 1.0, "2": -1.0})


def test_skew_join_produces_same_transitions_as_default_join(spark, monkeypatch):
    edges_df = table(spark, "typed_edges", make_skewed_edges())
    expected = collect_sorted(
        graph.with_transition_probabilities(edges_df, EQUAL_WEIGHTS)
    )
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
    assert (
        collect_sorted(graph.with_transition_probabilities(edges_df, EQUAL_WEIGHTS))
        == expected
    )
    assert len(expected) == edges_df.count()


def test_unweighted_types_are_reported(spark):
    edges_df = table(
        spark,
        "typed_edges",
        [(1, 2, "1"), (1, 2, None), (1, 2, ""), (1, 2, "01"), (None, 2, "x")] * 2,
    )
    assert collect_sorted(graph.unweighted_types(edges_df, ["1"])) == [
        (None, 2),
        ("", 2),
        ("01", 2),
    ]


def test_integrity_report_counts_each_data_quality_issue(spark):
    edges = [
        (1, 1, "1"),
        (1, 1, "1"),
        (1, 2, "1"),
        (None, 3, "1"),
        (3, None, None),
        (4, 1, "x"),
        (4, 1, None),
    ]
    vertices = [
        (1, 1.0),
        (1, 2.0),
        (3, math.nan),
        (3, math.inf),
        (4, 5.0),
        (None, 1.0),
        (None, 2.0),
    ]
    report_df = profiling.integrity_report(
        table(spark, "typed_edges", edges),
        table(spark, "graph_vertices", vertices),
        ["1"],
    )
    assert dict(report_df.collect()) == {
        "edge_rows": 7,
        "null_endpoint": 2,
        "unweighted_type": 2,
        "self_loops": 2,
        "repeated_edges": 1,
        "vertex_rows": 7,
        "null_id": 2,
        "repeated_ids": 2,
        "conflicting_ranks": 1,
        "unlabelled_ids": 1,
        "isolated_ids": 2,
        "unlisted_ids": 1,
        "dead_ends": 1,
    }


def test_reports_return_zero_counts_for_empty_tables(spark):
    edges_df = table(spark, "typed_edges", [])
    vertices_df = table(spark, "graph_vertices", [])
    assert [
        row.n
        for row in profiling.integrity_report(edges_df, vertices_df, ["1"]).collect()
    ] == [0] * 13
    assert collect_sorted(profiling.type_overlap(edges_df, ["2", "10"])) == [
        ("10", "2", 0, 0, 0)
    ]


def test_reach_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    edges_df = spark.range(0, 200_000, 1, 4).selectExpr(
        "id % 60000 AS src", "id DIV 2 AS dst", "'1' AS edge_type"
    )
    baseline = profiling.type_reach(edges_df).first()
    with_duplicates = profiling.type_reach(
        edges_df.union(edges_df).repartition(3, col("dst"))
    ).first()
    assert baseline[2:] == pytest.approx((60_000, 100_000, 200_000), rel=0.05)
    assert (with_duplicates.edges, with_duplicates[2:]) == (400_000, baseline[2:])


def test_weight_sets_are_validated_and_invalid_sets_logged(spark, edges, caplog):
    weights_by_set = {
        "a": {"1": 2.0, "2": 0.0, "9": -1.0},
        "A": {"1": math.nan, "2": 1.0},
        "b": {"1": 1.0},
    }
    rows = [
        (name, *entry)
        for name, weights in weights_by_set.items()
        for entry in weights.items()
    ]
    sets_df = table(spark, "weight_sets", rows)
    counts_df = weight_sets.count_edges_by_type(edges)
    with caplog.at_level(logging.WARNING):
        assert weight_sets.collect_usable_weight_sets(sets_df, ["1", "2"]) == {
            "a": {"1": 2.0, "2": 0.0}
        }
    assert "'A'" in caplog.text and "'b'" in caplog.text
    assert collect_sorted(weight_sets.find_missing_types(sets_df, counts_df)) == [
        ("b", "2", 4)
    ]
    assert collect_sorted(
        weight_sets.check_weight_sets(sets_df, counts_df, ["1", "2"])
    ) == [
        ("A", 1, 0, 0, 0, False),
        ("a", 1, 0, 0, 1, True),
        ("b", 0, 1, 4, 0, False),
    ]
