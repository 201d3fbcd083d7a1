"""Tests for PageRank on graphs with known scores, and on skewed graphs against a NumPy reference."""

import math
import re
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from rankloom.operators import layout
from rankloom.operators import pagerank as pagerank_module
from rankloom.operators.layout import prepare_graph
from rankloom.operators.lineage import to_planner_session
from rankloom.operators.pagerank import (
    Scenario,
    link_transitions,
    pagerank,
    pagerank_many,
    propagate,
    split_into_passes,
)
from rankloom.operators.seeded import solve_fixed_point, personalized_pagerank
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
)

CYCLE = [(1, 2, "1"), (2, 1, "1")]


def scores_by_scenario(scores):
    grouped = {}
    for scenario, _, score in collect_sorted(scores, "scenario", "id", "score"):
        grouped.setdefault(scenario, []).append(score)
    return list(grouped.values())


def test_scenarios_in_one_pass_are_scored_independently(six):
    cycle_score = 1 - 0.85**18
    cases = [
        (Scenario(EQUAL_WEIGHTS), [0.690329948, 0.534054960, 0.976002465, 0.371145038]),
        (
            Scenario({"1": 0.8, "2": 0.2}),
            [0.931780881, 0.847796459, 0.965265557, 0.291117695],
        ),
        (
            Scenario({"1": 8, "2": 2, "unused": 5}),
            [0.931780881, 0.847796459, 0.965265557, 0.291117695],
        ),
        (
            Scenario({"1": 0.2, "2": 0.8}),
            [0.526543931, 0.291878113, 1.473718774, 0.325147297],
        ),
        (Scenario({"1": 1, "2": 0}), [cycle_score, cycle_score, cycle_score, 0.15]),
        (Scenario({"1": 0, "2": 0}), [0.15] * 4),
        (Scenario(EQUAL_WEIGHTS, tol=0.15), [0.15] * 4),
    ]
    scores = scores_by_scenario(pagerank_many(six, [scenario for scenario, _ in cases]))
    assert scores == [
        pytest.approx([*connected_scores, 0.15, 0.15], abs=1e-9)
        for _, connected_scores in cases
    ]


def test_scenario_indices_are_preserved_across_passes(six, monkeypatch):
    monkeypatch.setattr(pagerank_module, "MAX_SCENARIOS_PER_PASS", 2)
    weights = [
        {"1": 1, "2": 1},
        {"1": 1, "2": 3},
        {"1": 3, "2": 1},
        {"1": 0.1, "2": 0.3},
    ]
    scenarios = [Scenario(w, tol=0.1, reset_prob=0.3) for w in weights]
    assert split_into_passes(six, scenarios) == [[[0], [2]], [[1, 3]]]
    dense = DenseGraph.of(SAMPLE_EDGES, SAMPLE_VERTICES)
    expected = [
        pytest.approx(dense.scores(w, tol=0.1, reset_prob=0.3).tolist())
        for w in weights
    ]
    assert scores_by_scenario(pagerank_many(six, scenarios)) == expected


def test_chain_propagates_each_increment_once_and_drops_it_at_sink(spark):
    run = propagate(
        make_graph(spark, [(1, 2, "1"), (2, 3, "1")]), [Scenario(EQUAL_WEIGHTS)]
    )
    assert (run.rounds, run.finished) == (2, True)
    assert collect_by_id(run.state, "score_0") == pytest.approx(
        {1: 0.15, 2: 0.2775, 3: 0.385875}
    )


@pytest.mark.parametrize(
    ("max_rounds", "rounds", "finished"), [(math.inf, 17, True), (3, 3, False)]
)
def test_cycle_stops_at_tolerance_or_max_rounds(spark, max_rounds, rounds, finished):
    run = propagate(
        make_graph(spark, CYCLE), [Scenario(EQUAL_WEIGHTS)], max_rounds=max_rounds
    )
    assert (run.rounds, run.finished) == (rounds, finished)
    assert list(collect_by_id(run.state, "score_0").values()) == pytest.approx(
        [1 - 0.85 ** (rounds + 1)] * 2
    )


def test_increments_below_tolerance_are_accumulated_but_not_propagated(spark):
    edges = [
        edge
        for middle in range(2, 22)
        for edge in [(1, middle, "1"), (middle, 22, "1")]
    ]
    coarse, fine = scores_by_scenario(
        pagerank_many(
            make_graph(spark, edges),
            [Scenario(EQUAL_WEIGHTS), Scenario(EQUAL_WEIGHTS, 0.001)],
        )
    )
    assert coarse == pytest.approx([0.15, *[0.156375] * 20, 2.7])
    assert fine[-1] == pytest.approx(2.808375)


def test_increment_within_rounding_error_of_tolerance_is_not_propagated(spark):
    assert 0.1 * 0.9 > 0.09
    scores = pagerank(make_graph(spark, CYCLE), EQUAL_WEIGHTS, tol=0.09, reset_prob=0.1)
    assert collect_by_id(scores, "score") == pytest.approx({1: 0.19, 2: 0.19})


def test_vertices_are_union_of_vertex_list_and_edge_endpoints(spark):
    max_long = 2**63 - 1
    edges = [(-max_long, max_long, "1"), (None, 5, "1"), (6, None, "2")]
    vertices = [
        (max_long, 3.0),
        (max_long, 1.0),
        (max_long, -math.inf),
        (7, math.nan),
        (None, 2.0),
    ]
    expected = [
        (-max_long, 0.15, None),
        (7, 0.15, None),
        (max_long, pytest.approx(0.2775), 1.0),
    ]
    assert (
        collect_sorted(pagerank(make_graph(spark, edges, vertices), EQUAL_WEIGHTS))
        == expected
    )


@pytest.mark.parametrize("vertices", [[], [(2, 1.0), (1, None)]])
def test_graph_without_edges(spark, vertices):
    assert collect_by_id(
        pagerank(make_graph(spark, [], vertices), EQUAL_WEIGHTS), "score"
    ) == {vertex: 0.15 for vertex, _ in vertices}


def test_supports_string_ids(spark):
    edges = create_small_df(
        spark, [("b", "a", "1")], "src string, dst string, edge_type string"
    )
    scores = pagerank(prepare_graph(edges, None, ["1"]), EQUAL_WEIGHTS)
    assert collect_by_id(scores, "score") == pytest.approx({"a": 0.2775, "b": 0.15})


def test_versions_have_their_own_edges_and_vertices(spark):
    rows = [(1, 2, "1", 1, 1), (1, 2, "1", 0, -3), (1, 3, "1", 0, 2), (1, 4, "1", 1, 1)]
    edges = create_small_df(
        spark,
        rows,
        "src bigint, dst bigint, edge_type string, before bigint, after bigint",
    )
    graph = prepare_graph(edges, None, ["1"], versions=["before", "after"])
    scores = pagerank_many(
        graph, [Scenario({"1": 1}, version=version) for version in ("before", "after")]
    )
    expected = [
        (0, 1, 0.15),
        (0, 2, 0.21375),
        (0, 4, 0.21375),
        (1, 1, 0.15),
        (1, 3, 0.235),
        (1, 4, 0.1925),
    ]
    assert collect_sorted(scores, "scenario", "id", "score") == [
        pytest.approx(row) for row in expected
    ]


def test_missing_weight_error_reports_edge_type(spark, six):
    with pytest.raises(PySparkException, match="no weight for edge type '01'"):
        make_graph(spark, [(1, 2, "1"), (2, 1, "01")])
    with pytest.raises(ValueError, match=r"no weight for edge types \['2'\]"):
        pagerank(six, {"1": 1.0})


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": {}},
        {"weights": {"1": -0.1}},
        {"weights": {"1": math.nan}},
        {"weights": {"1": math.inf}},
        {"tol": -0.01},
        {"tol": math.nan},
        {"reset_prob": 1},
        {"reset_prob": -0.1},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Scenario(**{"weights": EQUAL_WEIGHTS, **settings})


def test_transition_probabilities_are_per_parallel_edge(six):
    transitions = collect_sorted(
        link_transitions(six, {"1": 0.8, "2": 0.2}).filter("src = 1")
    )
    assert transitions == [
        (1, 2, "1", 2, pytest.approx(4 / 9)),
        (1, 3, "2", 1, pytest.approx(1 / 9)),
    ]


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_hub_is_split_across_partitions_without_changing_scores(
    spark, monkeypatch, id_type
):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 300)
    edges = make_skewed_edges(vertex_count=1000)
    edges_df = create_small_df(
        spark, edges, f"src {id_type}, dst {id_type}, edge_type string"
    )
    graph = prepare_graph(edges_df, spark.range(1), EQUAL_WEIGHTS)
    dense = DenseGraph.of(edges)
    assert collect_sorted(graph.placed.sliced.select("src").distinct()) == [(0,)]

    hub_link_counts = [
        n
        for _, n in graph.links.filter("src = 0")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert max(hub_link_counts) < sum(hub_link_counts) / 3
    assert collect_by_id(pagerank(graph, EQUAL_WEIGHTS), "score") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS))
    )


def test_pagerank_recovers_from_lost_shuffle_files_and_cache(spark, monkeypatch):
    graph = make_graph(spark, SAMPLE_EDGES, SAMPLE_VERTICES)
    materialize = pagerank_module.materialize

    def materialize_and_simulate_executor_loss(df):
        materialized_df = materialize(df)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().removeRdd(
                cached_rdd.id()
            )
        graph.links.rdd.cleanShuffleDependencies(blocking=True)
        return materialized_df

    monkeypatch.setattr(
        pagerank_module, "materialize", materialize_and_simulate_executor_loss
    )
    monkeypatch.setattr(pagerank_module, "MAX_VALUES_PER_CHECKPOINT", 10)
    assert collect_by_id(pagerank(graph, EQUAL_WEIGHTS), "score")[3] == pytest.approx(
        0.976002465
    )


def test_round_shuffles_only_aggregated_messages(six):
    state = propagate(six, [Scenario(EQUAL_WEIGHTS)], max_rounds=1).state
    with six.pinned():
        messages = six.placed.join_sources(state.withColumnRenamed("id", "src")).rows()
        plan = executed_plan(
            to_planner_session(messages.groupBy("dst").sum("pending_0"))
        )
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_sum"
    )


@pytest.fixture
def plans(spark, monkeypatch):
    """Record the executed plan at each PageRank checkpoint and assert that the caller's Spark config is unchanged."""
    recorded_plans = []
    original_conf = spark.conf.getAll

    def wrap_checkpoint(checkpoint):
        def record_plan(df):
            assert spark.conf.getAll == original_conf
            recorded_plans.append(executed_plan(to_planner_session(df)))
            return checkpoint(df)

        return record_plan

    for name in ("cut_plan", "materialize"):
        monkeypatch.setattr(
            pagerank_module, name, wrap_checkpoint(getattr(pagerank_module, name))
        )
    return recorded_plans


def test_pagerank_shuffles_once_per_round(six, plans):
    propagate(six, [Scenario(EQUAL_WEIGHTS), Scenario({"1": 1, "2": 4})], max_rounds=12)
    seed_shuffles = 1
    assert sum(plan.count("Exchange") for plan in plans) == seed_shuffles + 12


def test_only_hub_row_is_shuffled_twice(spark, monkeypatch, plans):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 300)
    graph = make_graph(spark, make_skewed_edges(vertex_count=1000))
    propagate(graph, [Scenario(EQUAL_WEIGHTS)], max_rounds=3)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", "".join(plans[-4:])
    )
    assert sorted("slice" in key for key in shuffle_keys) == [False] * 3 + [True] * 3
    assert collect_sorted(
        graph.vertices.selectExpr("id AS src").filter(graph.placed.slices.isNotNull())
    ) == [(0,)]


@pytest.fixture
def links_read(monkeypatch):
    """Record the number of input links for each batch of rounds."""
    counts = []
    run_rounds = pagerank_module._run_rounds

    def record_link_count(links, *args):
        counts.append(links.rows().count())
        return run_rounds(links, *args)

    monkeypatch.setattr(pagerank_module, "_run_rounds", record_link_count)
    return counts


def test_late_rounds_read_only_cycle_links_without_extra_shuffle(
    spark, links_read, plans
):
    edges = [
        (0, 1, "1"),
        (1, 2, "2"),
        (2, 0, "1"),
        *((leaf, 0, "1") for leaf in range(3, 15)),
    ]
    dense = DenseGraph.of(edges)
    run = propagate(make_graph(spark, edges), [Scenario(EQUAL_WEIGHTS)])
    assert collect_by_id(run.state, "score_0") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS))
    )
    assert links_read[:3] == [len(edges), 3, 3]
    assert not re.search(r"Exchange hashpartitioning\(src", "".join(plans))


def test_inactive_vertex_propagates_late_increment(spark, links_read):
    edges = [
        *((src, src + 1, "1") for src in range(18)),
        *((leaf, 0, "2") for leaf in range(19, 60)),
    ]
    edges += [(src, 99, "2") for src in range(18)]
    scenario = Scenario({"1": 50, "2": 1}, tol=0.14)
    dense = DenseGraph.of(edges)
    run = propagate(make_graph(spark, edges), [scenario], keep_increments=True)
    expected = pytest.approx(
        dense.keyed(dense.scores(scenario.weights, tol=scenario.tol))
    )
    assert collect_by_id(run.state, "score_0") == expected
    assert (
        collect_by_id(
            run.increments.groupBy("id").agg(F.sum("pending_0").alias("score")), "score"
        )
        == expected
    )
    assert [count == len(edges) for count in links_read] == [True, True, False, True]


def test_active_hub_keeps_its_slices(spark, monkeypatch, links_read):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 10)
    edges = [
        (0, 0, "1"),
        *((0, leaf, "2") for leaf in range(1, 60)),
        (60, 0, "1"),
        (61, 60, "1"),
    ]
    weights = {"1": 1000, "2": 1}
    graph = make_graph(spark, edges)
    dense = DenseGraph.of(edges)
    assert collect_by_id(pagerank(graph, weights), "score") == pytest.approx(
        dense.keyed(dense.scores(weights))
    )
    assert graph.placed.sliced is not None and links_read[:2] == [62, 60]


def test_many_scenarios_on_large_graph_checkpoint_every_round(six, links_read):
    scenarios = [Scenario({"1": 1, "2": weight}) for weight in range(1, 14)]
    propagate(replace(six, link_count=50_000_000), scenarios, max_rounds=2)
    assert len(links_read) == 2


def test_pagerank_does_not_sort_links_again(six, plans):
    propagate(six, [Scenario(EQUAL_WEIGHTS)], max_rounds=1)
    assert "Sort" not in "".join(plans)
    stored_rows = six.links.select(spark_partition_id(), "dst").collect()
    assert stored_rows == sorted(stored_rows)


def test_size_estimate_growth_per_round_is_bounded(spark):
    edges = [(0, 1, "1"), (1, 0, "1"), *((leaf, 0, "1") for leaf in range(2, 15))]
    run = propagate(make_graph(spark, edges), [Scenario(EQUAL_WEIGHTS)], max_rounds=30)
    statistics = run.state._jdf.queryExecution().optimizedPlan().stats().simpleString()
    exponent_match = re.search(r"E\+(\d+)", statistics)
    assert run.rounds == 30 and (
        exponent_match is None or int(exponent_match[1]) < 20 * run.rounds
    )


def test_messages_are_aggregated_once_per_round(six, plans):
    propagate(six, [Scenario(EQUAL_WEIGHTS)], max_rounds=3)
    assert plans[-1].count("InMemoryTableScan") == 3


def test_late_rounds_scale_task_count_to_active_links(spark, monkeypatch):
    monkeypatch.setattr(layout, "MIN_PARTITION_ROWS", 10)
    monkeypatch.setattr(layout, "MAX_PARTITION_ROWS", 20)
    edges = [(0, 1, "1"), (1, 0, "1"), *((2, leaf, "2") for leaf in range(3, 40))]
    graph = make_graph(spark, edges)
    dense = DenseGraph.of(edges)
    task_counts = []
    run_rounds = pagerank_module._run_rounds

    def record_task_count(links, *args):
        task_counts.append(links.rows().rdd.getNumPartitions())
        return run_rounds(links, *args)

    monkeypatch.setattr(pagerank_module, "_run_rounds", record_task_count)
    assert collect_by_id(pagerank(graph, EQUAL_WEIGHTS), "score") == pytest.approx(
        dense.keyed(dense.scores(EQUAL_WEIGHTS))
    )
    assert task_counts == [2 * graph.partitions, 2]


def test_links_are_checkpointed(six):
    assert six.links._jdf.logicalPlan().rdd().isCheckpointed()


def test_pagerank_does_not_leak_cache_or_config(spark, six):
    original_conf = spark.conf.getAll
    cached_rdd_count = len(spark.sparkContext._jsc.getPersistentRDDs())
    pagerank(six, EQUAL_WEIGHTS, tol=0.1)
    assert spark.conf.getAll == original_conf
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_count


def test_personalized_pagerank_scores_only_vertices_reachable_from_sources(spark):
    graph = make_graph(spark, [(1, 2, "1"), (2, 3, "1")])
    sources = create_small_df(spark, [(2,), (2,), (99,)], "id bigint")
    expected = [(1, False, 0.0), (2, True, 0.15), (3, False, pytest.approx(0.1275))]
    assert (
        collect_sorted(personalized_pagerank(graph, Scenario(EQUAL_WEIGHTS), sources))
        == expected
    )


def test_fixed_point_converges_from_poor_warm_start(spark, six):
    previous = create_small_df(
        spark, [(1, 40.0), (3, 0.0), (99, 5.0)], "id bigint, score double"
    )
    dense = DenseGraph.of(SAMPLE_EDGES, SAMPLE_VERTICES)
    exact = dense.keyed(dense.scores(EQUAL_WEIGHTS, tol=0, reset_prob=0.5))
    scores = solve_fixed_point(
        six, EQUAL_WEIGHTS, reset_prob=0.5, accuracy=1e-5, previous=previous
    )
    assert collect_by_id(scores, "score") == pytest.approx(exact, rel=1e-5)
