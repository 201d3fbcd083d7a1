"""Personalized PageRank and a fixed-point solver with optional warm start."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from rankloom.functions.columns import label_sort_order
from rankloom.functions.weights import Weights
from rankloom.operators.layout import LinkGraph
from rankloom.operators.lineage import materialize
from rankloom.operators.ordering import with_row_numbers
from rankloom.operators.pagerank import (
    DEFAULT_RESET_PROB,
    Scenario,
    compute_link_shares,
    propagate,
)


def select_top_labelled(graph: LinkGraph, count: int) -> DataFrame:
    """Return the ``id`` of the top ``count`` vertices by true rank. ``count`` may scale with the graph size."""
    numbered = with_row_numbers(graph.labelled(), label_sort_order(), "true_place")
    return numbered.filter(col("true_place") <= count).select("id")


def personalized_pagerank(
    graph: LinkGraph, scenario: Scenario, sources: DataFrame
) -> DataFrame:
    """Run PageRank seeded only at the vertices whose ``id`` is in ``sources``. Returns ``(id, is_source, score)``."""
    joined = graph.vertices.join(
        sources.select("id", lit(True).alias("chosen")).distinct(), "id", "left"
    )
    source_flags = joined.select("id", col("chosen").isNotNull().alias("is_source"))
    seed = when(col("is_source"), scenario.reset_prob).otherwise(0.0)
    state = propagate(
        graph, [scenario], start=_build_state(source_flags, score=seed, pending=seed)
    ).state
    return source_flags.join(state, "id").select(
        "id", "is_source", col("score_0").alias("score")
    )


def solve_fixed_point(
    graph: LinkGraph,
    weights: Weights,
    reset_prob: float = DEFAULT_RESET_PROB,
    accuracy: float = 1e-3,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Solve ``x = reset_prob + damping * P'x`` to within a relative ``accuracy`` at every vertex.

    Returns ``(id, score)``. Pass ``previous`` scores, e.g. from before an edge update, to warm-start the solver.
    Only their residual on this graph is propagated, which takes fewer rounds and touches fewer vertices.

    The error bound holds because the system is linear with non-negative coefficients: if each vertex's total unsent
    residual is at most ``accuracy * reset_prob``, each score's relative error is at most ``accuracy``. A tenth of
    that error budget covers increments below the send threshold, and the rest covers those pending at termination.
    """
    if not (0 < accuracy < 1 and 0 < reset_prob < 1):
        raise ValueError(
            "accuracy and reset probability must lie strictly between 0 and 1"
        )
    error_budget = accuracy * reset_prob
    initial_state, mass = None, graph.vertex_count
    if previous is not None:
        initial_state = _build_warm_start_state(
            graph, Scenario(weights, reset_prob=reset_prob), previous
        )
        mass += 2 * (previous.agg(F.sum(F.abs("score"))).first()[0] or 0)
    # The sum of all increments decays by the damping factor each round, which bounds the number of rounds.
    max_rounds = 1 + math.ceil(
        math.log(0.9 * error_budget / max(mass, 1), 1 - reset_prob)
    )
    scenario = Scenario(weights, 0.1 * error_budget / max_rounds, reset_prob)
    result = propagate(
        graph,
        [scenario],
        start=initial_state,
        max_rounds=max_rounds,
        settled_below=0.9 * error_budget,
    )
    return result.state.select("id", col("score_0").alias("score"))


def _build_warm_start_state(
    graph: LinkGraph, scenario: Scenario, previous: DataFrame
) -> DataFrame:
    """Apply one PageRank iteration to the previous scores and use the residual as the pending increment."""
    estimates = previous.select(col("id").alias("src"), col("score").alias("guess"))
    inflow = _compute_inflow(graph, scenario, estimates)
    joined = graph.vertices.join(inflow, "id", "left").join(
        estimates.withColumnRenamed("src", "id"), "id", "left"
    )
    score = scenario.reset_prob + scenario.damping * coalesce("inflow", lit(0.0))
    return _build_state(
        joined, score=score, pending=score - coalesce("guess", lit(0.0))
    )


def _compute_inflow(
    graph: LinkGraph, scenario: Scenario, estimates: DataFrame
) -> DataFrame:
    """Propagate each ``src``'s full ``guess`` and return ``(id, inflow)``. Takes a single hop on a tiled graph."""
    if (tiled := graph.tiled) is None:
        messages = compute_link_shares(graph, [scenario]).join_sources(estimates).rows()
        return messages.groupBy(col("dst").alias("id")).agg(
            F.sum(col("guess") * col("share_0")).alias("inflow")
        )
    undamped_rule = scenario.sending(graph.edge_types)._replace(
        smallest=0.0, damping=1.0
    )
    with graph.pinned():
        packets = tiled.grid.by_block(
            tiled.packets(estimates.withColumnRenamed("src", "id"), {0: ["guess"]})
        )
        received = tiled.hop(packets.drop("step"), [undamped_rule]).withColumn(
            "step", lit(0)
        )
        return materialize(
            tiled.vertex_rows(received, {0: ["inflow"]}), free_shuffles=True
        )


def _build_state(vertices: DataFrame, score: Column, pending: Column) -> DataFrame:
    return vertices.select("id", score.alias("score_0"), pending.alias("pending_0"))
