"""Rankings of the stored graph, ranking variants and score attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rankloom.functions.columns import score_sort_order, literal_at, type_weight
from rankloom.functions.weights import equal_weights
from rankloom.jobs.batch import load_graph, publish_set_rankings, rank_graph
from rankloom.jobs.inputs import StoredGraph
from rankloom.jobs.resumable import continue_ranking
from rankloom.operators import flows, seeded
from rankloom.operators.graph import collapse_edges
from rankloom.operators.layout import LinkGraph, prepare_graph
from rankloom.operators.lineage import materialize
from rankloom.operators.metrics import position_spread, pivot_rankings
from rankloom.operators.ordering import top_n_rows, with_approximate_positions
from rankloom.operators.pagerank import (
    RankedGraph,
    Scenario,
    pagerank,
    pagerank_many,
    propagate,
    rank_many,
)
from rankloom.plans.inputs import (
    CURRENT_SCENARIO,
    CURRENT_WEIGHTS,
    EDGE_TYPES,
    TRIAL_WEIGHTS,
    load_candidate_weight_sets,
    compute_current_scores,
    create_scratch_store,
    read_edges,
    load_stored_graph,
    get_graph_tables,
    read_vertices,
)

TOP_SIZE = 100
TRUSTED_ONE_IN = 100
TRUSTED_TOL = 0.0001
PERTURBATION_FACTORS = (0.8, 1.2)


def vertex_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's score and true rank, and write a report of edge types that have no weight."""
    return pagerank(
        get_graph_tables(folder).prepare(
            create_scratch_store(spark, "scores"), EDGE_TYPES
        ),
        CURRENT_WEIGHTS,
    )


def rank_stored_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Store the graph once, rank it twice from that store, and return edges with probabilities and vertex scores."""
    graph_store = create_scratch_store(spark, "graph")
    runs = []
    load_graph(get_graph_tables(folder), graph_store, EDGE_TYPES)
    for run_no, weights in enumerate([CURRENT_WEIGHTS, TRIAL_WEIGHTS], 1):
        published = rank_graph(
            StoredGraph(graph_store.root, strict=True),
            create_scratch_store(spark, "ranked"),
            Scenario(weights),
        )
        ranked = RankedGraph(published.read("scores"), published.read("transitions"))
        runs.append(ranked.scored_links().select(lit(run_no).alias("run_no"), "*"))
    return runs[0].union(runs[1])


def rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vertex a global 1-based position by score."""
    return rank_many(
        load_stored_graph(spark, folder), [CURRENT_SCENARIO], keep=[]
    ).drop("scenario")


def approx_rank_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each vertex's position to within 0.5% of the vertex count, without sorting."""
    return with_approximate_positions(
        materialize(compute_current_scores(spark, folder).select("id", "score"))
    )


def top_ranked_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 vertices by score, with their true ranks and degrees."""
    scores = pagerank_many(
        load_stored_graph(spark, folder),
        [CURRENT_SCENARIO],
        keep=["true_rank", "in_degree", "out_degree"],
    )
    return top_n_rows(scores.drop("scenario"), score_sort_order(), TOP_SIZE)


def resume_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a ranking after three rounds, resume from the saved state, and return intermediate and final scores."""
    store = create_scratch_store(spark, "resumed-ranking")
    continue_ranking(
        load_stored_graph(spark, folder), CURRENT_SCENARIO, store, max_rounds=3
    )
    intermediate_scores = store.read("state").select(
        "id", col("score").alias("score_at_stop")
    )
    continue_ranking(load_stored_graph(spark, folder), CURRENT_SCENARIO, store)
    return intermediate_scores.join(store.read("state").select("id", "score"), "id")


def rank_by_weight_set(spark: SparkSession, folder: str) -> DataFrame:
    """Store a full ranking for each usable weight set, so that each can be overwritten independently."""
    return publish_set_rankings(
        load_stored_graph(spark, folder),
        load_candidate_weight_sets(spark, folder),
        create_scratch_store(spark, "by-set"),
    )


def rank_shift_from_equal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's position gain under the current weights relative to an equal-weight baseline."""
    rankings = rank_many(
        load_stored_graph(spark, folder),
        [Scenario(equal_weights(EDGE_TYPES)), CURRENT_SCENARIO],
        keep=[],
    )
    pivoted = pivot_rankings(rankings, ["plain_", ""])
    position_gain = (col("plain_position") - col("position")).alias("places_gained")
    return pivoted.select(
        "id", "plain_score", "score", "plain_position", "position", position_gain
    )


def position_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Perturb each weight by +/-20%, and return each vertex's position range and most influential edge type."""
    perturbations = [
        (edge_type, factor)
        for edge_type in sorted(EDGE_TYPES)
        for factor in PERTURBATION_FACTORS
    ]
    scenarios = [
        Scenario({**CURRENT_WEIGHTS, t: CURRENT_WEIGHTS[t] * factor})
        for t, factor in perturbations
    ]
    graph = load_stored_graph(spark, folder)
    rankings = rank_many(graph, [CURRENT_SCENARIO, *scenarios], keep=[])
    spread = position_spread(
        rankings, len(scenarios), graph.vertex_count * (len(scenarios) + 1)
    )
    deciding_type = literal_at(
        [None, *(edge_type for edge_type, _ in perturbations)], "farthest_scenario"
    )
    return spread.withColumn("deciding_type", deciding_type).drop("farthest_scenario")


def single_type_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all vertices once per edge type, with all other weights set to zero."""
    scenarios = [
        Scenario({t: float(t == active_type) for t in EDGE_TYPES})
        for active_type in EDGE_TYPES
    ]
    rankings = rank_many(load_stored_graph(spark, folder), scenarios, keep=[])
    return rankings.select(
        literal_at(EDGE_TYPES, "scenario").alias("edge_type"), "id", "score", "position"
    )


def simple_graph_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vertex's position drop after removing self-loops and deduplicating edges."""
    simple_multiplicity = (col("src") != col("dst")).cast("bigint")
    edges = collapse_edges(read_edges(spark, folder, EDGE_TYPES)).withColumn(
        "simple", simple_multiplicity
    )
    graph = prepare_graph(
        edges, read_vertices(spark, folder), EDGE_TYPES, versions=["copies", "simple"]
    )
    scenarios = [CURRENT_SCENARIO, Scenario(CURRENT_WEIGHTS, version="simple")]
    rankings = rank_many(graph.with_common_vertices(), scenarios, keep=[])
    pivoted = pivot_rankings(rankings, ["", "simple_"])
    position_drop = (col("simple_position") - col("position")).alias("places_lost")
    return pivoted.select(
        "id", "position", "simple_score", "simple_position", position_drop
    )


def trusted_source_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Run personalized PageRank seeded with the top 1% of labelled vertices by true rank."""
    graph = load_stored_graph(spark, folder)
    seeds = seeded.select_top_labelled(
        graph, -(-graph.labelled_count // TRUSTED_ONE_IN)
    )
    scores = seeded.personalized_pagerank(
        graph, Scenario(CURRENT_WEIGHTS, TRUSTED_TOL), seeds
    )
    return scores.withColumnRenamed("is_source", "trusted")


def fixed_point_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores within 0.1% of the fixed point, and their shares. Regular runs stop earlier due to ``tol``."""
    scores = seeded.solve_fixed_point(
        load_stored_graph(spark, folder), CURRENT_WEIGHTS, accuracy=9.9e-4
    )
    total = scores.agg(F.sum("score")).first()[0]
    return scores.withColumn("score_share", col("score") / total)


def propagate_two_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's incoming score and message count for the first and second hops."""
    return flows.receipts_by_hop(
        _load_graph_from_edges(spark, folder), CURRENT_SCENARIO, hops=2
    )


def score_by_incoming_type(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each vertex's score by incoming edge type."""
    return flows.receipts_by_type(
        _load_graph_from_edges(spark, folder), CURRENT_SCENARIO
    )


def type_flow_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge type's share of the total score flow, which can differ greatly from its nominal weight."""
    shares = flows.flow_by_type(_load_graph_from_edges(spark, folder), CURRENT_SCENARIO)
    return shares.select(
        "edge_type",
        type_weight(CURRENT_WEIGHTS).alias("weight"),
        "edges",
        "flow",
        "flow_share",
    )


def score_circulation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean hop count of each vertex's score, which reveals self-reinforcing cycles."""
    return flows.hops_travelled(load_stored_graph(spark, folder), CURRENT_SCENARIO)


def top_score_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three in-neighbours that contribute most to each vertex's score."""
    return flows.top_contributors(
        _load_graph_from_edges(spark, folder), CURRENT_SCENARIO, count=3
    )


def convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-round sender, message and receiver counts, with the propagated and unpropagated score mass."""
    graph = load_stored_graph(spark, folder)
    run = propagate(graph, [CURRENT_SCENARIO], keep_increments=True)
    return flows.round_trace(
        graph, [CURRENT_SCENARIO], run.increments, run.packets
    ).drop("scenario")


def _load_graph_from_edges(spark: SparkSession, folder: str) -> LinkGraph:
    return prepare_graph(read_edges(spark, folder, EDGE_TYPES), None, EDGE_TYPES)
