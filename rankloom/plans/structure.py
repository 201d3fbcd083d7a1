"""Profile the stored graph before ranking: vertices, degrees, transition probabilities and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.jobs.inputs import filter_weighted_edges
from rankloom.jobs.merges import store_edges
from rankloom.operators import graph, profiling, weight_sets
from rankloom.operators.metrics import filter_labelled
from rankloom.operators.ordering import with_true_positions
from rankloom.plans.inputs import (
    CURRENT_WEIGHTS,
    EDGE_TYPES,
    TRIAL_WEIGHTS,
    create_scratch_store,
    read_edges,
    get_graph_tables,
    read_vertices,
)
from rankloom.sources.tables import read_table


def graph_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null endpoints, duplicates, conflicting labels, dangling vertices and other special cases."""
    edges = read_table(spark, folder, "typed_edges")
    return profiling.integrity_report(edges, read_vertices(spark, folder), EDGE_TYPES)


def validate_weight_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return validation results for each candidate weight set and publish its missing edge types."""
    candidate_sets = read_table(spark, folder, "weight_sets")
    type_counts = weight_sets.count_edges_by_type(read_edges(spark, folder))
    create_scratch_store(spark, "weight-sets").publish(
        {"missing_types": weight_sets.find_missing_types(candidate_sets, type_counts)}
    )
    return weight_sets.check_weight_sets(candidate_sets, type_counts, EDGE_TYPES)


def graph_vertex_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct id from the vertex and edge tables with its best true rank."""
    return graph.vertex_set(read_edges(spark, folder), read_vertices(spark, folder))


def structured_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex with its true rank and out-degree profile (empty for dangling vertices)."""
    vertices = graph.vertices_with_profiles(
        read_edges(spark, folder), read_vertices(spark, folder)
    )
    return vertices.withColumn("profile", graph.format_profile())


def edge_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-edges per source and type."""
    return graph.edge_type_counts(read_edges(spark, folder))


def degree_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each source's edge counts per type into a weight-independent degree profile."""
    return graph.degree_profiles(read_edges(spark, folder)).withColumn(
        "profile", graph.format_profile()
    )


def collapse_parallel_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and store the edges, keeping a copy count for each distinct typed edge."""
    return (
        store_edges(read_edges(spark, folder), create_scratch_store(spark, "edges"))
        .read("edges")
        .drop("copies_before")
    )


def out_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's weighted out-degree and publish a report of edge types with no weight."""
    edges, vertices = get_graph_tables(folder).read(
        create_scratch_store(spark, "out-weights"), EDGE_TYPES
    )
    return graph.out_weights(edges, vertices, CURRENT_WEIGHTS)


def edge_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge's transition probability and publish a report of edge types with no weight."""
    edges = filter_weighted_edges(
        read_table(spark, folder, "typed_edges"),
        TRIAL_WEIGHTS,
        create_scratch_store(spark, "transitions"),
    )
    return graph.with_transition_probabilities(edges, TRIAL_WEIGHTS)


def renumber_true_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Convert labels to consecutive 1-based positions, with the size and mean position of each tie group."""
    return with_true_positions(
        filter_labelled(graph.deduplicate_vertices(read_vertices(spark, folder)))
    )


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the in-degree and out-degree histograms for each edge type."""
    edges = read_edges(spark, folder, EDGE_TYPES)
    return profiling.degree_histogram(edges, read_vertices(spark, folder), EDGE_TYPES)


def type_pair_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sources shared by each pair of edge types. Shared sources make the weight ratio identifiable."""
    return profiling.type_overlap(read_edges(spark, folder, EDGE_TYPES), EDGE_TYPES)


def approx_edge_type_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return each type's edge count and sketch-based estimates of its distinct sources, targets and pairs."""
    return profiling.type_reach(read_edges(spark, folder))
