"""Operators on a graph stored as two tables: edges ``(src, dst, edge_type)`` and vertices ``(id, true_rank)``.

Duplicate edge rows count as parallel edges, and self-loops count too. An edge table may also have a
``copies`` column, in which case each row represents that many edges. Edge types are opaque strings.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from rankloom.functions.columns import finite_or_null, sum_or_zero, type_weight
from rankloom.functions.weights import Weights, validate_weights
from rankloom.operators.skew import with_group_totals

EDGE_KEY = ["src", "dst", "edge_type"]


def has_both_ends() -> Column:
    return col("src").isNotNull() & col("dst").isNotNull()


def edge_multiplicity(edges: DataFrame) -> Column:
    """Return the number of edges each row represents: ``copies`` if that column exists, otherwise 1."""
    return col("copies") if "copies" in edges.columns else lit(1).cast("bigint")


def usable_edges(
    edges: DataFrame, edge_types: Collection[str] | None = None
) -> DataFrame:
    """Filter to rows with non-null endpoints and a type in ``edge_types`` (by default, any non-empty type)."""
    has_valid_type = (
        col("edge_type") != ""
        if edge_types is None
        else col("edge_type").isin(list(edge_types))
    )
    return edges.filter(has_both_ends() & has_valid_type)


def unweighted_types(edges: DataFrame, edge_types: Collection[str]) -> DataFrame:
    """Count the ``edges`` of each type not in ``edge_types``, including null and empty types."""
    has_weight = col("edge_type").isin(list(edge_types)).eqNullSafe(True)
    return (
        edges.filter(has_both_ends() & ~has_weight)
        .groupBy("edge_type")
        .agg(F.sum(edge_multiplicity(edges)).alias("edges"))
    )


def fail_on_unweighted_type() -> Column:
    """Return an expression that fails the job with an error naming the row's edge type."""
    return raise_error(format_string("no weight for edge type '%s'", "edge_type"))


def select_edge_counts(edges: DataFrame) -> DataFrame:
    """Select the edge key and ``copies`` of every row."""
    return edges.select(*EDGE_KEY, edge_multiplicity(edges).alias("copies"))


def collapse_edges(edges: DataFrame) -> DataFrame:
    """Aggregate parallel edges into one row per edge key, with their count in ``copies``."""
    return edges.groupBy(EDGE_KEY).agg(F.sum(edge_multiplicity(edges)).alias("copies"))


def vertex_rows(vertices: DataFrame) -> DataFrame:
    """Drop rows with a null id and replace non-finite ranks with null."""
    return vertices.filter(col("id").isNotNull()).select(
        "id", finite_or_null("true_rank").alias("true_rank")
    )


def deduplicate_vertices(vertices: DataFrame) -> DataFrame:
    """Return one row per id, with its smallest finite ``true_rank`` or null if it has none."""
    return (
        vertex_rows(vertices).groupBy("id").agg(F.min("true_rank").alias("true_rank"))
    )


def vertex_occurrences(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Union the vertex rows with one row per edge endpoint, so a single aggregation by ``id`` covers both.

    Vertex rows have a ``true_rank``. Endpoint rows have ``edge_type``, ``copies`` and an ``outgoing`` flag.
    """
    exploded = edges.select(
        posexplode(array("src", "dst")),
        "edge_type",
        edge_multiplicity(edges).alias("copies"),
    )
    endpoints = exploded.selectExpr(
        "col AS id", "edge_type", "copies", "pos = 0 AS outgoing"
    )
    return endpoints.unionByName(vertex_rows(vertices), allowMissingColumns=True)


def vertex_set(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row per id that is ``listed`` as a vertex or ``linked`` by an edge, with its minimum ``true_rank``."""
    occurrences = vertex_occurrences(edges, vertices)
    return occurrences.groupBy("id").agg(
        F.min("true_rank").alias("true_rank"),
        bool_or(col("outgoing").isNull()).alias("listed"),
        bool_or(col("outgoing").isNotNull()).alias("linked"),
    )


def edge_type_counts(edges: DataFrame) -> DataFrame:
    """Count the outgoing edges per source and type as ``n``."""
    return edges.groupBy("src", "edge_type").agg(
        F.sum(edge_multiplicity(edges)).alias("n")
    )


def degree_profiles(edges: DataFrame) -> DataFrame:
    """Return each source's ``profile`` of ``(edge_type, n)`` pairs sorted by type, ``type_count`` and ``out_degree``.

    Edges are counted before ``collect_list``, so a profile's size depends on the number of types, not the degree.
    """
    counts = edge_type_counts(edges)
    return counts.groupBy("src").agg(
        sort_array(collect_list(struct("edge_type", "n"))).alias("profile"),
        count("*").alias("type_count"),
        F.sum("n").alias("out_degree"),
    )


def format_profile(profile_col: str = "profile") -> Column:
    """Format a profile as ``type:count,type:count``."""
    return array_join(
        transform(profile_col, lambda entry: concat_ws(":", entry.edge_type, entry.n)),
        ",",
    )


def vertices_with_profiles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return every vertex with its ``true_rank``, ``out_degree`` and ``profile`` (empty for dangling vertices)."""
    return vertices_with_degree_stats(edges, vertices).drop("in_degree", "out_links")


def vertices_with_degree_stats(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``vertices_with_profiles`` plus ``in_degree`` and ``out_links``, the number of outgoing edge rows."""
    out_type = when(col("outgoing"), col("edge_type")).alias("edge_type")
    grouped = vertex_occurrences(edges, vertices).groupBy("id", out_type)
    per_type = grouped.agg(
        F.min("true_rank").alias("true_rank"),
        F.sum(_outgoing_copies()).alias("n"),
        F.sum("copies").alias("ends"),
        count_if("outgoing").alias("out_links"),
    )
    return per_type.groupBy("id").agg(
        F.min("true_rank").alias("true_rank"),
        sum_or_zero("n").alias("out_degree"),
        sort_array(
            collect_list(when(col("n").isNotNull(), struct("edge_type", "n")))
        ).alias("profile"),
        (sum_or_zero("ends") - sum_or_zero("n")).alias("in_degree"),
        F.sum("out_links").alias("out_links"),
    )


def out_weights(edges: DataFrame, vertices: DataFrame, weights: Weights) -> DataFrame:
    """Return every vertex's ``out_degree`` and ``out_weight``.

    Dangling vertices get an ``out_weight`` of 1 to avoid division by zero.
    """
    occurrences = vertex_occurrences(edges, vertices)
    return occurrences.groupBy("id").agg(
        sum_or_zero(_outgoing_copies()).alias("out_degree"),
        coalesce(F.sum(_outgoing_copies() * _required_weight(weights)), lit(1.0)).alias(
            "out_weight"
        ),
    )


def with_transition_probabilities(edges: DataFrame, weights: Weights) -> DataFrame:
    """Add ``prob``: a single edge's weight divided by its source's out-weight, or 0 if the out-weight is 0."""
    weighted = edges.withColumn("weight", _required_weight(weights))
    with_totals = with_group_totals(
        weighted,
        ["src"],
        F.sum(col("weight") * edge_multiplicity(edges)).alias("out_weight"),
    )
    return with_totals.select(
        *edges.columns,
        coalesce(try_divide("weight", "out_weight"), lit(0.0)).alias("prob"),
    )


def _outgoing_copies() -> Column:
    return when(col("outgoing"), col("copies"))


def _required_weight(weights: Weights) -> Column:
    validate_weights(weights)
    return coalesce(type_weight(weights), fail_on_unweighted_type())
