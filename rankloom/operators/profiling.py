"""Data quality and profiling reports to review before ranking a graph."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from rankloom.functions.columns import finite_or_null, sum_or_zero
from rankloom.operators.graph import (
    EDGE_KEY,
    edge_multiplicity,
    has_both_ends,
    vertex_occurrences,
)

# 2 ** 14 sketch entries give a standard error of 0.8%.
SKETCH_LOG_ENTRIES = 14


def integrity_report(
    edges: DataFrame, vertices: DataFrame, edge_types: Sequence[str]
) -> DataFrame:
    """Count data quality issues and special cases as ``(check_name, n)``, scanning each raw table once."""
    status = (
        when(~has_both_ends(), "null_endpoint")
        .when(col("edge_type").isin(list(edge_types)), "edge")
        .otherwise("unweighted_type")
    )
    valid_edge_key = [
        when(status == "edge", col(column)).alias(column) for column in EDGE_KEY
    ]
    distinct_edges = edges.groupBy(status.alias("status"), *valid_edge_key).count()

    # Attribute row counts to the source endpoint. Invalid edges are grouped under a null id, like vertices without one.
    def source_row_count(condition: Column | bool, row_count: Column) -> Column:
        return when((col("end") == 0) & condition, row_count)

    row_count = col("count")
    status_col = col("status")
    row_checks = {
        "edge_rows": source_row_count(True, row_count),
        "null_endpoint": source_row_count(status_col == "null_endpoint", row_count),
        "unweighted_type": source_row_count(status_col == "unweighted_type", row_count),
        "self_loops": source_row_count(col("src") == col("dst"), row_count),
        "repeated_edges": source_row_count(status_col == "edge", row_count - 1),
    }
    endpoints = distinct_edges.select(
        "*", posexplode(array("src", "dst")).alias("end", "id")
    )
    vertex_rows = vertices.select(
        "id", finite_or_null("true_rank").alias("rank"), lit(1).alias("vertex_rows")
    )
    occurrences = endpoints.withColumns(row_checks).unionByName(
        vertex_rows, allowMissingColumns=True
    )
    per_id = occurrences.groupBy("id").agg(
        *[sum_or_zero(name).alias(name) for name in (*row_checks, "vertex_rows")],
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        F.count("end").alias("ends"),
    )

    def count_ids_where(condition: Column) -> Column:
        return count_if(col("id").isNotNull() & condition)

    vertex_row_count = col("vertex_rows")
    checks = {
        **{name: sum_or_zero(name) for name in (*row_checks, "vertex_rows")},
        "null_id": sum_or_zero(when(col("id").isNull(), vertex_row_count)),
        "repeated_ids": count_ids_where(vertex_row_count > 1),
        "conflicting_ranks": count_ids_where(col("best_rank") < col("worst_rank")),
        "unlabelled_ids": count_ids_where(
            (vertex_row_count > 0) & col("best_rank").isNull()
        ),
        "isolated_ids": count_ids_where(col("ends") == 0),
        "unlisted_ids": count_ids_where(vertex_row_count == 0),
        "dead_ends": count_ids_where((col("ends") > 0) & (col("edge_rows") == 0)),
    }
    totals = per_id.agg(*[count.alias(name) for name, count in checks.items()])
    return totals.unpivot([], list(checks), "check_name", "n")


def degree_histogram(
    edges: DataFrame, vertices: DataFrame, edge_types: Sequence[str]
) -> DataFrame:
    """Count the ``vertices`` with each ``degree``, including 0, per ``direction`` and ``edge_type``."""

    def build_degree_struct(direction: str, edge_type: str) -> Column:
        is_match = (col("outgoing") == (direction == "out")) & (
            col("edge_type") == edge_type
        )
        total = sum_or_zero(when(is_match, col("copies")))
        return struct(
            lit(direction).alias("direction"),
            lit(edge_type).alias("edge_type"),
            total.alias("degree"),
        )

    degrees = array(
        *[
            build_degree_struct(direction, edge_type)
            for direction in ("in", "out")
            for edge_type in edge_types
        ]
    )
    per_vertex = (
        vertex_occurrences(edges, vertices)
        .groupBy("id")
        .agg(degrees.alias("all"))
        .select(inline("all"))
    )
    return per_vertex.groupBy("direction", "edge_type", "degree").agg(
        F.count("*").alias("vertices")
    )


def type_overlap(edges: DataFrame, edge_types: Sequence[str]) -> DataFrame:
    """For each pair of edge types, count the sources with both or either type, and the shared sources' edges.

    The ratio of two weights only matters at a source with both types, so it cannot be learned without a shared source.
    """
    sorted_types = sorted(edge_types)
    if len(sorted_types) < 2:
        raise ValueError("an overlap needs at least two edge types")
    degree_by_type = {
        edge_type: col(f"n_{i}") for i, edge_type in enumerate(sorted_types)
    }
    per_source = edges.groupBy("src").agg(
        *[
            sum_or_zero(when(col("edge_type") == t, edge_multiplicity(edges))).alias(
                f"n_{i}"
            )
            for i, t in enumerate(sorted_types)
        ]
    )

    def build_overlap_struct(type_a: str, type_b: str) -> Column:
        degree_a = degree_by_type[type_a]
        degree_b = degree_by_type[type_b]
        return struct(
            lit(type_a).alias("type_a"),
            lit(type_b).alias("type_b"),
            count_if((degree_a > 0) & (degree_b > 0)).alias("shared_sources"),
            count_if((degree_a > 0) | (degree_b > 0)).alias("either_sources"),
            sum_or_zero(
                when((degree_a > 0) & (degree_b > 0), degree_a + degree_b)
            ).alias("shared_edges"),
        )

    pairs = array(
        *[build_overlap_struct(*pair) for pair in combinations(sorted_types, 2)]
    )
    return per_source.agg(pairs.alias("pairs")).select(inline("pairs"))


def type_reach(edges: DataFrame) -> DataFrame:
    """Return each type's exact ``edges`` count and approximate distinct ``sources``, ``targets`` and ``pairs``.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimates.
    """

    def estimate_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), SKETCH_LOG_ENTRIES)
        )

    return edges.groupBy("edge_type").agg(
        F.sum(edge_multiplicity(edges)).alias("edges"),
        estimate_distinct("src").alias("sources"),
        estimate_distinct("dst").alias("targets"),
        estimate_distinct("src", "dst").alias("pairs"),
    )
