"""Named candidate weight sets, stored as a ``(set_name, edge_type, weight)`` table with one row per entry."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    when,
)

from rankloom.functions.columns import finite_or_null, sum_or_zero
from rankloom.functions.weights import find_invalid_weights
from rankloom.operators.graph import edge_multiplicity
from rankloom.operators.lineage import materialize
from rankloom.sources.tables import collect_at_most

logger = logging.getLogger(__name__)

# Each set requires ranking the whole graph, so exceeding this limit is treated as an input error.
MAX_WEIGHT_SETS = 10_000


def collect_usable_weight_sets(
    weight_sets: DataFrame, edge_types: Sequence[str]
) -> dict[str, dict[str, float]]:
    """Collect the sets with a valid weight for all ``edge_types``, keyed by name. Log and skip the others."""
    weight_cols = [
        F.max(when(col("edge_type") == t, col("weight"))) for t in edge_types
    ]
    vectors = collect_at_most(
        weight_sets.groupBy("set_name").agg(*weight_cols),
        MAX_WEIGHT_SETS,
        "weight sets",
    )
    usable_sets = {}
    for name, *values in sorted(vectors, key=lambda row: row.set_name):
        weights = dict(zip(edge_types, values))
        if invalid := find_invalid_weights(weights):
            logger.warning(
                "skipping weight set %r: missing or invalid weights %s", name, invalid
            )
        else:
            usable_sets[name] = weights
    return usable_sets


def count_edges_by_type(edges: DataFrame) -> DataFrame:
    """Return ``(edge_type, edges)`` counts, materialized for reuse by the checks below."""
    return materialize(
        edges.groupBy("edge_type").agg(F.sum(edge_multiplicity(edges)).alias("edges"))
    )


def check_weight_sets(
    weight_sets: DataFrame, type_counts: DataFrame, required_types: Sequence[str]
) -> DataFrame:
    """Count invalid weights, missing and unused types and uncovered edges per set, and flag the ``usable`` sets."""
    total_types, total_edges = type_counts.agg(count("*"), sum_or_zero("edges")).first()
    is_required = col("edge_type").isin(list(required_types))
    entries = weight_sets.join(type_counts, "edge_type", "left")
    return entries.groupBy("set_name").agg(
        count_if(~_is_valid_weight()).alias("bad_weights"),
        (total_types - count("edges")).alias("missing_types"),
        (total_edges - sum_or_zero("edges")).alias("uncovered_edges"),
        count_if(col("edges").isNull()).alias("unused_types"),
        (count_if(is_required & _is_valid_weight()) == len(required_types)).alias(
            "usable"
        ),
    )


def find_missing_types(weight_sets: DataFrame, type_counts: DataFrame) -> DataFrame:
    """Return ``(set_name, edge_type, edges)`` for each edge type in the graph that is missing from a set."""
    name_rows = collect_at_most(
        weight_sets.select("set_name").distinct(), MAX_WEIGHT_SETS, "weight sets"
    )
    all_sets = lit([row.set_name for row in name_rows]).cast("array<string>")
    sets_by_type = weight_sets.groupBy("edge_type").agg(
        collect_set("set_name").alias("sets")
    )
    sets_missing_type = array_except(all_sets, coalesce("sets", array()))
    return type_counts.join(sets_by_type, "edge_type", "left").select(
        explode(sets_missing_type).alias("set_name"), "edge_type", "edges"
    )


def _is_valid_weight() -> Column:
    return (finite_or_null("weight") >= 0).eqNullSafe(True)
