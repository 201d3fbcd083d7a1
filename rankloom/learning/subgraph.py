"""Sample a subgraph whose fitted weights approximate those of the full graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from rankloom.errors import NotEnoughLabelsError
from rankloom.functions.columns import literal_at, unit_hash
from rankloom.operators.layout import LinkGraph, prepare_graph


def sample_subgraph(
    graph: LinkGraph, fraction: float, seed: int = 0, min_labels: int = 10
) -> LinkGraph:
    """Sample about ``fraction`` of the vertices and keep all their incoming edges.

    The effect of the weights depends on each source's out-edge type distribution, which an induced subgraph would
    distort. The remaining edges are therefore redirected to one unsampled sink vertex and aggregated into one link
    per source and type, which preserves the transition probability of every retained edge. Only sampled vertices
    keep their labels. Raises ``NotEnoughLabelsError`` if fewer than ``min_labels`` labels remain.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must lie in (0, 1], got {fraction}")

    def is_sampled(id_col: str) -> Column:
        return unit_hash(id_col, lit(seed)) < fraction

    if (num_labels := graph.labelled().filter(is_sampled("id")).count()) < min_labels:
        raise NotEnoughLabelsError(
            f"the sample has only {num_labels} true ranks; take a larger fraction than {fraction}"
        )
    # The sink must not propagate any score, so pick the unsampled vertex with the fewest out-edges and drop them.
    sink_id = (
        graph.vertices.filter(~is_sampled("id"))
        .agg(F.min(struct("out_degree", "id")).id)
        .first()[0]
    )
    if sink_id is None:
        return graph
    edges = graph.links.filter(col("src") != sink_id).select(
        "src",
        when(is_sampled("dst"), col("dst")).otherwise(sink_id).alias("dst"),
        literal_at(graph.edge_types, "type_index").alias("edge_type"),
        "copies",
    )
    return prepare_graph(
        edges, graph.vertices.filter(is_sampled("id")), graph.edge_types
    )
