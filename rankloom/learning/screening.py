"""Estimate the rank loss of many candidates with bounded relative error, without sorting their rankings.

PageRank runs to completion for every candidate. Sampled vertices then serve as boundaries that split each ranking
into buckets. The bucket sizes determine the positions each bucket covers, and every vertex is assigned its bucket's
midpoint. By the triangle inequality, this changes the square root of the loss by at most the L2 norm of the position
errors, which the bucket sizes bound. If that bound is too loose, the estimate is retried with finer buckets, falling
back to the exact loss when the loss is too small even for those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    nanvl,
    sort_array,
    struct,
    var_pop,
)

from rankloom.functions.columns import score_key, unit_hash
from rankloom.learning.loss import collect_losses
from rankloom.operators.layout import LinkGraph
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.operators.pagerank import Scenario, pagerank_many, split_into_passes

# Sketch resolutions, tried in order. Each sketch has up to 2**bits buckets.
SKETCH_BITS = (10, 15)


def estimate_rank_losses(
    graph: LinkGraph, scenarios: Sequence[Scenario], accuracy: float = 0.05
) -> list[float | None]:
    """Return each scenario's rank loss within relative error ``accuracy``, or ``None`` if the graph has no labels."""
    if not 0 <= accuracy < 1:
        raise ValueError(f"the accuracy must lie in [0, 1), got {accuracy}")
    losses: dict[int, float] = {}
    for scenario_groups in (
        split_into_passes(graph, scenarios) if graph.labelled_count else ()
    ):
        with temporary_checkpoints():
            scores = pagerank_many(
                graph, [scenarios[group[0]] for group in scenario_groups]
            )
            estimates = _estimate_losses(
                scores, len(scenario_groups), graph.vertex_count, accuracy
            )
        losses.update(
            {
                index: estimates[group_id]
                for group_id, group in enumerate(scenario_groups)
                for index in group
            }
        )
    return [losses.get(index) for index in range(len(scenarios))]


def _estimate_losses(
    scores: DataFrame, num_scenarios: int, vertices: int, accuracy: float
) -> dict[int, float]:
    estimates: dict[int, float] = {}
    for bits in SKETCH_BITS:
        for scenario, loss, error_bound in _approximate_bucket_losses(
            scores, vertices, bits
        ).collect():
            if math.sqrt(error_bound) <= math.sqrt(loss) * (
                1 - 1 / math.sqrt(1 + accuracy)
            ):
                estimates[scenario] = loss
        if len(estimates) == num_scenarios:
            return estimates
        scores = scores.filter(~col("scenario").isin(list(estimates)))
    exact_losses = collect_losses(scores, vertices * (num_scenarios - len(estimates)))
    return estimates | {
        scenario: float(losses["rank"]) for scenario, losses in exact_losses.items()
    }


def _approximate_bucket_losses(
    scores: DataFrame, vertices: int, bits: int
) -> DataFrame:
    """Return each scenario's loss at bucket midpoints and a bound on the labels' total squared position error."""
    keyed = scores.withColumn("place", struct((-score_key()).alias("key"), "id"))
    sample = keyed.filter(unit_hash("id") < 0.9 * 2**bits / vertices)
    splitters = sample.groupBy("scenario").agg(
        F.slice(sort_array(collect_list("place")), 1, 2**bits).alias("cuts")
    )

    bucketed = keyed.join(broadcast(splitters), "scenario", "left").withColumn(
        "bucket", lit(0)
    )
    for step in (2**bit for bit in reversed(range(bits))):
        next_bucket = expr(
            f"bucket + if(get(cuts, bucket + {step - 1}) < place, {step}, 0)"
        )
        bucketed = bucketed.withColumn("bucket", next_bucket)
    buckets = bucketed.groupBy("scenario", "bucket").agg(
        count("*").cast("double").alias("size"),
        count("true_rank").alias("labels"),
        avg("true_rank").alias("mean"),
        var_pop("true_rank").alias("variance"),
    )

    size, label_count = col("size"), col("labels")
    midpoint = (
        F.sum(size).over(Window.partitionBy("scenario").orderBy("bucket"))
        - (size - 1) / 2
    )
    loss = label_count * (col("variance") + (col("mean") - midpoint) ** 2)
    error_bound = least(label_count * ((size - 1) / 2) ** 2, size * (size**2 - 1) / 12)
    terms = buckets.select(
        "scenario",
        nanvl(loss, lit(math.inf)).alias("loss"),
        error_bound.alias("displacement"),
    )
    return terms.groupBy("scenario").sum("loss", "displacement")
