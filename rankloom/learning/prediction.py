"""Predict ranks for unlabelled vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from rankloom.functions.columns import label_sort_order
from rankloom.operators.metrics import filter_labelled
from rankloom.operators.ordering import with_row_numbers
from rankloom.operators.skew import lookup_join


def predict_ranks(ranking: DataFrame) -> DataFrame:
    """Return ``(id, position, predicted_rank)`` for each unlabelled vertex of a partially labelled ranking.

    A vertex preceded by ``k`` labelled vertices gets the ``k``-th smallest label, or the smallest label if ``k`` is
    zero. This maps positions onto the scale of the labels, preserving any gaps.
    """
    unlabelled = ranking.filter(col("true_rank").isNull()).select("id", "position")
    numbered = with_row_numbers(unlabelled, [col("position")], "unlabelled_place")
    preceding_label_count = col("position") - col("unlabelled_place")
    lookup_keys = numbered.select(
        "id", "position", greatest(preceding_label_count, lit(1)).alias("true_place")
    )

    labels = with_row_numbers(
        filter_labelled(ranking).select("id", "true_rank"),
        label_sort_order(),
        "true_place",
    )
    predictions = lookup_join(
        lookup_keys, labels.select("true_place", "true_rank"), ["true_place"]
    )
    return predictions.select(
        "id", "position", col("true_rank").alias("predicted_rank")
    )
