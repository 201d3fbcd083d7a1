"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from rankloom.llm.frames import checkpoint_and_free_shuffles
from rankloom.operators.layout import partition_count
from rankloom.operators.lineage import delete_checkpoint

POINTER_SCHEMA = "id bigint, component bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each non-root id, where the root ``component`` is the smallest reachable id.

    ``edges`` is a materialized DataFrame with two id columns. Each iteration applies star contraction within every
    partition and then pointer jumping, which halves path lengths. The first iteration uses round-robin partitioning
    and leaves at most one pointer per id per partition, so high-degree vertices do not cause task skew.
    """
    num_partitions = partition_count(edges.sparkSession, edges.count())
    checkpoint = pointers = checkpoint_and_free_shuffles(
        edges.repartition(num_partitions).mapInArrow(
            _contract_partition, POINTER_SCHEMA
        )
    )
    while not _is_star_forest(checkpoint):
        contracted = checkpoint_and_free_shuffles(
            pointers.repartition(num_partitions, "id").mapInArrow(
                _contract_partition, POINTER_SCHEMA
            )
        )
        delete_checkpoint(checkpoint)
        checkpoint = contracted
        pointers = _jump_pointers(contracted)
    return checkpoint


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along edges between row indices. ``labels`` maps each row to its smallest reachable row."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
        root_ids = ids[
            merge_components(np.arange(len(ids)), *endpoint_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"id": ids, "component": root_ids}).filter(
            ids != root_ids
        )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    parents = pointers.groupBy("id").agg(F.min("component")).toDF("component", "onward")
    return pointers.join(parents, "component", "left").select(
        "id", coalesce("onward", "component").alias("component")
    )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every non-root id has exactly one parent and no children."""
    endpoints = pointers.select(posexplode(array("id", "component")).alias("end", "id"))
    id_counts = endpoints.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("mentions")
    )
    return id_counts.filter("end = 0 AND mentions > 1").isEmpty()
