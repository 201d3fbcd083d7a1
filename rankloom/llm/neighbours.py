"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a fixed set of pivots in a similar order. Each vector is therefore represented by its nearest
pivots and added, with the pivot's rank, to the posting list of each. A query reads only the posting lists of its own
nearest pivots, ranks the candidates by Spearman's footrule, and reranks the best by exact cosine similarity (Amato
and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files", 2008).

Vectors with the same nearest pivot form a cell, and cells are packed into evenly sized shards. A query is routed
only to the shards of its nearest cells. The number of cells to probe depends on how well the vectors cluster, so it
is estimated by running an exact search on a sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rankloom.llm.arrays import lengths_to_offsets, matrix_to_list_column, concat_ranges
from rankloom.llm.files import map_arrays, save_arrays
from rankloom.llm.frames import hash_sample, checkpoint_and_free_shuffles
from rankloom.llm.vectors import validate_vectors, unit_vectors
from rankloom.operators.lineage import delete_checkpoint, temporary_checkpoints
from rankloom.operators.skew import lookup_join
from rankloom.sources.filesystem import HadoopPath

QUERIES_PER_BLOCK = 1 << 13
ROWS_PER_STEP = 512

# Minimum number of candidates each shard reranks per requested neighbour, capped at the shard size.
MIN_RERANK_CANDIDATES = 20

# Footrule distance cannot rank near-duplicates, so all vectors within this fraction of its maximum are reranked.
DENSE_CLUSTER_FRACTION = 0.5

# Deduplicate pivots above this similarity, or a dense cluster's pivots would fill every nearby vector's prefix.
MAX_PIVOT_COSINE = 0.95

HEADER_FILE = "pivots.arrow"


@dataclass(frozen=True, eq=False)
class Cells:
    """Maps cells to shards. Cells are contiguous ranges starting at ``bounds``, split every ``shard_rows`` positions.

    Small cells share a shard and a large cell spans several, so dense clusters do not cause task skew.
    """

    bounds: np.ndarray
    shard_rows: int

    def shard(self) -> Column:
        """Return each vector's shard, hashing its ``vec_id`` to a position within its ``cell``."""
        start, end = (get(lit(self.bounds), col("cell") + offset) for offset in (0, 1))
        return floor(
            (start + pmod(xxhash64("vec_id"), end - start)) / self.shard_rows
        ).cast("int")

    def shards_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the distinct shards that overlap the given cells."""
        first = self.bounds[cells] // self.shard_rows
        last = (self.bounds[cells + 1] - 1) // self.shard_rows
        return np.unique(concat_ranges(first, last - first + 1)).astype(np.int32)


@dataclass(frozen=True, eq=False)
class PermutationIndex:
    """A sharded permutation index. Each row of ``shards`` holds one shard's vectors and posting lists."""

    pivots: np.ndarray
    prefix: int
    cells: Cells
    shards: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        rerank_share: float = 0.1,
        reach: float = 0.99,
        max_trial_queries: int = 256,
    ) -> DataFrame:
        """Find the ``k`` approximate nearest neighbours of each ``(vec_id, embedding)`` query, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact cosine similarity; ties go to
        the smaller id. Every query probes the number of cells needed to cover the fraction ``reach`` of the true
        neighbours, estimated on a sample of ``max_trial_queries``. Each shard reranks at least ``rerank_share`` of
        its vectors. The search is exact when both fractions are 1. Queries are validated like the indexed rows, and
        invalid queries return no results.
        """
        if not (
            min(k, max_trial_queries) > 0 and 0 <= rerank_share <= 1 and 0 < reach <= 1
        ):
            raise ValueError(
                f"unusable counts {k}, {max_trial_queries} or shares {rerank_share}, {reach}"
            )
        valid_df = validate_vectors(queries, self.pivots.shape[1])[0].dropna()
        num_probes = (
            self._cells_to_visit(valid_df, k, reach, max_trial_queries)
            if reach < 1
            else len(self.pivots)
        )
        return self._search(valid_df, k, rerank_share, num_probes).drop("cell")

    def recall(
        self,
        queries: DataFrame,
        k: int = 5,
        rerank_share: float = 0.1,
        reach: float = 0.99,
    ) -> float:
        """Return recall@k against an exact search, or 1 if there are no true neighbours."""
        hits_df = self.search(queries, k, rerank_share, reach).select(
            "query_id", "vec_id", lit(1.0).alias("hit")
        )
        exact_df = self.search(queries, k, rerank_share=1.0, reach=1.0).join(
            hits_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[
            0
        ]

    def save(self, folder: str) -> None:
        """Save the index to a new folder. The header is written last, so a partial write cannot be loaded."""
        folder = HadoopPath(self.shards.sparkSession, folder).qualified()
        self.shards.write.parquet(f"{folder}/shards")
        settings = np.array([self.pivots.shape[1], self.prefix, self.cells.shard_rows])
        header = {
            "pivots": self.pivots.ravel(),
            "bounds": self.cells.bounds,
            "settings": settings,
        }
        save_arrays(f"{folder}/{HEADER_FILE}", header)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PermutationIndex:
        """Load an index written by ``save``."""
        folder = HadoopPath(spark, folder).qualified()
        header = map_arrays(f"{folder}/{HEADER_FILE}")
        dimension, prefix, shard_rows = header["settings"].tolist()
        pivots = header["pivots"].reshape(-1, dimension)
        cells = Cells(header["bounds"], shard_rows)
        return cls(pivots, prefix, cells, spark.read.parquet(f"{folder}/shards"))

    def _cells_to_visit(
        self, queries: DataFrame, k: int, reach: float, max_trial_queries: int
    ) -> int:
        with temporary_checkpoints():
            sample_df = hash_sample(queries, "vec_id", max_trial_queries)
            exact_df = self._search(sample_df, k, 1.0, len(self.pivots))
            pairs = exact_df.join(
                broadcast(sample_df.toDF("query_id", "embedding")), "query_id"
            ).toArrow()
        if not len(pairs):
            return len(self.pivots)
        cosines = (
            unit_vectors(pairs["embedding"], self.pivots.shape[1]) @ self.pivots.T
        ).astype(np.float32)
        cell_ranks = (
            cosines >= np.take_along_axis(cosines, pairs["cell"].to_numpy()[:, None], 1)
        ).sum(axis=1)
        # Every cell contains its own pivot, so probing k + 1 cells guarantees k results per query.
        return min(
            len(self.pivots),
            max(k + 1, int(np.quantile(cell_ranks, reach, method="higher"))),
        )

    def _route(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Add each query's ``nearest`` pivots and emit one row per ``shard`` of its ``num_probes`` nearest cells."""
        pivots = self.pivots
        prefix = self.prefix
        cells = self.cells

        def add_routing_columns(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = _nearest_pivots(
                    unit_vectors(batch["embedding"], pivots.shape[1]),
                    pivots,
                    max(prefix, num_probes),
                )
                shards = pa.array(
                    map(cells.shards_of, nearest[:, :num_probes]), pa.list_(pa.int32())
                )
                yield batch.append_column(
                    "nearest", matrix_to_list_column(nearest[:, :prefix])
                ).append_column("shard", shards)

        schema = f"{queries.schema.toNullable().toDDL()}, nearest array<int>, shard array<int>"
        return checkpoint_and_free_shuffles(
            queries.mapInArrow(add_routing_columns, schema)
        ).withColumn("shard", explode("shard"))

    def _search(
        self, queries: DataFrame, k: int, rerank_share: float, num_probes: int
    ) -> DataFrame:
        """Search only the probed shards and merge their results, replicating hot shards once per query block."""
        dimension = self.pivots.shape[1]

        def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, dimension, k, rerank_share)

        routed_df = self._route(queries, num_probes)
        block_counts_df = checkpoint_and_free_shuffles(
            routed_df.groupBy("shard").agg(
                ceil(count("*") / QUERIES_PER_BLOCK).alias("blocks")
            )
        )
        salted_df = lookup_join(routed_df, block_counts_df, ["shard"]).withColumn(
            "block", pmod(xxhash64("vec_id"), "blocks")
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        replicated_df = lookup_join(self.shards, block_counts_df, ["shard"]).withColumn(
            "block", block_ids
        )
        blocks, shards = (
            df.drop("blocks").groupBy("shard", "block")
            for df in (salted_df, replicated_df)
        )
        candidates_df = blocks.cogroup(shards).applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score double, cell int"
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "cell"
        ).filter(col("rank") <= k)


def build_index(
    embeddings: DataFrame,
    max_pivots: int = 1024,
    prefix: int = 96,
    shard_rows: int = 1 << 12,
) -> PermutationIndex:
    """Sample up to ``max_pivots`` vectors as pivots and index every vector under its ``prefix`` nearest pivots.

    Vectors that are null, all zero, of the wrong dimension, or contain a null or non-finite component are skipped.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    vectors_df, dimension = validate_vectors(embeddings)
    valid_df = vectors_df.dropna()
    sample = hash_sample(valid_df, "vec_id", max_pivots).toArrow().sort_by("vec_id")
    candidates = unit_vectors(sample["embedding"], dimension)
    pivots = candidates[
        ~np.triu(candidates @ candidates.T > MAX_PIVOT_COSINE, 1).any(axis=0)
    ]
    prefix = min(prefix, len(pivots))

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _nearest_pivots(
                unit_vectors(batch["embedding"], dimension), pivots, 1
            )
            yield batch.append_column("cell", pa.array(nearest.ravel()))

    def build_inverted_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        nearest = _nearest_pivots(
            unit_vectors(shard["embedding"], dimension), pivots, prefix
        ).ravel()
        columns = {
            "ids": shard["vec_id"].combine_chunks(),
            "cells": shard["cell"].combine_chunks(),
            "vectors": shard["embedding"].combine_chunks().flatten(),
            "file_bounds": lengths_to_offsets(
                np.bincount(nearest, minlength=len(pivots))
            ),
            # Each posting encodes row * prefix + rank: the vector's row index and the pivot's rank for that vector.
            "postings": np.argsort(nearest, kind="stable").astype(np.int32),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"shard": shard["shard"][:1], **list_columns})

    assigned_df = checkpoint_and_free_shuffles(
        valid_df.mapInArrow(
            assign_cells, f"{valid_df.schema.toNullable().toDDL()}, cell int"
        )
    )
    cell_sizes = dict(assigned_df.groupBy("cell").count().collect())
    bounds = lengths_to_offsets(
        np.array([cell_sizes.get(cell, 0) for cell in range(len(pivots))])
    )
    shard_count = max(2, math.ceil(bounds[-1] / shard_rows))
    cells = Cells(bounds, max(1, math.ceil(bounds[-1] / shard_count)))

    vector_fields = f"ids array<bigint>, cells array<int>, vectors {valid_df.schema['embedding'].dataType.simpleString()}"
    schema = (
        f"shard int, {vector_fields}, file_bounds array<bigint>, postings array<int>"
    )
    shards_df = checkpoint_and_free_shuffles(
        assigned_df.withColumn("shard", cells.shard())
        .groupBy("shard")
        .applyInArrow(build_inverted_index, schema)
    )
    delete_checkpoint(assigned_df)
    return PermutationIndex(pivots, prefix, cells, shards_df)


def _nearest_pivots(units: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    nearest = np.zeros((len(units), prefix), np.int32)
    for start in range(0, len(units) if prefix else 0, ROWS_PER_STEP):
        distances = -(units[start : start + ROWS_PER_STEP] @ pivots.T).astype(
            np.float32
        )
        top_indices = np.sort(np.argpartition(distances, prefix - 1)[:, :prefix])
        order = np.argsort(np.take_along_axis(distances, top_indices, 1), kind="stable")
        nearest[start : start + ROWS_PER_STEP] = np.take_along_axis(
            top_indices, order, 1
        )
    return nearest


def footrule_distances(
    pivot_rankings: np.ndarray, file_bounds: np.ndarray, postings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the Spearman footrule distances from each pivot ranking to all indexed vectors.

    A pivot missing from a ranking is ranked just after the last one. The posting lists are decoded once into a dense
    pivot-by-vector matrix of weights: ``prefix - rank``, or 0 for a missing pivot.
    """
    prefix = pivot_rankings.shape[1]
    max_distance, (rows, ranks) = prefix * (prefix + 1), np.divmod(postings, prefix)
    rank_weights = np.arange(prefix, 0, -1).astype(np.min_scalar_type(prefix))
    weights = np.zeros(
        (len(file_bounds) - 1, len(postings) // prefix), rank_weights.dtype
    )
    weights[np.repeat(np.arange(len(weights)), np.diff(file_bounds)), rows] = (
        rank_weights[ranks]
    )
    for nearest in pivot_rankings:
        overlap = np.minimum(weights[nearest], rank_weights[:, None]).sum(
            axis=0, dtype=np.min_scalar_type(max_distance)
        )
        yield max_distance - 2 * overlap.astype(np.int64)


def _search_shard(
    block: pa.Table, shard: pa.Table, dimension: int, k: int, rerank_share: float
) -> pa.Table:
    results = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0, np.int32),
        )
    ]
    if len(shard) and len(block):
        column_names = "ids", "cells", "file_bounds", "postings"
        ids, cells, file_bounds, postings = (
            shard[name][0].values.to_numpy() for name in column_names
        )
        vectors = unit_vectors(shard["vectors"], dimension)
        prefix = len(postings) // len(ids)
        cluster_threshold = DENSE_CLUSTER_FRACTION * prefix * (prefix + 1)
        rerank_count = min(
            len(ids), max(math.ceil(rerank_share * len(ids)), MIN_RERANK_CANDIDATES * k)
        )
        pivot_rankings = (
            block["nearest"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        queries = unit_vectors(block["embedding"], dimension)
        query_distances = footrule_distances(pivot_rankings, file_bounds, postings)
        for query_id, query, distances in zip(
            block["vec_id"].to_numpy(), queries, query_distances
        ):
            threshold = max(
                np.partition(distances, rerank_count - 1)[rerank_count - 1],
                cluster_threshold,
            )
            candidates = np.flatnonzero((distances <= threshold) & (ids != query_id))
            scores = np.einsum("ij,j->i", vectors[candidates], query)
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidates[top_k]],
                    scores[top_k],
                    cells[candidates[top_k]],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score", "cell"],
    )
