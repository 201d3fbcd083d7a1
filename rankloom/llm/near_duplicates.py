"""Detect near-duplicate documents with a chosen-path set similarity join on MinHash tokens.

Each tree recursively buckets documents by MinHash tokens sampled independently at each node, so similar
documents tend to share a node. Small nodes are compared exhaustively, large ones are split again, and enough
trees are built to reach the target recall (Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join", ICDE 2018).

Only connected components are needed, so members of the same component are not compared with each other. Identical
shingle sets are deduplicated up front, and every member of a node is first compared with the node's leader (its
smallest id). This resolves a large duplicate cluster in a linear number of comparisons. Candidate pairs are never
materialized as rows: tasks compare blocks of full shingle sets and return only the edges that connect components.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rankloom.functions.columns import sum_or_zero
from rankloom.llm.arrays import (
    matrix_to_binary_column,
    lengths_to_offsets,
    splitmix64,
    group_indices_by_key,
)
from rankloom.llm.components import connected_components
from rankloom.llm.frames import normalize_documents, checkpoint_and_free_shuffles
from rankloom.llm.text import minhashes, shingle_sets, slice_text_batches

MINHASH_TOKENS = 128
TOKENS_PER_STEP = 3
MAX_STEPS = 4

# A member that collides with its leader in this many nodes counts as close: splitting is unlikely to separate them.
MIN_CLOSE_COLLISIONS = 3

# Sets are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 18


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration for the chosen-path similarity join.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall``, and more similar pairs with higher probability. A node is not split
    further when at most ``leaf_size`` of its members are outside its largest component.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) > 0
        ):
            raise ValueError(f"unusable settings: {self}")
        if (1 - self.threshold) ** MINHASH_TOKENS >= 1 - self.recall:
            raise ValueError(
                f"too many pairs at the threshold share none of the {MINHASH_TOKENS} tokens: {self}"
            )

    @property
    def fan_out(self) -> int:
        """Number of children per node, chosen so that a pair at the threshold is expected to share one."""
        return math.ceil(self.threshold**-TOKENS_PER_STEP)

    @property
    def trees(self) -> int:
        """Number of trees needed for a pair at the threshold to collide at maximum depth with probability ``recall``."""
        upper_bound = 1
        while self._miss_rate(upper_bound) > 1 - self.recall:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=1,
            key=lambda n_trees: self._miss_rate(n_trees) <= 1 - self.recall,
        )

    def _miss_rate(self, n_trees: int) -> float:
        """Return the false negative rate for a pair at the threshold.

        All trees sample the same tokens, so they are independent only conditional on how many tokens the pair shares.
        """
        rate = 0.0
        for n_shared in range(MINHASH_TOKENS + 1):
            collision_prob = 1.0
            for _ in range(MAX_STEPS):
                collision_prob = (
                    1
                    - (
                        1
                        - collision_prob
                        * (n_shared / MINHASH_TOKENS) ** TOKENS_PER_STEP
                    )
                    ** self.fan_out
                )
            binomial_prob = (
                math.comb(MINHASH_TOKENS, n_shared)
                * self.threshold**n_shared
                * (1 - self.threshold) ** (MINHASH_TOKENS - n_shared)
            )
            rate += binomial_prob * (1 - collision_prob) ** n_trees
        return rate


def near_duplicates(
    docs: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components. Every match is verified on the full shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (whether that
    equals ``doc_id``). Words are split on whitespace, with A-Z lowercased. A text shorter than the shingle size yields
    a single shingle; a text that is null or has no words yields none and never matches. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    docs = normalize_documents(docs)
    signatures = checkpoint_and_free_shuffles(
        _compute_signatures(docs, join.shingle_words)
    )
    nonempty_signatures = signatures.where(col("n_shingles") > 0)
    unique_signatures = checkpoint_and_free_shuffles(
        nonempty_signatures.groupBy("fingerprint", "n_shingles", "tokens").agg(
            F.min("doc_id").alias("id")
        )
    )

    members = _find_shared_nodes(unique_signatures, join)
    texts = checkpoint_and_free_shuffles(
        docs.withColumnRenamed("doc_id", "id").join(
            members.select("id").distinct(), "id"
        )
    )
    initial_members = members.withColumns(
        {"component": col("id"), "probe": col("id") == col("leader")}
    )
    components = connected_components(_compare(initial_members, texts, join))
    leaf_edges = _compare(
        _expand_to_leaves(members, components, unique_signatures, join), texts, join
    )
    if not leaf_edges.isEmpty():
        components = connected_components(components.union(leaf_edges))

    fingerprint_components = unique_signatures.join(components, "id", "left").select(
        "fingerprint", coalesce("component", "id").alias("component")
    )
    component = coalesce("component", "doc_id")
    return signatures.join(fingerprint_components, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's 128-bit shingle set fingerprint and MinHash signature (two bytes per token)."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            prefix_sums = [
                np.insert(np.cumsum(hashes), 0, 0)[offsets]
                for hashes in (shingles, splitmix64(shingles))
            ]
            tokens = splitmix64(
                minhashes(shingles, offsets, MINHASH_TOKENS).astype(np.uint64)
            ).astype(np.uint16)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": matrix_to_binary_column(np.diff(prefix_sums).T),
                    "tokens": matrix_to_binary_column(tokens),
                }
            )

    return docs.mapInArrow(
        hash_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, tokens binary",
    )


def _branch(members: DataFrame, children: int) -> DataFrame:
    """Assign each member of a ``node`` to one child per branch, keyed by a hash of the tokens that branch samples."""
    positions = [
        pmod(xxhash64("node", "branch", lit(sample_idx)), lit(MINHASH_TOKENS))
        for sample_idx in range(TOKENS_PER_STEP)
    ]
    tokens = [
        col("tokens").substr((2 * position + 1).cast("int"), lit(2))
        for position in positions
    ]
    branches = members.withColumn("branch", explode(sequence(lit(1), lit(children))))
    return branches.withColumn("node", xxhash64("node", "branch", *tokens)).drop(
        "branch", "tokens"
    )


def _find_shared_nodes(signatures: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Return the members of first-level nodes with more than one member, along with each node's ``leader``."""
    members = _branch(
        signatures.withColumn("node", lit(join.seed)), join.trees * join.fan_out
    )
    nodes = members.groupBy("node").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    return checkpoint_and_free_shuffles(
        members.select("node", "id", "n_shingles").join(
            checkpoint_and_free_shuffles(nodes.where("size > 1").drop("size")), "node"
        )
    )


def _expand_to_leaves(
    members: DataFrame,
    components: DataFrame,
    signatures: DataFrame,
    join: ChosenPathJoin,
) -> DataFrame:
    """Split nodes that span multiple components. A member outside its node's largest component is a ``probe``.

    A node is a leaf if it has few probes, if most of them are close to its leader, or if it is at maximum depth.
    """
    members = members.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    is_probe = col("component") != col("main.component")
    leaves = []
    for depth in range(1, MAX_STEPS + 1):
        component_sizes = members.groupBy("node", "component").agg(
            count("*").alias("size"), F.min("id").alias("id")
        )
        nodes = component_sizes.groupBy("node").agg(
            F.min("id"), F.max(struct("size", "component")), count("*")
        )
        unresolved_nodes = checkpoint_and_free_shuffles(
            nodes.toDF("node", "leader", "main", "classes").where("classes > 1")
        )
        unresolved_members = members.select(
            "node", "id", "n_shingles", "component"
        ).join(unresolved_nodes, "node")
        candidates = checkpoint_and_free_shuffles(
            unresolved_members.withColumn("probe", is_probe).drop("main", "classes")
        )
        if (
            depth == MAX_STEPS
            or (
                large_nodes := _find_large_nodes(
                    candidates.where("probe"), join.leaf_size
                )
            ).isEmpty()
        ):
            break
        leaves.append(candidates.join(large_nodes, "node", "left_anti"))
        members = _branch(
            candidates.join(large_nodes, "node").join(
                signatures.select("id", "tokens"), "id"
            ),
            join.fan_out,
        )
    return reduce(DataFrame.unionByName, leaves, candidates)


def _find_large_nodes(probes: DataFrame, leaf_size: int) -> DataFrame:
    is_close = (
        count("*").over(Window.partitionBy("id", "leader")) >= MIN_CLOSE_COLLISIONS
    )
    is_large = count_if(~col("close")) > greatest(count_if("close"), lit(leaf_size))
    nodes = (
        probes.withColumn("close", is_close)
        .groupBy("node")
        .agg(is_large.alias("large"))
    )
    return checkpoint_and_free_shuffles(nodes.where("large").select("node"))


def _compare(members: DataFrame, texts: DataFrame, join: ChosenPathJoin) -> DataFrame:
    """Compare each ``probe`` with all members sharing its ``leader``, and return edges between matching components.

    Nodes with the same leader overlap heavily, so they are merged for comparison. Probes and members are split into
    blocks, each pair of blocks forms a tile, and tiles are hash-partitioned into evenly sized bundles.
    """
    unique_members = checkpoint_and_free_shuffles(
        members.groupBy("leader", "id", "n_shingles", "component").agg(
            F.max("probe").alias("probe")
        )
    )
    probe_shingles = F.sum(col("n_shingles") * col("probe").cast("int"))
    total_shingles = F.sum("n_shingles")
    n_rows = ceil(probe_shingles / BLOCK_SHINGLES)
    n_columns = ceil(total_shingles / BLOCK_SHINGLES)
    load = (n_rows * total_shingles + n_columns * probe_shingles).alias("load")
    grids = checkpoint_and_free_shuffles(
        unique_members.groupBy("leader").agg(
            n_rows.alias("rows"), n_columns.alias("columns"), load
        )
    )
    n_bundles = 2 + grids.agg(sum_or_zero("load")).first()[0] // (2 * BLOCK_SHINGLES)

    row_idx, column_idx = (pmod(xxhash64("id"), axis) for axis in ("rows", "columns"))
    all_rows, all_columns = (
        sequence(lit(0), col(axis) - 1) for axis in ("rows", "columns")
    )
    member_tiles = transform(all_rows, lambda row: xxhash64("leader", row, column_idx))
    probe_tiles = when(
        col("probe"),
        transform(all_columns, lambda column: xxhash64("leader", row_idx, column)),
    )
    tiles_by_side = unique_members.join(grids, "leader").select(
        "id", "component", posexplode(array(member_tiles, probe_tiles))
    )
    tile_assignments = tiles_by_side.withColumn("tile", explode("col")).withColumn(
        "bundle", pmod("tile", lit(n_bundles))
    )
    bundle_members = tile_assignments.groupBy("bundle", "id", "component").agg(
        collect_list(struct("tile", "pos")).alias("seats")
    )

    by_bundle = bundle_members.join(texts, "id").groupBy("bundle")
    return checkpoint_and_free_shuffles(
        by_bundle.applyInArrow(
            lambda bundle: _compare_bundle(bundle, join), "one bigint, other bigint"
        )
    )


def _compare_bundle(bundle: pa.Table, join: ChosenPathJoin) -> pa.Table:
    shingle_batches = [
        shingle_sets(batch["text"], join.shingle_words)
        for batch in slice_text_batches(bundle.to_batches())
    ]
    shingle_ids, unique_shingles = pd.factorize(
        np.concatenate([shingles for shingles, _ in shingle_batches])
    )
    doc_shingles = np.split(
        shingle_ids,
        np.cumsum(np.concatenate([np.diff(offsets) for _, offsets in shingle_batches]))[
            :-1
        ],
    )
    components = bundle["component"].to_numpy()
    probe_mask = np.zeros(len(unique_shingles), np.int32)

    tile_assignments = bundle["seats"].combine_chunks()
    doc_idx, (tiles, is_probe) = pc.list_parent_indices(
        tile_assignments
    ).to_numpy(), map(np.asarray, tile_assignments.flatten().flatten())
    threshold = Fraction(join.threshold).limit_denominator()
    edges = set()
    for _, indices in group_indices_by_key(pd.factorize(tiles)[0]):
        members, probes = (
            doc_idx[indices[is_probe[indices] == side]] for side in (0, 1)
        )
        if len(members) and len(probes):
            edges.update(
                _compare_tile(
                    doc_shingles, components, probes, members, probe_mask, threshold
                )
            )
    return pa.table(
        list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["one", "other"]
    )


def _compare_tile(
    doc_shingles: Sequence[np.ndarray],
    components: np.ndarray,
    probes: np.ndarray,
    members: np.ndarray,
    probe_mask: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield edges between matching components. Matched components take the probe's label to limit redundant edges."""
    shingles = np.concatenate([doc_shingles[row] for row in members])
    sizes = np.array([len(doc_shingles[row]) for row in members])
    starts = lengths_to_offsets(sizes)[:-1]
    labels = components[members]
    for probe in probes:
        probe_mask[doc_shingles[probe]] = 1
        intersection_sizes = np.add.reduceat(probe_mask[shingles], starts)
        probe_mask[doc_shingles[probe]] = 0
        is_match = (
            intersection_sizes * threshold.denominator
            >= (sizes + len(doc_shingles[probe]) - intersection_sizes)
            * threshold.numerator
        )
        if matched_labels := set(labels[is_match].tolist()) - {components[probe]}:
            yield from ((components[probe], label) for label in matched_labels)
            labels[np.isin(labels, list(matched_labels))] = components[probe]
