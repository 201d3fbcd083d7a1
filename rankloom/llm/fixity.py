"""Audit replicas of web archives with Merkle trees.

A leaf hashes the records that start in one offset range, an internal node hashes its children in order, and the root
covers the whole file. Ranges are fixed, so a corrupt record changes only one leaf-to-root path. The audit compares
the roots and descends only into subtrees whose hashes differ between replicas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    lit,
    lower,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from rankloom.llm.frames import checkpoint_and_free_shuffles
from rankloom.llm.warc import read_warc

# Nodes at each tree level cover 2**bits bytes; the last level is the root.
RANGE_BITS = (16, 22, 28, 63)


@dataclass(frozen=True, eq=False)
class MerkleForest:
    """One Merkle tree per archive and replica.

    ``levels[0]`` holds the records and ``levels[-1]`` the roots. Every level has the columns ``replica``, ``archive``,
    ``offset`` (the start of the record or range) and ``hash``.
    """

    levels: Sequence[DataFrame]
    range_bits: Sequence[int]

    @classmethod
    def build(
        cls, records: DataFrame, range_bits: Sequence[int] = RANGE_BITS
    ) -> MerkleForest:
        """Build the trees from ``read_warc`` output with an added ``replica`` column.

        Rows with a null replica, archive or offset are dropped, a null digest is hashed like any other value, and
        extra columns are ignored. Duplicate rows do not affect the hashes.
        """
        selected = records.select(
            "replica", "archive", "offset", "length", "digest", "intact", "url"
        )
        record_hash = _sha256(to_json(struct("offset", "length", "digest")))
        levels = [
            checkpoint_and_free_shuffles(
                selected.dropna(subset=["replica", "archive", "offset"]).withColumn(
                    "hash", record_hash
                )
            )
        ]
        for bits in range_bits:
            children = sort_array(collect_set(struct("offset", "hash")))
            node_hash = _sha256(
                to_json(struct(lit(bits).alias("bits"), children.alias("children")))
            )
            nodes = (
                levels[-1]
                .groupBy("replica", "archive", _range_start(bits).alias("start"))
                .agg(node_hash)
            )
            levels.append(
                checkpoint_and_free_shuffles(
                    nodes.toDF("replica", "archive", "offset", "hash")
                )
            )
        return cls(levels, range_bits)

    def disputed_records(self, num_replicas: int) -> DataFrame:
        """Traverse the trees top-down and return the records at offsets where not all ``num_replicas`` agree."""
        nodes = self.levels[-1]
        for level, bits in zip(self.levels[-2::-1], self.range_bits[::-1]):
            parents = _find_mismatched_nodes(nodes, num_replicas).withColumnRenamed(
                "offset", "parent"
            )
            nodes = (
                level.withColumn("parent", _range_start(bits))
                .join(parents, ["archive", "parent"])
                .drop("parent")
            )
        nodes = checkpoint_and_free_shuffles(nodes)
        return nodes.join(
            _find_mismatched_nodes(nodes, num_replicas), ["archive", "offset"]
        )


def audit_folders(spark: SparkSession, replica_paths: Mapping[str, str]) -> DataFrame:
    """Audit replicas given as a name-to-path mapping, ordered most trusted first. See ``audit_records``."""
    replica_dfs = [
        read_warc(spark, path, with_content=False).withColumn("replica", lit(name))
        for name, path in replica_paths.items()
    ]
    return audit_records(reduce(DataFrame.union, replica_dfs), list(replica_paths))


def audit_records(
    records: DataFrame, replicas: Sequence[str], range_bits: Sequence[int] = RANGE_BITS
) -> DataFrame:
    """Return one row per inconsistent record and replica, or no rows if the replicas agree or are all empty.

    The expected record at each offset is chosen by plurality vote. Ties prefer an intact record, then an absent one,
    then a damaged one, and are finally broken by the order of ``replicas``. Returns ``archive``, ``offset``,
    ``replica``, ``fault`` (missing, extra, damaged or changed), the actual ``length`` and ``digest``, the
    ``expected_length`` and ``expected_digest``, the ``url``, and the replica to ``repair_from``. Rows from replicas
    not listed in ``replicas`` are ignored.
    """
    replica_names = lit(list(replicas))
    forest = MerkleForest.build(
        records.filter(col("replica").isin(*replicas)), range_bits
    )
    mismatches = checkpoint_and_free_shuffles(
        forest.disputed_records(len(replicas)).distinct()
    )
    replica_keys = (
        mismatches.select("archive", "offset")
        .distinct()
        .withColumn("replica", explode(replica_names))
    )
    vote_count = count("*").over(Window.partitionBy("archive", "offset", "hash"))
    candidates = replica_keys.join(
        mismatches, ["archive", "offset", "replica"], "left"
    ).withColumn("votes", vote_count)

    integrity_rank = when(col("hash").isNull(), 1).when(col("intact"), 0).otherwise(2)
    precedence = [
        desc("votes"),
        integrity_rank,
        array_position(replica_names, col("replica")),
        "hash",
    ]
    version = struct("hash", "length", "digest", "url", "replica")
    expected_version = first(version).over(
        Window.partitionBy("archive", "offset").orderBy(*precedence)
    )
    fault = (
        when(col("hash").isNull(), "missing")
        .when(col("right.hash").isNull(), "extra")
        .when(col("intact"), "changed")
        .otherwise("damaged")
    )
    return (
        candidates.withColumn("right", expected_version)
        .filter(~col("hash").eqNullSafe(col("right.hash")))
        .select(
            "archive",
            "offset",
            "replica",
            fault.alias("fault"),
            "length",
            lower(F.hex("digest")).alias("digest"),
            col("right.length").alias("expected_length"),
            lower(F.hex("right.digest")).alias("expected_digest"),
            coalesce("right.url", "url").alias("url"),
            col("right.replica").alias("repair_from"),
        )
    )


def _sha256(value: Column) -> Column:
    return unhex(sha2(value, 256))


def _range_start(bits: int) -> Column:
    return shiftleft(shiftright(col("offset").cast("bigint"), bits), bits)


def _find_mismatched_nodes(nodes: DataFrame, num_replicas: int) -> DataFrame:
    distinct_counts = [
        size(collect_set(name)).alias(name) for name in ("hash", "replica")
    ]
    node_stats = nodes.groupBy("archive", "offset").agg(*distinct_counts)
    return node_stats.filter(
        (col("hash") > 1) | (col("replica") < num_replicas)
    ).select("archive", "offset")
