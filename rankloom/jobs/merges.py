"""Merge change feeds into the stored edge and vertex tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from rankloom.operators.changes import (
    LABEL_COLUMNS,
    latest_labels,
    rejected_changes,
    signed_copies,
    usable_changes,
)
from rankloom.operators.graph import (
    EDGE_KEY,
    collapse_edges,
    select_edge_counts,
    deduplicate_vertices,
    usable_edges,
)
from rankloom.operators.lineage import materialize, temporary_checkpoints
from rankloom.sources.keyed import MergeRule
from rankloom.sources.store import Snapshot, TableStore

EDGE_MERGE_RULE = MergeRule(EDGE_KEY, shown_by="copies")


def store_edges(edges: DataFrame, store: TableStore) -> Snapshot:
    """Initialize ``edges`` with one row per distinct typed edge and its ``copies``, resetting the merge history."""
    initial_edges = select_edge_counts(usable_edges(edges)).selectExpr(
        *EDGE_KEY, "copies AS copies_before", "copies"
    )
    history_tables = ["last_merge", "seen_changes", "rejected_changes"]
    return store.publish(
        {"edges": initial_edges},
        retire=history_tables,
        rules={"edges": EDGE_MERGE_RULE},
    )


def merge_edges(changes: DataFrame, store: TableStore) -> Snapshot:
    """Insert, update and delete rows of ``edges``; ``copies_before`` holds each count before this merge.

    Only the net changes are appended, without reading the stored edges. A removal with no matching edge still
    cancels an addition in a later feed. Change ids are tracked in ``seen_changes`` to make the merge idempotent.
    Invalid changes are written to ``rejected_changes``.
    """
    snapshot = store.snapshot()
    if snapshot.rule("edges") is None:
        raise FileNotFoundError(f"no edges to merge into are stored in {store.root}")
    with temporary_checkpoints():
        new_changes = materialize(
            _filter_new_rows(changes, snapshot, "seen_changes", "change_id")
        )
        if new_changes.isEmpty():
            return snapshot
        net_changes = collapse_edges(
            usable_changes(new_changes).select(*EDGE_KEY, signed_copies())
        )
        increment = net_changes.selectExpr(*EDGE_KEY, "0L AS copies_before", "copies")
        if "last_merge" in snapshot.tables:
            increment = increment.union(
                snapshot.read("last_merge").selectExpr(*EDGE_KEY, "copies", "0L")
            )
        audit_tables = {
            "seen_changes": new_changes.select("change_id"),
            "rejected_changes": rejected_changes(new_changes),
        }
        return store.publish(
            replace={"last_merge": net_changes},
            append={"edges": increment, **audit_tables},
        )


def store_labels(vertices: DataFrame, store: TableStore) -> Snapshot:
    """Initialize ``vertices`` with one row per input id and its best ``true_rank``, resetting the upsert history."""
    null_revision_cols = {
        "changed_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    initial_vertices = deduplicate_vertices(vertices).withColumns(
        {**null_revision_cols, "is_new": lit(False)}
    )
    return store.publish({"vertices": initial_vertices}, retire=["rejected_revisions"])


def upsert_labels(revisions: DataFrame, store: TableStore) -> Snapshot:
    """Upsert revisions into ``vertices``; ``is_new`` flags ids that have only appeared in revisions.

    Each row stores the timestamp and id of its source revision, so an older revision never overwrites it.
    Revisions with a null vertex id are deduplicated and appended to ``rejected_revisions``.
    """
    snapshot = store.snapshot()
    all_labels = snapshot.read("vertices").unionByName(
        revisions.select(*LABEL_COLUMNS, lit(True).alias("is_new"))
    )
    rejected = _filter_new_rows(
        revisions.filter(col("id").isNull()),
        snapshot,
        "rejected_revisions",
        "update_id",
    )
    return store.publish(
        replace={
            "vertices": latest_labels(
                all_labels, ["id"], bool_and("is_new").alias("is_new")
            )
        },
        append={"rejected_revisions": rejected.withColumn("reason", lit("null_id"))},
    )


def _filter_new_rows(
    feed: DataFrame, snapshot: Snapshot, table: str, key: str
) -> DataFrame:
    """Return the distinct feed rows whose ``key`` is not already in the stored table."""
    new_rows = (
        feed.join(snapshot.read(table), key, "left_anti")
        if table in snapshot.tables
        else feed
    )
    return new_rows.distinct()
