"""Tests for streaming jobs under restarts, crashes and duplicate deliveries."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rankloom.errors import StateMismatchError
from rankloom.operators.pagerank import Scenario
from rankloom.session import sql_settings
from rankloom.sources import store as store_module
from rankloom.sources.store import TableStore
from rankloom.streaming.edges import EdgeFileIngest, HourlyChangeStream, TypeCountStream
from rankloom.streaming.rankings import ResidualStream, TopRankingStream
from tests.helpers import (
    EQUAL_WEIGHTS,
    edge_changes,
    rank_changes,
    collect_sorted,
    table,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def ingest_feed(job, changes_df):
    changes_df.coalesce(1).write.mode("append").parquet(job.inbox)
    job.catch_up()


def test_counts_ignore_redeliveries_and_removals_of_missing_edges(
    spark, inbox, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_INCREMENTS", 2)
    job = TypeCountStream(
        inbox,
        store,
        table(spark, "typed_edges", [(1, 2, "a"), (4, 2, "b"), (None, 2, "a")]),
    )
    early_remove = (1, "remove", 1, 3, "a")
    add = (2, "add", 1, 2, "a")

    ingest_feed(
        job, edge_changes(spark, [early_remove, add, add, (3, "touch", 1, 2, "a")])
    )
    assert collect_sorted(store.read("counts")) == [(1, "a", 2), (4, "b", 1)]
    ingest_feed(job, edge_changes(spark, [add, (4, "remove", 4, 2, "b")]))
    assert collect_sorted(store.read("counts")) == [(1, "a", 2)]
    ingest_feed(
        job,
        edge_changes(
            spark, [early_remove, (5, "add", 1, 3, "a"), (6, "add", 1, 3, "a")]
        ),
    )
    assert collect_sorted(job.result()) == [(1, "a", 3)]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_publish_crash(
    spark, inbox, store, monkeypatch, published
):
    job = HourlyChangeStream(inbox, store)
    publish = TableStore.publish
    job.catch_up()

    def simulate_crash(*args, **kwargs):
        if published:
            publish(*args, **kwargs)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", simulate_crash)
        ingest_feed(job, edge_changes(spark, [(1, "add", 1, 2, "a")]))
    ingest_feed(
        job, edge_changes(spark, [(1, "add", 1, 2, "a"), (2, "remove", 1, 2, "a")])
    )
    assert collect_sorted(job.result(), "adds", "removes") == [(1, 1)]


def test_late_change_updates_its_utc_event_hour(spark, inbox, store):
    job = HourlyChangeStream(inbox, store)
    with sql_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        ingest_feed(
            job, edge_changes(spark, [(1, "add", 1, 2, "a")], day=3, minutes_late=60)
        )
        ingest_feed(
            job,
            edge_changes(
                spark, [(2, "add", 1, 2, "a")], day=3, minutes_late=60 * 24 * 20
            ),
        )
    assert collect_sorted(
        job.result().selectExpr("unix_seconds(hour_start) % 86400", "adds", "late")
    ) == [(12 * 3600, 2, 1)]


def test_edge_files_are_ingested_one_batch_at_a_time(inbox, store):
    # The second file's header serves as a synthetic malformed line.
    Path(inbox, "a.tsv").write_text("1\t2\tx\n1\t2\tx\n")
    Path(inbox, "b.tsv").write_text("src\tdst\ttype\n1\t2\tx\n")
    job = EdgeFileIngest(inbox, store)
    job.start(max_files_per_batch=1).awaitTermination()
    job.catch_up()
    assert store.snapshot().info["batch_id"] == 1
    assert collect_sorted(job.result()) == [(1, 2, "x", 3)]
    store.compact()
    assert (
        collect_sorted(store.read("edges"))
        == collect_sorted(job.result())
        == [(1, 2, "x", 3)]
    )
    ((file_name, reason),) = collect_sorted(
        store.read("quarantine"), "file_name", "reason"
    )
    assert file_name.endswith("b.tsv") and reason == "bad_id"


def test_rejects_store_owned_by_another_job_or_missing_checkpoint(
    spark, inbox, store, tmp_path
):
    ingest_feed(
        HourlyChangeStream(inbox, store), edge_changes(spark, [(1, "add", 1, 2, "a")])
    )
    with pytest.raises(StateMismatchError, match="belongs to"):
        EdgeFileIngest(inbox, store).catch_up()
    tables_only_path = shutil.copytree(
        store.root, f"{tmp_path}/copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StateMismatchError, match="missing"):
        HourlyChangeStream(inbox, TableStore(spark, tables_only_path)).catch_up()


def test_residuals_use_latest_revision_regardless_of_arrival_order(spark, inbox, store):
    edges = table(spark, "typed_edges", [(1, 2, "1")])
    vertices = table(spark, "graph_vertices", [])
    job = ResidualStream(inbox, store, edges, vertices, Scenario(EQUAL_WEIGHTS))
    ingest_feed(
        job,
        rank_changes(
            spark,
            [(1, 20, 1, 5.0), (2, 20, 2, 1.0), (3, 20, 7, 1.0), (4, 20, None, 1.0)],
        ),
    )
    ingest_feed(job, rank_changes(spark, [(5, 19, 1, 2.0), (6, 21, 2, None)]))
    assert collect_sorted(job.result()) == [
        (1, 1, 5.0, 2, 9.0),
        (2, 6, None, 1, None),
        (7, 3, 1.0, None, None),
    ]
    assert collect_sorted(store.read("residuals"), "id", "update_id") == [
        (1, 1),
        (2, 6),
        (7, 3),
    ]


def test_top_ranking_is_published_after_every_batch(spark, inbox, store):
    edges = table(spark, "typed_edges", [(1, 2, "1")])
    vertices = table(spark, "graph_vertices", [])
    job = TopRankingStream(
        inbox, store, edges, vertices, Scenario(EQUAL_WEIGHTS), size=1
    )
    ingest_feed(job, edge_changes(spark, [(1, "add", 2, 3, "1")]))
    assert collect_sorted(store.read("top"), "position", "id") == [(1, 3)]
    ingest_feed(
        job,
        edge_changes(
            spark,
            [
                (1, "add", 2, 3, "1"),
                (2, "remove", 2, 3, "1"),
                (3, "add", 2, 4, "other"),
            ],
        ),
    )
    assert collect_sorted(store.read("top"), "position", "id") == [(1, 2)]


def test_catch_up_run_writes_state_snapshot_without_changelog(spark, store, tmp_path):
    edge_changes(spark, [(1, "add", 1, 2, "1")]).write.parquet(
        f"{tmp_path}/inbox/first"
    )
    job = HourlyChangeStream(f"{tmp_path}/inbox", store)
    job.start(state_partitions=1).awaitTermination()
    suffixes = {path.suffix for path in tmp_path.glob("store/progress/state/**/*")}
    assert ".zip" in suffixes and ".changelog" not in suffixes
