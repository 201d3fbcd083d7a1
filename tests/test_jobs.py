"""Tests for interrupting, resuming and rerunning jobs."""

import logging
import math
from pathlib import Path
from unittest.mock import Mock

import pytest

from rankloom.errors import StateMismatchError
from rankloom.jobs import batch, merges
from rankloom.jobs.inputs import ParquetTables, StoredGraph
from rankloom.jobs.resumable import RankingProgress, resume_fit, continue_ranking
from rankloom.operators import pagerank
from rankloom.operators.pagerank import Scenario
from rankloom.sources.store import TableStore
from tests.helpers import (
    EQUAL_WEIGHTS,
    SAMPLE_EDGES,
    SAMPLE_VERTICES,
    collect_by_id,
    edge_changes,
    make_graph,
    rank_changes,
    collect_sorted,
    table,
)


def test_ranking_resumes_from_saved_state(spark, six, store, caplog):
    scenario = Scenario(EQUAL_WEIGHTS)
    with caplog.at_level(logging.WARNING):
        assert continue_ranking(six, scenario, store, max_rounds=1) == RankingProgress(
            1, finished=False
        )
    assert "round limit" in caplog.text
    assert collect_by_id(store.read("state"), "score")[1] == pytest.approx(0.34125)

    # Simulate the uncommitted files left by a run that is killed mid-write.
    partial_write_dir = Path(store.root, "data", "00000002-killed", "state")
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-0.parquet").write_text("PAR1")
    Path(store.root, "manifests", "_draft-killed").write_text('{"tables": ')

    assert continue_ranking(six, scenario, store, rounds_per_save=8) == RankingProgress(
        12, finished=True
    )
    assert collect_by_id(store.read("state"), "score")[1] == pytest.approx(0.690329948)
    assert [
        store.snapshot(version).info["progress"]["rounds"]
        for version in store.versions()
    ] == [1, 9, 12]
    assert continue_ranking(six, scenario, store).finished and store.versions() == [
        1,
        2,
        3,
    ]

    with pytest.raises(StateMismatchError, match="weights"):
        continue_ranking(six, Scenario({"1": 0.8, "2": 0.2}), store)
    with pytest.raises(StateMismatchError, match="graph"):
        continue_ranking(make_graph(spark, [(1, 2, "1")]), scenario, store)


def test_ranking_stored_graph_skips_preparation_and_leaves_source_unchanged(
    spark, store, tmp_path, monkeypatch
):
    for name, rows in {
        "typed_edges": SAMPLE_EDGES,
        "graph_vertices": SAMPLE_VERTICES,
    }.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/{name}")
    source = StoredGraph(store.root, strict=True)
    output_store = TableStore(spark, f"{tmp_path}/ranked")
    with pytest.raises(FileNotFoundError):
        batch.rank_graph(source, output_store, Scenario(EQUAL_WEIGHTS))
    loaded_snapshot = batch.load_graph(
        ParquetTables(f"{tmp_path}/graph_vertices", f"{tmp_path}/typed_edges"), store
    )

    for step in ("_collapse", "_describe_vertices", "PlacedLinks.with_source_totals"):
        monkeypatch.delattr(f"rankloom.operators.layout.{step}")
    ranked_snapshot = batch.rank_graph(source, output_store, Scenario(EQUAL_WEIGHTS))
    assert collect_sorted(ranked_snapshot.read("scores"))[::5] == [
        (1, pytest.approx(0.690329948), 2.0),
        (6, 0.15, 6.0),
    ]
    assert collect_sorted(ranked_snapshot.read("transitions"))[0] == (
        1,
        2,
        "1",
        2,
        pytest.approx(1 / 3),
    )
    with pytest.raises(ValueError, match=r"no weight .*\['2'\]"):
        batch.rank_graph(source, output_store, Scenario({"1": 1}))
    assert store.snapshot() == loaded_snapshot


def test_three_type_grid_is_fully_screened_across_passes(spark, store, monkeypatch):
    edges = [(1, 2, "a"), (1, 3, "b"), (1, 4, "c")]
    propagate_spy = Mock(wraps=pagerank.propagate)
    source = Mock(
        prepare=lambda *_: make_graph(
            spark, edges, [(2, 2.0), (3, 3.0), (4, 1.0)], "abc"
        )
    )
    monkeypatch.setattr(pagerank, "propagate", propagate_spy)
    model = batch.learn_and_publish(
        source, store, dict.fromkeys("abc", 1), grid_steps=8
    )
    scenarios_per_pass = [len(call.args[1]) for call in propagate_spy.call_args_list]
    assert sum(scenarios_per_pass[:2]) == math.comb(
        7, 2
    ) + 3 and model.final_spearman == pytest.approx(1)


def test_merging_one_edge_writes_one_row(spark, store):
    (base_dir,) = merges.store_edges(
        table(spark, "typed_edges", SAMPLE_EDGES), store
    ).folders("edges")
    retained_dir, increment_dir = merges.merge_edges(
        edge_changes(spark, [(1, "add", 1, 2, "1")]), store
    ).folders("edges")
    assert (
        retained_dir == base_dir
        and spark.read.parquet(store.path_of(increment_dir)).count() == 1
    )


def test_edge_merge_deduplicates_changes_and_handles_out_of_order_removes(spark, store):
    merges.store_edges(
        table(
            spark, "typed_edges", [(1, 2, "a"), (1, 2, "a"), (1, 3, "a"), (1, 4, "a")]
        ),
        store,
    )
    valid_changes = [
        (1, "remove", 1, 2, "a"),
        (2, "remove", 1, 3, "a"),
        (3, "add", 1, 2, "A"),
        (4, "remove", 5, 6, "a"),
    ]
    invalid_changes = [
        (5, "ADD", 1, 2, "a"),
        (6, None, 1, 2, "a"),
        (7, "add", None, 2, "a"),
        (8, "add", 1, 2, None),
    ]
    first_snapshot = merges.merge_edges(
        edge_changes(spark, (valid_changes + invalid_changes) * 2), store
    )
    assert collect_sorted(first_snapshot.read("edges")) == [
        (1, 2, "A", 0, 1),
        (1, 2, "a", 2, 1),
        (1, 4, "a", 1, 1),
    ]
    assert (
        merges.merge_edges(edge_changes(spark, valid_changes + invalid_changes), store)
        == first_snapshot
    )

    second_snapshot = merges.merge_edges(
        edge_changes(
            spark, [*valid_changes, (9, "add", 5, 6, "a"), (10, "add", 1, 3, "a")]
        ),
        store,
    )
    assert collect_sorted(second_snapshot.read("edges")) == [
        (1, 2, "A", 1, 1),
        (1, 2, "a", 1, 1),
        (1, 3, "a", 0, 1),
        (1, 4, "a", 1, 1),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted(
            second_snapshot.read("rejected_changes"), "change_id", "reason"
        )
    ]
    assert reasons == ["unknown_op", "unknown_op", "null_endpoint", "empty_type"]


def test_upsert_does_not_overwrite_newer_revision_with_older(spark, store):
    merges.store_labels(
        table(
            spark,
            "graph_vertices",
            [(1, 9.0), (2, 8.0), (3, 7.0), (3, 6.0), (None, 1.0)],
        ),
        store,
    )
    newer_df = rank_changes(
        spark,
        [
            (10, 20, 1, 1.0),
            (11, 20, 1, 2.0),
            (12, 20, 2, math.nan),
            (13, 20, None, 1.0),
        ],
    )
    older_df = rank_changes(spark, [(98, 19, 1, 3.0), (99, 19, 4, 4.0)])
    for changes_df in (newer_df, older_df, newer_df):
        merges.upsert_labels(changes_df, store)
    expected = [
        (1, 2.0, 11, False),
        (2, None, 12, False),
        (3, 6.0, None, False),
        (4, 4.0, 99, True),
    ]
    assert (
        collect_sorted(store.read("vertices"), "id", "true_rank", "update_id", "is_new")
        == expected
    )
    assert collect_sorted(store.read("rejected_revisions"), "update_id") == [(13,)]


def test_overwriting_one_weight_set_leaves_others_unchanged(spark, store):
    graph = make_graph(spark, [(1, 2, "1"), (1, 3, "2")])
    batch.publish_set_rankings(
        graph, {"trial": EQUAL_WEIGHTS, "Trial": EQUAL_WEIGHTS}, store
    )
    original_dirs = store.snapshot().folders("trial")
    rankings_df = batch.publish_set_rankings(graph, {"Trial": {"1": 0, "2": 1}}, store)
    assert store.snapshot().folders("trial") == original_dirs
    assert collect_sorted(rankings_df.filter("position = 1"), "set_name", "id") == [
        ("Trial", 3),
        ("trial", 2),
    ]


def test_prepare_scans_edges_once_and_reports_unweighted_types(
    spark, store, tmp_path, monkeypatch
):
    edges = [*SAMPLE_EDGES, (1, 2, "x"), (1, 2, "x"), (7, 8, None), (None, 2, "x")]
    table(spark, "graph_vertices", SAMPLE_VERTICES).write.parquet(
        f"{tmp_path}/vertices"
    )
    source_df = table(spark, "typed_edges", edges)
    rows_scanned = spark.sparkContext.accumulator(0)
    instrumented_df = source_df.mapInArrow(
        lambda batches: (
            rows_scanned.add(len(record_batch)) or record_batch
            for record_batch in batches
        ),
        source_df.schema,
    )
    monkeypatch.setattr(ParquetTables, "_edges", lambda *_: instrumented_df)

    graph = ParquetTables(f"{tmp_path}/vertices", "edges").prepare(store, EQUAL_WEIGHTS)
    assert collect_by_id(pagerank.pagerank(graph, EQUAL_WEIGHTS), "score")[
        1
    ] == pytest.approx(0.690329948)
    assert collect_sorted(store.read("unweighted_types")) == [(None, 1), ("x", 2)]
    assert graph.vertex_count == 6 and rows_scanned.value == len(edges)
