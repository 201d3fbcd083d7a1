"""End-to-end CLI tests, from input files to published tables."""

import json

import pytest

from rankloom.cli import main
from rankloom.learning.model import WeightModel
from tests.helpers import (
    SAMPLE_EDGES,
    SAMPLE_VERTICES,
    collect_by_id,
    edge_changes,
    rank_changes,
    collect_sorted,
    table,
)

WEIGHT_ARGS = ["--weights", "1=0.5", "2=0.5"]


@pytest.fixture
def files(tmp_path):
    for name, rows in {"vertices": SAMPLE_VERTICES, "edges": SAMPLE_EDGES}.items():
        (tmp_path / name).write_text(
            "".join("\t".join(map(str, row)) + "\n" for row in rows)
        )
    return [
        "--vertices",
        str(tmp_path / "vertices"),
        "--edges",
        str(tmp_path / "edges"),
    ]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    table(spark, "typed_edges", [(1, 2, "1")]).write.parquet(f"{input_dir}/edges")
    table(spark, "graph_vertices", [(1, 2.0), (2, 1.0), (3, None)]).write.parquet(
        f"{input_dir}/vertices"
    )
    table(spark, "edge_lines", [(1, "a.tsv", "1\t2\t1")]).select("line").write.text(
        f"{input_dir}/edge_files"
    )
    edge_changes(spark, [(1, "add", 1, 2, "1")]).write.parquet(
        f"{input_dir}/edge_changes"
    )
    rank_changes(spark, [(1, 3, 3, 7.0)]).write.parquet(f"{input_dir}/rank_changes")
    return input_dir


@pytest.fixture
def run(inputs, store):
    """Return a CLI runner that expands ``@name`` to an input path and ``GRAPH`` to the vertex and edge options."""

    def run_command(command):
        args = command.replace(
            "GRAPH", "--format parquet --vertices @vertices --edges @edges"
        ).split()
        main([*(arg.replace("@", f"{inputs}/") for arg in args), "--store", store.root])

    return run_command


def test_load_is_idempotent_and_loaded_graph_can_be_ranked(files, store):
    for _ in range(2):
        main(["load", *files, "--store", store.root])
    assert collect_sorted(store.read("edges")) == sorted(SAMPLE_EDGES)

    main(
        [
            "rank",
            "--graph",
            store.root,
            "--weights",
            "1=8",
            "2=2",
            "--store",
            store.root,
        ]
    )
    assert collect_by_id(store.read("scores"), "score")[3] == pytest.approx(0.965265557)
    assert store.read("transitions").selectExpr("sum(prob * copies)").first()[
        0
    ] == pytest.approx(4)


def test_weight_order_determines_dependent_type(files, store, capsys):
    options = [
        "--rule",
        "delta",
        "--probe",
        "0.3",
        "--max-iter",
        "1",
        "--store",
        store.root,
    ]
    main(["fit", *files, "--weights", "2=0.5", "1=0.5", *options])
    assert json.loads(capsys.readouterr().out)["stop_reason"] == "invalid_weights"
    assert collect_sorted(store.read("history"), "edge_type", "weight") == [
        ("1", -1.5),
        ("2", 2.5),
    ]
    assert WeightModel.load(store).weights == {"1": 0.5, "2": 0.5}


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--weights", "1=1", "--strict"], "unweighted_type"),
        (["--weights", "1=1", "2=nan"], "finite"),
        ([*WEIGHT_ARGS, "--reset-prob", "1"], "reset probability"),
        ([*WEIGHT_ARGS, "--graph", "elsewhere"], "either --graph"),
        (["--weights", "0.5"], "TYPE=WEIGHT"),
    ],
)
def test_invalid_input_exits_with_error_and_publishes_nothing(
    files, store, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["rank", *files, *options, "--store", store.root])
    assert exc_info.value.code != 0 and message in capsys.readouterr().err
    assert store.versions() == []


@pytest.mark.parametrize(
    ("command", "published", "columns", "expected"),
    [
        ("evaluate GRAPH --weights 1=1", "errors", "vertices rank_loss", [(3, 0)]),
        (
            "fit GRAPH --weights 1=1",
            "history",
            "weight stop_reason",
            [(1, "flat_gradient")],
        ),
        (
            "continue-ranking GRAPH --weights 1=1 --tol 1",
            "state",
            "score",
            [(0.15,)] * 3,
        ),
        (
            "continue-fit GRAPH --weights 1=1 --stop-after 1",
            "history",
            "iteration run_no",
            [(1, 1)],
        ),
        (
            "merge-edges --initial @edges --changes @edge_changes",
            "edges",
            "copies_before copies",
            [(1, 2)],
        ),
        (
            "upsert-labels --initial @vertices --changes @rank_changes",
            "vertices",
            "true_rank",
            [(1,), (2,), (7,)],
        ),
        (
            "refresh-ranking GRAPH --weights 1=1",
            "ranking",
            "id position",
            [(1, 2), (2, 1), (3, 3)],
        ),
        ("refresh-fixed-point GRAPH --weights 1=1", "scores", "id", [(1,), (2,), (3,)]),
        (
            "backfill GRAPH --weights 1=1 --changes @edge_changes",
            "2025-03-03",
            "position",
            [(1,), (2,), (3,)],
        ),
        (
            "stream-edge-files --inbox @edge_files --compact",
            "edges",
            "src dst copies",
            [(1, 2, 1)],
        ),
        (
            "stream-hourly-changes --inbox @edge_changes --compact",
            "hours",
            "adds removes",
            [(1, 0)],
        ),
        (
            "stream-type-counts GRAPH --inbox @edge_changes --compact",
            "counts",
            "src n",
            [(1, 2)],
        ),
        (
            "stream-residuals GRAPH --weights 1=1 --inbox @rank_changes",
            "residuals",
            "id rank_residual",
            [(3, 16)],
        ),
        (
            "stream-top GRAPH --weights 1=1 --inbox @edge_changes --size 1",
            "top",
            "position id",
            [(1, 2)],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_each_command_publishes_its_table(
    run, store, command, published, columns, expected
):
    run(command)
    assert collect_sorted(store.read(published), *columns.split()) == expected


def test_learned_model_can_be_refitted_and_used_for_prediction(run, store):
    for command in ("learn GRAPH --weights 1=1", "refit GRAPH", "predict GRAPH"):
        run(command)
    assert WeightModel.load(store).final_spearman == pytest.approx(1)
    assert collect_sorted(store.read("predictions")) == [(3, 3, 2.0)]


def test_relearn_fits_weights_per_week(run, store):
    run("relearn GRAPH --weights 1=1 --changes @edge_changes --revisions @rank_changes")
    assert (
        store.snapshot().info["week"] == "2025-03-03"
        and WeightModel.load(store).stop_reason == "converged"
    )


def test_analyze_publishes_table_named_after_analysis(tables, store, capsys):
    main(["analyze", "type_pair_overlap", "--tables", tables, "--store", store.root])
    capsys.readouterr()
    main(["show", "--store", store.root])
    assert list(json.loads(capsys.readouterr().out)["tables"]) == ["type_pair_overlap"]
    assert store.read("type_pair_overlap").count() == 6
