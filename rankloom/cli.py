"""Rank graphs with typed edges on Spark, and learn how much each type should count."""

from __future__ import annotations

import inspect
import json
import logging
import math
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rankloom.jobs import batch, merges, refresh, resumable
from rankloom.jobs.inputs import GraphSource, ParquetTables, StoredGraph, TextFiles
from rankloom.learning.descent import DeltaRate, Descent, ProjectedDescent, UnitRate
from rankloom.learning.loss import LOSS_KINDS, SquaredError
from rankloom.learning.model import WeightModel
from rankloom.learning.search import SearchOptions
from rankloom.operators.pagerank import DEFAULT_RESET_PROB, DEFAULT_TOL, Scenario
from rankloom.plans import (
    commerce,
    evaluation,
    files,
    fitting,
    learning,
    rankings,
    streams,
    structure,
    updates,
)
from rankloom.session import build_session
from rankloom.sources.store import TableStore
from rankloom.sources.tables import read_parquet
from rankloom.streaming.base import StreamJob
from rankloom.streaming.edges import EdgeFileIngest, HourlyChangeStream, TypeCountStream
from rankloom.streaming.rankings import ResidualStream, TopRankingStream

PLAN_MODULES = (
    files,
    structure,
    rankings,
    evaluation,
    fitting,
    learning,
    updates,
    streams,
    commerce,
)
FIXED_RATE_RULES = {"unit": UnitRate, "delta": DeltaRate}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rankloom").setLevel(logging.INFO)
    try:
        args.run(args, TableStore(build_session(), args.store))
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"rankloom: {error}\n")


def get_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made analyses by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> ArgumentParser:
    graph = ArgumentParser(add_help=False)
    graph.add_argument("--vertices", metavar="PATH", help="vertex files: id, true rank")
    graph.add_argument(
        "--edges", metavar="PATH", help="edge files: source, target, type"
    )
    graph.add_argument(
        "--format",
        choices=["text", "parquet"],
        default="text",
        help="of both (default: text)",
    )
    graph.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad text line or an unweighted stored type",
    )
    graph.add_argument(
        "--graph",
        metavar="STORE",
        help="a stored graph, in place of --vertices and --edges",
    )

    weights = ArgumentParser(add_help=False)
    weights.add_argument(
        "--weights",
        type=_weight,
        nargs="+",
        required=True,
        metavar="TYPE=WEIGHT",
        help="also sets the type order",
    )

    scenario = ArgumentParser(add_help=False, parents=[weights])
    scenario.add_argument(
        "--tol",
        type=float,
        default=DEFAULT_TOL,
        help="sending threshold (default: %(default)s)",
    )
    scenario.add_argument(
        "--reset-prob",
        type=float,
        default=DEFAULT_RESET_PROB,
        help="(default: %(default)s)",
    )

    descent = ArgumentParser(add_help=False, parents=[weights])
    descent.add_argument(
        "--probe",
        type=float,
        help="size of the finite differences (default: the rule's own)",
    )
    descent.add_argument(
        "--conv-tol", type=float, default=0.001, help="stop at a loss change this small"
    )
    descent.add_argument("--max-iter", type=int, default=20)
    descent.add_argument("--loss", choices=LOSS_KINDS, default="rank")

    search = ArgumentParser(add_help=False)
    search.add_argument(
        "--floor",
        type=float,
        default=SearchOptions.floor,
        help="least weight (default: %(default)s)",
    )
    search.add_argument(
        "--min-gain",
        type=float,
        default=SearchOptions.min_gain,
        help="in correlation (default: %(default)s)",
    )

    changes = ArgumentParser(add_help=False)
    changes.add_argument(
        "--changes", required=True, metavar="PATH", help="the change feed, as Parquet"
    )

    inbox = ArgumentParser(add_help=False)
    inbox.add_argument(
        "--inbox", required=True, metavar="PATH", help="the folder that files land in"
    )
    inbox.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes' (default: catch up, stop)",
    )
    inbox.add_argument("--max-files-per-batch", type=int)
    inbox.add_argument(
        "--compact",
        action="store_true",
        help="combine the stored increments once caught up",
    )

    parser = ArgumentParser(prog="rankloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[Namespace, TableStore], None],
        *parents: ArgumentParser,
        **options,
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__, **options
        )
        command.add_argument(
            "--store",
            required=True,
            metavar="PATH",
            help="the folder of published tables",
        )
        command.set_defaults(run=run)
        return command

    add(load, graph).add_argument(
        "--types",
        nargs="+",
        metavar="TYPE",
        help="the edge types to keep (default: all)",
    )
    add(rank, graph, scenario)
    add(evaluate, graph, scenario)
    add(fit, graph, descent).add_argument(
        "--rule", choices=["projected", *FIXED_RATE_RULES], default="projected"
    )
    add(learn, graph, weights, search).add_argument(
        "--grid-steps", type=int, help="first try all weights on this grid"
    )
    add(refit, graph, search)
    add(predict, graph)
    add(continue_ranking, graph, scenario).add_argument(
        "--stop-after", type=int, default=math.inf, metavar="ROUNDS"
    )
    resumed_fit = add(continue_fit, graph, descent)
    resumed_fit.add_argument("--rule", choices=list(FIXED_RATE_RULES), default="unit")
    resumed_fit.add_argument("--stop-after", type=int, metavar="ITERATIONS")
    add(merge_edges, changes).add_argument(
        "--initial", metavar="PATH", help="Parquet edges to start the table from"
    )
    add(upsert_labels, changes).add_argument(
        "--initial", metavar="PATH", help="Parquet vertices to start from"
    )
    add(refresh_ranking, graph, scenario)
    add(refresh_fixed_point, graph, weights).add_argument(
        "--accuracy", type=float, default=0.001
    )
    backfill_command = add(backfill, graph, weights, changes)
    backfill_command.add_argument(
        "--redo", type=date.fromisoformat, nargs="+", default=[], metavar="MONDAY"
    )
    add(relearn, graph, weights, changes).add_argument(
        "--revisions", required=True, metavar="PATH", help="of ranks"
    )
    add(stream_edge_files, inbox)
    add(stream_hourly_changes, inbox)
    add(stream_type_counts, inbox, graph)
    add(stream_residuals, inbox, graph, scenario)
    add(stream_top, inbox, graph, scenario).add_argument(
        "--size", type=int, default=100
    )
    catalogue = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in get_analyses().items()
    )
    analysis = add(
        analyze, epilog=catalogue, formatter_class=RawDescriptionHelpFormatter
    )
    analysis.add_argument(
        "name",
        choices=sorted(get_analyses()),
        metavar="NAME",
        help="one of those below",
    )
    analysis.add_argument(
        "--tables", required=True, metavar="PATH", help="the folder of input tables"
    )
    add(show).add_argument("--table")
    return parser


def load(args: Namespace, store: TableStore) -> None:
    """Store a graph for reuse, with each vertex's true rank and out-degree profile."""
    batch.load_graph(_build_source(args), store, args.types)


def rank(args: Namespace, store: TableStore) -> None:
    """Score every vertex, and store the scores and edge probabilities."""
    batch.rank_graph(_build_source(args), store, _build_scenario(args))


def evaluate(args: Namespace, store: TableStore) -> None:
    """Measure a ranking's squared errors."""
    batch.evaluate_graph(_build_source(args), store, _build_scenario(args)).read(
        "errors"
    ).show()


def fit(args: Namespace, store: TableStore) -> None:
    """Fit the weights by descent on the squared error."""
    _print_model_summary(
        batch.fit_graph(
            _build_source(args), store, dict(args.weights), _build_optimizer(args)
        )
    )


def learn(args: Namespace, store: TableStore) -> None:
    """Learn the weights by Spearman correlation, and publish them with their ranking."""
    _print_model_summary(
        batch.learn_and_publish(
            _build_source(args),
            store,
            dict(args.weights),
            _search(args),
            args.grid_steps,
        )
    )


def refit(args: Namespace, store: TableStore) -> None:
    """Learn on from the store's model, and save a new version of it."""
    _print_model_summary(
        batch.refit_model(
            _build_source(args).prepare(store, WeightModel.load(store).weights),
            store,
            _search(args),
        )
    )


def predict(args: Namespace, store: TableStore) -> None:
    """Estimate the missing true ranks with the store's model."""
    batch.publish_predictions(
        _build_source(args).prepare(store, WeightModel.load(store).weights),
        store,
        store,
    )


def continue_ranking(args: Namespace, store: TableStore) -> None:
    """Start a ranking that saves its progress, or go on with one."""
    scenario = _build_scenario(args)
    print(
        resumable.continue_ranking(
            _build_source(args).prepare(store, scenario.weights),
            scenario,
            store,
            args.stop_after,
        )
    )


def continue_fit(args: Namespace, store: TableStore) -> None:
    """Start a descent that saves every iteration, or go on with one."""
    start = dict(args.weights)
    objective = SquaredError(_build_source(args).prepare(store, start))
    _print_model_summary(
        resumable.resume_fit(
            objective, start, _build_optimizer(args), store, args.stop_after
        )
    )


def merge_edges(args: Namespace, store: TableStore) -> None:
    """Merge added and removed edges into the store's edge table."""
    if args.initial:
        merges.store_edges(
            read_parquet(store.spark, args.initial, "typed_edges"), store
        )
    merges.merge_edges(read_parquet(store.spark, args.changes, "edge_changes"), store)


def upsert_labels(args: Namespace, store: TableStore) -> None:
    """Upsert revised true ranks into the store's vertex table."""
    if args.initial:
        merges.store_labels(
            read_parquet(store.spark, args.initial, "graph_vertices"), store
        )
    merges.upsert_labels(read_parquet(store.spark, args.changes, "rank_changes"), store)


def refresh_ranking(args: Namespace, store: TableStore) -> None:
    """Replace the published ranking, and record how each vertex moved."""
    scenario = _build_scenario(args)
    refresh.refresh_ranking(
        _build_source(args).prepare(store, scenario.weights), scenario, store
    )


def refresh_fixed_point(args: Namespace, store: TableStore) -> None:
    """Publish fixed-point scores, starting from the stored ones."""
    weights = dict(args.weights)
    refresh.refresh_fixed_point(
        _build_source(args).prepare(store, weights), weights, store, args.accuracy
    )


def backfill(args: Namespace, store: TableStore) -> None:
    """Publish the ranking at the end of each week of a change feed."""
    edges, vertices = _build_source(args).read(
        TableStore(store.spark, f"{store.root}/input-reports")
    )
    changes = read_parquet(store.spark, args.changes, "edge_changes")
    refresh.backfill_weeks(
        edges, vertices, changes, dict(args.weights), store, args.redo
    )


def relearn(args: Namespace, store: TableStore) -> None:
    """Learn the weights anew at the end of each week of the feeds, and save a model version for each."""
    graph = _build_source(args).read(store)
    paths = {"edge_changes": args.changes, "rank_changes": args.revisions}
    feeds = [read_parquet(store.spark, path, name) for name, path in paths.items()]
    for weekly in refresh.relearn_weekly(*graph, *feeds, dict(args.weights), store):
        _print_model_summary(weekly.model)


def stream_edge_files(args: Namespace, store: TableStore) -> None:
    """Ingest edge files into a compact edge table as they land."""
    _run_stream(args, EdgeFileIngest(args.inbox, store))


def stream_hourly_changes(args: Namespace, store: TableStore) -> None:
    """Count edge changes per hour and type as they land."""
    _run_stream(args, HourlyChangeStream(args.inbox, store))


def stream_type_counts(args: Namespace, store: TableStore) -> None:
    """Keep out-edge counts per source and type current as edge changes land."""
    edges, _ = _build_source(args).read(store)
    _run_stream(args, TypeCountStream(args.inbox, store, edges))


def stream_residuals(args: Namespace, store: TableStore) -> None:
    """Check a ranking against revised true ranks as they land."""
    _run_stream(
        args,
        ResidualStream(
            args.inbox, store, *_build_source(args).read(store), _build_scenario(args)
        ),
    )


def stream_top(args: Namespace, store: TableStore) -> None:
    """Keep a top list current as edge changes land."""
    _run_stream(
        args,
        TopRankingStream(
            args.inbox,
            store,
            *_build_source(args).read(store),
            _build_scenario(args),
            args.size,
        ),
    )


def analyze(args: Namespace, store: TableStore) -> None:
    """Run a ready-made analysis, and publish its result under its name."""
    store.publish(
        {args.name: get_analyses()[args.name](store.spark, args.tables)}
    ).read(args.name).show()


def show(args: Namespace, store: TableStore) -> None:
    """List a store's tables, saved values and unused folders, or print the first rows of one table."""
    stored = store.snapshot()
    if args.table:
        stored.read(args.table).show()
    else:
        tables = {name: stored.folders(name) for name in stored.tables}
        summary = {
            "version": stored.version,
            "tables": tables,
            "info": stored.info,
            "unused": store.unused_folders(),
        }
        print(json.dumps(summary, indent=2))


def _weight(text: str) -> tuple[str, float]:
    edge_type, _, weight = text.rpartition("=")
    if not edge_type:
        raise ArgumentTypeError(f"expected TYPE=WEIGHT, got {text!r}")
    return edge_type, float(weight)


def _build_source(args: Namespace) -> GraphSource:
    if args.graph and not (args.vertices or args.edges):
        return StoredGraph(args.graph, args.strict)
    if args.graph or not (args.vertices and args.edges):
        raise ValueError("give either --graph, or both --vertices and --edges")
    if args.format == "parquet":
        return ParquetTables(args.vertices, args.edges)
    return TextFiles(args.vertices, args.edges, args.strict)


def _build_scenario(args: Namespace) -> Scenario:
    return Scenario(dict(args.weights), args.tol, args.reset_prob)


def _build_optimizer(args: Namespace) -> Descent | ProjectedDescent:
    probe = {} if args.probe is None else {"probe": args.probe}
    if args.rule == "projected":
        return ProjectedDescent(args.loss, args.conv_tol, args.max_iter, **probe)
    return Descent(
        FIXED_RATE_RULES[args.rule](**probe), args.loss, args.conv_tol, args.max_iter
    )


def _search(args: Namespace) -> SearchOptions:
    return SearchOptions(floor=args.floor, min_gain=args.min_gain)


def _run_stream(args: Namespace, job: StreamJob) -> None:
    job.start(args.every, args.max_files_per_batch).awaitTermination()
    if args.compact:
        job.store.compact()


def _print_model_summary(model: WeightModel) -> None:
    print(
        json.dumps(
            {
                "weights": model.weights,
                "iterations": model.iterations,
                "stop_reason": model.stop_reason,
            }
        )
    )
