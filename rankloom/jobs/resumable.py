"""Long-running ranking and fitting jobs that checkpoint their progress so that a later run can resume."""

from __future__ import annotations

import json
import logging
import math
from dataclasses import asdict, dataclass
from itertools import islice
from typing import Any

from rankloom.errors import StateMismatchError
from rankloom.functions.weights import Weights
from rankloom.learning.descent import Descent
from rankloom.learning.loss import SquaredError
from rankloom.learning.model import WeightModel, build_history_table
from rankloom.operators.layout import LinkGraph
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.operators.pagerank import Scenario, propagate
from rankloom.sources.store import Snapshot, TableStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingProgress:
    """The number of propagation rounds completed across all runs, and whether the ranking has converged."""

    rounds: int = 0
    finished: bool = False


def continue_ranking(
    graph: LinkGraph,
    scenario: Scenario,
    store: TableStore,
    max_rounds: float = math.inf,
    rounds_per_save: int = 30,
) -> RankingProgress:
    """Run up to ``max_rounds`` more rounds, checkpointing ``(id, score, pending)`` to the ``state`` table."""
    settings = {**asdict(scenario), "graph": graph.fingerprint()}
    snapshot = _get_compatible_snapshot(store, settings)
    progress = RankingProgress(**snapshot.info.get("progress", {}))
    round_limit = progress.rounds + max_rounds
    while not progress.finished and progress.rounds < round_limit:
        initial_state = (
            snapshot.read("state").toDF("id", "score_0", "pending_0")
            if "state" in snapshot.tables
            else None
        )
        with temporary_checkpoints():
            result = propagate(
                graph,
                [scenario],
                start=initial_state,
                max_rounds=min(rounds_per_save, round_limit - progress.rounds),
            )
            progress = RankingProgress(progress.rounds + result.rounds, result.finished)
            state = result.state.selectExpr(
                "id", "score_0 AS score", "pending_0 AS pending"
            )
            snapshot = store.publish(
                {"state": state},
                info={"settings": settings, "progress": asdict(progress)},
            )
    if not progress.finished:
        logger.warning(
            "the ranking in %s hit its round limit with %d rounds done",
            store.root,
            progress.rounds,
        )
    return progress


def resume_fit(
    objective: SquaredError,
    initial_weights: Weights,
    optimizer: Descent,
    store: TableStore,
    max_iterations: int | None = None,
) -> WeightModel:
    """Run up to ``max_iterations`` more iterations of gradient descent.

    After each iteration, save the model and append the iteration's rows to the ``history`` table in a single commit.
    The ``run_no`` column counts only runs that completed at least one iteration.
    """
    settings = {
        **asdict(optimizer),
        "method": optimizer.rule.name,
        "start": list(initial_weights.items()),
        "ranking": [objective.tol, objective.reset_prob],
        "graph": objective.graph.fingerprint(),
    }
    snapshot = _get_compatible_snapshot(store, settings)
    run_no = snapshot.info.get("run_no", 0) + 1
    steps = list(WeightModel.load(store).history) if run_no > 1 else []
    for step in islice(
        optimizer.steps(objective, initial_weights, tuple(steps)), max_iterations
    ):
        steps.append(step)
        model = optimizer.model(objective, initial_weights, steps)
        store.publish(
            append={
                "history": build_history_table(store.spark, [step]).selectExpr(
                    "*", f"{run_no} AS run_no"
                )
            },
            info={"settings": settings, "run_no": run_no, "model": asdict(model)},
        )
    return WeightModel.load(store)


def _get_compatible_snapshot(store: TableStore, settings: dict[str, Any]) -> Snapshot:
    """Return the latest snapshot, or raise ``StateMismatchError`` if it was saved with different settings."""
    snapshot = store.snapshot()
    expected = json.loads(json.dumps(settings))
    actual = snapshot.info.get("settings", expected)
    if actual != expected:
        mismatched_keys = sorted(
            key
            for key in expected.keys() | actual.keys()
            if actual.get(key) != expected.get(key)
        )
        raise StateMismatchError(
            f"the state in {store.root} was saved with different {', '.join(mismatched_keys)}"
        )
    return snapshot
