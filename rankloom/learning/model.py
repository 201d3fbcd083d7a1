"""The fitted weight model, its training history and its persistence."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.layout import LinkGraph
from rankloom.operators.ordering import with_positions
from rankloom.operators.pagerank import DEFAULT_RESET_PROB, DEFAULT_TOL, pagerank
from rankloom.sources.store import Snapshot, TableStore
from rankloom.sources.tables import create_small_df

HISTORY_SCHEMA = (
    "iteration int, edge_type string, weight double, loss double, loss_change double, spearman double, "
    "stop_reason string"
)


@dataclass(frozen=True)
class Step:
    """One training iteration. Metrics that the fitting method does not compute are ``None``."""

    iteration: int
    weights: dict[str, float]
    loss: float | None = None
    loss_change: float | None = None
    spearman: float | None = None
    stop_reason: str | None = None


def build_history_table(spark: SparkSession, steps: Iterable[Step]) -> DataFrame:
    """Return the training history as a DataFrame with one row per iteration and edge type."""
    rows = [
        (
            step.iteration,
            edge_type,
            weight,
            step.loss,
            step.loss_change,
            step.spearman,
            step.stop_reason,
        )
        for step in steps
        for edge_type, weight in step.weights.items()
    ]
    return create_small_df(spark, rows, HISTORY_SCHEMA)


@dataclass(frozen=True)
class WeightModel:
    """Valid edge type weights with their PageRank parameters and optional training history.

    ``stop_reason`` is ``converged``, ``max_iter``, ``flat_gradient``, ``invalid_weights`` or ``too_few_labels``.
    """

    weights: dict[str, float]
    tol: float = DEFAULT_TOL
    reset_prob: float = DEFAULT_RESET_PROB
    method: str = "given"
    stop_reason: str | None = None
    iterations: int = 0
    history: tuple[Step, ...] = ()

    @property
    def start_spearman(self) -> float | None:
        return self.history[0].spearman if self.history else None

    @property
    def final_spearman(self) -> float | None:
        return self.history[-1].spearman if self.history else None

    def rank(self, graph: LinkGraph) -> DataFrame:
        """Run PageRank with this model and return ``(id, score, true_rank, position)`` for every vertex."""
        return with_positions(
            pagerank(graph, self.weights, self.tol, self.reset_prob),
            rows=graph.vertex_count,
        )

    def save(
        self, store: TableStore, tables: Mapping[str, DataFrame] | None = None
    ) -> Snapshot:
        """Atomically publish the model and any derived ``tables`` as a new store version."""
        return store.publish(replace=tables, info={"model": asdict(self)})

    @classmethod
    def load(cls, store: TableStore, version: int | None = None) -> WeightModel:
        """Load the model from the given store version, defaulting to the latest."""
        model_dict = store.snapshot(version).info.get("model")
        if model_dict is None:
            raise FileNotFoundError(f"no model is saved in {store.root}")
        return cls(
            **{
                **model_dict,
                "history": tuple(Step(**step) for step in model_dict["history"]),
            }
        )
