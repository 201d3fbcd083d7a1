"""Reliable checkpoints on shared storage, to limit recomputation when an executor is lost."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rankloom.session import get_checkpoint_dir
from rankloom.sources.filesystem import HadoopPath

_scoped_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "written_in_scope", default=None
)
_planner_session: ContextVar[SparkSession | None] = ContextVar("planner", default=None)


def materialize(frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, optionally deleting its upstream shuffle files."""
    checkpoint = _checkpoint(frame, eager=True, free_shuffles=free_shuffles)
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpoint)
    return checkpoint


def cut_plan(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's plan with a lazy checkpoint, so consumers reuse its shuffles and their plans stay short.

    The RDD lineage is preserved until a later checkpoint is written, so lost partitions can be recomputed.
    """
    return _checkpoint(frame, eager=False)


def delete_checkpoint(checkpoint: DataFrame) -> None:
    """Delete the checkpoint files written by ``materialize``. The DataFrame must not be read afterwards."""
    HadoopPath(
        checkpoint.sparkSession,
        checkpoint._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    ).delete()


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialize`` wrote in this context.

    Use this for work whose result is published or collected, such as one evaluation in a long fit.
    """
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            delete_checkpoint(checkpoint)


@contextmanager
def planned_in(session: SparkSession) -> Iterator[None]:
    """Plan this thread's checkpoints with the config of ``session``. Results are rebound to their original session."""
    token = _planner_session.set(session)
    try:
        yield
    finally:
        _planner_session.reset(token)


def to_planner_session(frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame to this thread's planner session, if one is set."""
    return _rebind_to_session(frame, _planner_session.get() or frame.sparkSession)


def _checkpoint(
    frame: DataFrame, eager: bool, free_shuffles: bool = False
) -> DataFrame:
    get_checkpoint_dir(frame.sparkSession)
    planner_frame = to_planner_session(frame)
    checkpoint = planner_frame.checkpoint(eager)
    if free_shuffles:
        _free_shuffles(planner_frame)
    return _rebind_to_session(checkpoint, frame.sparkSession)


def _free_shuffles(frame: DataFrame) -> None:
    """Delete the shuffle files between a computed DataFrame and its upstream checkpoints, visiting each RDD once.

    ``RDD.cleanShuffleDependencies`` traverses every path instead, even past checkpoints. When each iteration has
    several consumers, as with bands, its runtime grows exponentially with the number of iterations.
    """
    spark = frame.sparkSession
    cleaner = spark.sparkContext._jsc.sc().cleaner()
    if cleaner.isEmpty():
        return
    shuffle_dependency_class = (
        spark._jvm.org.apache.spark.ShuffleDependency._java_lang_class
    )
    stack = [frame._jdf.queryExecution().toRdd()]
    visited = set()
    while stack:
        dependencies = stack.pop().dependencies()
        for dependency in map(dependencies.apply, range(dependencies.size())):
            if shuffle_dependency_class.isInstance(dependency):
                cleaner.get().doCleanupShuffle(dependency.shuffleId(), True)
            parent = dependency.rdd()
            if (rdd_id := parent.id()) not in visited:
                visited.add(rdd_id)
                stack.append(parent)


def _rebind_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    if session is frame.sparkSession:
        return frame
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, frame._jdf.logicalPlan()), session
    )
