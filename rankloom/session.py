"""Helpers for Spark sessions, SQL settings and the shared checkpoint directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fitting uses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Edge tables are highly compressed, so even a file of a few megabytes should be split across tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Disable artifact isolation, since a session with its own class loader would recompile all generated code.
SHARED_ARTIFACT_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with the web UI disabled. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("rankloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def child_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the parent's SparkContext and SQL settings, plus overrides that do not affect the parent."""
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.sql.")
    }
    return _create_session(
        spark,
        tuple(sorted({**inherited, **SHARED_ARTIFACT_SETTINGS, **settings}.items())),
    )


@lru_cache(maxsize=8)
def _create_session(
    spark: SparkSession, settings: tuple[tuple[str, str], ...]
) -> SparkSession:
    child = spark.newSession()
    for key, value in settings:
        if child.conf.isModifiable(key):
            child.conf.set(key, value)
    return child


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, which is shared by all executors.

    It is located under ``spark.checkpoint.dir``, which must be set.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not (configured_dir := spark.conf.get(CHECKPOINT_DIR, None)):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
