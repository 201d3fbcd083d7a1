"""A versioned store of Parquet tables with atomic commits.

Data is always written to new directories, then committed by a numbered manifest that lists each table's
directories. An interrupted run therefore leaves the previous version readable, a rerun replaces tables without
duplicates, and a job can read the table it is replacing. Nothing is ever overwritten or deleted::

    <root>/manifests/00000002.json
    <root>/data/00000002-<random>/<table>/part-....parquet

A keyed table's ``MergeRule`` is stored in the manifest, so every reader sees one row per key regardless of how many
increments were appended. A store expects one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.errors import ConcurrentWriteError
from rankloom.operators.layout import partition_count
from rankloom.sources.filesystem import HadoopPath
from rankloom.sources.keyed import MergeRule, read_buckets, write_buckets
from rankloom.sources.tables import create_small_df

logger = logging.getLogger(__name__)

# Compact this many increments of a keyed table into one, or into the base if they reach this fraction of its rows.
MAX_INCREMENTS = 16
REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class Snapshot:
    """One version of a store, with its tables and JSON metadata. Version 0 is empty."""

    store: TableStore
    version: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    info: Mapping[str, Any] = field(default_factory=dict)

    def folders(self, table: str) -> list[str]:
        """Return a table's data directories, relative to the store root."""
        return self.tables[table]["folders"] if table in self.tables else []

    def rule(self, table: str) -> MergeRule | None:
        """Return the table's merge rule, or ``None`` if it is not a keyed table."""
        return (
            MergeRule(**rule)
            if (rule := self.tables.get(table, {}).get("rule"))
            else None
        )

    def read(self, table: str, pending_rows: DataFrame | None = None) -> DataFrame:
        """Read a published table, optionally as if ``pending_rows`` had been appended."""
        schema = self._schema(table)
        rule = self.rule(table)
        appended = self._read(self.folders(table)[bool(rule) :], schema)
        if pending_rows is not None:
            appended = appended.unionByName(pending_rows)
        if rule is None:
            return appended
        if pending_rows is None and len(self.folders(table)) == 1:
            return rule.shown(self._read(self.folders(table), schema))
        return rule.shown(
            rule.overlay(self._base(table), appended, self.tables[table]["buckets"])
        )

    def read_unmerged(self, table: str) -> DataFrame:
        """Read the raw rows of a keyed table's base and increments, for callers that merge them anyway."""
        return self._read(self.folders(table), self._schema(table))

    def look_up(self, table: str, lookup_keys: DataFrame) -> DataFrame:
        """Return a keyed table's rows for the distinct ``lookup_keys``, without clamping negative counts."""
        schema = self._schema(table)
        rule = self.rule(table)
        keys = lookup_keys.select(
            [lookup_keys[key].cast(schema[key].dataType) for key in rule.keys]
        )
        partitioned_keys = keys.repartition(
            self.tables[table]["buckets"], *rule.keys
        ).hint("merge")
        parts = self._base(table, keys), self._read(self.folders(table)[1:], schema)
        base, increments = (
            part.join(partitioned_keys, list(rule.keys), "left_semi") for part in parts
        )
        return rule.combine(base.union(increments))

    def read_all(self, schema: str | StructType) -> DataFrame:
        """Read the union of all tables. The store must contain only same-schema tables from ``publish_split``."""
        return self._read(
            [folder for table in self.tables for folder in self.folders(table)], schema
        )

    def _schema(self, table: str) -> StructType:
        if table not in self.tables:
            raise FileNotFoundError(
                f"no table {table!r} is published in {self.store.root}"
            )
        return StructType.fromJson(self.tables[table]["schema"])

    def _base(self, table: str, lookup_keys: DataFrame | None = None) -> DataFrame:
        path = self.store.path_of(self.folders(table)[0])
        buckets = self.tables[table]["buckets"]
        return read_buckets(
            self.store.spark,
            path,
            self._schema(table),
            self.rule(table).keys,
            buckets,
            lookup_keys,
        )

    def _read(self, folders: Sequence[str], schema: str | StructType) -> DataFrame:
        spark = self.store.spark
        paths = [f"{self.store.root}/{folder}" for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], schema)
        )


@dataclass(frozen=True)
class TableStore:
    """Publishes and reads the tables under ``root``."""

    spark: SparkSession
    root: str

    def versions(self) -> list[int]:
        return [
            int(name.removesuffix(".json"))
            for name in self._children("manifests")
            if name.endswith(".json")
        ]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = max(self.versions(), default=0)
        if version == 0:
            return Snapshot(self)
        return Snapshot(
            self, version, **json.loads(self._manifest(version).read_text())
        )

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        retire: Collection[str] = (),
        info: Mapping[str, Any] | None = None,
        rules: Mapping[str, MergeRule] | None = None,
    ) -> Snapshot:
        """Replace, append to and unregister tables, and update ``info`` metadata, in one atomic commit.

        A replaced table with an entry in ``rules`` becomes a keyed table.
        """
        base = self.snapshot()
        folder = self._new_folder(base)
        tables = {
            name: table for name, table in base.tables.items() if name not in retire
        }
        for name, df in (replace or {}).items():
            if rule := (rules or {}).get(name):
                buckets = partition_count(self.spark, df.count())
                rows = rule.combine(df).repartition(buckets, *rule.keys)
                tables[name] = self._write_base(rows, f"{folder}/{name}", rule, buckets)
            else:
                tables[name] = self._write(df, f"{folder}/{name}")
        for name, df in (append or {}).items():
            if base.rule(name) and len(base.folders(name)) >= MAX_INCREMENTS:
                tables[name] = self._combine(base, name, f"{folder}/{name}", df)
            else:
                tables[name] = self._write(
                    df, f"{folder}/{name}", base.tables.get(name)
                )
        return self._commit(base, tables, info)

    def compact(self) -> Snapshot:
        """Merge each keyed table's increments into its base. Reads return the same rows, slightly faster."""
        base = self.snapshot()
        folder = self._new_folder(base)
        tables_to_compact = [
            name
            for name in base.tables
            if base.rule(name) and len(base.folders(name)) > 1
        ]
        compacted = {
            name: self._combine(base, name, f"{folder}/{name}")
            for name in tables_to_compact
        }
        return (
            self._commit(base, {**base.tables, **compacted}, info=None)
            if compacted
            else base
        )

    def path_of(self, folder: str) -> str:
        """Return the fully qualified path of a directory listed in a manifest."""
        return HadoopPath(self.spark, f"{self.root}/{folder}").qualified()

    def publish_split(
        self, df: DataFrame, index_col: str, table_names: Sequence[str]
    ) -> Snapshot:
        """Replace only the named tables in one write, routing each row to ``table_names[row[index_col]]``."""
        base = self.snapshot()
        folder = self._new_folder(base)
        df.write.partitionBy(index_col).parquet(f"{self.root}/{folder}")
        written_partitions = set(self._children(folder))
        schema = df.drop(index_col).schema.jsonValue()
        tables = dict(base.tables)
        for index, name in enumerate(table_names):
            partition = f"{index_col}={index}"
            tables[name] = {
                "schema": schema,
                "folders": (
                    [f"{folder}/{partition}"] if partition in written_partitions else []
                ),
            }
        return self._commit(base, tables, info=None)

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest version does not reference, for external cleanup."""
        latest = self.snapshot()
        referenced = {
            folder for table in latest.tables for folder in latest.folders(table)
        }
        version_dirs = [
            name
            for name in self._children("data")
            if int(name.partition("-")[0]) <= latest.version
        ]
        table_dirs = [
            f"data/{name}/{table}"
            for name in version_dirs
            for table in self._children(f"data/{name}")
        ]
        return [
            folder
            for folder in table_dirs
            if folder not in referenced and not folder.endswith("/_SUCCESS")
        ]

    def _write(
        self, rows: DataFrame, folder: str, existing_entry: dict | None = None
    ) -> dict:
        rows.write.parquet(f"{self.root}/{folder}")
        table = existing_entry or {"schema": rows.schema.jsonValue(), "folders": []}
        return {**table, "folders": [*table["folders"], folder]}

    def _write_base(
        self, rows: DataFrame, folder: str, rule: MergeRule, buckets: int
    ) -> dict:
        write_buckets(rows, self.path_of(folder), rule.keys, buckets)
        schema = rows.schema.toNullable().jsonValue()
        return {
            "schema": schema,
            "folders": [folder],
            "rule": asdict(rule),
            "buckets": buckets,
        }

    def _combine(
        self,
        base: Snapshot,
        name: str,
        folder: str,
        pending_rows: DataFrame | None = None,
    ) -> dict:
        """Compact increments into the base, or into one increment if they are small and ``pending_rows`` is given."""
        table = base.tables[name]
        rule = base.rule(name)
        schema = base._schema(name)
        base_dir, *increment_dirs = table["folders"]
        increments = (
            base._read(increment_dirs, schema)
            if pending_rows is None
            else base._read(increment_dirs, schema).unionByName(pending_rows)
        )
        num_base_rows = base._read([base_dir], schema).count()
        num_increment_rows = increments.count()
        if (
            pending_rows is not None
            and num_increment_rows < REWRITE_THRESHOLD * num_base_rows
        ):
            return self._write(
                rule.combine(increments), folder, {**table, "folders": [base_dir]}
            )

        buckets = table["buckets"]
        target_buckets = partition_count(self.spark, num_base_rows + num_increment_rows)
        rows = rule.overlay(base._base(name), increments, buckets)
        if target_buckets >= 2 * buckets:
            rows = rows.repartition(target_buckets, *rule.keys)
            buckets = target_buckets
        return self._write_base(rows, folder, rule, buckets)

    def _children(self, folder: str) -> list[str]:
        return HadoopPath(self.spark, f"{self.root}/{folder}").children()

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/manifests/{version:08d}.json")

    def _new_folder(self, base: Snapshot) -> str:
        return f"data/{base.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def _commit(
        self, base: Snapshot, tables: Mapping[str, dict], info: Mapping[str, Any] | None
    ) -> Snapshot:
        version = base.version + 1
        manifest = json.dumps({"tables": tables, "info": {**base.info, **(info or {})}})
        if not self._manifest(version).create_text(manifest):
            raise ConcurrentWriteError(
                f"another run published version {version} of {self.root} first"
            )
        logger.info("published version %d of %s", version, self.root)
        return Snapshot(self, version, **json.loads(manifest))
