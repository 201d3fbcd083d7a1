"""Base class for streaming jobs: restart handling, exactly-once publishing and incremental table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from rankloom.errors import StateMismatchError
from rankloom.operators.changes import usable_changes
from rankloom.operators.lineage import temporary_checkpoints
from rankloom.session import sql_settings
from rankloom.sources.filesystem import HadoopPath
from rankloom.sources.keyed import MergeRule
from rankloom.sources.store import Snapshot, TableStore
from rankloom.sources.tables import SCHEMAS

# Changes can be redelivered at any time, so deduplication state never expires. RocksDB keeps it off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would cost an extra lookup per change id.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An availableNow job may stop before its changelogs are compacted into a snapshot, and would replay them on each start.
CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Reads new files under ``inbox`` and publishes to ``store`` after each micro-batch.

    A batch's tables and its id are published atomically, so a batch replayed after a crash is detected and
    skipped. A batch only appends to the keyed tables in ``rules`` and to the tables in ``logs``, so its cost
    scales with the batch size. Reads of keyed tables return one row per key after every batch.
    """

    inbox: str
    store: TableStore

    rules: ClassVar[Mapping[str, MergeRule]]
    logs: ClassVar[Sequence[str]] = ()

    @abstractmethod
    def source(self, reader: DataStreamReader) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def initial_tables(self) -> dict[str, DataFrame]:
        """Return the tables to publish before the first batch."""

    @abstractmethod
    def process(self, batch_df: DataFrame, snapshot: Snapshot) -> dict[str, DataFrame]:
        """Return rows to append to the tables in ``rules`` and ``logs``, and full replacements for any others."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last published batch."""

    @property
    def progress_folder(self) -> str:
        return f"{self.store.root}/progress"

    def start(
        self,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or restart the job. Without a trigger ``interval``, it processes the available data and stops.

        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first start.
        """
        spark = self.store.spark
        self._initialize()
        reader = spark.readStream.option("recursiveFileLookup", True)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.source(reader)
            .writeStream.foreachBatch(self._publish_batch)
            .trigger(**trigger)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with sql_settings(
            spark,
            STATE_SETTINGS
            | shuffle_conf
            | {CHANGELOG_CHECKPOINTING_KEY: str(bool(interval)).lower()},
        ):
            return writer.start(checkpointLocation=self.progress_folder)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _initialize(self) -> None:
        """Publish the initial tables, or check that the store belongs to this job and its checkpoint exists."""
        info = self.store.snapshot().info
        job_name = type(self).__name__
        if "stream" not in info:
            self.store.publish(
                self.initial_tables(),
                info={"stream": job_name, "batch_id": -1},
                rules=self.rules,
            )
        elif info["stream"] != job_name:
            raise StateMismatchError(
                f"{self.store.root} belongs to a {info['stream']}, not a {job_name}"
            )
        elif (
            info["batch_id"] >= 0
            and not HadoopPath(self.store.spark, self.progress_folder).exists()
        ):
            raise StateMismatchError(
                f"{self.progress_folder} is missing, so batches would be lost or counted twice"
            )

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.store.snapshot()
        if batch_id <= snapshot.info["batch_id"]:
            # A replayed batch must still be consumed, or Spark's state store would miss its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_checkpoints():
            to_replace = self.process(batch_df, snapshot)
            to_append = {
                name: to_replace.pop(name)
                for name in (*self.rules, *self.logs)
                if name in to_replace
            }
            self.store.publish(to_replace, to_append, info={"batch_id": batch_id})


def distinct_edge_changes(reader: DataStreamReader, input_path: str) -> DataFrame:
    """Stream valid edge changes, deduplicated by change id. There is no watermark, so late data is never dropped."""
    return usable_changes(
        reader.schema(SCHEMAS["edge_changes"]).parquet(input_path)
    ).dropDuplicates(["change_id"])
