"""Run the streaming jobs by replaying archived feeds in batches, restarting the job for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators.layout import partition_count
from rankloom.plans.inputs import (
    CURRENT_SCENARIO,
    create_scratch_store,
    read_edges,
    read_vertices,
)
from rankloom.session import scratch_folder
from rankloom.sources.landing import land_in_batches
from rankloom.sources.store import TableStore
from rankloom.sources.tables import read_table
from rankloom.streaming.base import StreamJob
from rankloom.streaming.edges import EdgeFileIngest, HourlyChangeStream, TypeCountStream
from rankloom.streaming.rankings import ResidualStream, TopRankingStream

NUM_BATCHES = 3


def stream_edge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all edge files as a stream and return the compact edge table."""
    job = EdgeFileIngest(*_create_inbox_and_store(spark, "edge-files"))
    return _replay(job, read_table(spark, folder, "edge_lines").select("line"), "text")


def stream_edge_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all edge changes and return the out-edge counts per source and type."""
    job = TypeCountStream(
        *_create_inbox_and_store(spark, "type-counts"), read_edges(spark, folder)
    )
    return _replay(job, read_table(spark, folder, "edge_changes"))


def stream_hourly_edge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count edge additions, removals and changes that arrived over an hour late, per hour and type."""
    return _replay(
        HourlyChangeStream(*_create_inbox_and_store(spark, "hourly")),
        read_table(spark, folder, "edge_changes"),
    )


def stream_rank_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published ranking's residual against the latest streamed label of each updated vertex."""
    job = ResidualStream(
        *_create_inbox_and_store(spark, "residuals"),
        read_edges(spark, folder),
        read_vertices(spark, folder),
        CURRENT_SCENARIO,
    )
    return _replay(job, read_table(spark, folder, "rank_changes"))


def stream_top_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all edge changes and return the published top 100 vertices."""
    job = TopRankingStream(
        *_create_inbox_and_store(spark, "top"),
        read_edges(spark, folder),
        read_vertices(spark, folder),
        CURRENT_SCENARIO,
    )
    return _replay(job, read_table(spark, folder, "edge_changes"))


def _create_inbox_and_store(spark: SparkSession, label: str) -> tuple[str, TableStore]:
    return scratch_folder(spark, "inbox"), create_scratch_store(spark, label)


def _replay(job: StreamJob, feed: DataFrame, file_format: str = "parquet") -> DataFrame:
    state_partitions = partition_count(feed.sparkSession, feed.count())
    for _ in land_in_batches(feed, job.inbox, NUM_BATCHES, file_format):
        job.start(state_partitions=state_partitions).awaitTermination()
    return job.result()
