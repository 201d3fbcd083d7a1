"""Restore raw input files from archived tables for batch reads or stream replay."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    row_number,
    sha2,
    spark_partition_id,
    when,
)

from rankloom.session import scratch_folder
from rankloom.sources.filesystem import HadoopPath
from rankloom.sources.text_files import NAMES_TABLE

BYTE_ORDER_MARK = "\ufeff"


def write_line_files(lines: DataFrame, folder: str) -> str:
    """Write ``(file_name, line)`` rows as text, one subdirectory per file, and return ``folder``.

    Lines are not repartitioned by file, so a large file is written in several parts. Subdirectories are named by hash
    to be valid on any file system; readers recover the original names from a lookup table written alongside them.
    """
    file_key = sha2(col("file_name"), 256).alias("file_key")
    _write_text(lines.select(file_key, "line"), "file_key", folder)
    lines.select("file_name").distinct().select(file_key, "file_name").write.parquet(
        f"{folder}/{NAMES_TABLE}"
    )
    return folder


def land_in_batches(
    feed: DataFrame, inbox: str, num_batches: int, file_format: str = "parquet"
) -> Iterator[int]:
    """Write all rows of a Parquet table to ``inbox`` unchanged, in batches, yielding each batch id after it lands.

    Rows are assigned round-robin by row index, so duplicates can land in different batches and rows
    arrive out of order, as they may in a live feed. Each batch is published atomically with a rename.
    """
    spark = feed.sparkSession
    staging_dir = scratch_folder(spark, "deliveries")
    batch_col = pmod(col("_metadata.row_index"), lit(num_batches))
    if file_format == "text":
        _write_text(feed.withColumn("delivery", batch_col), "delivery", staging_dir)
    else:
        feed.withColumn("delivery", batch_col).write.partitionBy("delivery").format(
            file_format
        ).save(staging_dir)
    HadoopPath(spark, inbox).make_folder()
    for batch_id in range(num_batches):
        staged_path = HadoopPath(spark, f"{staging_dir}/delivery={batch_id}")
        if staged_path.exists() and not staged_path.move_to(
            HadoopPath(spark, f"{inbox}/delivery-{batch_id}")
        ):
            raise FileExistsError(f"{inbox} already holds delivery {batch_id}")
        yield batch_id


def _write_text(lines: DataFrame, partition_col: str, folder: str) -> None:
    """Write partitioned text so that every ``line`` round-trips, regardless of its position in a file.

    Readers strip a byte order mark (BOM) at the start of a file. Lines that start with a BOM are therefore written
    to separate files, each prefixed with an extra BOM for the reader to strip.
    """
    has_bom = col("line").startswith(BYTE_ORDER_MARK)
    partition_id = spark_partition_id()
    is_first_line = (
        row_number().over(Window.partitionBy(partition_col, "part").orderBy("line"))
        == 1
    )
    bom_lines = (
        lines.filter(has_bom)
        .withColumn("part", partition_id + 1)
        .withColumn("later", ~is_first_line)
    )
    escaped_lines = bom_lines.withColumn(
        "line", concat(when(col("later"), "").otherwise(BYTE_ORDER_MARK), "line")
    )
    all_lines = (
        lines.filter(~has_bom)
        .withColumns({"part": lit(0), "later": lit(True)})
        .union(escaped_lines)
    )
    sorted_lines = all_lines.sortWithinPartitions(partition_col, "part", "later").drop(
        "later"
    )
    sorted_lines.write.partitionBy(partition_col, "part").text(folder)
