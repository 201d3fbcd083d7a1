"""A skew-tolerant ``lead`` over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lead, sequence, struct, when

from rankloom.operators.ordering import with_row_numbers

MAX_WINDOW_ROWS = 50_000


def with_next_value(
    rows: DataFrame, group_col: str, order: Sequence[Column], value_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the next ``value_col`` per ``group_col`` in ``order``, or null for a group's last row.

    Uses a plain window unless a group is too large for one task. In that case, all rows are numbered and split
    into blocks that overlap by one row, and the window is partitioned by block.
    """
    if rows.groupBy(group_col).count().filter(col("count") > MAX_WINDOW_ROWS).isEmpty():
        return rows.withColumn(
            name, lead(value_col).over(Window.partitionBy(group_col).orderBy(*order))
        )

    numbered = with_row_numbers(rows, [col(group_col), *order], "_number")
    row_block, previous_row_block = (
        expr(f"(_number - {offset}) DIV {MAX_WINDOW_ROWS}") for offset in (0, 1)
    )
    blocks = numbered.withColumn(
        "_block", explode(sequence(previous_row_block, row_block))
    )
    next_row = lead(struct(group_col, value_col)).over(
        Window.partitionBy("_block").orderBy("_number")
    )
    rows_with_next = blocks.withColumn("_next", next_row).filter(
        col("_block") == row_block
    )
    is_same_group = col("_next")[group_col].eqNullSafe(col(group_col))
    return rows_with_next.select(
        *rows.columns, when(is_same_group, col("_next")[value_col]).alias(name)
    )
