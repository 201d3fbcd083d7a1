"""Metrics that evaluate a ranking against the ground-truth order.

A *ranking* is a DataFrame with ``id``, ``score``, ``position`` and ``true_rank``, which is null for an
unlabelled vertex. ``group_cols`` identify each ranking when a DataFrame contains several.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    inline,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
)

from rankloom.functions.columns import (
    label_sort_order,
    score_sort_order,
    correlation,
    stable_sum,
    sum_or_zero,
)
from rankloom.operators.layout import partition_count
from rankloom.operators.lineage import materialize
from rankloom.operators.ordering import (
    top_n_rows,
    with_positions,
    with_row_numbers,
    with_true_positions,
)
from rankloom.sources.tables import create_small_df

MAX_BIGINT = 2**63 - 1


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(col("true_rank").isNotNull())


def with_residuals(ranking: DataFrame) -> DataFrame:
    """Add the squared difference of ``position`` from true rank (``rank_residual``) and score (``score_residual``)."""
    return ranking.withColumns(
        {
            "rank_residual": (col("true_rank") - col("position")) ** 2,
            "score_residual": (col("score") - col("position")) ** 2,
        }
    )


def squared_errors(ranking: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count ``vertices`` and ``labelled`` vertices, and sum the residuals into ``rank_loss`` and ``score_loss``."""
    residuals = with_residuals(ranking)
    return residuals.groupBy(*group_cols).agg(
        F.count("*").alias("vertices"),
        F.count("true_rank").alias("labelled"),
        stable_sum("rank_residual").alias("rank_loss"),
        stable_sum("score_residual").alias("score_loss"),
    )


def spearman(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the ``labelled`` count and ``spearman`` correlation of true rank (ties averaged) with rank by score."""
    label_ranked = with_true_positions(
        filter_labelled(scores).select(*group_cols, "id", "score", "true_rank"),
        group_cols,
    )
    ranked = with_positions(
        label_ranked.select(*group_cols, "id", "score", "mean_position"), group_cols
    )
    return ranked.groupBy(*group_cols).agg(
        F.count("*").alias("labelled"),
        correlation("mean_position", "position").alias("spearman"),
    )


def pair_agreement(scores: DataFrame, decimal_counts: bool = False) -> DataFrame:
    """Count ``concordant``, ``discordant`` and ``tied`` pairs of labelled vertices, and compute Kendall's ``tau_b``.

    The counts are exact without enumerating pairs: discordant pairs are the inversions of a permutation. Above about
    four billion labels they overflow a ``bigint``, which raises ``OverflowError`` unless ``decimal_counts`` is set.
    """
    labelled = filter_labelled(scores).select("id", "score", "true_rank")
    label_ranked = with_row_numbers(
        labelled, [col("true_rank"), *score_sort_order()], "true_place"
    )
    tie_size = col("count").cast("decimal(18,0)")
    label_counts = label_ranked.groupBy("true_rank").count()
    num_labelled, ordered_tied_pairs = label_counts.agg(
        sum_or_zero("count"), sum_or_zero(tie_size * (tie_size - 1))
    ).first()

    num_pairs = num_labelled * (num_labelled - 1) // 2
    tied = int(ordered_tied_pairs) // 2
    discordant = (
        _count_inversions(label_ranked, num_labelled) if num_pairs > tied else 0
    )
    concordant = num_pairs - tied - discordant
    tau_b = (
        (concordant - discordant) / (num_pairs * (num_pairs - tied)) ** 0.5
        if num_pairs > tied
        else None
    )
    counts = (concordant, discordant, tied)
    if not decimal_counts and max(counts) > MAX_BIGINT:
        raise OverflowError(
            f"{max(counts)} pairs do not fit a bigint; ask for decimal_counts"
        )
    python_type, sql_type = (
        (Decimal, "decimal(38,0)") if decimal_counts else (int, "bigint")
    )
    schema = (
        f"concordant {sql_type}, discordant {sql_type}, tied {sql_type}, tau_b double"
    )
    return create_small_df(
        scores.sparkSession, [(*map(python_type, counts), tau_b)], schema
    )


def _count_inversions(rows: DataFrame, count: int) -> int:
    """Count inversions between ``true_place`` order and score order, shuffling each row only a few times.

    Both orders are split into bands whose size is a small multiple of ``sqrt(count)``. A pair is counted within a
    shared ``true_place`` band, otherwise within a shared score band, otherwise from the grid cell counts alone.
    """
    band_bits = count.bit_length() // 2 + 1
    coords = with_positions(rows, rows=count).selectExpr(
        "true_place - 1 AS x", "position - 1 AS y"
    )
    cells = coords.withColumns(
        {"row": shiftright("x", band_bits), "column": shiftright("y", band_bits)}
    )
    row_bands = cells.selectExpr("2 * row AS band", "x AS index", "row", "y")
    bands = row_bands.union(cells.selectExpr("2 * column + 1", "y", "row", "y"))
    band_inversions = _count_inversions_within_bands(
        bands.repartition(
            partition_count(rows.sparkSession, 2 * count * band_bits), "band"
        ),
        band_bits,
    )
    return int(
        band_inversions.union(
            _count_inversions_across_cells(cells, (count >> band_bits) + 1)
        )
        .agg(F.sum("pairs"))
        .first()[0]
    )


def _count_inversions_within_bands(bands: DataFrame, band_bits: int) -> DataFrame:
    """Count inversions (``pairs``) between ``index`` and ``(row, y)`` in each ``band``, without another shuffle.

    At each level, indexes are grouped into blocks of ``2 ** (level + 1)``; every pair spans the two halves of a block
    at exactly one level. When a block is sorted by ``(row, y)``, a first-half row shifts back one position for each
    second-half row that sorts before it, and shifts within a half cancel out.
    """
    block_window = Window.partitionBy(
        "band", "level", expr("shiftright(index, level + 1)")
    ).orderBy("row", "y")
    displacement = (
        row_number().over(block_window) - 1 - expr("index % shiftleft(2L, level)")
    )
    displacements = bands.withColumn(
        "level", explode(lit(list(range(band_bits))))
    ).withColumn("pairs", displacement)
    return displacements.filter(getbit("index", "level") == 0).select(
        col("pairs").cast("decimal(38,0)")
    )


def _count_inversions_across_cells(cells: DataFrame, side: int) -> DataFrame:
    """Count inversions (``pairs``) between each cell and cells in earlier rows and later columns using running sums."""
    grid = cells.sparkSession.range(side * side).selectExpr(
        f"id DIV {side} AS row", f"id % {side} AS column"
    )
    counts = grid.join(
        cells.groupBy("row", "column").count(), ["row", "column"], "left"
    ).fillna(0)
    right_count = F.sum("count").over(
        Window.partitionBy("row").orderBy(desc("column"))
    ) - col("count")
    upper_right_count = F.sum("right").over(
        Window.partitionBy("column").orderBy("row")
    ) - col("right")
    return counts.withColumn("right", right_count).select(
        (upper_right_count.cast("decimal(19,0)") * col("count")).alias("pairs")
    )


def top_k_overlap(scores: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """For each cutoff ``k``, count the labelled vertices that are in the top ``k`` by both label and score."""
    labelled = materialize(filter_labelled(scores).select("id", "score", "true_rank"))
    top_by_score = top_n_rows(
        labelled, score_sort_order(), max(cutoffs), "place"
    ).select("id", "place")
    top_by_label = top_n_rows(
        labelled, label_sort_order(), max(cutoffs), "true_place"
    ).select("id", "true_place")
    cutoff_aggs = [
        struct(
            lit(k).alias("k"),
            count_if(col("place") <= k).alias("compared"),
            count_if((col("place") <= k) & (col("true_place") <= k)).alias("hits"),
        )
        for k in cutoffs
    ]
    totals = top_by_score.join(top_by_label, "id", "left").agg(
        array(*cutoff_aggs).alias("tallies")
    )
    return totals.select(inline("tallies")).withColumn(
        "hit_rate", try_divide("hits", "compared")
    )


def errors_by_decile(ranking: DataFrame) -> DataFrame:
    """Summarize ``position - true_rank`` for each decile of labelled vertices; decile 1 has the best labels."""
    labelled = filter_labelled(ranking).select("id", "true_rank", "position")
    numbered = with_row_numbers(labelled, label_sort_order(), "true_place")
    decile = expr(f"int(10 * (true_place - 1) DIV {max(numbered.count(), 1)} + 1)")
    error = col("position") - col("true_rank")
    return numbered.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("vertices"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mean_abs_error"),
        stable_sum(error**2).alias("squared_error"),
    )


def pivot_rankings(rankings: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Pivot to one row per ``id``, with ``<prefixes[i]>score`` and ``<prefixes[i]>position`` for scenario ``i``."""
    pivot_cols = [
        F.max(when(col("scenario") == scenario, col(value_col))).alias(
            prefix + value_col
        )
        for scenario, prefix in enumerate(prefixes)
        for value_col in ("score", "position")
    ]
    return rankings.groupBy("id").agg(*pivot_cols)


def position_spread(
    rankings: DataFrame, num_variants: int, rows: int | None = None
) -> DataFrame:
    """Return each vertex's ``position`` in scenario 0, and its best and worst over scenarios 0 to ``num_variants``.

    ``farthest_scenario`` is the first scenario with the largest position change, or 0 if there is no change. A vertex's
    rows rarely share a partition, so they are shuffled before aggregating: partial aggregation would produce as many
    rows, each with a column per scenario. ``rows`` is the input row count, used to choose the number of partitions.
    """
    positions = [
        F.max(when(col("scenario") == scenario, col("position")))
        for scenario in range(num_variants + 1)
    ]
    partition_args = (
        [] if rows is None else [partition_count(rankings.sparkSession, rows)]
    )
    by_vertex = rankings.repartition(*partition_args, "id").groupBy("id")
    vertex_positions = by_vertex.agg(
        positions[0].alias("position"), array(*positions).alias("positions")
    )
    abs_deltas = transform(
        "positions", lambda position: F.abs(position - col("position"))
    )
    return vertex_positions.select(
        "id",
        "position",
        array_min("positions").alias("best_position"),
        array_max("positions").alias("worst_position"),
        (array_position(abs_deltas, array_max(abs_deltas)) - 1)
        .cast("int")
        .alias("farthest_scenario"),
    )
