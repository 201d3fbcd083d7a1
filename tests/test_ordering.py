"""Tests for global row numbering and the metrics and predictions that depend on it."""

import math
import random
import re
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    rank,
    row_number,
)

from rankloom.functions.columns import stable_sum
from rankloom.learning.prediction import predict_ranks
from rankloom.operators import metrics, ordering, sequences, skew
from rankloom.operators.ordering import (
    with_approximate_positions,
    with_positions,
    with_true_positions,
)
from rankloom.session import sql_settings
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_by_id, executed_plan, collect_sorted

SCORE_SCHEMA = "id bigint, score double, true_rank double"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(
    params=[(1000, 1000), (2, 1000), (2, 2)],
    ids=["broadcast", "shuffled", "hot keys apart"],
)
def each_join_path(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", request.param[0])
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param[1])


@pytest.fixture
def tied_scores(spark):
    """Return a DataFrame in which a third of the rows have the same score."""
    score_expr = "if(id % 3 = 0, 0.15D, abs(hash(id)) / 1e9)"
    return spark.range(30_000).selectExpr(
        "id", f"{score_expr} AS score", "int(id % 5 DIV 2) AS scenario"
    )


@pytest.mark.parametrize("within", [[], ["scenario"]])
def test_positions_match_row_number_without_using_a_window(tied_scores, within):
    window = Window.partitionBy(*within).orderBy(desc("score"), "id")
    positions_df = with_positions(tied_scores, within)
    assert collect_sorted(positions_df) == collect_sorted(
        tied_scores.withColumn("position", row_number().over(window))
    )
    assert "Window" not in executed_plan(
        positions_df
    ) and "SinglePartition" not in executed_plan(positions_df)


def test_scores_equal_to_nine_decimals_are_tied(spark):
    scores_df = create_small_df(
        spark,
        [(3, 0.3 + 1e-12, None), (2, 0.3, None), (4, 0.3 + 2e-9, None)],
        SCORE_SCHEMA,
    )
    assert collect_by_id(with_positions(scores_df), "position") == {4: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("half", [0.3276234375, 0.1575703125])
def test_floating_point_error_does_not_break_ties_at_rounding_midpoint(spark, half):
    scores_df = create_small_df(
        spark,
        [(ulps, half + ulps * math.ulp(half), None) for ulps in range(-3, 4)],
        SCORE_SCHEMA,
    )
    assert collect_sorted(with_positions(scores_df), "id", "position") == list(
        zip(range(-3, 4), range(1, 8))
    )


def test_approximate_positions_are_within_tolerance_and_preserve_order(tied_scores):
    exact_rank = rank().over(Window.orderBy(desc("score")))
    positions = collect_sorted(
        with_approximate_positions(tied_scores)
        .select(exact_rank, "approx_position")
        .distinct()
    )
    assert all(abs(estimate - exact) <= 30_000 / 400 for exact, estimate in positions)
    assert all(
        previous[0] < current[0] and previous[1] <= current[1]
        for previous, current in pairwise(positions)
    )


def test_true_positions_use_average_rank_for_ties(spark, each_join_path):
    labels_df = create_small_df(
        spark,
        [(1, 70.0), (2, -0.0), (3, 0.0), (4, 0.0), (5, -8.5)],
        "id bigint, true_rank double",
    )
    positions = collect_sorted(with_true_positions(labels_df).drop("true_rank"))
    assert positions == [
        (1, 5, 1, 5.0),
        (2, 2, 3, 3.0),
        (3, 3, 3, 3.0),
        (4, 4, 3, 3.0),
        (5, 1, 1, 1.0),
    ]


@pytest.mark.parametrize("size", [2, 16, 17, 200])
def test_pair_counts_match_brute_force(spark, size):
    rng = random.Random(size)
    rows = [
        (i, float(rng.randrange(9)), float(rng.randrange(size))) for i in range(size)
    ]
    labels = [label for _, _, label in sorted(rows, key=lambda row: (-row[1], row[0]))]
    signs = [
        (earlier < later) - (earlier > later)
        for earlier, later in combinations(labels, 2)
    ]
    agreement = metrics.pair_agreement(
        create_small_df(spark, [*rows, (-1, 4.5, None)], SCORE_SCHEMA)
    ).first()
    assert agreement[:3] == (signs.count(1), signs.count(-1), signs.count(0))


def test_undefined_metrics_are_null(spark):
    tied_labels_df = create_small_df(
        spark, [(1, 0.5, 2.0), (2, 0.3, 2.0), (3, 0.1, None)], SCORE_SCHEMA
    )
    assert collect_sorted(metrics.spearman(tied_labels_df)) == [(2, None)]
    assert collect_sorted(metrics.pair_agreement(tied_labels_df)) == [(0, 0, 1, None)]

    empty_df = create_small_df(spark, [], SCORE_SCHEMA)
    assert collect_sorted(metrics.squared_errors(with_positions(empty_df))) == [
        (0, 0, None, None)
    ]
    assert collect_sorted(metrics.top_k_overlap(empty_df, [10])) == [(10, 0, 0, None)]
    assert collect_sorted(metrics.errors_by_decile(with_positions(empty_df))) == []
    assert collect_sorted(with_approximate_positions(empty_df)) == []


def test_stable_sum_preserves_small_terms_and_handles_large_values(spark):
    def compute_sum(values):
        return (
            create_small_df(spark, [(value,) for value in values], "x double")
            .agg(stable_sum("x"))
            .first()[0]
        )

    assert (
        compute_sum([1e16, *[1.0] * 100])
        == compute_sum([*[1.0] * 100, 1e16])
        == 1e16 + 100
    )
    assert compute_sum([1e40, 1.0]) == 1e40
    assert (
        compute_sum([2.0**100, *[2.0**46] * 64])
        == compute_sum([*[2.0**46] * 64, 2.0**100])
        == 2.0**100 + 2.0**52
    )
    assert (
        compute_sum([1e300, 0.5]) == 1e300
        and compute_sum([math.inf, 0.5]) == math.inf
        and compute_sum([0.25, None, 0.5]) == 0.75
    )


def test_pair_count_overflow_raises_unless_decimal_counts_enabled(spark, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_BIGINT", 2)
    scores_df = create_small_df(spark, [(i, 0.5, 1.0) for i in range(3)], SCORE_SCHEMA)
    with pytest.raises(OverflowError, match="decimal_counts"):
        metrics.pair_agreement(scores_df)
    assert collect_sorted(metrics.pair_agreement(scores_df, decimal_counts=True)) == [
        (0, 0, 3, None)
    ]


def test_left_lookup_join_keeps_unmatched_rows_for_hot_and_cold_keys(
    spark, each_join_path
):
    left_df = create_small_df(
        spark, [(key,) for key in (1, 1, 1, 2, 2, 3, 4, None)], "key int"
    )
    lookup_df = create_small_df(
        spark, [(key, 10 * key) for key in (2, 3, 5)], "key int, value int"
    )
    assert collect_sorted(
        skew.lookup_join(left_df, lookup_df, ["key"], "left")
    ) == collect_sorted(left_df.join(lookup_df, "key", "left"))


def test_predicted_rank_depends_on_number_of_preceding_labels(spark, each_join_path):
    labels = [None, 50.0, None, 7.0, 7.0, None, None]
    rows = [
        (10 * position, label, position) for position, label in enumerate(labels, 1)
    ]
    predictions_df = predict_ranks(
        create_small_df(spark, rows, "id bigint, true_rank double, position bigint")
    )
    assert collect_sorted(predictions_df) == [
        (10, 1, 7.0),
        (30, 3, 7.0),
        (60, 6, 50.0),
        (70, 7, 50.0),
    ]


def test_next_values_are_unchanged_when_large_group_is_split_into_blocks(
    spark, monkeypatch
):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 4, id % 40) AS basket",
        "nullif(id % 11, 0) AS step",
        "id % 7 AS x",
    )

    def collect_next_values():
        return collect_sorted(
            sequences.with_next_value(
                df, "basket", [asc_nulls_last("step"), asc("x")], "x", "next"
            )
        )

    single_window_result = collect_next_values()
    monkeypatch.setattr(sequences, "MAX_WINDOW_ROWS", 10)
    assert collect_next_values() == single_window_result


@pytest.mark.parametrize("group", ["scenario", "date_from_unix_date(scenario)"])
def test_grouped_positions_use_leading_sort_key_that_distinguishes_scores(
    spark, monkeypatch, group
):
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        1e290,
        -2.5,
        -0.0,
        0.0,
        0.15,
        0.15 + 1e-9,
        4e6,
        4e6 + 1e-9,
    ]
    rows = [
        (i, score, scenario)
        for i, score in enumerate(values * 2)
        for scenario in (-1, 0, 20_000)
    ]
    scores_df = create_small_df(
        spark, rows, "id bigint, score double, scenario int"
    ).withColumn("scenario", expr(group))
    monkeypatch.setattr(
        ordering, "materialize", materialize_spy := Mock(wraps=ordering.materialize)
    )
    expected_position = row_number().over(
        Window.partitionBy("scenario").orderBy(desc("score"), "id")
    )
    positions = collect_sorted(
        with_positions(scores_df, ["scenario"], len(rows)).select(
            "position", expected_position
        )
    )
    assert len(positions) == len(rows) and all(
        position == expected for position, expected in positions
    )
    assert not re.search(
        r"Sort \[scenario", executed_plan(materialize_spy.call_args.args[0])
    )


def test_labels_without_ties_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(F, "broadcast", broadcast_spy := Mock(wraps=broadcast))
    positions_df = with_true_positions(
        spark.range(1000).selectExpr("id", "double(greatest(id, 1)) AS true_rank")
    )
    assert collect_by_id(positions_df, "mean_position") == {
        0: 1.5,
        1: 1.5,
        **{i: i + 1 for i in range(2, 1000)},
    }
    assert max(call.args[0].count() for call in broadcast_spy.call_args_list) <= 8


def test_stable_sum_exceeds_bigint_range_without_decimal_partial_sums(spark):
    total_df = spark.range(2**14).agg(
        stable_sum(col("id") * 0.0 + (2.0**50 - 1)).alias("total")
    )
    assert total_df.first()[0] == 2.0**64 - 2**14
    partial_sums = [
        line for line in executed_plan(total_df).splitlines() if "partial_sum" in line
    ]
    assert partial_sums and not any("decimal" in line for line in partial_sums)
