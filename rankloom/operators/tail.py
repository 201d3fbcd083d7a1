"""Speed up the convergence tail of tiled PageRank, where a few vertices keep exchanging score for many rounds.

Those vertices form the core, and only the links among them determine their future messages. If that subgraph is small,
one task runs all of a scenario's remaining rounds on it. Propagation is linear, so a single hop over all links then
delivers every vertex's total. The same hop propagates each core vertex's maximum per-round increment, which bounds
every increment outside the core. If all bounds are below the threshold, no other vertex would have sent a message and
the scores are exact. Otherwise, the result is discarded and the vertices that fail the check are added to the core.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from rankloom.functions.columns import sum_or_zero
from rankloom.operators import packed
from rankloom.operators.lineage import cut_plan, delete_checkpoint, materialize
from rankloom.operators.packed import PropagationRule
from rankloom.operators.tiles import (
    AWAKE,
    PACKET_DDL,
    PACKET_SCHEMA,
    PENDING,
    SCORES,
    TiledLinks,
)

# The core must be a small fraction of the graph and fit in task memory. Until then, rounds run as distributed hops.
MAX_CORE_SHARE = 1 / 8
MAX_CORE_VERTICES = 500_000
MAX_CORE_LINKS = 2_000_000

# An attempt costs about four hops, so it is rarely worthwhile with fewer remaining rounds than this.
MIN_ROUNDS = 6

# Score propagating along a chain adds only one vertex to the core per attempt; regular hops are cheaper in that case.
MAX_ATTEMPTS = 3

# Margin for floating-point error in the upper bounds.
SAFETY_FACTOR = 1 + 1e-9

STEP_SCHEMA = pa.schema([*PACKET_SCHEMA, ("step", pa.int32())])
RESULT_SCHEMA = pa.schema(
    [*STEP_SCHEMA, ("doubts", pa.int64()), ("rounds", pa.int32())]
)


def max_core_size(vertex_count: int) -> float:
    """Return the maximum number of senders for which ``converge_on_core`` may be attempted."""
    return min(MAX_CORE_SHARE * vertex_count, MAX_CORE_VERTICES)


def converge_on_core(
    tiled: TiledLinks,
    state: DataFrame,
    rules: Sequence[PropagationRule],
    all_awake: bool,
) -> tuple[DataFrame, int] | None:
    """Return the final score packets and the number of extra rounds, or ``None`` if no small core is sufficient.

    The initial core contains the senders in ``state``, plus all active (``AWAKE``) vertices if ``all_awake`` is set.
    """
    pending = state.where(col("step") == PENDING).select(STEP_SCHEMA.names)
    result = None
    active_flags = state.where((col("step") == AWAKE) & lit(all_awake))
    for _ in range(MAX_ATTEMPTS):
        core = cut_plan(
            _select_core_vertices(
                tiled, pending.union(active_flags.select(STEP_SCHEMA.names)), rules
            )
        )
        links = materialize(_select_core_links(tiled, core))
        previous_result = result
        fits_in_memory = links.agg(sum_or_zero("size")).first()[0] <= MAX_CORE_LINKS
        if fits_in_memory:
            messages = _sent(tiled, core, links, rules)
            result = materialize(
                _apply_core_messages(tiled, state, core, messages, rules),
                free_shuffles=True,
            )
        delete_checkpoint(links)
        if previous_result is not None:
            delete_checkpoint(previous_result)
        if not fits_in_memory:
            return None
        num_violations, rounds = result.agg(F.sum("doubts"), F.max("rounds")).first()
        if not num_violations:
            return result, rounds
        if num_violations > MAX_CORE_VERTICES / MAX_ATTEMPTS:
            break
        active_flags = result.where(col("step") == AWAKE)
    delete_checkpoint(result)
    return None


def _select_core_vertices(
    tiled: TiledLinks, packets: DataFrame, rules: Sequence[PropagationRule]
) -> DataFrame:
    """Return packets with the increments, out-weights and a membership flag of 1 for each sender or active vertex."""
    grid = tiled.grid
    thresholds = np.array([rule.smallest for rule in rules])

    def build_core_packet(profiles: pa.Table, packets: pa.Table) -> pa.Table:
        records = list(packed.records(packets))
        pending = packed.total(
            (record for record in records if record["step"] == PENDING),
            len(rules),
            grid.width,
        )
        active_flags = packed.total(
            (record for record in records if record["step"] == AWAKE), 1, grid.width
        )
        in_core = packed.any_in_row(np.abs(pending) >= thresholds) | packed.any_in_row(
            active_flags
        )
        out_weights = packed.weighted_sums(packed.records(profiles), rules, grid.width)
        vertex_attrs = np.column_stack(
            [pending[in_core], out_weights[in_core], in_core[in_core]]
        )
        return pa.Table.from_pylist(
            [packed.build_packet(records[0]["block"], in_core, vertex_attrs)],
            PACKET_SCHEMA,
        )

    cogrouped = tiled.profiles.groupBy("block").cogroup(
        grid.by_block(packets).groupBy("block")
    )
    return grid.by_block(cogrouped.applyInArrow(build_core_packet, PACKET_DDL))


def _select_core_links(tiled: TiledLinks, core: DataFrame) -> DataFrame:
    """Return arrays of the links with both endpoints in the core. Endpoints are indexed as ``block * width + place``."""
    grid = tiled.grid
    link_columns = tiled.tiles.drop(
        "tile", "block", "size", *packed.LAYOUT_FIELDS
    ).columns
    schema = pa.schema({"size": pa.int64(), **dict.fromkeys(link_columns, pa.binary())})

    def filter_core_links(key: tuple, tile: pa.Table, packets: pa.Table) -> pa.Table:
        row = key[0].as_py() // grid.band_columns
        in_core = np.zeros((grid.blocks, grid.width), bool)
        core_records = []
        for record in packed.records(packets):
            in_core[record["block"], packed.decode_packet_indices(record)] = True
        source_mask = in_core[row :: grid.rows].ravel()
        for record in packed.records(tile):
            links = packed.unpack_links_between(
                record, source_mask, in_core[record["block"]]
            )
            if size := len(links["source"]):
                block_in_row, local_index = np.divmod(
                    links["source"].astype(np.int64), grid.width
                )
                links["source"] = (
                    block_in_row * grid.rows + row
                ) * grid.width + local_index
                links["target"] = record["block"] * grid.width + links["target"].astype(
                    np.int64
                )
                core_records.append({"size": size, **packed.encode_arrays(links)})
        return pa.Table.from_pylist(core_records, schema)

    band_columns = grid.band_columns
    replicated = core.selectExpr(
        "block",
        "places",
        f"explode(sequence(0, {grid.rows * band_columns - 1})) AS tile",
    )
    in_row_or_column = f"tile DIV {band_columns} = block % {grid.rows} OR tile % {band_columns} = {grid.band_column('block')}"
    core_masks = grid.by_tile(replicated.where(in_row_or_column))
    return reduce(
        DataFrame.union,
        tiled.at_tiles(core_masks, filter_core_links, from_arrow_schema(schema)),
    )


def _sent(
    tiled: TiledLinks,
    core: DataFrame,
    links: DataFrame,
    rules: Sequence[PropagationRule],
) -> DataFrame:
    """Return packets that sum to each core vertex's total and maximum per-round output. ``step`` is the round count."""
    grid, num_scenarios = tiled.grid, len(rules)
    num_tasks = min(num_scenarios, grid.rows * grid.columns)

    def run_scenarios(key: tuple, vertices: pa.Table, links: pa.Table) -> pa.Table:
        records = sorted(packed.records(vertices), key=itemgetter("block"))
        local_indices, vertex_attrs = zip(
            *(packed.opened(record, 2 * num_scenarios + 1) for record in records)
        )
        global_indices = np.concatenate(
            [
                record["block"] * grid.width + indices
                for record, indices in zip(records, local_indices)
            ]
        )
        chunks = [packed.decoded(record) for record in packed.records(links)]
        empty = np.zeros(0, np.int64)
        endpoints = [
            global_indices.searchsorted(
                np.concatenate([empty, *(chunk[field] for chunk in chunks)])
            )
            for field in packed.ENDPOINT_FIELDS
        ]

        sent = np.zeros((len(global_indices), 2 * num_scenarios))
        max_rounds = 0
        for i in range(key[0].as_py(), num_scenarios, num_tasks):
            pending, out_weights = (
                np.concatenate([block[:, column] for block in vertex_attrs])
                for column in (i, num_scenarios + i)
            )
            weights = np.concatenate([empty, *map(rules[i].weights, chunks)])
            sent[:, i], sent[:, num_scenarios + i], rounds = _propagate_until_converged(
                pending, out_weights, *endpoints, weights, rules[i]
            )
            max_rounds = max(max_rounds, rounds)

        packets = []
        for record, indices, amounts in zip(
            records,
            local_indices,
            np.split(sent, np.cumsum([*map(len, local_indices)])),
        ):
            in_core = np.bincount(indices, minlength=grid.width) > 0
            packets.append(
                {
                    **packed.build_packet(record["block"], in_core, amounts),
                    "step": max_rounds,
                }
            )
        return pa.Table.from_pylist(packets, STEP_SCHEMA)

    task_id_expr = f"explode(sequence(0, {num_tasks - 1})) AS lane"
    left, right = (
        df.selectExpr("*", task_id_expr)
        .repartitionById(num_tasks, "lane")
        .groupBy("lane")
        for df in (core, links)
    )
    return cut_plan(
        grid.by_block(
            left.cogroup(right).applyInArrow(
                run_scenarios, from_arrow_schema(STEP_SCHEMA)
            )
        )
    )


def _propagate_until_converged(
    pending: np.ndarray,
    out_weights: np.ndarray,
    source: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    rule: PropagationRule,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run to convergence and return each vertex's total sent, its maximum absolute increment sent, and the round count."""
    total_sent = np.zeros(len(pending))
    max_sent = np.zeros(len(pending))
    rounds = 0
    while (is_sender := (np.abs(pending) >= rule.smallest) & (out_weights > 0)).any():
        amounts = pending * is_sender
        active_links = np.flatnonzero(is_sender.take(source))
        total_sent = total_sent + amounts
        max_sent = np.maximum(max_sent, np.abs(amounts))
        rounds = rounds + 1
        per_weight = np.divide(
            amounts * rule.damping, out_weights, out=amounts, where=is_sender
        )
        pending = np.bincount(
            target[active_links],
            per_weight[source[active_links]] * weights[active_links],
            len(pending),
        )
    return total_sent, max_sent, rounds


def _apply_core_messages(
    tiled: TiledLinks,
    state: DataFrame,
    core: DataFrame,
    messages: DataFrame,
    rules: Sequence[PropagationRule],
) -> DataFrame:
    """Propagate ``messages`` over all links and return the updated scores.

    ``doubts`` counts the non-core vertices whose upper bound reaches the send threshold. These and the core
    vertices are flagged as ``AWAKE``.
    """
    grid = tiled.grid
    num_scenarios = len(rules)
    thresholds = np.array([rule.smallest for rule in rules])

    def update_block(packets: pa.Table, messages: pa.Table) -> pa.Table:
        records = list(packed.records(packets))

        def sum_step(step: int, num_columns: int) -> np.ndarray:
            return packed.total(
                (record for record in records if record["step"] == step),
                num_columns,
                grid.width,
            )

        (inflow, bounds), in_core = (
            np.hsplit(sum_step(1, 2 * num_scenarios), 2),
            sum_step(AWAKE, 2 * num_scenarios + 1)[:, -1] > 0,
        )
        is_violation = (
            packed.any_in_row(bounds * SAFETY_FACTOR >= thresholds) & ~in_core
        )
        by_step = {
            SCORES: sum_step(SCORES, num_scenarios) + inflow,
            AWAKE: 1.0 * (in_core | is_violation)[:, None],
        }
        first, *others = (
            {**packed.encode_sparse_packet(records[0]["block"], values), "step": step}
            for step, values in by_step.items()
        )
        summary = {
            "doubts": int(is_violation.sum()),
            "rounds": max(messages["step"].to_pylist()),
        }
        return pa.Table.from_pylist([{**first, **summary}, *others], RESULT_SCHEMA)

    received = tiled.hop(
        messages.drop("step"), [rule._replace(smallest=0.0) for rule in rules] * 2
    )
    scores = grid.by_block(state.where(col("step") == SCORES).select(STEP_SCHEMA.names))
    packets = scores.union(core.selectExpr("*", f"{AWAKE} AS step")).union(
        received.selectExpr("*", "1 AS step")
    )
    return (
        packets.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(update_block, from_arrow_schema(RESULT_SCHEMA))
    )
