"""Bin-pack pieces into as few fixed-capacity sequences as possible, using exact fits and then best-fit decreasing.

Pieces of equal length are interchangeable, so planning needs only a histogram of lengths, whose size depends on the
capacity rather than the corpus. The plan specifies how many sequences to build from each pattern of lengths. Spark
assigns row numbers to the pieces by length and joins each one to its slot in the plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from rankloom.llm.arrays import lengths_to_offsets
from rankloom.llm.frames import checkpoint_and_free_shuffles
from rankloom.operators.lineage import delete_checkpoint
from rankloom.operators.ordering import with_row_numbers
from rankloom.sources.tables import create_small_df

# Each entry is a pattern (the piece lengths in one sequence) and the number of sequences that use it.
Plan = list[tuple[Counter, int]]

SLOT_SCHEMA = "length bigint, first_number bigint, numbers bigint, per_sequence bigint, first_sequence bigint, offset bigint"


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; sequences are filled contiguously from 0.

    All rows are packed, including duplicates. Existing ``sequence_id`` and ``offset`` columns are replaced and other
    columns are preserved. Pieces of equal length are ordered by row hash, so the result is deterministic. Raises
    ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``. Empty input produces no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    tiebreakers = [
        xxhash64(to_json("row")).alias("hash"),
        monotonically_increasing_id().alias("serial"),
    ]
    keyed_df = checkpoint_and_free_shuffles(
        pieces.select(col("length").cast("bigint"), struct("*").alias("row")).select(
            "*", *tiebreakers
        )
    )

    counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        keyed_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        counts[length] = count
    slots_df = create_small_df(
        pieces.sparkSession, _assign_slots(plan_sequences(counts), counts), SLOT_SCHEMA
    )

    numbered_df = with_row_numbers(
        keyed_df, [col(name) for name in ("length", "hash", "serial")], "number"
    )
    delete_checkpoint(keyed_df)
    joined_df = numbered_df.join(broadcast(slots_df), "length").withColumn(
        "turn", expr("number - first_number")
    )
    return joined_df.filter("turn >= 0 AND turn < numbers").select(
        "row.*",
        expr("first_sequence + turn DIV per_sequence AS sequence_id"),
        expr("offset + turn % per_sequence * length AS offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into ``(sequence_id, ids, offsets)``, with one start offset per piece."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    sequences_df = packed_pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids, col("pieces.offset").alias("offsets")
    )


def plan_sequences(counts: np.ndarray) -> Plan:
    """Build a packing plan for ``counts[length]`` pieces of each length; the last index is the capacity.

    Each pattern starts with the longest remaining piece and is completed by up to three pieces that fill the gap
    exactly, then repeated as often as the inventory allows. If the gap is too large for three pieces, more long
    pieces are added first. Pieces with no exact fit fall back to best-fit decreasing.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    plan = []
    residual_counts = np.zeros_like(counts)
    while first_length := inventory.longest():
        lengths = [first_length]
        gap = capacity - first_length
        inventory.counts[first_length] -= 1
        while (complement := inventory.complement(gap)) is None and 0 < 2 * (
            next_length := inventory.longest()
        ) < gap:
            lengths.append(next_length)
            gap -= next_length
            inventory.counts[next_length] -= 1
        np.add.at(inventory.counts, lengths, 1)
        if complement is None:
            residual_counts[first_length] = inventory.consume(Counter([first_length]))
        else:
            pattern = Counter([*lengths, *complement])
            plan.append((pattern, inventory.consume(pattern)))
    return plan + best_fit_decreasing(residual_counts)


def best_fit_decreasing(counts: np.ndarray) -> Plan:
    """Run best-fit decreasing on a length histogram: place each piece, longest first, in the smallest gap it fits."""
    capacity = len(counts) - 1
    plans_by_gap: dict[int, Plan] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = min(
                (gap for gap, plan in plans_by_gap.items() if plan and gap >= length),
                default=capacity,
            )
            pattern, num_sequences = (
                plans_by_gap[gap].pop() if gap < capacity else (Counter(), remaining)
            )
            per_sequence = min(gap // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            if pattern and num_used < num_sequences:
                plans_by_gap[gap].append((pattern, num_sequences - num_used))
            plans_by_gap[gap - per_sequence * length].append(
                (pattern + Counter({length: per_sequence}), num_used)
            )
            remaining -= per_sequence * num_used
    return [entry for plan in plans_by_gap.values() for entry in plan]


class _PieceInventory:
    """Counts of unassigned pieces by length, with lookup tables for the possible sums of two or three lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._index_sums()

    def longest(self) -> int:
        return int(np.flatnonzero(self.counts).max(initial=0))

    def consume(self, pattern: Counter) -> int:
        """Remove as many copies of ``pattern`` as the inventory allows and return the number removed."""
        num_sequences = min(
            int(self.counts[length]) // per_sequence
            for length, per_sequence in pattern.items()
        )
        for length, per_sequence in pattern.items():
            self.counts[length] -= num_sequences * per_sequence
        self._index_sums()
        return num_sequences

    def complement(self, gap: int) -> list[int] | None:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or ``None``."""
        if gap == 0 or self.counts[gap]:
            return [gap] if gap else []
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> list[int] | None:
        """Find the most balanced pair of lengths that sums to ``gap``, saving short pieces for small gaps."""
        if not self._pair_sums[gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        shorter = shorter[
            (self.counts[shorter] > 0)
            & (self.counts[gap - shorter] > (2 * shorter == gap))
        ]
        return [gap - int(shorter[0]), int(shorter[0])] if len(shorter) else None

    def _triple(self, gap: int) -> list[int] | None:
        if not self._triple_sums[gap]:
            return None
        shortest = np.arange(gap // 3, 0, -1)
        for length in shortest[
            (self.counts[shortest] > 0) & self._pair_sums[gap - shortest]
        ].tolist():
            self.counts[length] -= 1
            pair = self._pair(gap - length)
            self.counts[length] += 1
            if pair:
                return [*pair, length]
        return None

    def _index_sums(self) -> None:
        fft_size = 1 << (3 * len(self.counts)).bit_length()
        spectrum = np.fft.rfft(self.counts > 0, fft_size)
        self._pair_sums, self._triple_sums = (
            np.fft.irfft(spectrum**num_pieces, fft_size) > 0.5 for num_pieces in (2, 3)
        )


def _assign_slots(plan: Plan, counts: np.ndarray) -> Iterator[tuple[int, ...]]:
    """Yield ``SLOT_SCHEMA`` rows that assign pieces, numbered from 1 by ascending length, to the plan's patterns."""
    next_row_number = (lengths_to_offsets(counts) + 1).tolist()
    next_sequence_id = 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, per_sequence in pattern.items():
            yield length, next_row_number[
                length
            ], per_sequence * num_sequences, per_sequence, next_sequence_id, offset
            next_row_number[length] += per_sequence * num_sequences
            offset += per_sequence * length
        next_sequence_id += num_sequences
