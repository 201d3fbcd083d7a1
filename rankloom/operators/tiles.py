"""Store a large graph's links as a block matrix, so a hop shuffles a few values per vertex instead of a row per link.

Vertices are hash-partitioned into blocks, and each has a local index (``place``) in its block. Blocks are assigned
round-robin to the rows and columns of a grid, and a link is stored in the tile at its source's row and its target's
column. A hop replicates each block's increments to the tiles in its row, then aggregates the partial sums from the tiles
in its column. Links are never reshuffled, a hub's links are spread over a whole row or column, and the stored data is
independent of the weights.

For very large graphs, the columns are split round-robin into several bands. Increments are shuffled to the tiles of
only one band, and all bands reuse that shuffle output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, row_number
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from rankloom.operators import packed
from rankloom.operators.lineage import cut_plan, delete_checkpoint, materialize
from rankloom.operators.packed import PropagationRule
from rankloom.operators.skew import lookup_join

# Sized so a block's sums fit in CPU cache, and a tile's links and its row's increments fit in task memory.
BLOCK_VERTICES = 1 << 15
MAX_TILE_LINKS = 16_000_000
MAX_ROW_VERTICES = 5_000_000

# A task processes up to this many tiles of a column in turn and pre-aggregates them, so extra rows add no shuffle data.
MAX_STACK = 3

# Each band enlarges a hop's query plan, so banding is only worthwhile with at least this many links.
MIN_BANDED_LINKS = 16_000_000
MAX_BANDS = 8

# The number of links a task packs per batch, and the in-degree above which the target join needs skew handling.
PACKED_LINKS = 3_000_000
MAX_TARGET_LINKS = 8_000_000

# A packet is a sparse encoding of one block: a bitmap of the populated local indices, and their amounts in index order.
PACKET_SCHEMA = pa.schema(
    {"block": pa.int32(), "places": pa.binary(), "amounts": pa.binary()}
)
PACKET_DDL = "block int, places binary, amounts binary"

LOOKAHEAD_HOPS = 8
_COUNT_FIELDS = dict.fromkeys(["senders", "awake", "last_step", "woken"], pa.int64())
ACTIVITY_TYPE = pa.struct(
    {
        **_COUNT_FIELDS,
        "largest": pa.list_(pa.float64()),
        "outlook": pa.list_(pa.int64()),
    }
)
STATE_SCHEMA = pa.schema(
    [*PACKET_SCHEMA, ("step", pa.int32()), ("activity", ACTIVITY_TYPE)]
)

# Reserved ``step`` values for scores, the latest increments, and the number of hops each vertex remains active (its TTL).
SCORES, PENDING, AWAKE = 0, -1, -2


class Grid(NamedTuple):
    """A 2D partitioning that assigns ``blocks`` of up to ``width`` vertices round-robin to ``rows`` and ``columns``.

    Tiles are numbered in row-major order within each of the ``bands``. A task processes ``stack`` tiles of one column.
    """

    blocks: int
    width: int
    rows: int
    columns: int
    bands: int = 1
    stack: int = 1

    @property
    def band_columns(self) -> int:
        return self.columns // self.bands

    def band_column(self, block: str) -> str:
        """Return a SQL expression for a block's column index within its band."""
        return f"({block} % {self.columns} DIV {self.bands})"

    def by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.rows * self.columns, "block")

    def by_tile(self, df: DataFrame) -> DataFrame:
        """Repartition into one partition per stack in a band. Hash partitioning so few keys would cause skew."""
        return df.repartitionById(self.rows // self.stack * self.band_columns, "tile")

    def along_rows(self, packets: DataFrame) -> DataFrame:
        """Replicate each packet to every tile in its block's row."""
        first_tile = f"block % {self.rows} * {self.band_columns}"
        tile_expr = f"explode(sequence({first_tile}, {first_tile} + {self.band_columns - 1})) AS tile"
        return self.by_tile(packets.selectExpr(*PACKET_SCHEMA.names, tile_expr))

    def row_amounts(self, packets: pa.Table, num_scenarios: int) -> np.ndarray:
        """Decode one packet per block into a dense array of amounts for all sources in a grid row."""
        dense_amounts = np.zeros(
            (math.ceil(self.blocks / self.rows) * self.width, num_scenarios)
        )
        for record in packed.records(packets):
            local_indices, amounts = packed.opened(record, num_scenarios)
            packed.put_rows(
                dense_amounts,
                local_indices + record["block"] // self.rows * self.width,
                amounts,
            )
        return dense_amounts


@dataclass(frozen=True, eq=False)
class TiledLinks:
    """A graph's links, packed and partitioned into the tiles of a grid.

    ``places`` maps each ``id`` to its ``block`` and ``place``, ``bands`` holds the packed links, and ``profiles`` holds
    the packed link counts by source and type. Plan all methods with adaptive query execution disabled, as it would
    reshuffle these DataFrames.
    """

    grid: Grid
    places: DataFrame
    bands: Sequence[DataFrame]
    profiles: DataFrame

    @property
    def tiles(self) -> DataFrame:
        return reduce(DataFrame.union, self.bands)

    def at_tiles(
        self, packets: DataFrame, func: Callable, schema: str | StructType
    ) -> list[DataFrame]:
        """Cogroup each band with ``packets`` by tile and apply ``func``. Returns one DataFrame per band."""
        shared_packets = packets if len(self.bands) == 1 else cut_plan(packets)
        cogrouped = (
            band.groupBy("tile").cogroup(shared_packets.groupBy("tile"))
            for band in self.bands
        )
        return [groups.applyInArrow(func, schema) for groups in cogrouped]

    def packets(
        self, rows: DataFrame, step_columns: dict[int, Sequence[str]]
    ) -> DataFrame:
        """Pack one row per ``id`` into one packet per block and ``step``, using the columns listed for that step."""
        width = self.grid.width

        def pack_block(vertices: pa.Table) -> pa.Table:
            packets = []
            for columns in step_columns.values():
                amounts, values = np.zeros((width, len(columns))), [
                    vertices[name].fill_null(0) for name in columns
                ]
                amounts[vertices["place"].to_numpy()] = np.column_stack(
                    [column.to_numpy() for column in values]
                )
                packets.append(
                    packed.encode_sparse_packet(vertices["block"][0].as_py(), amounts)
                )
            return pa.Table.from_pylist(packets, PACKET_SCHEMA).append_column(
                "step", pa.array(list(step_columns), pa.int32())
            )

        indexed_rows = self.grid.by_block(
            rows.join(self.places.hint("shuffle_hash"), "id").drop("id")
        )
        return indexed_rows.groupBy("block").applyInArrow(
            pack_block, f"{PACKET_DDL}, step int"
        )

    def even_packets(self, amounts: Sequence[float], steps: Sequence[int]) -> DataFrame:
        """Build packets that assign the same ``amounts`` to every vertex at each of the ``steps``."""
        grid = self.grid

        def fill_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            uniform_amounts = np.outer(np.ones(grid.width), amounts)
            for batch in batches:
                for block in batch["id"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [packed.encode_sparse_packet(block, uniform_amounts)],
                        PACKET_SCHEMA,
                    )

        blocks = self.places.sparkSession.range(
            0, grid.blocks, 1, grid.rows * grid.columns
        )
        return blocks.mapInArrow(fill_blocks, PACKET_DDL).withColumn(
            "step", explode(lit(list(steps)))
        )

    def hop(self, pending: DataFrame, rules: Sequence[PropagationRule]) -> DataFrame:
        """Sum the ``pending`` packets and propagate the increments one hop. Returns packets of partial inflow sums."""
        grid = self.grid
        thresholds = np.array([rule.smallest for rule in rules])

        def build_messages(profiles: pa.Table, packets: pa.Table) -> pa.Table:
            amounts = packed.total(packed.records(packets), len(rules), grid.width)
            amounts *= np.abs(amounts) >= thresholds
            if not (profiles.num_rows and amounts.any()):
                return PACKET_SCHEMA.empty_table()
            out_weights = packed.weighted_sums(
                packed.records(profiles), rules, grid.width
            )
            amounts *= [rule.damping for rule in rules]
            per_weight = np.divide(
                amounts, out_weights, out=out_weights, where=out_weights > 0
            )
            return pa.Table.from_pylist(
                [packed.encode_sparse_packet(packets["block"][0].as_py(), per_weight)],
                PACKET_SCHEMA,
            )

        def multiply_tile(tile: pa.Table, packets: pa.Table) -> pa.Table:
            source_amounts = grid.row_amounts(packets, len(rules))
            inflow_packets = []
            for block, records in groupby(
                sorted(packed.records(tile), key=itemgetter("block")),
                itemgetter("block"),
            ):
                sums = packed.weighted_sums(records, rules, grid.width, source_amounts)
                if (packet := packed.encode_sparse_packet(block, sums))["amounts"]:
                    inflow_packets.append(packet)
            return pa.Table.from_pylist(inflow_packets, PACKET_SCHEMA)

        def combine_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for record in chain.from_iterable(map(packed.records, batches)):
                sums[record["block"]] = packed.total(
                    [record], len(rules), grid.width
                ) + sums.get(record["block"], 0)
            while sums:
                yield pa.RecordBatch.from_pylist(
                    [packed.encode_sparse_packet(*sums.popitem())], PACKET_SCHEMA
                )

        messages = (
            self.profiles.groupBy("block")
            .cogroup(pending.groupBy("block"))
            .applyInArrow(build_messages, PACKET_DDL)
        )
        received = self.at_tiles(grid.along_rows(messages), multiply_tile, PACKET_DDL)
        if grid.stack > 1:
            received = [
                band.mapInArrow(combine_partial_sums, PACKET_DDL) for band in received
            ]
        return cut_plan(grid.by_block(reduce(DataFrame.union, received)))

    def of_awake(self, state: DataFrame) -> TiledLinks:
        """Return a separately checkpointed copy with only the links whose source is active in ``state``."""
        grid = self.grid

        def filter_active_links(tile: pa.Table, packets: pa.Table) -> pa.Table:
            is_active = grid.row_amounts(packets, 1).ravel() != 0
            active_records = []
            for record in packed.records(tile):
                links = packed.unpack_links_between(record, is_active)
                if size := len(links["source"]):
                    active_records.append(
                        {
                            **record,
                            **packed.encode_arrays(packed.pack_links(links)),
                            "size": size,
                        }
                    )
            return pa.Table.from_pylist(active_records, tile.schema)

        active_flags = grid.along_rows(state.where(col("step") == AWAKE))
        return replace(
            self,
            bands=_checkpoint_bands(
                grid,
                self.at_tiles(active_flags, filter_active_links, self.bands[0].schema),
            ),
        )

    def add_receipts(
        self,
        state: DataFrame,
        received: DataFrame,
        last_step: int,
        rules: Sequence[PropagationRule],
        ttl_hops: int,
    ) -> DataFrame:
        """Apply the ``received`` packets to ``state`` in ``step`` order and return the updated state packets.

        Each score packet includes its block's ``activity`` metrics: the number of ``senders`` and active (``awake``)
        vertices, the ``largest`` increments, the ``last_step`` received, the number of inactive vertices that became
        senders (``woken``), and the projected sender count after each upcoming hop if increments decayed by damping
        alone (``outlook``).
        """
        width = self.grid.width
        num_scenarios = len(rules)
        thresholds = np.array([rule.smallest for rule in rules])
        lookahead_thresholds = [
            thresholds / [rule.damping**hops for rule in rules]
            for hops in range(1, LOOKAHEAD_HOPS + 1)
        ]

        def update_block(packets: pa.Table) -> pa.Table:
            records = list(packed.records(packets))

            def sum_step(step: int, num_columns: int) -> np.ndarray:
                return packed.total(
                    (record for record in records if record["step"] == step),
                    num_columns,
                    width,
                )

            scores = sum_step(SCORES, num_scenarios)
            ttl = sum_step(AWAKE, 1)
            is_sender = np.zeros(width, bool)
            num_activated = 0
            was_inactive = ttl.ravel() == 0
            for step in range(1, last_step + 1):
                num_activated += int((is_sender & was_inactive).sum())
                pending = sum_step(step, num_scenarios)
                scores += pending
                is_sender = packed.any_in_row(np.abs(pending) >= thresholds)
                ttl = np.where(is_sender[:, None], ttl_hops, np.maximum(ttl - 1, 0))
            magnitudes = np.abs(pending[is_sender])
            activity = {
                "senders": int(is_sender.sum()),
                "awake": int(np.count_nonzero(ttl)),
                "largest": np.abs(pending).max(axis=0).tolist(),
                "last_step": max(record["step"] for record in records),
                "woken": num_activated,
                "outlook": [
                    int(packed.any_in_row(magnitudes >= threshold).sum())
                    for threshold in lookahead_thresholds
                ],
            }
            block = records[0]["block"]
            by_step = {SCORES: scores, PENDING: pending, AWAKE: ttl}
            first, *others = (
                {**packed.encode_sparse_packet(block, values), "step": step}
                for step, values in by_step.items()
            )
            return pa.Table.from_pylist(
                [{**first, "activity": activity}, *others], STATE_SCHEMA
            )

        previous_state = self.grid.by_block(
            state.where(col("step") != PENDING).select(received.columns)
        )
        return (
            previous_state.union(received)
            .groupBy("block")
            .applyInArrow(update_block, from_arrow_schema(STATE_SCHEMA))
        )

    def summed(self, received: DataFrame, num_scenarios: int) -> DataFrame:
        """Sum the packets into one packet per block and ``step``."""
        width = self.grid.width

        def sum_packets(packets: pa.Table) -> pa.Table:
            amounts = packed.total(packed.records(packets), num_scenarios, width)
            packet = packed.encode_sparse_packet(packets["block"][0].as_py(), amounts)
            return pa.Table.from_pylist([packet], PACKET_SCHEMA).append_column(
                "step", packets["step"][:1]
            )

        return received.groupBy("block", "step").applyInArrow(
            sum_packets, f"{PACKET_DDL}, step int"
        )

    def vertex_rows(
        self, packets: DataFrame, step_columns: dict[int, Sequence[str]]
    ) -> DataFrame:
        """Unpack packets into one row per ``id``. This is the inverse of the ``packets`` method."""
        width = self.grid.width

        def unpack_block(vertices: pa.Table, packets: pa.Table) -> pa.Table:
            output_columns = {"id": vertices["id"]}
            for step, columns in step_columns.items():
                step_records = (
                    record
                    for record in packed.records(packets)
                    if record["step"] == step
                )
                amounts = packed.total(step_records, len(columns), width)
                output_columns.update(
                    zip(columns, amounts.take(vertices["place"].to_numpy(), axis=0).T)
                )
            return pa.table(output_columns)

        fields = [
            StructField(name, DoubleType())
            for columns in step_columns.values()
            for name in columns
        ]
        cogrouped = self.places.groupBy("block").cogroup(
            self.grid.by_block(packets).groupBy("block")
        )
        return cogrouped.applyInArrow(
            unpack_block, StructType([self.places.schema["id"], *fields])
        )

    def step_rows(self, packets: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Unpack each vertex present in a packet into a row with ``step``, ``id`` and its amounts as ``columns``."""

        def unpack_block(vertices: pa.Table, packets: pa.Table) -> pa.Table:
            decoded = [
                packed.opened(record, len(columns))
                for record in packed.records(packets)
            ]
            local_indices = np.concatenate(
                [np.zeros(0, int), *(indices for indices, _ in decoded)]
            )
            amounts = np.vstack(
                [np.zeros((0, len(columns))), *(amounts for _, amounts in decoded)]
            ).T
            steps = np.repeat(
                packets["step"].to_numpy(), [len(indices) for indices, _ in decoded]
            )
            ids = vertices.sort_by("place")["id"].take(local_indices)
            return pa.table({"step": steps, "id": ids, **dict(zip(columns, amounts))})

        fields = [StructField("step", IntegerType()), self.places.schema["id"]]
        cogrouped = self.places.groupBy("block").cogroup(
            self.grid.by_block(packets).groupBy("block")
        )
        return cogrouped.applyInArrow(
            unpack_block,
            StructType(
                [*fields, *(StructField(name, DoubleType()) for name in columns)]
            ),
        )


def plan_grid(count: int, links: int, num_partitions: int, num_cores: int) -> Grid:
    """Size a grid for the given vertex and link counts. Its ``width`` is 0 until the vertices are indexed.

    Blocks subdivide the ``num_partitions`` partitions of a join on ids, so one task packs all of a block's incoming links.
    """
    num_blocks = num_partitions * math.ceil(count / (num_partitions * BLOCK_VERTICES))
    num_tasks = num_cores * math.ceil(links / (num_cores * MAX_TILE_LINKS * MAX_STACK))
    max_bands = MAX_BANDS if links >= MIN_BANDED_LINKS else 1
    min_dimension = math.ceil(count / MAX_ROW_VERTICES)
    # With bands, an extra column only costs a shuffle read of the increments, so use more columns than stacks per column.
    stacks_per_column = max(
        2,
        math.isqrt(num_tasks // min(max_bands, 2)),
        math.ceil(min_dimension / MAX_STACK),
    )
    num_columns = max(stacks_per_column, num_tasks // stacks_per_column, min_dimension)
    stack_size = math.ceil(
        max(
            min_dimension / stacks_per_column,
            links / (stacks_per_column * num_columns * MAX_TILE_LINKS),
        )
    )
    num_bands = max(n for n in range(1, max_bands + 1) if num_columns % n == 0)
    return Grid(
        num_blocks,
        0,
        stacks_per_column * stack_size,
        num_columns,
        num_bands,
        stack_size,
    )


def index_vertices(
    vertices: DataFrame, count: int, links: int, num_partitions: int
) -> tuple[Grid, DataFrame]:
    """Return a grid for the given vertex and link counts, and an index of each ``id``'s ``block`` and ``place``."""
    grid = plan_grid(
        count,
        links,
        num_partitions,
        vertices.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = grid.by_block(
        vertices.select("id", pmod(F.hash("id"), lit(grid.blocks)).alias("block"))
    )
    local_index = row_number().over(Window.partitionBy("block").orderBy("id")) - 1
    places = materialize(
        partitioned.withColumn("place", local_index), free_shuffles=True
    )
    return grid._replace(width=places.agg(F.max("place")).first()[0] + 1), places


def as_sources(places: DataFrame) -> DataFrame:
    """Alias the vertex index columns for a join on ``src``, as required by ``tile_links``."""
    return places.selectExpr("id AS src", "block AS _src_block", "place AS _src_place")


def tile_links(
    grid: Grid,
    places: DataFrame,
    links: DataFrame,
    type_counts: DataFrame,
    versions: Sequence[str],
    max_in_degree: int,
) -> TiledLinks:
    """Pack and checkpoint ``links`` and their per-source ``type_counts``. Both must be joined to ``as_sources`` first."""
    targets = places.selectExpr(
        "id AS dst", "block AS _dst_block", "place AS _dst_place"
    )
    if max_in_degree > MAX_TARGET_LINKS:
        links = lookup_join(links, targets, ["dst"])
    else:
        links = links.join(targets.hint("shuffle_hash"), "dst")
    cells = links.selectExpr(
        f"_src_block % {grid.rows} * {grid.blocks} + _dst_block AS cell",
        f"int(_src_block DIV {grid.rows} * {grid.width} + _src_place) AS source",
        "_dst_place AS target",
        *_type_and_copies_exprs(versions),
    )
    tile = expr(
        f"int(cell DIV {grid.blocks} * {grid.band_columns} + {grid.band_column('block')})"
    )
    tiles = (
        _pack_rows(cells)
        .withColumn("block", col("cell") % grid.blocks)
        .withColumn("tile", tile)
        .drop("cell")
    )
    return checkpoint_tiles(grid, places, tiles, pack_profiles(type_counts, versions))


def pack_profiles(type_counts: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Pack ``type_counts`` into records per ``block``. The input must be joined to ``as_sources`` first."""
    cells = type_counts.selectExpr(
        "_src_block AS cell", "_src_place AS target", *_type_and_copies_exprs(versions)
    )
    return _pack_rows(cells).withColumnRenamed("cell", "block")


def checkpoint_tiles(
    grid: Grid, places: DataFrame, tiles: DataFrame, profiles: DataFrame
) -> TiledLinks:
    """Checkpoint the link records partitioned by tile and the profile records partitioned by block."""
    profiles = grid.by_block(profiles).sortWithinPartitions("block")
    if grid.bands > 1:
        tiles = materialize(tiles, free_shuffles=True)
    bands = _checkpoint_bands(
        grid,
        [tiles.where(col("block") % grid.bands == band) for band in range(grid.bands)],
    )
    if grid.bands > 1:
        delete_checkpoint(tiles)
    return TiledLinks(grid, places, bands, materialize(profiles, free_shuffles=True))


def _type_and_copies_exprs(versions: Sequence[str]) -> list[str]:
    return [
        "type_index",
        *(
            f"coalesce(double(`{version}`), 0D) AS `copies_{version}`"
            for version in versions
        ),
    ]


def _checkpoint_bands(grid: Grid, bands: Sequence[DataFrame]) -> list[DataFrame]:
    """Checkpoint each band partitioned by tile. Shared shuffles are freed only after the last band."""
    partitioned = [grid.by_tile(band).sortWithinPartitions("tile") for band in bands]
    return [
        materialize(band, free_shuffles=band is partitioned[-1]) for band in partitioned
    ]


def _pack_rows(rows: DataFrame) -> DataFrame:
    """Pack rows into a few records per ``cell``, with the other columns as arrays laid out for summing by ``target``."""
    value_columns = rows.columns[1:]
    array_fields = [*value_columns, *packed.LAYOUT_FIELDS]

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            cells = table["cell"].to_numpy()
            order = np.argsort(packed.narrowed(cells), kind="stable")
            cells, columns = cells[order], {
                name: packed.narrowed(table[name].to_numpy())[order]
                for name in value_columns
            }
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(cells)) + 1, len(cells)]
            ):
                record = packed.encode_arrays(
                    packed.pack_links(
                        {name: values[start:end] for name, values in columns.items()}
                    )
                )
                arrays = {name: [record[name]] for name in array_fields}
                yield pa.record_batch(
                    {
                        "cell": cells[start : start + 1],
                        "size": [int(end - start)],
                        **arrays,
                    }
                )

    return rows.mapInArrow(
        pack_partition,
        ", ".join(
            ["cell int, size bigint", *(f"`{name}` binary" for name in array_fields)]
        ),
    )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= PACKED_LINKS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
