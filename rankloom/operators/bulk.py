"""Build tiles directly from the edges of a large graph with integer ids, shuffling the edges once as arrays.

A vertex's block is a hash of its id, so edges can be partitioned by tile before the vertices are indexed. Each tile
aggregates its parallel edges and assigns local indices to its ids. Each block then merges the ids from all tiles and
returns a bitmap over its vertices, which a tile uses to map its local indices to positions in the block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from rankloom.functions.columns import sum_or_zero
from rankloom.operators import packed, tiles
from rankloom.operators.lineage import (
    cut_plan,
    delete_checkpoint,
    materialize,
    planned_in,
)
from rankloom.operators.packed import Arrays
from rankloom.operators.tiles import Grid, TiledLinks
from rankloom.session import child_session

# Number of rows a task buffers before splitting them by block or tile.
MIN_BULK_ROWS = 1_000_000

# An adaptive plan runs its shuffle during ``cut_plan``, so these settings apply only to the narrow edge rows.
BULK_LOAD_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # With any lower limit, Spark recomputes the size of the whole batch after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

LINK_KEY = ("src", "dst", "type_index")

# Values of a record's ``role``. The first three come from tiles, the fourth from the vertex list, the rest from blocks.
SOURCES, TARGETS, LINKS, LISTED, VERTICES, PROFILE = range(6)


@dataclass(frozen=True, eq=False)
class PartitionedLinks:
    """Links partitioned by tile and checkpointed as packed records.

    For each tile, ``pieces`` holds the sources in block order, then each block's targets followed by its links.
    """

    grid: Grid
    pieces: DataFrame
    versions: Sequence[str]
    id_type: DataType

    def count(self) -> int:
        return self.pieces.agg(sum_or_zero("size")).first()[0]

    def rows(self) -> DataFrame:
        """Return each link's ``src``, ``dst``, ``type_index`` and edge count per version, without a shuffle."""
        names = [*LINK_KEY, *_copy_count_columns(self.versions)]
        schema = pa.schema(dict.fromkeys([*LINK_KEY, *self.versions], pa.int64()))

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            source_chunks = []
            for record in _iter_records(batches):
                if record["role"] == SOURCES:
                    source_chunks.append(packed.decoded(record)["id"])
                elif record["role"] == TARGETS:
                    if source_chunks:
                        sources = np.concatenate(source_chunks)
                        source_chunks = []
                    targets = packed.decoded(record)["id"]
                else:
                    links = packed.unpack_links_between(
                        record, np.ones(len(sources), bool)
                    )
                    links |= {
                        "src": sources[links["source"]],
                        "dst": targets[links["target"]],
                    }
                    yield pa.record_batch(
                        [links[name].astype(np.int64) for name in names], schema=schema
                    )

        rows = self.pieces.mapInArrow(unpack, from_arrow_schema(schema))
        types = {"src": self.id_type, "dst": self.id_type, "type_index": "int"}
        return rows.withColumns(
            {name: col(name).cast(dtype) for name, dtype in types.items()}
        )

    def tiled(
        self, listed: DataFrame | None, type_counts: DataFrame | None = None
    ) -> tuple[TiledLinks, DataFrame]:
        """Return the tiled links and the vertex statistics of all endpoints and ``listed`` vertices.

        If precomputed ``type_counts`` are given, they supply the profiles, and ``listed`` must already hold the
        vertex statistics.
        """
        schema = _schema(self.versions)
        pieces = self.pieces
        occurrences = pieces.where(col("role") != LINKS)
        if listed is not None:
            occurrences = occurrences.union(
                _partition_listed_vertices(listed, self.grid.blocks, schema)
            )
        merged = materialize(
            _merge_block_vertices(self.grid.by_block(occurrences), self.versions),
            free_shuffles=True,
        )
        blocks = merged.where(col("role") == VERTICES)
        grid = self.grid._replace(width=blocks.agg(F.max("size")).first()[0])

        vertex_index = grid.by_block(
            self._vertex_rows(blocks, {})
        ).sortWithinPartitions("block")
        vertex_index = materialize(vertex_index, free_shuffles=True)
        if type_counts is None:
            columns = {
                "true_rank": pa.float64(),
                **dict.fromkeys(["out_links", "in_degree", "out_degree"], pa.int64()),
            }
            columns |= {f"member_{version}": pa.bool_() for version in self.versions}
            listed = materialize(
                self._vertex_rows(blocks, columns).drop("block", "place")
            )
            profiles = merged.where(col("role") == PROFILE).select(
                "block", "size", *_record_columns(self.versions)
            )
        else:
            counts = type_counts.join(
                tiles.as_sources(vertex_index).hint("shuffle_hash"), "src"
            )
            profiles = tiles.pack_profiles(counts, self.versions)

        bitmaps = merged.where(col("role").isin(SOURCES, TARGETS)).select(
            "role", "tile", "block", "places"
        )
        records = _reindex_links(
            grid, pieces.where(col("role") == LINKS), bitmaps, self.versions
        )
        tiled = tiles.checkpoint_tiles(grid, vertex_index, records, profiles)
        delete_checkpoint(merged)
        return tiled, listed

    def _vertex_rows(
        self, blocks: DataFrame, columns: dict[str, pa.DataType]
    ) -> DataFrame:
        schema = pa.schema(
            {"id": pa.int64(), "block": pa.int32(), "place": pa.int32(), **columns}
        )

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record in _iter_records(batches):
                size = record["size"]
                arrays = {
                    **packed.decoded(record),
                    "block": np.full(size, record["block"]),
                    "place": np.arange(size),
                }
                values = [
                    pa.array(arrays[field.name], from_pandas=True).cast(field.type)
                    for field in schema
                ]
                yield pa.record_batch(values, schema=schema)

        return blocks.mapInArrow(unpack, from_arrow_schema(schema)).withColumn(
            "id", col("id").cast(self.id_type)
        )


def deal_links(
    edges: DataFrame,
    grid: Grid,
    versions: Sequence[str],
    id_type: DataType,
    counted: bool,
) -> PartitionedLinks:
    """Partition edges by tile. Unless already ``counted``, aggregate parallel edges and compute degrees per tile."""
    schema = _schema(versions)
    count_cols = _copy_count_columns(versions)

    def split_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(map(_table_to_arrays, batches)):
            rows = rows if counted else _sum_by_keys(rows, LINK_KEY, count_cols)
            row = _hash_to_block(rows["src"], grid.blocks) % grid.rows
            column = _hash_to_block(rows["dst"], grid.blocks) % grid.columns
            for tile, part in _split_by_key(rows, row * grid.columns + column):
                yield pa.RecordBatch.from_pylist(
                    [{"tile": tile, **packed.encode_arrays(part)}], chunk_schema
                )

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_records(batches)
        if (first := next(chunks, None)) is not None:
            for record in _index_tile(
                map(packed.decoded, chain([first], chunks)),
                grid.blocks,
                count_cols,
                counted,
            ):
                yield pa.RecordBatch.from_pylist(
                    [{"tile": first["tile"], **record}], schema
                )

    chunk_schema = pa.schema(
        {"tile": pa.int32(), **dict.fromkeys([*LINK_KEY, *count_cols], pa.binary())}
    )
    count_exprs = [
        f"coalesce(bigint(`{version}`), 0L) AS `{name}`"
        for version, name in zip(versions, count_cols)
    ]
    chunks = edges.selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst", "type_index", *count_exprs
    )
    with planned_in(child_session(edges.sparkSession, BULK_LOAD_CONF)):
        chunks = cut_plan(
            _repartition_by_tile(
                grid, chunks.mapInArrow(split_by_tile, from_arrow_schema(chunk_schema))
            )
        )
    records = materialize(
        chunks.mapInArrow(index_partition, from_arrow_schema(schema)),
        free_shuffles=True,
    )
    return PartitionedLinks(grid, records, versions, id_type)


def _index_tile(
    chunks: Iterable[Arrays], num_blocks: int, count_cols: Sequence[str], counted: bool
) -> Iterator[dict]:
    """Yield one tile's packed records, indexing sources by block and id, and targets by id within their block."""
    buffer, source_offset = [], 0
    for block, links in _group_by_block(chunks, "src", num_blocks):
        links = links if counted else _net_link_counts(links, count_cols)
        ids, source = np.unique(links.pop("src"), return_inverse=True)
        if not len(ids):
            continue
        source_arrays = {"id": ids}
        if not counted:
            source_arrays |= _sum_by_keys(
                {**links, "source": source}, ["source", "type_index"], count_cols
            )
            source_arrays["out_links"] = np.bincount(source)
        yield {"role": SOURCES, "block": block, **packed.encode_arrays(source_arrays)}
        buffer.append(
            {
                name: packed.narrowed(values)
                for name, values in {**links, "source": source + source_offset}.items()
            }
        )
        source_offset += len(ids)

    for block, links in _group_by_block(
        (buffer.pop(0) for _ in range(len(buffer))), "dst", num_blocks
    ):
        ids, links["target"] = np.unique(links.pop("dst"), return_inverse=True)
        in_degrees = (
            {}
            if counted
            else {
                name: _sum_by_index(links["target"], links[name], len(ids))
                for name in count_cols
            }
        )
        yield {
            "role": TARGETS,
            "block": block,
            **packed.encode_arrays({"id": ids, **in_degrees}),
        }
        for start in range(0, len(links["target"]), tiles.PACKED_LINKS):
            batch = {
                name: values[start : start + tiles.PACKED_LINKS]
                for name, values in links.items()
            }
            yield {
                "role": LINKS,
                "block": block,
                "size": len(batch["target"]),
                **packed.encode_arrays(packed.pack_links(batch)),
            }


def _partition_listed_vertices(
    vertices: DataFrame, num_blocks: int, schema: pa.Schema
) -> DataFrame:
    def split_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(map(_table_to_arrays, batches)):
            ids, inverse = np.unique(rows["id"], return_inverse=True)
            np.fmin.at(ranks := np.full(len(ids), np.nan), inverse, rows["true_rank"])
            parts = _split_by_key(
                {"id": ids, "true_rank": ranks}, _hash_to_block(ids, num_blocks)
            )
            records = [
                {"role": LISTED, "block": block, **packed.encode_arrays(part)}
                for block, part in parts
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    rows = vertices.selectExpr("bigint(id) AS id", "double(true_rank) AS true_rank")
    return rows.mapInArrow(split_by_block, from_arrow_schema(schema))


def _merge_block_vertices(occurrences: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Return each block's deduplicated vertices and profile, plus a ``places`` bitmap of each tile record's ids."""
    schema = _schema(versions)
    count_cols = _copy_count_columns(versions)

    def merge_block(key: tuple, table: pa.Table) -> pa.Table:
        decoded = [(record, packed.decoded(record)) for record in packed.records(table)]
        ids, inverse = np.unique(
            np.concatenate([arrays["id"] for _, arrays in decoded]), return_inverse=True
        )
        offsets = np.cumsum([len(arrays["id"]) for _, arrays in decoded])
        size = len(ids)
        ranks = np.full(size, np.nan)
        is_listed = np.zeros(size, bool)
        out_links = np.zeros(size, np.int64)
        (out_degrees, in_degrees), output, counts = (
            np.zeros((2, len(count_cols), size), np.int64),
            [],
            [],
        )
        for (record, arrays), indices in zip(decoded, np.split(inverse, offsets)):
            if record["role"] == LISTED:
                ranks[indices], is_listed[indices] = (
                    np.fmin(ranks[indices], arrays["true_rank"]),
                    True,
                )
                continue
            bitmap = np.packbits(np.bincount(indices, minlength=size) > 0)
            output.append(
                {
                    "role": record["role"],
                    "tile": record["tile"],
                    "places": bitmap.tobytes(),
                }
            )
            if "out_links" in arrays:
                out_links[indices] += arrays["out_links"]
                counts.append(
                    {
                        "target": indices[arrays["source"]],
                        **{n: arrays[n] for n in ("type_index", *count_cols)},
                    }
                )
            elif count_cols[0] in arrays:
                in_degrees[:, indices] += np.array(
                    [arrays[name] for name in count_cols]
                )
        if counts:
            profile = _sum_by_keys(
                _joined(counts), ["target", "type_index"], count_cols
            )
            out_degrees = np.array(
                [
                    _sum_by_index(profile["target"], profile[name], size)
                    for name in count_cols
                ]
            )
            output.append(
                {
                    "role": PROFILE,
                    "size": len(profile["target"]),
                    **packed.encode_arrays(packed.pack_links(profile)),
                }
            )
        stats = {
            "id": ids,
            "true_rank": ranks,
            "out_links": out_links,
            "in_degree": in_degrees[0],
            "out_degree": out_degrees[0],
        }
        stats |= {
            f"member_{version}": member
            for version, member in zip(
                versions, is_listed | (out_degrees + in_degrees > 0)
            )
        }
        output.append({"role": VERTICES, "size": size, **packed.encode_arrays(stats)})
        return pa.Table.from_pylist(
            [{"block": key[0].as_py(), **record} for record in output], schema
        )

    return occurrences.groupBy("block").applyInArrow(
        merge_block, from_arrow_schema(schema)
    )


def _reindex_links(
    grid: Grid, links: DataFrame, bitmaps: DataFrame, versions: Sequence[str]
) -> DataFrame:
    """Map tile-local endpoint indices to final vertex positions, and renumber each tile within its band."""
    schema = pa.schema(
        map(
            _schema(versions).field,
            ["tile", "block", "size", "source", *_record_columns(versions)],
        )
    )

    def reindex_tile(key: tuple, records: pa.Table, bitmaps: pa.Table) -> pa.Table:
        (row, column), sources, targets, output = (
            divmod(key[0].as_py(), grid.columns),
            [],
            {},
            [],
        )
        for bitmap in sorted(packed.records(bitmaps), key=itemgetter("block")):
            if bitmap["role"] == SOURCES:
                sources.append(
                    bitmap["block"] // grid.rows * grid.width
                    + packed.decode_packet_indices(bitmap)
                )
            else:
                targets[bitmap["block"]] = packed.decode_packet_indices(bitmap)
        sources = np.concatenate(sources)
        tile = row * grid.band_columns + column // grid.bands
        for record in packed.records(records):
            arrays = packed.decoded(record)
            endpoints = {
                "source": sources[arrays["source"]],
                "target": targets[record["block"]][arrays["target"]],
            }
            output.append(
                {**record, **packed.encode_arrays(arrays | endpoints), "tile": tile}
            )
        return pa.Table.from_pylist(output, schema)

    left, right = (
        _repartition_by_tile(grid, df).groupBy("tile")
        for df in (links.select(schema.names), bitmaps)
    )
    return left.cogroup(right).applyInArrow(reindex_tile, from_arrow_schema(schema))


def _copy_count_columns(versions: Sequence[str]) -> list[str]:
    return [f"copies_{version}" for version in versions]


def _record_columns(versions: Sequence[str]) -> list[str]:
    return [
        "target",
        "type_index",
        *_copy_count_columns(versions),
        *packed.LAYOUT_FIELDS,
    ]


def _schema(versions: Sequence[str]) -> pa.Schema:
    """Return the packed record schema. Array columns that a record's role does not use are null."""
    array_cols = [
        "id",
        "true_rank",
        "out_links",
        "in_degree",
        "out_degree",
        *(f"member_{name}" for name in versions),
    ]
    array_cols += ["places", "source", *_record_columns(versions)]
    keys = dict.fromkeys(["role", "tile", "block"], pa.int32())
    return pa.schema(
        {**keys, "size": pa.int64(), **dict.fromkeys(array_cols, pa.binary())}
    )


def _repartition_by_tile(grid: Grid, frame: DataFrame) -> DataFrame:
    """Repartition into one partition per tile of the full grid."""
    return frame.repartitionById(grid.rows * grid.columns, "tile")


def _hash_to_block(ids: np.ndarray, num_blocks: int) -> np.ndarray:
    """Hash ids to blocks, using the SplitMix64 mixing steps to distribute them evenly regardless of their pattern."""
    hashes = ids.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    return ((hashes >> 32) * num_blocks >> 32).astype(np.int32)


def _group_by_block(
    parts: Iterable[Arrays], endpoint_col: str, num_blocks: int
) -> Iterator[tuple[int, Arrays]]:
    """Group links by the block of one endpoint, in block order, without holding a second full copy in memory."""
    groups = defaultdict(list)
    for rows in _coalesce_batches(parts):
        for block, part in _split_by_key(
            rows, _hash_to_block(rows[endpoint_col], num_blocks)
        ):
            groups[block].append(part)
    for block in sorted(groups):
        yield block, _joined(groups.pop(block))


def _split_by_key(rows: Arrays, keys: np.ndarray) -> Iterator[tuple[int, Arrays]]:
    order = np.argsort(packed.narrowed(keys), kind="stable")
    for key, indices in enumerate(np.split(order, np.cumsum(np.bincount(keys)))):
        if len(indices):
            yield key, {name: values.take(indices) for name, values in rows.items()}


def _coalesce_batches(batches: Iterable[Arrays]) -> Iterator[Arrays]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(next(iter(batch.values())))) >= MIN_BULK_ROWS:
            rows, buffer, row_count = _joined(buffer), [], 0
            yield rows
    if row_count:
        yield _joined(buffer)


def _joined(parts: Sequence[Arrays]) -> Arrays:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _net_link_counts(edges: Arrays, count_cols: Sequence[str]) -> Arrays:
    """Sum the counts per link, clamp negative totals to 0, and drop links whose count is 0 in every version."""
    links = _sum_by_keys(edges, LINK_KEY, count_cols)
    links |= {name: np.maximum(links[name], 0) for name in count_cols}
    is_present = np.any([links[name] > 0 for name in count_cols], axis=0)
    return {name: values[is_present] for name, values in links.items()}


def _sum_by_keys(
    rows: Arrays, keys: Sequence[str], count_cols: Sequence[str]
) -> Arrays:
    table = pa.table(
        {
            **{key: rows[key] for key in keys},
            **{name: rows[name].astype(np.int64) for name in count_cols},
        }
    )
    sums = _table_to_arrays(
        table.group_by(list(keys), use_threads=False).aggregate(
            [(name, "sum") for name in count_cols]
        )
    )
    return {
        **{key: sums[key] for key in keys},
        **{name: sums[f"{name}_sum"] for name in count_cols},
    }


def _sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    np.add.at(totals := np.zeros(size, np.int64), indices, counts.astype(np.int64))
    return totals


def _table_to_arrays(table: pa.Table | pa.RecordBatch) -> Arrays:
    return {
        name: column.to_numpy(zero_copy_only=False)
        for name, column in zip(table.column_names, table.columns)
    }


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(map(packed.records, batches))
