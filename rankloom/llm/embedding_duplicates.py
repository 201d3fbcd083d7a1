"""Find near-duplicate embeddings with an exact similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. When their coordinates are
split into blocks, at least one block must be within its proportional share of that distance. A range join in each
low-dimensional block therefore finds a superset of the matching pairs, which are then verified with the full cosine
similarity. A random rotation is applied first to balance the variance across blocks.

Each block's points are sorted in grid order and split into equal-sized pages regardless of skew; only pages whose
bounding boxes are within the search radius are joined (Böhm et al., "Epsilon Grid Order", SIGMOD 2001). Tasks return
link counts and a spanning forest rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
)

from rankloom.llm.arrays import matrix_to_list_column
from rankloom.llm.components import connected_components, merge_components
from rankloom.llm.frames import checkpoint_and_free_shuffles
from rankloom.llm.vectors import validate_vectors, unit_vectors
from rankloom.operators.ordering import with_row_numbers

# Rotated coordinates are quantized to multiples of 1 / GRID_SCALE, from inputs quantized to multiples of
# 1 / FINE_GRID_SCALE. This makes all sums over them exact, so every task agrees on which blocks match a pair.
GRID_SCALE = 1 << 10
FINE_GRID_SCALE = 1 << 20

# Each sweep step processes STRIP_ROWS rows, or fewer if dense data could produce more than STRIP_PAIRS pairs.
STRIP_ROWS = 64
STRIP_PAIRS = 1 << 21

# A task holds several copies of two pages, so pages are sized by value count to bound memory at any dimension.
PAGE_VALUES = 1 << 21


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8,
    page_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link all vectors with cosine similarity of at least ``threshold``, with full recall for any other settings.

    Returns ``vec_id``, ``n_links`` (the number of other vectors linked directly), ``component_id`` (the smallest
    reachable id) and ``kept`` (whether ``component_id`` equals ``vec_id``). Identical vectors are linked. Vectors that
    are null or zero, have a mismatched dimension, or contain null or non-finite values get no links. Rows with a null
    id are dropped, the rest are deduplicated by id, and extra columns are ignored. The default ``page_rows`` is
    derived from the dimension.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine threshold must lie in [-1, 1], got {threshold}")
    vectors, dimension = validate_vectors(embeddings)
    valid_vectors = vectors.filter(col("embedding").isNotNull())
    points = checkpoint_and_free_shuffles(
        valid_vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
    )

    subspaces = _Subspaces.draw(dimension, block_size, threshold, seed)
    pages = _assign_pages(
        points,
        subspaces,
        page_rows or math.ceil(PAGE_VALUES / max(dimension, block_size)),
    )
    page_pairs = _candidate_page_pairs(pages, subspaces)
    tiles = (
        pages.select("id", "block", "page")
        .join(points, "id")
        .join(page_pairs, ["block", "page"])
    )
    schema = "id bigint, links bigint, root bigint"
    by_tile = tiles.groupBy("block", "first", "second")
    matches = checkpoint_and_free_shuffles(
        by_tile.applyInArrow(lambda key, tile: subspaces.join(key, tile), schema)
    )

    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    enriched = points.join(degrees, "id", "left").join(
        connected_components(matches.select("id", "root")), "id", "left"
    )
    link_count = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
    component = coalesce("component", "id", "vec_id")
    return vectors.join(enriched, "embedding", "left").select(
        "vec_id",
        link_count.alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True, eq=False)
class _Subspaces:
    """A rotation into equal-sized coordinate blocks, with the per-block search radius in grid units."""

    rotation: np.ndarray
    block_size: int
    radius: float
    threshold: float

    @classmethod
    def draw(
        cls, dimension: int, block_size: int, threshold: float, seed: int
    ) -> _Subspaces:
        num_blocks = math.ceil(dimension / block_size)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal(
                (num_blocks * block_size, dimension)
            )
        )
        # Allow for quantization error, which can slightly exceed half a grid unit per coordinate.
        error_margin = (
            1 + 4 * math.sqrt(dimension) * GRID_SCALE / FINE_GRID_SCALE
        ) * math.sqrt(block_size)
        radius = GRID_SCALE * math.sqrt((2 - 2 * threshold) / num_blocks) + error_margin
        return cls(np.rint(basis.T * FINE_GRID_SCALE), block_size, radius, threshold)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantize unit vectors, returning coordinates indexed by ``[block, row]``."""
        rotated = np.rint(
            np.rint(vectors * FINE_GRID_SCALE)
            @ self.rotation
            * (GRID_SCALE / FINE_GRID_SCALE**2)
        ).astype(np.float32)
        return rotated.reshape(len(vectors), -1, self.block_size).transpose(1, 0, 2)

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, coords in enumerate(
                self.project(unit_vectors(batch["embedding"], len(self.rotation)))
            ):
                block_ids = np.full(len(batch), block, np.int32)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "block": block_ids,
                        "place": matrix_to_list_column(coords.astype(np.int32)),
                    }
                )

    def join(self, key: Sequence[pa.Scalar], tile: pa.Table) -> pa.Table:
        """Join two pages of a block, or self-join one. Each link is counted only in its first matching block."""
        block, left_page, right_page = (value.as_py() for value in key)
        ids, copies, pages = (
            tile[name].to_numpy() for name in ("id", "copies", "page")
        )
        vectors = unit_vectors(tile["embedding"], len(self.rotation))
        coords = self.project(vectors)[: block + 1]
        # Augment each side with two coordinates so that the dot product equals the squared distance.
        squared_norms = np.square(coords).sum(axis=2, keepdims=True)
        ones = np.ones_like(coords[:, :, :1])
        queries = np.dstack([-2 * coords, squared_norms, ones])
        targets = np.dstack([coords, ones, squared_norms])

        link_counts = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        sides = [np.flatnonzero(pages == page) for page in (left_page, right_page)]
        for left, right in self._range_join(
            queries[block], targets[block], *sides, same_page=left_page == right_page
        ):
            is_match = _dot_products(vectors, vectors, left, right) >= self.threshold
            left, right = left[is_match], right[is_match]
            for prev_block in range(block if len(left) else 0):
                is_new = (
                    _dot_products(queries[prev_block], targets[prev_block], left, right)
                    > self._budget
                )
                left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            labels = merge_components(labels, left, right)
        return pa.table({"id": ids, "links": link_counts, "root": ids[labels]}).filter(
            link_counts > 0
        )

    @property
    def _budget(self) -> int:
        return math.floor(self.radius**2)

    def _range_join(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        same_page: bool,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs within the radius by sweeping the last axis, which is the least partitioned by paging."""
        sweep_keys = targets[:, self.block_size - 1]
        left, right = (
            rows[np.argsort(sweep_keys[rows], kind="stable")] for rows in (left, right)
        )
        candidates = targets[right]
        right_keys = sweep_keys[right]
        strip_rows = min(STRIP_ROWS, math.ceil(STRIP_PAIRS / len(right)))
        for offset in range(0, len(left), strip_rows):
            strip = left[offset : offset + strip_rows]
            key_range = np.float32(
                [
                    sweep_keys[strip[0]] - self.radius,
                    sweep_keys[strip[-1]] + self.radius + 1,
                ]
            )
            low, high = np.searchsorted(right_keys, key_range)
            low = offset if same_page else low
            rows, cols = np.divmod(
                np.flatnonzero(queries[strip] @ candidates[low:high].T <= self._budget),
                high - low,
            )
            unique_pairs = cols > rows if same_page else slice(None)
            yield strip[rows[unique_pairs]], right[low + cols[unique_pairs]]


def _dot_products(
    a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the dot product of each row pair, computed row-wise if pairs are sparse or by matrix product if dense."""
    if len(left) < len(a):
        return np.einsum("ij,ij->i", a[left], b[right])
    row_mask, col_mask = (
        np.bincount(indices, minlength=len(a)) > 0 for indices in (left, right)
    )
    return (a[row_mask] @ b[col_mask].T)[
        (np.cumsum(row_mask) - 1)[left], (np.cumsum(col_mask) - 1)[right]
    ]


def _assign_pages(
    points: DataFrame, subspaces: _Subspaces, page_rows: int
) -> DataFrame:
    """Return ``(id, block, place, page)`` for every point in every block."""
    num_points = points.count()
    page_rows = max(
        1, math.ceil(num_points / max(2, math.ceil(num_points / page_rows)))
    )
    projected = checkpoint_and_free_shuffles(
        points.drop("copies").mapInArrow(
            subspaces.locate, "id bigint, block int, place array<int>"
        )
    )
    cells = [
        floor(col("place")[axis] / subspaces.radius)
        for axis in range(subspaces.block_size)
    ]
    numbered = with_row_numbers(projected, [*cells, col("id")], "number", ["block"])
    return numbered.withColumn("page", expr(f"(number - 1) DIV {page_rows}"))


def _candidate_page_pairs(pages: DataFrame, subspaces: _Subspaces) -> DataFrame:
    """Return ``(block, page, first, second)`` for each page of every pair with bounding boxes within the radius."""
    axes = range(subspaces.block_size)
    corners = [
        array([agg_fn(col("place")[axis]) for axis in axes])
        for agg_fn in (F.min, F.max)
    ]
    boxes = checkpoint_and_free_shuffles(
        pages.groupBy("block", "page").agg(
            corners[0].alias("low"), corners[1].alias("high")
        )
    )

    # Extend each box by the radius and join on first-axis bins (slabs). Deduplicate by keeping a pair's first slab.
    first_slab, last_slab = (
        floor(col(corner)[0] / subspaces.radius) for corner in ("low", "high")
    )
    box = struct("page", "low", "high", first_slab.alias("slab"))
    exploded = boxes.select(
        "block", explode(sequence(first_slab, last_slab + 1)).alias("slab"), box
    )
    gaps = [
        expr(
            f"greatest(a.low[{axis}] - b.high[{axis}], b.low[{axis}] - a.high[{axis}], 0)"
        )
        for axis in axes
    ]
    pairs = (
        exploded.toDF("block", "slab", "a")
        .join(exploded.toDF("block", "slab", "b"), ["block", "slab"])
        .filter("a.page <= b.page AND slab = greatest(a.slab, b.slab)")
        .filter(sum(gap * gap for gap in gaps) <= subspaces.radius**2)
        .selectExpr("block", "a.page AS first", "b.page AS second")
    )
    return checkpoint_and_free_shuffles(
        pairs.withColumn("page", explode(array_distinct(array("first", "second"))))
    )
