"""Exact substring deduplication using per-shard suffix arrays. Only the first occurrence of a long substring is kept.

A *window* is a substring of the minimum match length, starting at any byte. Shuffling every window would move about
100x the corpus size, so texts are first split into *segments*: runs of windows with the same *anchor* (minimizer), the
smallest hash of any short byte n-gram in the window. Identical windows have the same anchor, so:

1. A segment with a unique anchor contains no duplicates, and its text is never shuffled.
2. The remaining segments are partitioned by anchor, which co-locates identical windows. They are adjacent in the
   shard's suffix array, and all but the first occurrence are marked as duplicates.
3. Skew is handled up front. Only the first two copies of a segment are sorted, and the rest are marked as duplicates
   in full. A hot anchor that would still overflow a shard is spread across all shards, and its windows are
   deduplicated first within each shard and then globally by content hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rankloom.functions.columns import sum_or_zero
from rankloom.llm.arrays import (
    splitmix64,
    index_in_run,
    concat_ranges,
    run_start_mask,
    sliding_view,
)
from rankloom.llm.frames import normalize_documents, checkpoint_and_free_shuffles
from rankloom.llm.suffix_array import SuffixSorter
from rankloom.llm.text import (
    HASH_MULTIPLIER,
    hash_spans,
    group_slices,
    text_bytes,
    slice_text_batches,
)
from rankloom.operators.lineage import delete_checkpoint
from rankloom.operators.skew import lookup_join

SORTED_COPIES = 2

# Long texts are scanned in overlapping chunks of this many windows, so that offsets within a scan fit in POSITION_BITS.
WINDOWS_PER_CHUNK = 1 << 16
POSITION_BITS = 20

# Anchors are compared in groups that each cover roughly this many bytes of text.
TEXT_BYTES_PER_GROUP = 1 << 24

# Segment kinds, in order: no duplicate found yet; the anchor occurs more than once; the anchor is already represented
# by enough other segments; at least SORTED_COPIES identical segments occur earlier.
UNKNOWN, REPEATED, CROWDED, COPY = range(4)

SEGMENT_FIELDS = dict(
    doc_id="bigint",
    start="int",
    length="int",
    anchor="bigint",
    digest="bigint",
    kind="tinyint",
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Texts are compared as UTF-8 bytes. Matches may
    overlap, never cross document boundaries, and are all computed on the original input. Returns one row per document
    with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as zero-based ``start`` and ``end``),
    ``kept_bytes`` (the exact remaining bytes) and ``kept_text`` (the same, without partially removed characters).

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored.
    """
    corpus = normalize_documents(docs).withColumn("text", col("text").cast("binary"))
    spans = coalesce("spans", array())
    docs_with_spans = corpus.join(
        _find_repeated_spans(corpus, min_bytes, shard_bytes), "doc_id", "left"
    ).withColumn("spans", spans)

    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(F.length("text")))
    parts = _bind_text_once(
        lambda text: zip_with(
            starts, ends, lambda start, end: text.substr(start + 1, end - start)
        )
    )
    parts = parts.cast("array<string>")
    valid_utf8_parts = transform(
        parts,
        lambda part: btrim(make_valid_utf8(part), lit("\N{REPLACEMENT CHARACTER}")),
    )
    kept_text = when(size("spans") == 0, col("text").cast("string")).otherwise(
        array_join(valid_utf8_parts, "")
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        "spans",
        array_join(parts, "").cast("binary").alias("kept_bytes"),
        kept_text.alias("kept_text"),
    )


def _find_repeated_spans(
    corpus: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    if not 16 <= window_bytes <= WINDOWS_PER_CHUNK:
        raise ValueError(
            f"the minimum length must lie between 16 and {WINDOWS_PER_CHUNK} bytes, got {window_bytes}"
        )
    candidates = checkpoint_and_free_shuffles(
        _find_candidate_segments(corpus, window_bytes)
    )
    duplicate_segments = candidates.filter(col("kind") == COPY)
    unresolved = candidates.filter(col("kind") != COPY)
    shard_results = checkpoint_and_free_shuffles(
        _find_duplicate_windows(
            _shard_segments(unresolved, corpus, shard_bytes), window_bytes
        )
    )

    hot_windows = shard_results.filter("content IS NOT NULL").withColumn(
        "place", struct("doc_id", "start")
    )
    content_groups = hot_windows.groupBy("content").agg(
        F.min("place").alias("earliest"), count("*").alias("size")
    )
    cross_shard_duplicates = hot_windows.join(
        checkpoint_and_free_shuffles(content_groups.filter("size > 1")), "content"
    ).filter("place != earliest")
    local_duplicates = shard_results.filter("content IS NULL")
    duplicate_ranges = [
        df.select("doc_id", "start", "length")
        for df in (duplicate_segments, local_duplicates, cross_shard_duplicates)
    ]
    spans = checkpoint_and_free_shuffles(
        _merge_spans(reduce(DataFrame.union, duplicate_ranges))
    )
    delete_checkpoint(candidates)
    delete_checkpoint(shard_results)
    return spans


def _bind_text_once(build_expr: Callable[[Column], Column]) -> Column:
    """Bind ``text`` to a lambda variable for repeated slicing, since each direct column reference would copy it."""
    return transform(array("text"), build_expr)[0]


def _find_candidate_segments(corpus: DataFrame, window_bytes: int) -> DataFrame:
    """Find segments that may contain duplicates. To shuffle fewer rows, each batch emits one row of arrays per group."""
    num_groups = (
        2 + corpus.agg(sum_or_zero(F.length("text"))).first()[0] // TEXT_BYTES_PER_GROUP
    )

    def extract_and_group(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slices in group_slices(
            slice_text_batches(batches, WINDOWS_PER_CHUNK), TEXT_BYTES_PER_GROUP
        ):
            segments = _classify_segments(
                pa.Table.from_batches(
                    _extract_segments(chunks, window_bytes) for chunks in slices
                )
            )
            doc_ids, starts, _, anchors, digests, kinds = (
                column.to_numpy() for column in segments.columns
            )
            partition_keys = np.select(
                [kinds == COPY, kinds == CROWDED], [doc_ids + starts, digests], anchors
            )
            with_group = segments.append_column(
                "group",
                pa.array(
                    splitmix64(partition_keys.view(np.uint64)) % num_groups, pa.int64()
                ),
            )
            segment_lists = with_group.group_by("group", use_threads=False).aggregate(
                [(name, "list") for name in SEGMENT_FIELDS]
            )
            yield from segment_lists.rename_columns(
                {f"{name}_list": name for name in SEGMENT_FIELDS}
            ).to_batches()

    def filter_candidates(segment_lists: pa.Table) -> pa.Table:
        segments = _classify_segments(
            pa.table(
                {name: pc.list_flatten(segment_lists[name]) for name in SEGMENT_FIELDS}
            )
        )
        return segments.drop_columns("digest").filter(
            segments["kind"].to_numpy() != UNKNOWN
        )

    def split_into_chunks(text: Column) -> Column:
        starts = sequence(lit(0), F.length(text) - window_bytes, lit(WINDOWS_PER_CHUNK))
        length = WINDOWS_PER_CHUNK + window_bytes - 1
        return transform(
            starts, lambda start: struct(start, text.substr(start + 1, lit(length)))
        )

    eligible_docs = corpus.filter(F.length("text") >= window_bytes)
    chunks = eligible_docs.select(
        "doc_id", inline(_bind_text_once(split_into_chunks)).alias("start", "text")
    )
    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in SEGMENT_FIELDS.items()
    )
    # Partition keys depend on which rows share a batch, so sort to keep task retries deterministic.
    packed_segments = chunks.sortWithinPartitions("doc_id", "start").mapInArrow(
        extract_and_group, f"group bigint, {array_fields}"
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in SEGMENT_FIELDS.items()
        if name != "digest"
    )
    return packed_segments.groupBy("group").applyInArrow(filter_candidates, schema)


def _extract_segments(chunks: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    data, offsets = text_bytes(chunks["text"])
    ngram_hashes = splitmix64(sliding_view(data, "<u8").copy())
    ngram_bytes = 8
    while 2 * ngram_bytes <= min(window_bytes // 2, 32):
        ngram_hashes = (
            ngram_hashes[:-ngram_bytes] * (HASH_MULTIPLIER + ngram_bytes)
            + ngram_hashes[ngram_bytes:]
        )
        ngram_bytes = 2 * ngram_bytes

    # Pack the position into the low bits, so each window's minimum key also locates its leftmost minimizer.
    min_keys = ngram_hashes >> POSITION_BITS << POSITION_BITS | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_bytes - ngram_bytes + 1 - width):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step

    is_start = run_start_mask(min_keys)
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + window_bytes <= offsets[rows + 1]
    starts, rows = starts[in_bounds], rows[in_bounds]
    anchors = ngram_hashes[min_keys[starts] & ((1 << POSITION_BITS) - 1)]

    # Periodic text yields consecutive runs with the same anchor. Merge them into one segment, which may match itself.
    run_starts = np.flatnonzero(run_start_mask(rows, anchors))
    has_repeated_anchor = np.diff(run_starts, append=len(starts)) > 1
    starts = starts[run_starts]
    rows = rows[run_starts]
    anchors = anchors[run_starts]
    lengths = (
        np.minimum(
            np.append(starts[1:], len(data)) + window_bytes - 1, offsets[rows + 1]
        )
        - starts
    )
    return pa.record_batch(
        {
            "doc_id": chunks["doc_id"].to_numpy()[rows],
            "start": (chunks["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
                np.int32
            ),
            "length": lengths.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": hash_spans(data.tobytes() + bytes(8), starts, lengths).view(
                np.int64
            ),
            "kind": np.where(has_repeated_anchor, REPEATED, UNKNOWN).astype(np.int8),
        }
    )


def _classify_segments(segments: pa.Table) -> pa.Table:
    """Promote each segment's ``kind`` based on duplicates in this table. Also runs per batch to prevent hot keys."""
    doc_ids, starts, _, anchors, digests, current_kinds = (
        column.to_numpy() for column in segments.columns
    )
    order = np.argsort(anchors)
    is_run_start = run_start_mask(anchors[order])
    order = order[~(is_run_start & np.append(is_run_start[1:], True))]
    order = order[
        np.lexsort([column[order] for column in (starts, doc_ids, digests, anchors)])
    ]

    kinds = np.full_like(current_kinds, UNKNOWN)
    kinds[order] = np.where(
        index_in_run(run_start_mask(anchors[order])) < 2, REPEATED, CROWDED
    )
    kinds[
        order[
            index_in_run(run_start_mask(anchors[order], digests[order]))
            >= SORTED_COPIES
        ]
    ] = COPY
    return segments.drop_columns("kind").append_column(
        "kind", pa.array(np.maximum(current_kinds, kinds))
    )


def _shard_segments(
    segments: DataFrame, corpus: DataFrame, shard_bytes: int
) -> DataFrame:
    """Add ``text`` and ``shard`` to each segment. Shards are assigned by anchor, or by position for ``hot`` anchors."""
    num_shards = 1 + segments.agg(sum_or_zero("length")).first()[0] // shard_bytes
    anchor_flags = segments.groupBy("anchor").agg(
        (F.sum("length") > shard_bytes).alias("hot")
    )
    flagged = lookup_join(
        segments,
        checkpoint_and_free_shuffles(anchor_flags.filter("hot")),
        ["anchor"],
        "left",
    ).fillna(False, "hot")
    shard = pmod(
        when(col("hot"), xxhash64("doc_id", "start")).otherwise(xxhash64("anchor")),
        lit(num_shards),
    )
    segment_struct = struct(shard.alias("shard"), "start", "length", "hot")
    segments_by_doc = (
        flagged.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(segment_struct).alias("wanted"))
    )

    def attach_text(text: Column) -> Column:
        return transform(
            "wanted",
            lambda segment: segment.withField(
                "text", text.substr(segment["start"] + 1, segment["length"])
            ),
        )

    return (
        corpus.join(segments_by_doc, "doc_id")
        .select("doc_id", inline(_bind_text_once(attach_text)))
        .drop("length")
    )


def _find_duplicate_windows(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Return ``(doc_id, start, length)`` for each run of duplicate windows, using one suffix array per shard.

    For hot anchors, the first occurrence of each window in a shard is also returned, with its hash in ``content``.
    """

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = text_bytes(shard["text"].combine_chunks())
        windows = sliding_view(data, f"S{window_bytes}")
        is_duplicate = np.zeros(len(data), bool)
        window_counts = np.diff(offsets) - window_bytes + 1
        positions = concat_ranges(offsets[:-1], window_counts)
        for bucket in SuffixSorter(data.tobytes()).sorted_buckets(positions):
            is_duplicate[bucket] = True
            is_duplicate[
                np.minimum.reduceat(
                    bucket, np.flatnonzero(run_start_mask(windows[bucket]))
                )
            ] = False

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        hot_starts = positions[
            np.repeat(shard["hot"].to_numpy(), window_counts) & ~is_duplicate[positions]
        ]
        digests = [
            hashlib.sha256(data[start : start + window_bytes]).digest()[:16]
            for start in hot_starts.tolist()
        ]
        content_hashes = [None] * len(starts) + digests
        starts = np.append(starts, hot_starts)
        ends = np.append(ends, hot_starts + 1)
        rows = np.searchsorted(offsets, starts, side="right") - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].to_numpy()[rows],
                "start": (
                    shard["start"].to_numpy()[rows] + starts - offsets[rows]
                ).astype(np.int32),
                "length": (ends - starts + window_bytes - 1).astype(np.int32),
                "content": pa.array(content_hashes, pa.binary()),
            }
        )

    return segments.groupBy("shard").applyInArrow(
        find_shard_duplicates, "doc_id bigint, start int, length int, content binary"
    )


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted array of ``spans``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = ranges.withColumn("end", col("start") + col("length")).withColumn(
        "opens", col("start") > prev_max_end
    )
    with_span_id = with_start_flag.withColumn(
        "span", count_if("opens").over(doc_window)
    )
    spans = with_span_id.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
