"""Store one language model shard as a trie with Elias-Fano encoded levels (Pibiri and Venturini, "Efficient Data
Structures for Massive N-Gram Datasets", SIGIR 2017).

Each path represents an n-gram, and each edge extends it by one word. At each level, ``pointers`` holds the start
offset of every parent's children. ``words`` holds each child's id plus the last value before its parent's range, which
keeps the whole level sorted, so looking up a word in a context takes one successor search. Gains above the unigram
level are quantised to one byte each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from rankloom.llm.arrays import lengths_to_offsets, run_start_mask
from rankloom.llm.elias_fano import EliasFano
from rankloom.llm.ngrams import NOTHING, Arrays

CODEBOOK_SIZE = 256
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1


def build_trie(
    unigram_gains: np.ndarray, paths: np.ndarray, gains: np.ndarray
) -> Arrays:
    """Build a trie from n-grams of two or more words, each a column of ids in ``paths`` padded with ``NOTHING``.

    N-grams of the same length must be sorted in ascending order, and each must extend a unigram or another path.
    """
    arrays = {"1.gains": unigram_gains}
    num_parents = len(unigram_gains)
    nodes = paths[0].astype(np.int64)
    lengths = np.count_nonzero(paths != NOTHING, axis=0)
    for level, word_ids in enumerate(paths[1:], 2):
        edges = nodes << WORD_BITS | word_ids
        children = edges[lengths == level]
        level_gains = gains[lengths == level]
        pointers = lengths_to_offsets(
            np.bincount(children >> WORD_BITS, minlength=num_parents)
        )
        ids = np.append(0, children & WORD_MASK)
        child_counts = np.diff(pointers)
        id_offsets = lengths_to_offsets(
            np.where(child_counts > 0, ids[pointers[1:]], 0)
        )[:-1]
        ids[1:] += np.repeat(id_offsets, child_counts)
        for name, sequence in (("pointers", pointers), ("words", ids)):
            arrays |= {
                f"{level}.{name}.{field}": array
                for field, array in EliasFano.encode(sequence)._asdict().items()
            }
        arrays[f"{level}.codes"], arrays[f"{level}.codebook"] = quantise(level_gains)
        if level < len(paths):
            nodes = np.searchsorted(children, edges)
            num_parents = len(children)
    return arrays


def walk_trie(arrays: Arrays, histories: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the gains along the longest matching trie path for each column of ids."""
    totals = arrays["1.gains"][histories[0]].astype(np.float64)
    active_indices = np.arange(len(totals))
    nodes = histories[0].astype(np.int64)
    for level, context_ids in enumerate(histories[1:], 2):
        pointers, words = (
            _load_elias_fano(arrays, f"{level}.{name}")
            for name in ("pointers", "words")
        )
        edges, edge_indices = np.unique(
            nodes << WORD_BITS | context_ids[active_indices], return_inverse=True
        )
        is_new_parent = run_start_mask(edges >> WORD_BITS)
        parents = edges[is_new_parent] >> WORD_BITS
        parent_indices = np.cumsum(is_new_parent) - 1

        starts = pointers.at(parents)
        stops = pointers.at(parents + 1)
        positions, is_equal = words.successor(
            words.at(starts)[parent_indices] + (edges & WORD_MASK)
        )
        is_match = (
            is_equal
            & (positions > starts[parent_indices])
            & (positions <= stops[parent_indices])
        )[edge_indices]
        active_indices = active_indices[is_match]
        nodes = positions[edge_indices[is_match]] - 1
        totals[active_indices] += arrays[f"{level}.codebook"][
            arrays[f"{level}.codes"][nodes]
        ]
    return totals


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-byte code for each value and a codebook with the mean value of each code.

    Half of the bin edges are quantiles, for precision where values are dense; the rest are evenly spaced to bound
    the error.
    """
    codebook, codes = np.unique(values, return_inverse=True)
    if len(codebook) > CODEBOOK_SIZE:
        fractions = np.linspace(0, 1, CODEBOOK_SIZE // 2 + 1)[1:-1]
        bin_edges = np.union1d(
            np.quantile(values, fractions), codebook[0] + fractions * np.ptp(codebook)
        )
        codes = np.searchsorted(bin_edges, values)
        codebook = np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
    return codes.astype(np.uint8), codebook.astype(np.float32)


def _load_elias_fano(arrays: Arrays, name: str) -> EliasFano:
    return EliasFano(*(arrays[f"{name}.{field}"] for field in EliasFano._fields))
