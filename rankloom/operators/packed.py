"""Array encodings for block matrix rows: packets of vertex amounts, and records of the links into one block.

Amounts have one row per vertex and one column per scenario, so one lookup per link covers all scenarios. A record
groups targets by in-degree, so each group is a dense matrix whose column sums are the per-target totals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]

# A record also stores each link's ``kind``, and each group's in-degree (``height``) and target count (``breadth``).
LAYOUT_FIELDS = ("kind", "height", "breadth")
ENDPOINT_FIELDS = ("source", "target")


class PropagationRule(NamedTuple):
    """Propagation settings for a scenario: edge type weights, graph version, minimum increment and damping factor."""

    ratios: Sequence[float]
    version: str
    smallest: float
    damping: float

    def weights(self, links: Arrays) -> np.ndarray:
        """Return link weights scaled by a power of two, preserving shares, so dividing by a tiny total cannot overflow."""
        return (
            np.ldexp(self.ratios, 300).take(links["type_index"])
            * links[f"copies_{self.version}"]
        )


def pack_links(links: Arrays) -> Arrays:
    """Pack links into a record's arrays, dictionary-encoding their non-endpoint attributes as ``kind``."""
    in_degrees = np.bincount(links["target"])
    targets = np.argsort(in_degrees, kind="stable")[np.count_nonzero(in_degrees == 0) :]
    group_degrees, group_sizes = np.unique(in_degrees[targets], return_counts=True)
    offsets_by_group = np.split(
        (np.cumsum(in_degrees) - in_degrees)[targets], np.cumsum(group_sizes)[:-1]
    )
    flat_indices = np.concatenate(
        [
            np.add.outer(np.arange(degree), offsets).ravel()
            for degree, offsets in zip(group_degrees, offsets_by_group)
        ]
    )
    order = np.argsort(narrowed(links["target"]), kind="stable")[flat_indices]

    attributes = {
        name: values for name, values in links.items() if name not in ENDPOINT_FIELDS
    }
    kind_ids = np.zeros(len(order), np.int64)
    for values in attributes.values():
        kind_ids = _dictionary_encode(kind_ids << 32 | _dictionary_encode(values))
    representative_indices = np.zeros(kind_ids.max() + 1, np.intp)
    representative_indices[kind_ids] = np.arange(len(kind_ids))
    link_arrays = {
        name: values[representative_indices if name in attributes else order]
        for name, values in links.items()
    }
    return {
        **link_arrays,
        "target": targets,
        "kind": kind_ids[order],
        "height": group_degrees,
        "breadth": group_sizes,
    }


def unpack_links_between(
    record: dict, source_mask: np.ndarray, target_mask: np.ndarray | None = None
) -> Arrays:
    """Invert ``pack_links``, keeping only links selected by ``source_mask`` and, if given, ``target_mask``."""
    arrays = decoded(record)
    degree_groups = zip(
        np.split(arrays["target"], np.cumsum(arrays["breadth"], dtype=int)),
        arrays["height"].tolist(),
    )
    targets = np.concatenate(
        [np.tile(group_targets, degree) for group_targets, degree in degree_groups]
    )
    selected = np.flatnonzero(source_mask.take(arrays["source"]))
    if target_mask is not None:
        selected = selected[target_mask.take(targets[selected])]
    attributes = {
        name: values[arrays["kind"][selected]]
        for name, values in arrays.items()
        if name not in ENDPOINT_FIELDS + LAYOUT_FIELDS
    }
    return {
        "source": arrays["source"][selected],
        "target": targets[selected],
        **attributes,
    }


def weighted_sums(
    link_records: Iterable[dict],
    rules: Sequence[PropagationRule],
    block_size: int,
    amounts: np.ndarray | None = None,
) -> np.ndarray:
    """Sum link weights per target and scenario, multiplying each by its source's ``amounts`` if given."""

    def sum_record(arrays: Arrays) -> np.ndarray:
        weights = np.column_stack([rule.weights(arrays) for rule in rules])
        sums = []
        end = 0
        for degree, group_size in zip(
            arrays["height"].tolist(), arrays["breadth"].tolist()
        ):
            start, end = end, end + degree * group_size
            terms = weights.take(arrays["kind"][start:end], axis=0)
            if amounts is not None:
                terms *= amounts.take(arrays["source"][start:end], axis=0)
            sums.append(terms.reshape(degree, -1).sum(axis=0))
        return put_rows(
            np.zeros((block_size, len(rules))), arrays["target"], np.concatenate(sums)
        )

    return _sum_parts(
        (sum_record(decoded(record)) for record in link_records),
        (block_size, len(rules)),
    )


def records(table: pa.Table) -> Iterator[dict]:
    """Yield each row of an Arrow table as a dict, with binary values as zero-copy buffers."""
    names = table.column_names
    for row in zip(*table.columns):
        values = (
            value.as_buffer() if isinstance(value, pa.BinaryScalar) else value.as_py()
            for value in row
        )
        yield dict(zip(names, values))


def encode_arrays(arrays: Arrays) -> dict[str, bytes]:
    """Downcast and serialize each array, appending its one-character dtype code."""
    downcast = map(narrowed, arrays.values())
    return {
        name: values.tobytes() + values.dtype.char.encode()
        for name, values in zip(arrays, downcast)
    }


def decoded(record: dict) -> Arrays:
    encoded = {
        name: value.to_pybytes()
        for name, value in record.items()
        if isinstance(value, pa.Buffer)
    }
    return {
        name: np.frombuffer(memoryview(value)[:-1], chr(value[-1]))
        for name, value in encoded.items()
    }


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast to uint8, uint16 or uint32 if lossless; otherwise return the values unchanged."""
    if 0 <= values.min() and values.max() < 2**32:
        downcast = values.astype(np.min_scalar_type(int(values.max())))
        if np.array_equal(downcast, values):
            return downcast
    return values


def encode_sparse_packet(block: int, amounts: np.ndarray) -> dict:
    row_mask = any_in_row(amounts)
    return build_packet(block, row_mask, amounts.compress(row_mask, 0))


def build_packet(block: int, row_mask: np.ndarray, rows: np.ndarray) -> dict:
    return {
        "block": block,
        "places": np.packbits(row_mask).tobytes(),
        "amounts": rows.tobytes(),
    }


def decode_packet_indices(packet: dict) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(packet["places"], np.uint8)).view(bool)
    )


def opened(packet: dict, num_scenarios: int) -> tuple[np.ndarray, np.ndarray]:
    return decode_packet_indices(packet), np.frombuffer(
        packet["amounts"], np.float64
    ).reshape(-1, num_scenarios)


def total(packets: Iterable[dict], num_scenarios: int, block_size: int) -> np.ndarray:
    shape = block_size, num_scenarios
    return _sum_parts(
        (
            put_rows(np.zeros(shape), *opened(packet, num_scenarios))
            for packet in packets
        ),
        shape,
    )


def put_rows(amounts: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Update ``amounts`` in place and return it. Copying each row as one value is several times faster than indexing."""
    row_dtype = np.dtype((np.void, amounts.shape[1] * amounts.itemsize))
    amounts.view(row_dtype).put(indices, rows.ravel().view(row_dtype))
    return amounts


def any_in_row(amounts: np.ndarray) -> np.ndarray:
    """Return a mask of rows with a nonzero value. Avoids ``any(axis=1)``, which is slow for short rows."""
    return np.abs(amounts) @ np.ones(amounts.shape[1]) != 0


def _sum_parts(parts: Iterator[np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    if (acc := next(parts, None)) is None:
        return np.zeros(shape)
    for part in parts:
        acc += part
    return acc


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
