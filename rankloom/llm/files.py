"""File I/O helpers for tasks that read and write shared storage directly."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it. Local files are memory-mapped."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed or retried task never leaves partial output at ``path``."""
    filesystem, resolved_path = locate(path)
    parent_dir = posixpath.dirname(resolved_path)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = locate(path)
    return filesystem.open_input_file(resolved_path)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays to an Arrow IPC file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    with create(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays`` as views. Local files are memory-mapped, remote files downloaded once."""
    batch = pa.ipc.open_file(open_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
