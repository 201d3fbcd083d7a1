"""Read and write web archives as WARC 1.1 files with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from rankloom.llm.files import create, open_file
from rankloom.operators.lineage import materialize
from rankloom.sources.filesystem import HadoopPath

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 31
READ_BYTES = 1 << 13
RECORDS_PER_BATCH = 256

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_type": pa.string(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame, output_dir: str, date: str, max_file_bytes: int = 1 << 30
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as resource records dated ``date``; return the ``archive`` file names.

    Each partition writes its own files, with one record per row and no deduplication. Null HTML is written as empty
    content, a null URL as ``about:blank``, and characters not allowed in a URL are percent-encoded. Task retries are
    idempotent. ``output_dir`` must not already exist.
    """
    output_path = HadoopPath(pages.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(f"{output_dir} exists already")
    output_path.make_folder()
    output_dir = output_path.qualified()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            _build_gzip_member(*(value.as_py() for value in row), date) for row in rows
        )
        for file_idx, first_member in zip(count(), members):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_idx:04d}.warc.gz"
            )
            with create(f"{output_dir}/{file_name}") as file:
                bytes_written = 0
                for member in chain([first_member], members):
                    bytes_written += file.write(member)
                    if bytes_written >= max_file_bytes:
                        break
            yield pa.record_batch({"archive": [file_name]})

    records_df = pages.select(
        col("page_id").cast("string"),
        col("url").cast("string"),
        col("html").cast("binary"),
    )
    return materialize(
        records_df.sortWithinPartitions(*records_df.columns).mapInArrow(
            write_partition, "archive string"
        )
    )


def read_warc(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``input_dir`` as one row per record; files are streamed, never fully loaded.

    Returns ``archive`` (the path relative to ``input_dir``), the ``offset``, ``length`` and SHA-256 ``digest`` of the
    compressed bytes, ``intact``, ``record_type``, ``url`` and ``content``. Every byte of a file belongs to exactly one
    row: a corrupt byte range yields a row with ``intact`` set to false, and reading resumes at the next valid record.
    """
    prefix = HadoopPath(spark, input_dir).qualified().rstrip("/") + "/"

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(path) as file:
                rows = (
                    {"archive": path.removeprefix(prefix), **row}
                    for row in _iter_records(file, with_content)
                )
                while batch_rows := list(islice(rows, RECORDS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(batch_rows, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _build_gzip_member(
    page_id: str | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    content, target_uri = html or b"", quote(
        url or "about:blank", safe="%/:?#[]@!$&'()*+,;="
    )
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    compressor = zlib.compressobj(1, wbits=GZIP_FORMAT)
    return (
        compressor.compress(header.encode() + content + b"\r\n\r\n")
        + compressor.flush()
    )


def _iter_records(file: pa.NativeFile, with_content: bool) -> Iterator[dict]:
    file_size = file.size()
    last_record_end = 0
    offset = 0
    while offset < file_size:
        if (record := _decompress_record(file, offset, with_content)) is None:
            offset = _find_next_gzip_member(file, offset + 1)
            continue
        if last_record_end < offset:
            yield _stored(file, last_record_end, offset) | {"intact": False}
        last_record_end, fields = record
        yield _stored(file, offset, last_record_end) | {"intact": True} | fields
        offset = last_record_end
    if last_record_end < file_size:
        yield _stored(file, last_record_end, file_size) | {"intact": False}


def _decompress_record(
    file: pa.NativeFile, offset: int, with_content: bool
) -> tuple[int, dict] | None:
    """Return the end offset and parsed fields of the record at ``offset``, or None if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    record = bytearray()
    file.seek(offset)
    try:
        while not decompressor.eof and (compressed := file.read(READ_BYTES)):
            decompressed = decompressor.decompress(compressed)
            if with_content or b"\r\n\r\n" not in record:
                record += decompressed
    except zlib.error:
        return None
    header, _, block = bytes(record).partition(b"\r\n\r\n")
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not (
        decompressor.eof
        and version.startswith("WARC/")
        and fields.get("content-length", "").isdecimal()
    ):
        return None
    return file.tell() - len(decompressor.unused_data), {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "content": block[: int(fields["content-length"])] if with_content else None,
    }


def _find_next_gzip_member(file: pa.NativeFile, offset: int) -> int:
    for start in range(offset, file.size(), READ_BYTES):
        if (
            match_idx := file.read_at(READ_BYTES + len(GZIP_MAGIC) - 1, start).find(
                GZIP_MAGIC
            )
        ) >= 0:
            return start + match_idx
    return file.size()


def _stored(file: pa.NativeFile, start: int, end: int) -> dict:
    digest = hashlib.sha256()
    for offset in range(start, end, READ_BYTES):
        digest.update(file.read_at(min(READ_BYTES, end - offset), offset))
    return {"offset": start, "length": end - start, "digest": digest.digest()}
