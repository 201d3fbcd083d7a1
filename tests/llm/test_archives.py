"""Tests for lossless WARC round trips and fixity audits of replicas with injected corruption."""

import gzip
import hashlib
import random
import shutil

import pytest

from rankloom.llm.fixity import MerkleForest, audit_folders, audit_records
from rankloom.llm.warc import read_warc, write_warc
from rankloom.sources.tables import create_small_df
from tests.helpers import collect_sorted
from tests.llm.corpora import generate_text, add_dirty_data

DATE = "2025-01-01T00:00:00Z"
PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_SCHEMA = "replica string, archive string, offset bigint, length bigint, digest binary, intact boolean, url string"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("archives") / "first copy"
    pages = [
        (
            i,
            f"http://example.org/{i}",
            f"<p>{generate_text(rng, rng.randrange(2000))}</p>",
        )
        for i in range(120)
    ]
    edge_cases = [
        (120, None, None),
        (121, "http://example.org/a b\r\nX: é", "\r\n\r\nWARC/1.1\r\n"),
    ]
    edge_cases.append((122, "", generate_text(rng, 100_000)))
    write_warc(
        add_dirty_data(
            create_small_df(spark, pages + edge_cases, PAGE_SCHEMA), "page_id"
        ),
        str(folder),
        DATE,
        max_file_bytes=80_000,
    )
    return (
        folder,
        pages + edge_cases,
        read_warc(spark, str(folder)).orderBy("archive", "offset").collect(),
    )


def test_pages_round_trip_through_standard_warc_files(spark, archived):
    folder, pages, records = archived
    expected_html = [html or "" for *_, html in pages + pages[:1] * 2]
    assert sorted(record.content.decode() for record in records) == sorted(
        expected_html
    )
    assert {"about:blank", "http://example.org/a%20b%0D%0AX:%20%C3%A9"} < {
        record.url for record in records
    }
    assert sum(record.length for record in records) == sum(
        file.stat().st_size for file in folder.iterdir()
    )
    for record in records:
        record_bytes = (folder / record.archive).read_bytes()[
            record.offset : record.offset + record.length
        ]
        assert record.intact and hashlib.sha256(record_bytes).digest() == record.digest
        assert gzip.decompress(record_bytes).startswith(
            b"WARC/1.1\r\nWARC-Type: resource\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(create_small_df(spark, [], PAGE_SCHEMA), str(folder), DATE)


def test_audit_reports_exactly_the_corrupted_and_missing_records(
    spark, archived, tmp_path
):
    folder, _, records = archived
    mirror = shutil.copytree(
        folder, tmp_path / "mirror", ignore=shutil.ignore_patterns(records[-1].archive)
    )
    first_file_records = [
        record for record in records if record.archive == records[0].archive
    ]
    data = bytearray((mirror / records[0].archive).read_bytes())
    data[first_file_records[1].offset] ^= 1
    data[first_file_records[3].offset + first_file_records[3].length // 2] ^= 1
    data[first_file_records[5].offset + 4] ^= 1
    (mirror / records[0].archive).write_bytes(
        data[: first_file_records[-2].offset + 30]
    )

    faults = audit_folders(
        spark, {"mirror": str(mirror), "a": str(folder), "b": str(folder)}
    )
    fault_by_index = {
        1: "damaged",
        3: "damaged",
        5: "changed",
        -2: "damaged",
        -1: "missing",
    }
    expected = [
        (first_file_records[index], fault) for index, fault in fault_by_index.items()
    ]
    expected += [
        (record, "missing")
        for record in records
        if record.archive == records[-1].archive
    ]
    assert collect_sorted(
        faults, "archive", "offset", "replica", "fault", "url", "repair_from"
    ) == [
        (record.archive, record.offset, "mirror", fault, record.url, "a")
        for record, fault in expected
    ]


def test_audit_handles_two_replica_ties_and_dirty_rows(spark):
    rows = [
        *[("a", "f", 0, 9, b"1", False, None), ("b", "f", 0, 9, b"2", True, None)] * 2,
        *[("a", "f", 9, 9, b"3", True, None), ("b", "f", 9, 9, None, True, None)],
        *[("a", "f", 2**40, 9, b"4", False, None), ("b", "g", 0, 9, b"5", True, None)],
        *[
            ("a", "h", 0, 9, b"6", True, None),
            ("b", "h", 0, 9, b"6", True, None),
            ("b", "h", 0, 9, b"6", True, None),
        ],
        *[("a", None, 0, 9, b"7", True, None), ("other", "f", 5, 9, b"8", True, None)],
    ]
    faults = audit_records(
        create_small_df(spark, rows, RECORD_SCHEMA).selectExpr(
            "*", "1 AS hash", "2 AS parent"
        ),
        ["a", "b"],
    )
    assert collect_sorted(faults, "archive", "offset", "replica", "fault") == [
        ("f", 0, "a", "damaged"),
        ("f", 9, "b", "changed"),
        ("f", 2**40, "a", "extra"),
        ("g", 0, "a", "missing"),
    ]


def test_merkle_traversal_skips_matching_subtrees(spark):
    def make_records(changed_offsets):
        digests = {
            (name, offset): bytes([name == "b" and offset in changed_offsets])
            for name in "ab"
            for offset in range(0, 256, 4)
        }
        rows = [
            (name, "f", offset, 4, digest, True, None)
            for (name, offset), digest in digests.items()
        ]
        return create_small_df(spark, rows, RECORD_SCHEMA)

    forest, corrupted = (
        MerkleForest.build(make_records(offsets), range_bits=(4, 63))
        for offsets in ([100], [100, 200])
    )
    with_stale_branches = MerkleForest(
        [corrupted.levels[0], *forest.levels[1:]], forest.range_bits
    )
    assert collect_sorted(
        with_stale_branches.disputed_records(2), "replica", "offset"
    ) == [("a", 100), ("b", 100)]


def test_empty_input_produces_no_archives_or_faults(spark, tmp_path):
    folder = str(tmp_path / "empty")
    assert (
        collect_sorted(
            write_warc(create_small_df(spark, [], PAGE_SCHEMA), folder, DATE)
        )
        == []
    )
    assert collect_sorted(audit_folders(spark, {"a": folder, "b": folder})) == []
