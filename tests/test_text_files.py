"""Tests for parsing vertex and edge files and quarantining invalid lines. The malformed lines are synthetic."""

import pytest

from rankloom.errors import MalformedLineError
from rankloom.sources.landing import write_line_files
from rankloom.sources.text_files import (
    parse_edge_lines,
    parse_vertex_lines,
    read_edges,
    read_vertices,
)
from tests.helpers import executed_plan, collect_sorted, table

VALID_VERTEX_LINES = {
    "+7\t1": (7, 1.0),
    "007\t  2.5 ": (7, 2.5),
    "-9223372036854775808\t-.5e+1\tnote": (-(2**63), -5.0),
    "0" * 40 + "3\t4.\t": (3, 4.0),
}
INVALID_VERTEX_LINES = {
    "": "too_few_fields",
    "1 2": "too_few_fields",
    "id\trank": "bad_id",
    "1 \t2": "bad_id",
    "1\u2028\t2": "bad_id",
    "\uff11\t2": "bad_id",
    "9223372036854775808\t2": "bad_id",
    "1\t": "bad_rank",
    "1\t2,5": "bad_rank",
    "1\tNaN": "bad_rank",
    "1\t1e999": "bad_rank",
    "1\t2d": "bad_rank",
    "1\t0x1p3": "bad_rank",
    "1\t.": "bad_rank",
}
VALID_EDGE_LINES = {
    "1\t2\t1": (1, 2, "1"),
    "1\t2\t01": (1, 2, "01"),
    '1\t2\t"1"': (1, 2, '"1"'),
    "1\t1\t ": (1, 1, " "),
    '+1\t-2\t1\t"open\t' + "x" * 20_000: (1, -2, "1"),
}
INVALID_EDGE_LINES = {
    "": "too_few_fields",
    "x\t2": "too_few_fields",
    "\t2\t1": "bad_id",
    "1\t2.0\t": "bad_id",
    "+-1\t2\t1": "bad_id",
    "1\t2\t": "empty_type",
    "1\t2\t\t1": "empty_type",
}


def make_lines_table(spark, lines):
    file_names = ["plain.tsv", "_hidden/name=[1].tsv", "", "\u00e9" * 300]
    return table(
        spark,
        "edge_lines",
        [(i, file_names[i % len(file_names)], line) for i, line in enumerate(lines)],
    )


@pytest.mark.parametrize(
    ("read", "sound", "faulty"),
    [
        (read_vertices, VALID_VERTEX_LINES, INVALID_VERTEX_LINES),
        (read_edges, VALID_EDGE_LINES, INVALID_EDGE_LINES),
    ],
)
def test_every_line_is_parsed_or_rejected(spark, tmp_path, read, sound, faulty):
    input_dir = write_line_files(
        make_lines_table(spark, [*sound, *faulty] * 2), str(tmp_path / "files")
    )
    parsed = read(spark, input_dir)
    assert collect_sorted(parsed.rows) == sorted([*sound.values()] * 2)
    assert collect_sorted(parsed.rejected, "line", "reason") == sorted(
        [*faulty.items()] * 2
    )


@pytest.mark.parametrize("step", [1, -1])
def test_parsing_is_independent_of_file_name_and_line_order(spark, tmp_path, step):
    file_names = ["f.tsv._COPYING_", "a" + "x" * 200, "b" + "x" * 200, "a b", "a_b"]
    lines = [
        (0, name, line)
        for name in file_names
        for line in ["\ufeff1\t2\t1", "\ufeff1\t2\t1", "3\t4\t1"][::step]
    ]
    parsed = read_edges(
        spark,
        write_line_files(
            table(spark, "edge_lines", lines).coalesce(1), str(tmp_path / "files")
        ),
    )
    assert collect_sorted(parsed.rows) == [(3, 4, "1")] * len(file_names)
    assert collect_sorted(parsed.rejected, "file_name", "line") == sorted(
        (name, "\ufeff1\t2\t1") for name in file_names * 2
    )


def test_files_are_read_once(spark, tmp_path):
    (tmp_path / "edges.tsv").write_text("1\t2\t1\nbad\n")
    parsed = read_edges(spark, str(tmp_path))
    (tmp_path / "edges.tsv").write_text("")
    assert (parsed.rows.count(), parsed.rejected.count()) == (1, 1)


def test_unweighted_types_are_rejected_when_edge_types_are_given(spark):
    parsed = parse_edge_lines(
        make_lines_table(spark, VALID_EDGE_LINES), edge_types=["1"]
    )
    assert collect_sorted(parsed.rows) == [(1, -2, "1"), (1, 2, "1")]
    rejected = collect_sorted(parsed.rejected, "file_kind", "line_id", "reason")
    assert rejected == [("edge", line_id, "unweighted_type") for line_id in (1, 2, 3)]


def test_strict_mode_error_reports_file_and_line(spark, tmp_path):
    path = tmp_path / "edges.tsv"
    path.write_bytes(b"1\t2\t1\r\n2\t3\tcites\r\n")
    assert collect_sorted(read_edges(spark, str(path), strict=True).rows) == [
        (1, 2, "1"),
        (2, 3, "cites"),
    ]
    with pytest.raises(
        MalformedLineError,
        match=r"unweighted_type in edge file .*edges.tsv: '2\\t3\\tcites'",
    ):
        read_edges(spark, str(path), ["1"], strict=True)

    path.write_text("id\trank\n")
    with pytest.raises(MalformedLineError, match="bad_id in vertex file"):
        read_vertices(spark, str(path), strict=True)


def test_each_line_is_split_once(spark):
    lines = spark.range(3).selectExpr("string(id) AS line")
    assert executed_plan(parse_vertex_lines(lines).rows).count("split(") == 1
