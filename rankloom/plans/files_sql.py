"""DuckDB reference queries for ``files``."""

from rankloom.plans.inputs_sql import (
    LOSSES,
    build_vertex_profile_query,
    weight_rows,
    with_ranking,
)


def _parse_id_sql(field: str) -> str:
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


_VERTEX_LINES = rf"""
SELECT *, {_parse_id_sql("f[1]")} AS id,
       if(regexp_full_match(f[2], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          try_cast(trim(f[2]) AS DOUBLE), NULL) AS true_rank,
       CASE WHEN len(f) < 2 THEN 'too_few_fields' WHEN id IS NULL THEN 'bad_id'
            WHEN isfinite(true_rank) IS NOT TRUE THEN 'bad_rank' END AS reason
FROM (SELECT *, string_split(line, chr(9)) AS f FROM vertex_lines)
"""

_EDGE_LINES = f"""
SELECT *, {_parse_id_sql("f[1]")} AS src, {_parse_id_sql("f[2]")} AS dst, f[3] AS edge_type,
       CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
            WHEN edge_type = '' THEN 'empty_type' WHEN edge_type NOT IN ('1', '2') THEN 'unweighted_type' END AS reason
FROM (SELECT *, string_split(line, chr(9)) AS f FROM edge_lines)
"""

PARSED_VERTICES = f"SELECT id, true_rank FROM ({_VERTEX_LINES}) WHERE reason IS NULL"

PARSED_EDGES = f"SELECT src, dst, edge_type FROM ({_EDGE_LINES}) WHERE reason IS NULL OR reason = 'unweighted_type'"

REJECTED_LINES = f"""
SELECT 'vertex' AS file_kind, line_id, file_name, line, reason FROM ({_VERTEX_LINES}) WHERE reason IS NOT NULL
UNION ALL SELECT 'edge', line_id, file_name, line, reason FROM ({_EDGE_LINES}) WHERE reason IS NOT NULL
"""

LISTED_FILE_VERTICES = (
    f"SELECT id, min(true_rank) AS true_rank FROM ({PARSED_VERTICES}) GROUP BY id"
)

LOADED_VERTICES = build_vertex_profile_query(PARSED_EDGES, LISTED_FILE_VERTICES)

_RANKED = with_ranking(
    weight_rows({"start": {"1": 0.5, "2": 0.5}}), PARSED_EDGES, LISTED_FILE_VERTICES
)

FILE_SCORES = f"{_RANKED} SELECT id, score, true_rank FROM ranking"

FILE_ERRORS = f"{_RANKED} SELECT count(*) AS vertices, count(true_rank) AS labelled, {LOSSES} FROM ranking"
