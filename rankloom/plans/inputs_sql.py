"""DuckDB graph and ranking queries shared by the other ``*_sql`` modules."""

USABLE_EDGES = "SELECT * FROM typed_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND edge_type <> ''"
WEIGHTED_EDGES = f"{USABLE_EDGES} AND edge_type IN ('1', '2', '3', '10')"

LISTED_VERTICES = """
SELECT id, min(true_rank) FILTER (isfinite(true_rank)) AS true_rank
FROM graph_vertices WHERE id IS NOT NULL GROUP BY id
"""

USABLE_CHANGES = """
SELECT DISTINCT *, if(op = 'add', 1, -1) AS sign FROM edge_changes
WHERE op IN ('add', 'remove') AND src IS NOT NULL AND dst IS NOT NULL AND edge_type <> ''
"""

MERGED_EDGES = f"""
SELECT src, dst, edge_type, sum(stored)::BIGINT AS copies_before, sum(sign)::BIGINT AS copies
FROM (
    SELECT src, dst, edge_type, 1 AS stored, 1 AS sign FROM ({USABLE_EDGES})
    UNION ALL SELECT src, dst, edge_type, 0, sign FROM ({USABLE_CHANGES})
)
GROUP BY ALL HAVING copies > 0
"""

CHANGED_EDGES = (
    f"SELECT src, dst, edge_type, unnest(range(copies)) AS copy FROM ({MERGED_EDGES})"
)

USABLE_SETS = """
SELECT set_name AS scenario, edge_type, weight FROM weight_sets
WHERE edge_type IN ('1', '2', '3', '10') AND isfinite(weight) AND weight >= 0
QUALIFY count(*) OVER (PARTITION BY set_name) = 4
"""

LOSSES = "fsum((true_rank - position) ** 2) AS rank_loss, fsum((score - position) ** 2) AS score_loss"


def round_to_nine_decimals(expr: str) -> str:
    """Build SQL that rounds half up, even if floating-point summation leaves the value just below the midpoint."""
    return f"round({expr} * (1 + 4e-15), 9)"


def weight_rows(scenarios: dict[str, dict[str, float]]) -> str:
    """Build a query that returns ``(scenario, edge_type, weight)``."""
    rows = [
        f"('{name}', '{t}', {w!r}::DOUBLE)"
        for name, weights in scenarios.items()
        for t, w in weights.items()
    ]
    return f"SELECT * FROM (VALUES {', '.join(rows)}) AS given(scenario, edge_type, weight)"


CURRENT_WEIGHTS = {"1": 0.45, "2": 0.3, "3": 0.15, "10": 0.1}
CURRENT_WEIGHT_ROWS = weight_rows({"current": CURRENT_WEIGHTS})


def with_ranking(
    weights: str = CURRENT_WEIGHT_ROWS,
    edges: str = WEIGHTED_EDGES,
    listed: str = LISTED_VERTICES,
    tol: str = "1e-2",
    reset_prob: str = "15e-2",
    is_seed: str = "true",
) -> str:
    """Build a ``WITH`` clause that runs PageRank once per ``scenario`` in ``weights``.

    Its CTEs include ``transitions``, ``increments``, ``messages`` and ``ranking``. Edges with a ``scenario`` column
    apply only to that scenario. ``tol`` and ``reset_prob`` may refer to ``scenario``, and ``is_seed`` to ``id``.
    """
    return f"""
WITH RECURSIVE weights AS MATERIALIZED ({weights}),
listed AS MATERIALIZED ({listed}),
transitions AS MATERIALIZED (
    SELECT scenario, src, dst, edge_type,
           coalesce(weight / nullif(sum(weight) OVER (PARTITION BY scenario, src), 0), 0) AS prob
    FROM ({edges}) NATURAL JOIN weights
),
members AS (
    SELECT scenario, unnest([src, dst]) AS id FROM transitions
    UNION SELECT unnest((SELECT list(DISTINCT scenario) FROM weights)), id FROM listed
),
increments(scenario, round_no, src, delta) AS (
    SELECT scenario, 0, id, if({is_seed}, {reset_prob}, 0)::DOUBLE FROM members
    UNION ALL
    SELECT scenario, round_no + 1, dst, sum((1 - {reset_prob}) * delta * prob)
    FROM increments JOIN transitions USING (scenario, src)
    WHERE round(delta, 12) > {tol} GROUP BY scenario, round_no, dst
),
messages AS (
    SELECT scenario, round_no + 1 AS round_no, src, dst, edge_type, (1 - {reset_prob}) * delta * prob AS amount
    FROM increments JOIN transitions USING (scenario, src) WHERE round(delta, 12) > {tol}
),
ranking AS (
    SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY {round_to_nine_decimals("score")} DESC, id) AS position
    FROM (SELECT scenario, src AS id, sum(delta) AS score FROM increments GROUP BY ALL) LEFT JOIN listed USING (id)
)
"""


def build_spearman_query(ranking_table: str) -> str:
    """Build a query that returns ``(scenario, vertices, labelled, spearman)``."""
    return f"""
SELECT scenario, count(*) AS vertices, count(true_rank) AS labelled,
       nullif(corr(true_place, place) FILTER (true_rank IS NOT NULL), 'nan'::DOUBLE) AS spearman
FROM (
    SELECT *,
           rank() OVER (PARTITION BY scenario ORDER BY true_rank)
               + (count(*) OVER (PARTITION BY scenario, true_rank) - 1) / 2 AS true_place,
           row_number() OVER (PARTITION BY scenario, true_rank IS NULL ORDER BY position) AS place
    FROM {ranking_table}
)
GROUP BY scenario
"""


def build_vertex_profile_query(edges: str, vertices: str) -> str:
    """Build a query that returns ``(id, true_rank, out_degree, profile)``."""
    return f"""
WITH edges AS ({edges}), listed AS ({vertices}),
profiles AS (
    SELECT src AS id, sum(n) AS out_degree, string_agg(edge_type || ':' || n, ',' ORDER BY edge_type) AS profile
    FROM (SELECT src, edge_type, count(*) AS n FROM edges GROUP BY ALL) GROUP BY src
)
SELECT id, true_rank, coalesce(out_degree, 0)::BIGINT AS out_degree, coalesce(profile, '') AS profile
FROM (SELECT id FROM listed UNION SELECT unnest([src, dst]) FROM edges)
LEFT JOIN listed USING (id) LEFT JOIN profiles USING (id)
"""
