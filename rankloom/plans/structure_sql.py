"""DuckDB reference queries for the results of ``structure``."""

from rankloom.plans.inputs_sql import (
    CURRENT_WEIGHT_ROWS,
    LISTED_VERTICES,
    USABLE_EDGES,
    WEIGHTED_EDGES,
    build_vertex_profile_query,
    weight_rows,
)

INTEGRITY_CHECKS = f"""
WITH edges AS ({WEIGHTED_EDGES}),
ends AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges),
listed AS (
    SELECT id, count(*) AS listings, count(DISTINCT true_rank) FILTER (isfinite(true_rank)) AS ranks
    FROM graph_vertices WHERE id IS NOT NULL GROUP BY id
)
SELECT 'edge_rows' AS check_name, count(*) AS n FROM typed_edges
UNION ALL SELECT 'null_endpoint', count(*) FROM typed_edges WHERE src IS NULL OR dst IS NULL
UNION ALL SELECT 'unweighted_type', count(*) FROM typed_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND (edge_type IN ('1', '2', '3', '10')) IS NOT TRUE
UNION ALL SELECT 'self_loops', count(*) FROM edges WHERE src = dst
UNION ALL SELECT 'repeated_edges', count(*) - count(DISTINCT (src, dst, edge_type)) FROM edges
UNION ALL SELECT 'vertex_rows', count(*) FROM graph_vertices
UNION ALL SELECT 'null_id', count(*) FROM graph_vertices WHERE id IS NULL
UNION ALL SELECT 'repeated_ids', count(*) FROM listed WHERE listings > 1
UNION ALL SELECT 'conflicting_ranks', count(*) FROM listed WHERE ranks > 1
UNION ALL SELECT 'unlabelled_ids', count(*) FROM listed WHERE ranks = 0
UNION ALL SELECT 'isolated_ids', count(*) FROM listed ANTI JOIN ends USING (id)
UNION ALL SELECT 'unlisted_ids', count(*) FROM ends ANTI JOIN listed USING (id)
UNION ALL SELECT 'dead_ends', count(*) FROM ends ANTI JOIN edges ON id = src
"""

WEIGHT_SET_CHECKS = f"""
WITH types AS (SELECT edge_type, count(*) AS edges FROM ({USABLE_EDGES}) GROUP BY ALL),
sets AS (
    SELECT set_name, list(edge_type) AS covered,
           count(*) FILTER ((isfinite(weight) AND weight >= 0) IS NOT TRUE) AS bad_weights,
           count(*) FILTER (edge_type NOT IN (SELECT edge_type FROM types)) AS unused_types,
           count(*) FILTER (isfinite(weight) AND weight >= 0 AND edge_type IN ('1', '2', '3', '10')) = 4 AS usable
    FROM weight_sets GROUP BY set_name
)
SELECT set_name, bad_weights,
       (SELECT count(*) FROM types WHERE NOT list_contains(covered, edge_type)) AS missing_types,
       (SELECT coalesce(sum(edges), 0)::BIGINT FROM types WHERE NOT list_contains(covered, edge_type))
           AS uncovered_edges,
       unused_types, usable
FROM sets
"""

VERTEX_SET = f"""
SELECT id, true_rank, listed IS NOT NULL AS listed, linked IS NOT NULL AS linked
FROM (SELECT *, true AS listed FROM ({LISTED_VERTICES}))
FULL JOIN (SELECT DISTINCT unnest([src, dst]) AS id, true AS linked FROM ({USABLE_EDGES})) USING (id)
"""

STRUCTURED_VERTICES = build_vertex_profile_query(USABLE_EDGES, LISTED_VERTICES)

TYPE_COUNTS = f"SELECT src, edge_type, count(*) AS n FROM ({USABLE_EDGES}) GROUP BY ALL"

DEGREE_PROFILES = f"""
SELECT src, string_agg(edge_type || ':' || n, ',' ORDER BY edge_type) AS profile,
       count(*) AS type_count, sum(n)::BIGINT AS out_degree
FROM ({TYPE_COUNTS}) GROUP BY src
"""

COLLAPSED_EDGES = (
    f"SELECT src, dst, edge_type, count(*) AS copies FROM ({USABLE_EDGES}) GROUP BY ALL"
)

_ALL_VERTICES = f"SELECT id FROM ({LISTED_VERTICES}) UNION SELECT unnest([src, dst]) FROM ({WEIGHTED_EDGES})"

OUT_WEIGHTS = f"""
SELECT id, count(src) AS out_degree, coalesce(sum(weight), 1) AS out_weight
FROM ({_ALL_VERTICES}) LEFT JOIN (FROM ({WEIGHTED_EDGES}) JOIN ({CURRENT_WEIGHT_ROWS}) USING (edge_type)) ON id = src
GROUP BY id
"""

TRANSITIONS = f"""
SELECT src, dst, edge_type, coalesce(weight / nullif(sum(weight) OVER (PARTITION BY src), 0), 0) AS prob
FROM ({WEIGHTED_EDGES}) JOIN ({weight_rows({"given": {"1": 0.6, "2": 0.3, "3": 0.1, "10": 0}})}) USING (edge_type)
"""

TRUE_POSITIONS = f"""
SELECT *, count(*) OVER tie AS tie_size, avg(true_position) OVER tie AS mean_position
FROM (
    SELECT *, row_number() OVER (ORDER BY true_rank, id) AS true_position
    FROM ({LISTED_VERTICES}) WHERE true_rank IS NOT NULL
)
WINDOW tie AS (PARTITION BY true_rank)
"""

DEGREE_HISTOGRAM = f"""
WITH degrees AS (
    SELECT 'out' AS direction, edge_type, src AS id, count(*) AS n FROM ({WEIGHTED_EDGES}) GROUP BY ALL
    UNION ALL SELECT 'in', edge_type, dst, count(*) FROM ({WEIGHTED_EDGES}) GROUP BY ALL
),
slots AS (
    SELECT *, unnest(['1', '2', '3', '10']) AS edge_type
    FROM (SELECT id, unnest(['in', 'out']) AS direction FROM ({_ALL_VERTICES}))
)
SELECT direction, edge_type, coalesce(n, 0) AS degree, count(*) AS vertices
FROM slots LEFT JOIN degrees USING (direction, edge_type, id) GROUP BY ALL
"""

TYPE_OVERLAP = f"""
WITH pairs(type_a, type_b) AS (VALUES ('1', '10'), ('1', '2'), ('1', '3'), ('10', '2'), ('10', '3'), ('2', '3')),
sources AS (
    SELECT type_a, type_b, src, count(*) AS types, sum(n) AS edges
    FROM pairs LEFT JOIN ({TYPE_COUNTS}) ON edge_type IN (type_a, type_b) GROUP BY ALL
)
SELECT type_a, type_b, count(*) FILTER (types = 2) AS shared_sources, count(src) AS either_sources,
       coalesce(sum(edges) FILTER (types = 2), 0)::BIGINT AS shared_edges
FROM sources GROUP BY ALL
"""

EXACT_TYPE_REACH = f"""
SELECT edge_type, count(*) AS edges, count(DISTINCT src) AS sources, count(DISTINCT dst) AS targets,
       count(DISTINCT (src, dst)) AS pairs
FROM ({USABLE_EDGES}) GROUP BY ALL
"""
