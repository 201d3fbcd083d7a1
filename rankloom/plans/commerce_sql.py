"""DuckDB reference queries for ``commerce``."""

from rankloom.plans.inputs_sql import round_to_nine_decimals, weight_rows, with_ranking

_BASKETS = with_ranking(
    weight_rows({"flags": {"A": 0.6, "N": 0.3, "R": 0.1}}),
    edges="""
SELECT l_partkey AS src, l_returnflag AS edge_type,
       lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey, l_returnflag) AS dst
FROM lineitem WHERE l_partkey IS NOT NULL QUALIFY dst IS NOT NULL
""",
    listed="SELECT p_partkey AS id FROM part",
)

PART_POSITIONS = f"{_BASKETS} SELECT id, score, position FROM ranking"

PURCHASE_EDGES = """
SELECT src, dst, c_nationkey::BIGINT AS edge_type
FROM (
    SELECT l_orderkey, l_partkey AS src,
           lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber, l_partkey) AS dst
    FROM lineitem WHERE l_partkey IS NOT NULL QUALIFY dst IS NOT NULL
)
JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey WHERE c_nationkey IS NOT NULL
"""

_TRADE = with_ranking(
    weight_rows({"statuses": {"F": 0.8, "O": 0.2}}),
    edges="""
SELECT c_nationkey::BIGINT AS src, s_nationkey::BIGINT AS dst, l_linestatus AS edge_type
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey WHERE src IS NOT NULL AND dst IS NOT NULL
""",
    listed="SELECT n_nationkey::BIGINT AS id, n_name FROM nation",
)

NATION_POSITIONS = f"{_TRADE} SELECT id, n_name, score, position FROM ranking"

_SUPPLY = with_ranking(
    weight_rows({"links": {"buys": 0.6, "returns_to": 0.3, "supplied_by": 0.1}}),
    edges="""
WITH lines AS (
    SELECT 'customer ' || o_custkey AS buyer, 'part ' || l_partkey AS item, 'supplier ' || l_suppkey AS seller,
           l_returnflag
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
)
SELECT * FROM (
    SELECT buyer AS src, item AS dst, 'buys' AS edge_type FROM lines
    UNION ALL SELECT buyer, seller, 'returns_to' FROM lines WHERE l_returnflag = 'R'
    UNION ALL SELECT item, seller, 'supplied_by' FROM lines
)
WHERE src IS NOT NULL AND dst IS NOT NULL
""",
    listed="""
SELECT 'customer ' || c_custkey AS id FROM customer
UNION ALL SELECT 'part ' || p_partkey FROM part UNION ALL SELECT 'supplier ' || s_suppkey FROM supplier
""",
)

ENTITY_POSITIONS = f"""{_SUPPLY}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY {round_to_nine_decimals("score")} DESC, entity_key) AS position
FROM (SELECT split_part(id, ' ', 1) AS kind, split_part(id, ' ', 2)::BIGINT AS entity_key, score FROM ranking)
"""
