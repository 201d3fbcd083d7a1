"""DuckDB reference queries for ``rankings``."""

from rankloom.plans.inputs_sql import (
    CURRENT_WEIGHTS,
    LISTED_VERTICES,
    USABLE_SETS,
    WEIGHTED_EDGES,
    round_to_nine_decimals,
    weight_rows,
    with_ranking,
)

_RANKED = with_ranking()

SCORES = f"{_RANKED} SELECT id, score, true_rank FROM ranking"

POSITIONS = f"{_RANKED} SELECT id, score, position FROM ranking"

SCORED_LINKS = f"""{with_ranking(weight_rows({"1": CURRENT_WEIGHTS, "2": {"1": 0.6, "2": 0.3, "3": 0.1, "10": 0.0}}))}
SELECT scenario::INT AS run_no, src, dst, edge_type, count(*) AS copies, prob, src_score, dst_score
FROM transitions
JOIN (SELECT scenario, id AS src, score AS src_score FROM ranking) USING (scenario, src)
JOIN (SELECT scenario, id AS dst, score AS dst_score FROM ranking) USING (scenario, dst)
GROUP BY ALL
"""

TOP_VERTICES = f"""{_RANKED}
SELECT position, id, score, true_rank, (SELECT count(*) FROM transitions WHERE dst = id) AS in_degree,
       (SELECT count(*) FROM transitions WHERE src = id) AS out_degree
FROM ranking WHERE position <= 100
"""

EARLY_AND_FINAL_SCORES = f"""{_RANKED}
SELECT src AS id, sum(delta) FILTER (round_no <= 3) AS score_at_stop, sum(delta) AS score FROM increments GROUP BY src
"""

POSITIONS_BY_SET = f"{with_ranking(USABLE_SETS)} SELECT scenario AS set_name, id, score, position FROM ranking"

_EQUAL_WEIGHT_RANKED = with_ranking(
    weight_rows({"plain": dict.fromkeys(CURRENT_WEIGHTS, 1)})
)

SHIFT_FROM_EQUAL = f"""
SELECT id, plain.score AS plain_score, weighted.score, plain.position AS plain_position, weighted.position,
       plain.position - weighted.position AS places_gained
FROM ({POSITIONS}) AS weighted JOIN ({_EQUAL_WEIGHT_RANKED} FROM ranking) AS plain USING (id)
"""

_PERTURBED_WEIGHTS = weight_rows(
    {
        f"{t} x{factor}": {**CURRENT_WEIGHTS, t: w * factor}
        for t, w in CURRENT_WEIGHTS.items()
        for factor in (0.8, 1.2)
    }
)

POSITION_RANGES = f"""
SELECT id, base.position, least(base.position, min(nudged.position)) AS best_position,
       greatest(base.position, max(nudged.position)) AS worst_position,
       first(split_part(scenario, ' ', 1) ORDER BY abs(nudged.position - base.position) DESC, scenario)
           FILTER (nudged.position <> base.position) AS deciding_type
FROM ({POSITIONS}) AS base JOIN ({with_ranking(_PERTURBED_WEIGHTS)} FROM ranking) AS nudged USING (id)
GROUP BY id, base.position
"""

_SINGLE_TYPE_WEIGHTS = weight_rows(
    {
        active: {t: int(t == active) for t in CURRENT_WEIGHTS}
        for active in CURRENT_WEIGHTS
    }
)

POSITIONS_BY_TYPE = f"{with_ranking(_SINGLE_TYPE_WEIGHTS)} SELECT scenario AS edge_type, id, score, position FROM ranking"

_SIMPLE = with_ranking(
    edges=f"SELECT DISTINCT * FROM ({WEIGHTED_EDGES}) WHERE src <> dst",
    listed="SELECT id, NULL AS true_rank FROM whole",
)

SIMPLE_GRAPH_POSITIONS = f"""
WITH whole AS MATERIALIZED ({POSITIONS})
SELECT id, whole.position, reduced.score AS simple_score, reduced.position AS simple_position,
       reduced.position - whole.position AS places_lost
FROM whole JOIN ({_SIMPLE} FROM ranking) AS reduced USING (id)
"""

_IS_TRUSTED = f"""id IN (
    SELECT id FROM ({LISTED_VERTICES}) WHERE true_rank IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY true_rank, id) <= ceil(count(*) OVER () / 100)
)"""

TRUSTED_SCORES = f"""{with_ranking(tol="1e-4", is_seed=_IS_TRUSTED)}
SELECT id, {_IS_TRUSTED} AS trusted, score FROM ranking
"""

TWO_HOP_INFLOW = f"""{_RANKED}
SELECT round_no AS hop, dst AS id, sum(amount) AS delta, count(*) AS messages
FROM messages WHERE round_no <= 2 GROUP BY ALL
"""

INFLOW_BY_TYPE = f"""{_RANKED}
SELECT id, edge_type, sum(amount) AS received, sum(amount / score) AS score_share
FROM messages JOIN ranking ON dst = id GROUP BY ALL
"""

FLOW_BY_TYPE = f"""{_RANKED}
SELECT edge_type, weight, count(*) FILTER (round_no = 1) AS edges, sum(amount) AS flow,
       sum(amount) / sum(sum(amount)) OVER () AS flow_share
FROM messages JOIN weights USING (edge_type) GROUP BY edge_type, weight
"""

HOPS_TRAVELLED = f"""{_RANKED}
SELECT src AS id, sum(delta) AS score, sum(delta * round_no) / sum(delta) AS mean_hops,
       count(*) FILTER (round(delta, 12) > 1e-2) AS rounds_active
FROM increments GROUP BY src
"""

TOP_CONTRIBUTORS = f"""{_RANKED}
SELECT dst AS id,
       row_number() OVER (PARTITION BY dst ORDER BY {round_to_nine_decimals("sum(amount)")} DESC, src)::INT AS place,
       src, sum(amount) AS contribution
FROM messages GROUP BY dst, src QUALIFY place <= 3
"""

ROUND_TRACE = f"""{_RANKED},
sent AS (
    SELECT round_no, count(DISTINCT src) AS senders, count(*) AS messages, count(DISTINCT dst) AS receivers,
           sum(amount) AS mass_received
    FROM messages GROUP BY round_no
),
kept AS (
    SELECT round_no + 1 AS round_no, coalesce(sum(delta) FILTER (round(delta, 12) <= 1e-2), 0) AS mass_too_small,
           coalesce(sum(delta) FILTER (round(delta, 12) > 1e-2 AND src NOT IN (SELECT src FROM transitions)), 0)
               AS mass_at_dead_ends
    FROM increments GROUP BY increments.round_no
)
SELECT * FROM sent JOIN kept USING (round_no)
"""
