"""DuckDB reference queries for the results of ``updates``."""

from rankloom.plans.inputs_sql import (
    CHANGED_EDGES,
    CURRENT_WEIGHT_ROWS,
    LISTED_VERTICES,
    MERGED_EDGES,
    USABLE_CHANGES,
    WEIGHTED_EDGES,
    build_spearman_query,
    with_ranking,
)

EDGES_AFTER_MERGE = MERGED_EDGES

LATEST_REVISIONS = """
SELECT id, update_id, if(isfinite(true_rank), true_rank, NULL) AS true_rank FROM rank_changes WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
"""

LABELS_AFTER_UPSERT = f"""
SELECT id, if(update_id IS NULL, listed.true_rank, revised.true_rank) AS true_rank, update_id,
       listed.id IS NULL AS is_new
FROM ({LISTED_VERTICES}) AS listed FULL JOIN ({LATEST_REVISIONS}) AS revised USING (id)
"""

RANKING_MOVES = f"""
SELECT id, old_score, old_position, new_score, new_position
FROM ({with_ranking()} SELECT id, score AS old_score, position AS old_position FROM ranking)
FULL JOIN ({with_ranking(edges=CHANGED_EDGES)} SELECT id, score AS new_score, position AS new_position FROM ranking)
USING (id)
"""

_WEEK = "date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE"
_EACH_WEEK = f"unnest((SELECT list(DISTINCT {_WEEK}) FROM edge_changes)) AS scenario"

WEEKLY_EDGES = f"""
SELECT scenario, src, dst, edge_type, unnest(range(sum(sign)::BIGINT)) AS copy
FROM (
    SELECT {_EACH_WEEK}, src, dst, edge_type, 1 AS sign, DATE '-infinity' AS since FROM ({WEIGHTED_EDGES})
    UNION ALL SELECT {_EACH_WEEK}, src, dst, edge_type, sign, {_WEEK} FROM ({USABLE_CHANGES})
)
WHERE since <= scenario GROUP BY scenario, src, dst, edge_type
"""

_RANKED_WEEKLY = with_ranking(
    f"SELECT {_EACH_WEEK}, edge_type, weight FROM ({CURRENT_WEIGHT_ROWS})", WEEKLY_EDGES
)

WEEKLY_POSITIONS = (
    f"{_RANKED_WEEKLY} SELECT scenario AS week_start, id, score, position FROM ranking"
)

_RELABELLED_WEEKLY = f"""{_RANKED_WEEKLY},
revised AS (
    SELECT scenario, id, update_id, if(isfinite(true_rank), true_rank, NULL) AS label
    FROM (SELECT {_EACH_WEEK}, * FROM rank_changes) WHERE {_WEEK} <= scenario
    QUALIFY row_number() OVER (PARTITION BY scenario, id ORDER BY changed_at DESC, update_id DESC) = 1
),
relabelled AS (
    SELECT scenario, id, position, if(update_id IS NULL, true_rank, label) AS true_rank
    FROM ranking LEFT JOIN revised USING (scenario, id)
)
"""

WEEKLY_LABELS = f"{_RELABELLED_WEEKLY} SELECT scenario, id, true_rank FROM relabelled"

WEEKLY_SPEARMAN = f"""{_RELABELLED_WEEKLY}
SELECT scenario AS week_start, vertices, labelled, spearman FROM ({build_spearman_query("relabelled")})
"""
