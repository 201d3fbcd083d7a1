"""DuckDB reference queries for the final results of ``streams``, computed over the complete feeds."""

from rankloom.plans.files_sql import PARSED_EDGES
from rankloom.plans.inputs_sql import (
    CHANGED_EDGES,
    MERGED_EDGES,
    USABLE_CHANGES,
    with_ranking,
)
from rankloom.plans.updates_sql import LATEST_REVISIONS

INGESTED_EDGES = (
    f"SELECT src, dst, edge_type, count(*) AS copies FROM ({PARSED_EDGES}) GROUP BY ALL"
)

FINAL_TYPE_COUNTS = f"SELECT src, edge_type, sum(copies)::BIGINT AS n FROM ({MERGED_EDGES}) GROUP BY ALL"

HOURLY_ACTIVITY = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start, edge_type,
       count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(changed_at) > 3600000000) AS late
FROM ({USABLE_CHANGES}) GROUP BY ALL
"""

FINAL_RESIDUALS = f"""{with_ranking()}
SELECT id, update_id, revised.true_rank, position, (revised.true_rank - position) ** 2 AS rank_residual
FROM ({LATEST_REVISIONS}) AS revised LEFT JOIN ranking USING (id)
"""

FINAL_TOP = f"{with_ranking(edges=CHANGED_EDGES)} SELECT position, id, score FROM ranking WHERE position <= 100"
