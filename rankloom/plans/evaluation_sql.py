"""DuckDB reference queries for ``evaluation``."""

from itertools import product

from rankloom.plans.inputs_sql import (
    CURRENT_WEIGHT_ROWS,
    CURRENT_WEIGHTS,
    LOSSES,
    USABLE_SETS,
    build_spearman_query,
    weight_rows,
    with_ranking,
)

_RANKED = with_ranking()

RESIDUALS = f"""{_RANKED}
SELECT id, true_rank, position, (true_rank - position) ** 2 AS rank_residual, (score - position) ** 2 AS score_residual
FROM ranking
"""

SQUARED_ERRORS = f"{_RANKED} SELECT count(*) AS vertices, count(true_rank) AS labelled, {LOSSES} FROM ranking"

TOP_AGREEMENT = f"""{_RANKED},
places AS (
    SELECT row_number() OVER (ORDER BY position) AS place, row_number() OVER (ORDER BY true_rank, id) AS true_place
    FROM ranking WHERE true_rank IS NOT NULL
)
SELECT k, count(place) AS compared, count(*) FILTER (true_place <= k) AS hits, hits / nullif(compared, 0) AS hit_rate
FROM (VALUES (10), (100), (1000), (10000)) AS cutoffs(k) LEFT JOIN places ON place <= k GROUP BY k
"""

DECILE_ERRORS = f"""{_RANKED}
SELECT decile, count(*) AS vertices, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       sum(miss ** 2) AS squared_error
FROM (
    SELECT position - true_rank AS miss,
           (10 * (row_number() OVER (ORDER BY true_rank, id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM ranking WHERE true_rank IS NOT NULL
)
GROUP BY decile
"""

LOSSES_BY_SET = f"{with_ranking(USABLE_SETS)} SELECT scenario AS set_name, {LOSSES} FROM ranking GROUP BY scenario"

SPEARMAN_BY_SET = f"""{with_ranking(USABLE_SETS)}
SELECT scenario AS set_name, labelled, spearman FROM ({build_spearman_query("ranking")})
"""

_GRID = {
    "".join(map(str, numerators)): {
        t: n / 8 for t, n in zip(CURRENT_WEIGHTS, numerators)
    }
    for numerators in product(range(1, 6), repeat=4)
    if sum(numerators) == 8
}

GRID_LOSSES = f"""{with_ranking(weight_rows(_GRID))}
SELECT scenario[1]::INT / 8 AS weight_1, scenario[2]::INT / 8 AS weight_2, scenario[3]::INT / 8 AS weight_3,
       scenario[4]::INT / 8 AS weight_10, rank_loss, row_number() OVER (ORDER BY rank_loss, scenario)::INT AS place
FROM (SELECT scenario, {LOSSES} FROM ranking GROUP BY scenario)
"""

_ABLATION_WEIGHTS = weight_rows(
    {"none": CURRENT_WEIGHTS, **{t: {**CURRENT_WEIGHTS, t: 0} for t in CURRENT_WEIGHTS}}
)

ABLATION_EFFECTS = f"""{with_ranking(_ABLATION_WEIGHTS)}
SELECT cut.scenario AS dropped_type, sum((cut.true_rank - cut.position) ** 2) AS rank_loss,
       rank_loss - sum((whole.true_rank - whole.position) ** 2) AS loss_increase,
       avg(abs(cut.position - whole.position)) AS mean_shift
FROM ranking AS cut JOIN ranking AS whole USING (id)
WHERE whole.scenario = 'none' AND cut.scenario <> 'none' GROUP BY cut.scenario
"""


def _build_sweep_query(param_name: str, values: list[float]) -> str:
    weights = f"SELECT unnest({values}::DOUBLE[]) AS scenario, edge_type, weight FROM ({CURRENT_WEIGHT_ROWS})"
    return f"""{with_ranking(weights, **{param_name: "scenario"})}
SELECT scenario AS {param_name}, coalesce(rounds, 0) AS rounds, coalesce(sent, 0) AS messages, total_score, rank_loss
FROM (SELECT scenario, sum(score) AS total_score, {LOSSES} FROM ranking GROUP BY scenario)
LEFT JOIN (SELECT scenario, max(round_no) AS rounds, count(*) AS sent FROM messages GROUP BY scenario) USING (scenario)
"""


THRESHOLD_SWEEP = _build_sweep_query("tol", [0.15, 0.1, 0.01, 0.001, 0.0001])

RESET_SWEEP = f"SELECT * EXCLUDE (messages) FROM ({_build_sweep_query('reset_prob', [0.05, 0.15, 0.3, 0.5])})"
