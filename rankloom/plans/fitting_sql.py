"""DuckDB reference queries for the gradients and single descent steps in ``fitting``."""

from rankloom.plans.inputs_sql import weight_rows, with_ranking

_EQUAL_WEIGHTS = {"1": 0.25, "2": 0.25, "3": 0.25, "10": 0.25}


def _build_gradient_query(
    weights: dict[str, float], dependent_type: str, eps: float, lowered: float
) -> str:
    """Build a finite-difference query. Losses are subtracted per position, as their large totals lose precision."""
    perturbed = {
        t: {**weights, t: weights[t] + eps, dependent_type: lowered}
        for t in weights
        if t != dependent_type
    }
    return f"""{with_ranking(weight_rows({"base": weights, **perturbed}))},
terms AS (
    SELECT scenario, position, unnest(['rank', 'score']) AS loss_kind,
           unnest([(true_rank - position) ** 2, (score - position) ** 2]) AS term
    FROM ranking
)
SELECT loss_kind, probed.scenario AS edge_type,
       fsum(coalesce(probed.term, 0) - coalesce(base.term, 0)) / {eps} AS gradient, fsum(base.term) AS loss
FROM terms AS probed JOIN terms AS base USING (loss_kind, position)
WHERE base.scenario = 'base' AND probed.scenario <> 'base' GROUP BY loss_kind, probed.scenario
"""


LABEL_ORDER_GRADIENT = _build_gradient_query(
    {"1": 0.5, "2": 0.3, "3": 0.195, "10": 0.005}, "10", 0.01, lowered=0.01
)

SORTED_ORDER_GRADIENT = _build_gradient_query(
    {"1": 0.5, "10": 0.2, "2": 0.3, "3": 0}, "3", 0.001, lowered=0
)

UNIT_RATE_STEP = f"""
WITH moved AS (
    SELECT *, 0.25 - gradient AS raw, sum(0.25 - gradient) OVER (PARTITION BY loss_kind) AS total
    FROM ({_build_gradient_query(_EQUAL_WEIGHTS, "3", 0.001, lowered=0.249)})
)
SELECT loss_kind, edge_type, raw / greatest(1, total) AS new_weight, loss FROM moved
UNION SELECT loss_kind, '3', if(total > 1, 0, 1 - total), loss FROM moved
"""

DELTA_RATE_STEP = f"""
WITH moved AS (
    SELECT loss_kind, edge_type, 0.25 - 0.01 * gradient AS new_weight, loss
    FROM ({_build_gradient_query(_EQUAL_WEIGHTS, "10", 0.01, lowered=0.24)})
)
SELECT * FROM moved UNION ALL SELECT loss_kind, '10', 1 - sum(new_weight), loss FROM moved GROUP BY loss_kind, loss
"""
