"""PageRank with edges weighted by type.

Every vertex starts with an increment equal to the reset probability. In each round, a vertex whose latest
increment is above the threshold sends the damped increment along its out-edges, split by weight; the sum a
vertex receives is its next increment. A vertex's score is the sum of all its increments. Small increments
are accumulated but not propagated, dangling vertices propagate nothing, and scores are not normalized.

Multiple scenarios are computed together as columns, so they share one scan, one join and one shuffle per round.

Near convergence, few vertices remain active, so rounds read only the links of recently active vertices. If any other
vertex is reactivated, those rounds are rerun on all links so that no message is lost.

On large graphs, rounds use block matrix multiplication (see ``tiles``) instead of joins, and the final
rounds are run together (see ``tail``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from decimal import ROUND_FLOOR, Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rankloom.functions.columns import literal_at
from rankloom.functions.weights import Weights, relative_weights, validate_weights
from rankloom.operators import tail
from rankloom.operators.layout import (
    MIN_PARTITION_ROWS,
    MIN_PARTITIONS,
    LinkGraph,
    PlacedLinks,
)
from rankloom.operators.lineage import (
    to_planner_session,
    cut_plan,
    delete_checkpoint,
    materialize,
)
from rankloom.operators.ordering import with_positions
from rankloom.operators.packed import PropagationRule
from rankloom.operators.skew import lookup_join
from rankloom.operators.tiles import LOOKAHEAD_HOPS, PACKET_SCHEMA, PENDING, SCORES

DEFAULT_TOL = 0.01
DEFAULT_RESET_PROB = 0.15

# Increments are compared with the threshold at this precision, so summation order cannot change the result.
INCREMENT_PRECISION = Decimal("1e-12")

# More columns than this would exceed the limits of whole-stage code generation.
MAX_SCENARIOS_PER_PASS = 20

# Tiled passes support more scenarios, but disk usage grows with the score count, so cap it within these bounds.
MAX_SCORES_PER_PASS = 24_000_000
MIN_TILED_SCENARIOS, MAX_TILED_SCENARIOS = 4, 40

# Each batch of rounds between checkpoints runs as one job. Batches shrink if they could shuffle more than this many
# 8-byte values, since all their shuffle files stay on disk until the checkpoint is written.
MAX_ROUNDS_PER_CHECKPOINT = 10
MAX_VALUES_PER_CHECKPOINT = 10**9
MAX_TILED_VALUES_PER_CHECKPOINT = 3 * 10**8

# Also keep shuffle files proportional to the graph size, regardless of the number of scenarios in a pass.
MAX_TILED_VALUES_PER_LINK = 40

# A vertex is active until it has had nothing to send for this many rounds. Once at most this fraction of vertices
# is active, their links are cached separately, provided enough rounds remain to amortize the scan that finds them.
ACTIVE_WINDOW_ROUNDS = 4
MAX_ACTIVE_FRACTION = 0.25
MIN_SUBGRAPH_ROUNDS = 3


@dataclass(frozen=True)
class Scenario:
    """Parameters for one ranking. ``version`` selects a variant of the graph (see ``prepare_graph``)."""

    weights: Weights
    tol: float = DEFAULT_TOL
    reset_prob: float = DEFAULT_RESET_PROB
    version: str = "copies"

    def __post_init__(self) -> None:
        validate_weights(self.weights)
        if not 0 <= self.tol < math.inf:
            raise ValueError(
                f"the threshold must be finite and not negative, got {self.tol}"
            )
        if not 0 <= self.reset_prob < 1:
            raise ValueError(
                f"the reset probability must lie in [0, 1), got {self.reset_prob}"
            )

    @property
    def damping(self) -> float:
        return 1 - self.reset_prob

    @property
    def smallest_sent(self) -> float:
        """The smallest increment that exceeds the threshold after rounding."""
        tol_units = (Decimal(str(self.tol)) / INCREMENT_PRECISION).to_integral_value(
            ROUND_FLOOR
        )
        return float((tol_units + Decimal("0.5")) * INCREMENT_PRECISION)

    def sending(self, edge_types: Sequence[str]) -> PropagationRule:
        return PropagationRule(
            relative_weights(self.weights, edge_types),
            self.version,
            self.smallest_sent,
            self.damping,
        )

    def signature(self, edge_types: Sequence[str]) -> tuple:
        """Return a deduplication key shared by equivalent scenarios, such as those with proportional weights."""
        ratios = tuple(
            f"{ratio:.12e}" for ratio in relative_weights(self.weights, edge_types)
        )
        return ratios, self.tol, self.reset_prob, self.version


@dataclass(frozen=True)
class PropagationResult:
    """The final state of a propagation run.

    ``state`` has one row per vertex: ``id`` and, for scenario ``i``, ``score_i`` and ``pending_i``. The latter is
    the latest increment, which is included in the score but has not been propagated. ``rounds`` counts the rounds
    that delivered messages. ``increments``, if kept, has ``round_no``, ``id`` and each ``pending_i`` after that
    round; the initial increments are round 0. A tiled run also returns them as ``packets``, with one DataFrame
    per batch of rounds and the round number in ``step``.
    """

    state: DataFrame
    rounds: int
    finished: bool
    increments: DataFrame | None = None
    packets: Sequence[DataFrame] = ()


def pagerank(
    graph: LinkGraph,
    weights: Weights,
    tol: float = DEFAULT_TOL,
    reset_prob: float = DEFAULT_RESET_PROB,
) -> DataFrame:
    """Score every vertex. Returns ``(id, score, true_rank)``."""
    return pagerank_many(graph, [Scenario(weights, tol, reset_prob)]).select(
        "id", "score", "true_rank"
    )


class RankedGraph(NamedTuple):
    """Vertex ``scores``, as returned by ``pagerank``, and link ``transitions``."""

    scores: DataFrame
    transitions: DataFrame

    def scored_links(self) -> DataFrame:
        """Join the transitions with their endpoint scores, ``src_score`` and ``dst_score``."""
        links = self.transitions
        for endpoint in ("src", "dst"):
            scores = self.scores.selectExpr(
                f"id AS {endpoint}", f"score AS {endpoint}_score"
            )
            key_counts = self.transitions.groupBy(endpoint).agg(
                F.count("*").alias("group_rows")
            )
            links = lookup_join(
                links, scores, [endpoint], sizes=key_counts, hashed=True
            )
        return links.select(*self.transitions.columns, "src_score", "dst_score")


def ranked_graph(graph: LinkGraph, scenario: Scenario) -> RankedGraph:
    """Compute vertex scores and edge transition probabilities."""
    return RankedGraph(
        pagerank_many(graph, [scenario]).drop("scenario"),
        link_transitions(graph, scenario.weights),
    )


def pagerank_many(
    graph: LinkGraph,
    scenarios: Sequence[Scenario],
    keep: Sequence[str] = ("true_rank",),
) -> DataFrame:
    """Score every vertex under each scenario. Returns ``(scenario, id, score)`` and the vertex columns in ``keep``.

    ``scenario`` is the index into ``scenarios``. Equivalent scenarios are deduplicated and computed only once.
    """
    if not scenarios:
        return graph.vertices.select(
            lit(0).alias("scenario"), "id", lit(0.0).alias("score"), *keep
        ).limit(0)
    scores = []
    for scenario_groups in split_into_passes(graph, scenarios):
        distinct = [scenarios[group[0]] for group in scenario_groups]
        scores.append(
            unpivot_scores(
                graph, distinct, propagate(graph, distinct).state, scenario_groups, keep
            )
        )
    return reduce(DataFrame.unionByName, scores)


def rank_many(
    graph: LinkGraph,
    scenarios: Sequence[Scenario],
    keep: Sequence[str] = ("true_rank",),
) -> DataFrame:
    """Run ``pagerank_many`` and add each vertex's ``position``, sizing the sort's partition count to the data."""
    return with_positions(
        pagerank_many(graph, scenarios, keep),
        ["scenario"],
        graph.vertex_count * len(scenarios),
    )


def max_scenarios_per_pass(graph: LinkGraph) -> int:
    """Return the maximum number of scenarios in one pass over the graph."""
    if graph.tiled is None:
        return MAX_SCENARIOS_PER_PASS
    return max(
        MIN_TILED_SCENARIOS,
        min(MAX_TILED_SCENARIOS, MAX_SCORES_PER_PASS // graph.vertex_count),
    )


def split_into_passes(
    graph: LinkGraph, scenarios: Sequence[Scenario]
) -> list[list[list[int]]]:
    """Split scenarios into balanced passes. Each pass has one list of equivalent scenario indices per score column."""
    indices_by_signature: dict[tuple, list[int]] = {}
    for index, scenario in enumerate(scenarios):
        indices_by_signature.setdefault(
            scenario.signature(graph.edge_types), []
        ).append(index)
    scenario_groups = list(indices_by_signature.values())
    num_passes = math.ceil(len(scenario_groups) / max_scenarios_per_pass(graph))
    return [scenario_groups[pass_index::num_passes] for pass_index in range(num_passes)]


def unpivot_scores(
    graph: LinkGraph,
    scenarios: Sequence[Scenario],
    state: DataFrame,
    scenario_groups: Sequence[Sequence[int]] | None = None,
    keep: Sequence[str] = ("true_rank",),
) -> DataFrame:
    """Unpivot score columns into rows, emitting column ``i`` once per scenario index in ``scenario_groups[i]``."""
    scenario_groups = scenario_groups or [[i] for i in range(len(scenarios))]
    struct_exprs = [
        f"named_struct('scenario', {scenario_index}, 'score', score_{i}, 'present', `member_{scenario.version}`)"
        for i, scenario in enumerate(scenarios)
        for scenario_index in scenario_groups[i]
    ]
    joined = state.join(
        graph.vertices.repartition(graph.partitions, "id").hint("shuffle_hash"), "id"
    )
    unpivoted = joined.select(
        "id", *keep, expr(f"inline(array({', '.join(struct_exprs)}))")
    )
    return unpivoted.filter("present").select("scenario", "id", "score", *keep)


def compute_link_shares(graph: LinkGraph, scenarios: Sequence[Scenario]) -> PlacedLinks:
    """Add ``share_i``, each link's fraction of its source's total outgoing weight in scenario ``i``."""
    weight_exprs = []
    for scenario in scenarios:
        ratios = ", ".join(
            map(_double_literal, relative_weights(scenario.weights, graph.edge_types))
        )
        weight_exprs.append(f"array({ratios})[type_index] * `{scenario.version}`")
    totals = [expr(f"sum({w}) AS total_{i}") for i, w in enumerate(weight_exprs)]
    if graph.type_counts is None:
        links_with_totals = graph.placed.with_source_totals(*totals)
    else:
        by_source = graph.type_counts.repartition(graph.partitions, "src").groupBy(
            "src"
        )
        links_with_totals = graph.placed.join_sources(by_source.agg(*totals))
    share_exprs = [
        f"coalesce(try_divide({w}, total_{i}), 0D) AS share_{i}"
        for i, w in enumerate(weight_exprs)
    ]
    return links_with_totals.each(lambda links: links.selectExpr("*", *share_exprs))


def link_transitions(graph: LinkGraph, weights: Weights) -> DataFrame:
    """Return ``(src, dst, edge_type, copies, prob)``, where ``prob`` is the transition probability of each copy."""
    links = compute_link_shares(graph, [Scenario(weights)]).rows()
    return links.select(
        "src",
        "dst",
        literal_at(graph.edge_types, "type_index").alias("edge_type"),
        "copies",
        (col("share_0") / col("copies")).alias("prob"),
    )


def propagate(
    graph: LinkGraph,
    scenarios: Sequence[Scenario],
    *,
    start: DataFrame | None = None,
    max_rounds: float = math.inf,
    settled_below: float = 0.0,
    keep_increments: bool = False,
) -> PropagationResult:
    """Propagate increments until convergence or until ``max_rounds`` is reached.

    ``start`` is a state to resume from (see ``PropagationResult``); its increments may be negative and are
    compared by absolute value. The run also converges once all increments are smaller than ``settled_below``.
    """
    if graph.tiled is not None:
        with graph.pinned():
            bands = [to_planner_session(band).persist() for band in graph.tiled.bands]
            try:
                return _propagate_tiled(
                    graph, scenarios, start, max_rounds, settled_below, keep_increments
                )
            finally:
                for band in bands:
                    band.unpersist()
    pending_cols = [f"pending_{i}" for i in range(len(scenarios))]
    with graph.pinned(), _cached(_get_weighted_links(graph, scenarios)) as all_links:
        if start is None:
            start = _build_seed_state(graph, scenarios).withColumn("idle", lit(0))
            reset_probs = [scenario.reset_prob for scenario in scenarios]
            activity = _ActivityStats(
                graph.vertex_count, graph.vertex_count, reset_probs
            )
        else:
            start = materialize(
                start.withColumns(
                    {name: lit(value) for name, value in _TRACKING_DEFAULTS.items()}
                )
            )
            activity = _collect_activity(start, scenarios)
        history = [start.select(lit(0).alias("round_no"), "id", *pending_cols)]
        state, checkpoint, rounds = (
            cut_plan(start.repartition(graph.partitions, "id")),
            None,
            0,
        )
        subgraph_threshold = MAX_ACTIVE_FRACTION * graph.vertex_count

        while (
            remaining_rounds := _estimate_remaining_rounds(
                scenarios, activity, settled_below
            )
        ) and rounds < max_rounds:
            batch_rounds = min(
                remaining_rounds,
                max_rounds - rounds,
                _rounds_per_checkpoint(graph, activity),
            )
            use_subgraph = (
                activity.awake <= subgraph_threshold
                and batch_rounds >= MIN_SUBGRAPH_ROUNDS
            )
            run_batch = (
                partial(_run_subgraph_rounds, graph) if use_subgraph else _run_rounds
            )
            with run_batch(all_links, scenarios, state, batch_rounds) as received:
                next_state = materialize(
                    _apply_messages(state, received, batch_rounds, scenarios)
                )
                next_activity = _collect_activity(next_state, scenarios)
                is_complete = not (use_subgraph and next_activity.woken)
                if is_complete and keep_increments:
                    batch_increments = received.selectExpr(
                        f"int(step) + {rounds} AS round_no", "id", *pending_cols
                    )
                    history.append(materialize(batch_increments))
            if not is_complete:
                delete_checkpoint(next_state)
                subgraph_threshold = activity.awake / 2
                continue
            if checkpoint is not None:
                delete_checkpoint(checkpoint)
            state, checkpoint, activity = next_state, next_state, next_activity
            rounds += activity.last_step

    increments = reduce(DataFrame.union, history) if keep_increments else None
    return PropagationResult(
        state.drop(*_TRACKING_DEFAULTS),
        rounds,
        finished=not remaining_rounds,
        increments=increments,
    )


# Initial values of the per-vertex tracking columns: the last step of the latest batch in which the vertex received
# a message, the number of rounds it has had nothing to send, and whether it was reactivated (inactive before that
# batch but due to send during it).
_TRACKING_DEFAULTS = {"last_step": 0, "idle": 0, "woken": False}


class _ActivityStats(NamedTuple):
    """Sender and active vertex counts, each scenario's largest increment, and the latest batch's last step with
    messages and reactivated vertex count. Tiled runs also forecast upcoming sender counts in ``outlook``.
    """

    senders: int
    awake: int
    largest: list[float]
    last_step: int = 0
    woken: int = 0
    outlook: Sequence[int] = ()


def _propagate_tiled(
    graph: LinkGraph,
    scenarios: Sequence[Scenario],
    start: DataFrame | None,
    max_rounds: float,
    settled_below: float,
    keep_increments: bool,
) -> PropagationResult:
    """Run ``propagate`` on the tiled graph, keeping the state encoded as packets until the last round completes."""
    tiled = graph.tiled
    grid = graph.tiled.grid
    num_scenarios = len(scenarios)
    rules = [scenario.sending(graph.edge_types) for scenario in scenarios]
    pending_cols = [f"pending_{i}" for i in range(num_scenarios)]
    state_cols = {
        SCORES: [f"score_{i}" for i in range(num_scenarios)],
        PENDING: pending_cols,
    }
    if start is None:
        start = _build_seed_state(graph, scenarios)
        reset_probs = [scenario.reset_prob for scenario in scenarios]
        state = tiled.even_packets(reset_probs, list(state_cols))
        activity = _ActivityStats(graph.vertex_count, graph.vertex_count, reset_probs)
    else:
        start = materialize(
            start.withColumns(
                {name: lit(value) for name, value in _TRACKING_DEFAULTS.items()}
            )
        )
        state, activity = cut_plan(
            tiled.packets(start.drop(*_TRACKING_DEFAULTS), state_cols)
        ), _collect_activity(start, scenarios)
    history = [start.select(lit(0).alias("round_no"), "id", *pending_cols)]
    checkpoint = None
    rounds = 0
    subgraph_threshold = MAX_ACTIVE_FRACTION * graph.vertex_count
    packet_history = (
        [state.filter(col("step") == PENDING).withColumn("step", lit(0))]
        if keep_increments
        else []
    )
    final_state_only = (
        max_rounds == math.inf and not settled_below and not keep_increments
    )
    tail_threshold = tail.max_core_size(graph.vertex_count) if final_state_only else 0
    shuffle_budget = min(
        MAX_TILED_VALUES_PER_CHECKPOINT,
        MAX_TILED_VALUES_PER_LINK * max(graph.link_count, MIN_PARTITION_ROWS),
    )

    while (
        remaining_rounds := _estimate_remaining_rounds(
            scenarios, activity, settled_below
        )
    ) and rounds < max_rounds:
        if (
            checkpoint is not None
            and activity.senders <= tail_threshold
            and remaining_rounds >= tail.MIN_ROUNDS
        ):
            if tail_result := tail.converge_on_core(
                tiled, state, rules, all_awake=activity.awake <= tail_threshold
            ):
                delete_checkpoint(checkpoint)
                state, tail_rounds = tail_result
                checkpoint = state
                rounds = rounds + tail_rounds
                remaining_rounds = 0
                break
        elif activity.senders > tail_threshold > 0:
            rounds_to_tail = (
                max(hops, 2)
                for hops, senders in enumerate(activity.outlook, 1)
                if senders <= tail_threshold
            )
            remaining_rounds = min(
                remaining_rounds, next(rounds_to_tail, remaining_rounds)
            )
        num_partial_sums = min(
            graph.vertex_count * grid.rows,
            graph.link_count * activity.senders // graph.vertex_count,
        )
        rounds_in_budget = shuffle_budget // max(
            1, (activity.senders * grid.band_columns + num_partial_sums) * num_scenarios
        )
        batch_rounds = min(
            remaining_rounds,
            max_rounds - rounds,
            MAX_ROUNDS_PER_CHECKPOINT,
            max(1, rounds_in_budget),
        )
        use_subgraph = (
            checkpoint is not None
            and activity.awake <= subgraph_threshold
            and batch_rounds >= MIN_SUBGRAPH_ROUNDS
        )
        links = tiled.of_awake(state) if use_subgraph else tiled
        pending_packets = grid.by_block(
            state.filter(col("step") == PENDING).select(PACKET_SCHEMA.names)
        )
        round_outputs = []
        for step in range(1, batch_rounds + 1):
            pending_packets = links.hop(pending_packets, rules)
            round_outputs.append(pending_packets.selectExpr("*", f"{step} AS step"))
        received = reduce(DataFrame.union, round_outputs)
        batch_increments = (
            [materialize(tiled.summed(received, num_scenarios))]
            if keep_increments
            else []
        )
        next_state = materialize(
            links.add_receipts(
                state, received, batch_rounds, rules, ACTIVE_WINDOW_ROUNDS
            ),
            free_shuffles=True,
        )
        next_activity = _collect_tiled_activity(next_state, num_scenarios)
        if use_subgraph:
            for band in links.bands:
                delete_checkpoint(band)
        if use_subgraph and next_activity.woken:
            for incomplete in (next_state, *batch_increments):
                delete_checkpoint(incomplete)
            subgraph_threshold = activity.awake / 2
            continue
        for packets in batch_increments:
            packet_history.append(packets.withColumn("step", col("step") + rounds))
            history.append(
                tiled.step_rows(packets, pending_cols).selectExpr(
                    f"step + {rounds} AS round_no", "id", *pending_cols
                )
            )
        if checkpoint is not None:
            delete_checkpoint(checkpoint)
        state, checkpoint, activity = next_state, next_state, next_activity
        rounds += activity.last_step

    next_state = materialize(tiled.vertex_rows(state, state_cols), free_shuffles=True)
    if checkpoint is not None:
        delete_checkpoint(checkpoint)
    increments = reduce(DataFrame.union, history) if keep_increments else None
    return PropagationResult(
        next_state,
        rounds,
        finished=not remaining_rounds,
        increments=increments,
        packets=packet_history,
    )


def _collect_tiled_activity(state: DataFrame, scenarios: int) -> _ActivityStats:
    max_increments_sql = ", ".join(f"max(largest[{i}])" for i in range(scenarios))
    forecast_sql = ", ".join(f"sum(outlook[{i}])" for i in range(LOOKAHEAD_HOPS))
    agg_exprs = (
        "sum(senders)",
        "sum(awake)",
        f"array({max_increments_sql})",
        "max(last_step)",
        "sum(woken)",
        f"array({forecast_sql})",
    )
    return _ActivityStats(*state.select("activity.*").selectExpr(*agg_exprs).first())


def _get_weighted_links(graph: LinkGraph, scenarios: Sequence[Scenario]) -> PlacedLinks:
    """Return the links with a positive share in any scenario, with their shares, preserving the graph's link order."""

    def filter_positive_shares(df: DataFrame) -> DataFrame:
        required_cols = [
            name
            for name in df.columns
            if name in ("src", "slice", "dst") or name.startswith("share_")
        ]
        return df.select(required_cols).filter(
            " OR ".join(f"share_{i} > 0" for i in range(len(scenarios)))
        )

    return compute_link_shares(graph, scenarios).each(filter_positive_shares)


def _filter_active_links(links: PlacedLinks, state: DataFrame) -> PlacedLinks:
    """Return the links whose source was recently active.

    Spark estimates an inner join's size as the product of its input sizes, and checkpoints retain the estimate. If the
    links inherited the state's estimate, it would compound every round until its digits alone overwhelmed the planner.
    """
    return links.of_sources(
        state.filter(col("idle") < ACTIVE_WINDOW_ROUNDS).selectExpr("id AS src")
    )


@contextmanager
def _cached(links: PlacedLinks) -> Iterator[PlacedLinks]:
    """Cache the links, preserving their partitioning, and unpersist them on exit."""
    links = links.each(cut_plan)
    links.each(lambda df: to_planner_session(df).persist())
    try:
        yield links
    finally:
        links.each(lambda df: df.unpersist())


@contextmanager
def _run_rounds(
    links: PlacedLinks, scenarios: Sequence[Scenario], held: DataFrame, count: int
) -> Iterator[DataFrame]:
    """Plan ``count`` rounds from the pending increments ``held``, and yield the aggregated messages by ``step``.

    Each round's sums are cached to avoid recomputation, since the next round, its hubs and the caller all read them.
    """
    indices = range(len(scenarios))
    send_conditions = _sending_conditions(scenarios)
    sent_exprs = [
        f"if({send_conditions[i]}, pending_{i} * {_double_literal(scenarios[i].damping)}, 0D) AS sent_{i}"
        for i in indices
    ]
    is_sender = expr(" OR ".join(send_conditions))
    target = expr("dst AS id")
    sender_cols = [expr(column) for column in ("id AS src", *sent_exprs)]
    sums = [expr(f"sum(sent_{i} * share_{i}) AS pending_{i}") for i in indices]

    round_outputs = []
    for step in range(1, count + 1):
        messages = links.join_sources(held.filter(is_sender).select(sender_cols)).rows()
        # Use a string for the step: a number would be inlined in the generated code, forcing a recompile per step.
        held = cut_plan(messages.groupBy(target).agg(expr(f"'{step}' AS step"), *sums))
        to_planner_session(held).persist()
        round_outputs.append(held)
    try:
        yield reduce(DataFrame.union, round_outputs)
    finally:
        # Garbage collection alone would leave the shuffle files on the executors for a long time. Cleanup stops at
        # a cached round, so iterating in reverse visits each round only once.
        for held in reversed(round_outputs):
            held.unpersist().rdd.cleanShuffleDependencies()


@contextmanager
def _run_subgraph_rounds(
    graph: LinkGraph,
    links: PlacedLinks,
    scenarios: Sequence[Scenario],
    state: DataFrame,
    count: int,
) -> Iterator[DataFrame]:
    """Run ``_run_rounds`` on the links of active vertices, using only as many partitions as those links need."""
    with _cached(
        _filter_active_links(links, state)
    ) as active_links, ExitStack() as stack:
        compacted_links, num_partitions = (
            active_links.gathered()
            if graph.partitions > MIN_PARTITIONS
            else (active_links, graph.partitions)
        )
        if num_partitions < graph.partitions:
            with graph.pinned(num_partitions):
                rounds_context = _run_rounds(
                    compacted_links.each(cut_plan),
                    scenarios,
                    state.repartition(num_partitions, "id"),
                    count,
                )
                received = stack.enter_context(rounds_context).repartition(
                    graph.partitions, "id"
                )
        else:
            received = stack.enter_context(
                _run_rounds(active_links, scenarios, state, count)
            )
        yield received


def _build_seed_state(graph: LinkGraph, scenarios: Sequence[Scenario]) -> DataFrame:
    seed_exprs = [
        f"{_double_literal(scenario.reset_prob)} AS {name}_{i}"
        for name in ("score", "pending")
        for i, scenario in enumerate(scenarios)
    ]
    return graph.vertices.selectExpr("id", *seed_exprs)


def _apply_messages(
    state: DataFrame, received: DataFrame, last_step: int, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Merge a batch's messages into the state. ``ready`` is the step, if any, after which a row's vertex could send."""
    indices = range(len(scenarios))
    state_rows = state.selectExpr(
        "id",
        "'0' AS step",
        *[f"score_{i} AS amount_{i}" for i in indices],
        "-idle AS ready",
    )
    message_rows = received.selectExpr(
        "*", f"if({' OR '.join(_sending_conditions(scenarios))}, int(step), NULL)"
    )
    was_inactive = f"count_if(step = '0' AND ready > -{ACTIVE_WINDOW_ROUNDS}) = 0"
    agg_exprs = [
        *[f"sum(amount_{i}) AS score_{i}" for i in indices],
        *[
            f"sum(if(step = '{last_step}', amount_{i}, 0D)) AS pending_{i}"
            for i in indices
        ],
        "max(int(step)) AS last_step",
        f"{last_step} - max(ready) AS idle",
        f"{was_inactive} AND count_if(ready > 0 AND step != '{last_step}') > 0 AS woken",
    ]
    return state_rows.union(message_rows).groupBy("id").agg(*map(expr, agg_exprs))


def _collect_activity(
    state: DataFrame, scenarios: Sequence[Scenario]
) -> _ActivityStats:
    count_exprs = (
        f"count_if({' OR '.join(_sending_conditions(scenarios))})",
        f"count_if(idle < {ACTIVE_WINDOW_ROUNDS})",
    )
    max_increments_sql = ", ".join(
        f"coalesce(max(abs(pending_{i})), 0D)" for i in range(len(scenarios))
    )
    batch_exprs = "coalesce(max(last_step), 0)", "count_if(woken)"
    return _ActivityStats(
        *state.selectExpr(
            *count_exprs, f"array({max_increments_sql})", *batch_exprs
        ).first()
    )


def _estimate_remaining_rounds(
    scenarios: Sequence[Scenario], activity: _ActivityStats, settled_below: float
) -> int:
    """Estimate the rounds until damping alone brings the largest increment below the threshold; 0 if converged."""
    remaining_rounds = 0
    for scenario, increment in zip(scenarios, activity.largest):
        threshold = max(scenario.smallest_sent, settled_below)
        if increment >= threshold:
            decay = min(scenario.damping, 0.99)
            remaining_rounds = max(
                remaining_rounds, 2, 1 + int(math.log(threshold / increment, decay))
            )
    return remaining_rounds


def _rounds_per_checkpoint(graph: LinkGraph, activity: _ActivityStats) -> int:
    estimated_messages = (
        graph.link_count * activity.senders // max(graph.vertex_count, 1)
    )
    values_per_round = estimated_messages * (1 + len(activity.largest))
    return max(
        1,
        min(
            MAX_ROUNDS_PER_CHECKPOINT,
            MAX_VALUES_PER_CHECKPOINT // max(values_per_round, 1),
        ),
    )


def _sending_conditions(scenarios: Sequence[Scenario]) -> list[str]:
    return [
        f"abs(pending_{i}) >= {_double_literal(scenario.smallest_sent)}"
        for i, scenario in enumerate(scenarios)
    ]


def _double_literal(value: float) -> str:
    """Format a SQL double literal; without the suffix it would be parsed as a decimal."""
    return f"{float(value)!r}D"
