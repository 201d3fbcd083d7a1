"""Graphs derived from order data, and their rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from rankloom.errors import NotEnoughLabelsError
from rankloom.functions.columns import literal_at
from rankloom.functions.weights import Weights
from rankloom.learning.search import SearchOptions, learn_weights
from rankloom.learning.validation import planted_agreement
from rankloom.operators.graph import collapse_edges, usable_edges
from rankloom.operators.layout import prepare_graph
from rankloom.operators.lineage import materialize
from rankloom.operators.ordering import with_positions
from rankloom.operators.pagerank import Scenario, pagerank, propagate
from rankloom.operators.sequences import with_next_value
from rankloom.operators.skew import lookup_join
from rankloom.plans.inputs import create_scratch_store
from rankloom.sources.tables import collect_at_most, read_table, create_small_df

RETURN_FLAG_WEIGHTS = {"A": 0.6, "N": 0.3, "R": 0.1}
LINE_STATUS_WEIGHTS = {"F": 0.8, "O": 0.2}
SUPPLY_WEIGHTS = {"buys": 0.6, "returns_to": 0.3, "supplied_by": 0.1}
ENTITY_KEYS = {"customer": "c_custkey", "part": "p_partkey", "supplier": "s_suppkey"}
MAX_TYPES = 100_000


def basket_part_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank parts in a graph that links each order line to the next, using the return flag as the edge type."""
    lines = read_table(spark, folder, "lineitem").selectExpr(
        "l_orderkey",
        "l_linenumber",
        "bigint(l_partkey) AS src",
        "l_returnflag AS edge_type",
    )
    sort_order = [
        asc_nulls_last(column) for column in ("l_linenumber", "src", "edge_type")
    ]
    edges = with_next_value(
        lines.filter(col("src").isNotNull()), "l_orderkey", sort_order, "src", "dst"
    )
    parts = read_table(spark, folder, "part").selectExpr("bigint(p_partkey) AS id")
    return _rank_vertices(edges, parts, RETURN_FLAG_WEIGHTS)


def learn_many_type_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate recovery of tens of synthetic ground-truth weights, using the buyer's nation as the edge type."""
    lines = read_table(spark, folder, "lineitem").selectExpr(
        "l_orderkey", "l_linenumber", "bigint(l_partkey) AS src"
    )
    sort_order = [asc_nulls_last("l_linenumber"), asc("src")]
    pairs = with_next_value(
        lines.dropna(subset="src"), "l_orderkey", sort_order, "src", "dst"
    ).dropna(subset="dst")
    customers = read_table(spark, folder, "customer").selectExpr(
        "c_custkey AS o_custkey", "c_nationkey AS nation"
    )
    buyers = materialize(
        lookup_join(
            _read_orders(spark, folder), customers.dropna(), ["o_custkey"]
        ).drop("o_custkey")
    )
    edges = materialize(
        lookup_join(pairs, buyers, ["l_orderkey"]).select("src", "dst", "nation")
    )

    counts = sorted(
        collect_at_most(edges.groupBy("nation").count(), MAX_TYPES, "edge types")
    )
    num_types = len(counts)
    normalizer = len(counts) * (len(counts) + 1) / 2
    if not num_types:
        raise NotEnoughLabelsError("no order links two parts")
    true_weights = {
        str(nation): index / normalizer for index, (nation, _) in enumerate(counts, 1)
    }
    graph = prepare_graph(
        edges.withColumn("edge_type", col("nation").cast("string")), None, true_weights
    )
    model = learn_weights(
        planted_agreement(graph, true_weights),
        options=SearchOptions.for_types(num_types),
    )
    model.save(create_scratch_store(spark, "model"))

    correlations = model.start_spearman, model.final_spearman
    rows = [
        (
            nation,
            n,
            true_weights[str(nation)],
            model.weights[str(nation)],
            *correlations,
        )
        for nation, n in counts
    ]
    schema = "edge_type bigint, edges bigint, planted_weight double, weight double"
    return create_small_df(
        spark, rows, f"{schema}, start_spearman double, final_spearman double"
    )


def trade_nation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank nations using order lines as edges from the buyer's nation to the supplier's, typed by line status."""
    suppliers = read_table(spark, folder, "supplier").selectExpr(
        "s_suppkey AS l_suppkey", "bigint(s_nationkey) AS dst"
    )
    customers = read_table(spark, folder, "customer").selectExpr(
        "c_custkey AS o_custkey", "bigint(c_nationkey) AS src"
    )
    buyers = lookup_join(_read_orders(spark, folder), customers, ["o_custkey"])
    # Pre-aggregate each order by nation and status so that large orders do not skew the join with buyers.
    sales = (
        lookup_join(read_table(spark, folder, "lineitem"), suppliers, ["l_suppkey"])
        .groupBy("l_orderkey", "dst", col("l_linestatus").alias("edge_type"))
        .agg(count("*").alias("copies"))
    )
    edges = collapse_edges(sales.join(buyers, "l_orderkey"))
    nations = read_table(spark, folder, "nation").selectExpr(
        "bigint(n_nationkey) AS id", "n_name"
    )
    ranking = _rank_vertices(edges, nations, LINE_STATUS_WEIGHTS)
    return ranking.join(nations, "id", "left").select(
        "id", "n_name", "score", "position"
    )


def supply_network_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers, parts and suppliers in one graph of purchases, returns and supplies; rank within each kind."""
    lines = lookup_join(
        read_table(spark, folder, "lineitem"),
        _read_orders(spark, folder),
        ["l_orderkey"],
        "left",
    )
    customer = _entity_id("customer", "o_custkey")
    part = _entity_id("part", "l_partkey")
    supplier = _entity_id("supplier", "l_suppkey")
    edges = array(
        _edge_struct(customer, part, "buys"),
        _edge_struct(
            customer, when(col("l_returnflag") == "R", supplier), "returns_to"
        ),
        _edge_struct(part, supplier, "supplied_by"),
    )
    vertex_dfs = [
        read_table(spark, folder, kind).select(_entity_id(kind, key).alias("id"))
        for kind, key in ENTITY_KEYS.items()
    ]
    graph = prepare_graph(
        lines.select(inline(edges)), reduce(DataFrame.union, vertex_dfs), SUPPLY_WEIGHTS
    )
    state = propagate(graph, [Scenario(SUPPLY_WEIGHTS)]).state
    ranking = with_positions(
        state.selectExpr("id.kind AS kind", "id.key AS id", "score_0 AS score"),
        ["kind"],
    )
    return ranking.select(
        literal_at(ENTITY_KEYS, "kind").alias("kind"),
        col("id").alias("entity_key"),
        "score",
        "position",
    )


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "orders").selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )


def _rank_vertices(
    edges: DataFrame, vertices: DataFrame, weights: Weights
) -> DataFrame:
    graph = prepare_graph(usable_edges(edges, weights), vertices, weights)
    return with_positions(pagerank(graph, weights).select("id", "score"))


def _entity_id(kind: str, key: str) -> Column:
    """Build a composite vertex id that avoids key collisions across entity kinds; null if the key is null."""
    vertex = struct(
        lit(list(ENTITY_KEYS).index(kind)).alias("kind"),
        col(key).cast("bigint").alias("key"),
    )
    return when(col(key).isNotNull(), vertex)


def _edge_struct(src: Column, dst: Column, edge_type: str) -> Column:
    return struct(src.alias("src"), dst.alias("dst"), lit(edge_type).alias("edge_type"))
