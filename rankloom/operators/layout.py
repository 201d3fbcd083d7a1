"""Partition a graph for ranking. The layout does not depend on weights, so it is reused throughout a fit."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from rankloom.functions.columns import any_of, look_up, literal_at, sum_or_zero
from rankloom.operators.bulk import PartitionedLinks, deal_links
from rankloom.operators.graph import (
    edge_multiplicity,
    fail_on_unweighted_type,
    has_both_ends,
    vertex_rows,
)
from rankloom.operators.lineage import (
    cut_plan,
    materialize,
    planned_in,
    temporary_checkpoints,
)
from rankloom.operators.tiles import (
    TiledLinks,
    as_sources,
    index_vertices,
    plan_grid,
    tile_links,
)
from rankloom.session import child_session

# Links and vertices per partition: enough to amortize task overhead, few enough for an in-memory hash table.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 2_000_000
MIN_PARTITIONS = 2

# A hub is a source with more links than an average partition. It is salted into slices of this fraction of a partition.
# Slices are hash-partitioned, so many small ones are needed to balance the partitions.
HUB_SLICE_SHARE = 1 / 100

# With at least this many links, packing them into tiles pays off within a single ranking.
MIN_TILED_LINKS = 1_000_000


@dataclass(frozen=True, eq=False)
class PlacedLinks:
    """Links partitioned by source, so that joins on ``src`` do not shuffle them.

    ``ordinary`` is partitioned by ``src``. Hub links are stored separately in ``sliced``, partitioned by ``src`` and
    the salt ``slice``. ``slices`` is an expression for the number of slices of a ``src``; it is null except for hubs.
    """

    ordinary: DataFrame
    sliced: DataFrame | None = None
    slices: Column | None = None

    def rows(self) -> DataFrame:
        """Return all links as one DataFrame."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(self.sliced.drop("slice"))
        )

    def each(self, func: Callable[[DataFrame], DataFrame]) -> PlacedLinks:
        """Apply a transformation to both DataFrames. It must preserve their partitioning."""
        return PlacedLinks(
            func(self.ordinary),
            None if self.sliced is None else func(self.sliced),
            self.slices,
        )

    def join_sources(self, sources: DataFrame) -> PlacedLinks:
        """Join ``sources``, which has one row per ``src``.

        Only the few hub rows are shuffled again, replicated to each of their slices.
        """
        return self._joined(lambda _: sources)

    def of_sources(self, sources: DataFrame) -> PlacedLinks:
        """Filter to the links whose ``src`` is in ``sources``."""
        return self._joined(lambda _: sources, "left_semi")

    def with_source_totals(self, *aggregates: Column) -> PlacedLinks:
        """Compute aggregates per source and join them back to each link."""
        return self._joined(lambda links: links.groupBy("src").agg(*aggregates))

    def gathered(self) -> tuple[PlacedLinks, int]:
        """Repartition the links to suit their row count, and return them with the number of partitions.

        Hubs that still have links keep their slices.
        """
        is_sliced = lit(False) if self.sliced is None else self.slices.isNotNull()
        with temporary_checkpoints():
            link_count, hub_link_count = materialize(
                self.rows().agg(count("*"), count_if(is_sliced))
            ).first()
        partitions = partition_count(self.ordinary.sparkSession, link_count)
        sliced = (
            self.sliced.repartition(partitions, "src", "slice")
            if hub_link_count
            else None
        )
        return (
            PlacedLinks(
                self.ordinary.repartition(partitions, "src"), sliced, self.slices
            ),
            partitions,
        )

    def _joined(
        self, get_sources: Callable[[DataFrame], DataFrame], how: str = "inner"
    ) -> PlacedLinks:
        ordinary = self.ordinary.join(
            get_sources(self.ordinary).hint("shuffle_hash"), "src", how
        )
        if self.sliced is None:
            return PlacedLinks(ordinary)
        hubs = get_sources(self.sliced).withColumn(
            "slice", explode(sequence(lit(0), self.slices - 1))
        )
        return PlacedLinks(
            ordinary,
            self.sliced.join(hubs.hint("shuffle_hash"), ["src", "slice"], how),
            self.slices,
        )


@dataclass(frozen=True, eq=False)
class LinkGraph:
    """A graph with parallel edges aggregated into links, partitioned by source and checkpointed to shared storage.

    ``vertices`` has ``id``, ``true_rank``, ``in_degree``, ``out_degree`` and a ``member_<version>`` flag
    per version; the degrees refer to the first version. A link has ``src``, ``dst``, ``type_index`` and an
    edge count per version. ``type_counts`` holds the counts summed by source and type, if precomputed.
    A large graph also has ``tiled`` links, which are used for ranking. If the links were partitioned directly by tile
    (``dealt``), they are partitioned by source lazily, on first access to ``placed``.
    """

    vertices: DataFrame
    place: Callable[[], PlacedLinks]
    edge_types: tuple[str, ...]
    partitions: int
    vertex_count: int
    labelled_count: int
    link_count: int
    planner: SparkSession
    type_counts: DataFrame | None = None
    tiled: TiledLinks | None = None
    dealt: PartitionedLinks | None = None

    @property
    def spark(self) -> SparkSession:
        return self.vertices.sparkSession

    @property
    def placed(self) -> PlacedLinks:
        return self.place()

    @property
    def links(self) -> DataFrame:
        return (self.dealt or self.placed).rows()

    def labelled(self) -> DataFrame:
        """Return ``(id, true_rank)`` for the vertices that have a true rank."""
        return self.vertices.filter(col("true_rank").isNotNull()).select(
            "id", "true_rank"
        )

    def relabelled(self, labels: DataFrame) -> LinkGraph:
        """Return a copy with ``true_rank`` taken from ``labels`` (one row per ``id``). Unknown ids are ignored."""
        labels = labels.select("id", "true_rank").hint("merge")
        vertices = materialize(
            self.vertices.drop("true_rank").join(labels, "id", "left")
        )
        return replace(
            self,
            vertices=vertices,
            labelled_count=vertices.agg(count("true_rank")).first()[0],
        )

    def with_common_vertices(self) -> LinkGraph:
        """Return a copy in which every vertex belongs to every version, isolated in those where it has no edges."""
        member_cols = [
            name for name in self.vertices.columns if name.startswith("member_")
        ]
        return replace(
            self,
            vertices=self.vertices.withColumns(dict.fromkeys(member_cols, lit(True))),
        )

    def fingerprint(self) -> int:
        """Return a checksum of the links, vertices and labels, to check that saved results belong to this graph."""
        links = self.links.withColumn(
            "type_index", literal_at(self.edge_types, "type_index")
        )
        hashes = links.select(xxhash64("*").alias("hash")).union(
            self.vertices.select(xxhash64("id", "true_rank"))
        )
        return materialize(hashes.agg(bit_xor("hash"))).first()[0] or 0

    def pinned(self, partitions: int | None = None) -> AbstractContextManager[None]:
        """Return a context manager that plans checkpoints so that joins do not shuffle the links.

        Pass ``partitions`` if the links were repartitioned to a different partition count than the graph's.
        """
        return planned_in(
            self.planner
            if partitions is None
            else _create_planner_session(self.spark, partitions)
        )


def prepare_graph(
    edges: DataFrame,
    vertices: DataFrame | None,
    edge_types: Iterable[str],
    versions: Sequence[str] = ("copies",),
    collapsed: bool = False,
) -> LinkGraph:
    """Build a graph layout that can be reused across rankings.

    The graph's vertices are the endpoints of ``edges`` and the ids in ``vertices``, whose ``true_rank`` is optional.
    Ids may be of any sortable type. An edge whose type is not in ``edge_types`` raises an error; use
    ``usable_edges`` to filter such edges out.

    ``versions`` names the edge count columns of ``edges``, so that variants of a graph, such as weekly
    snapshots, can share one layout. Counts may be negative to offset other rows: they are summed per link,
    and negative totals are clamped to 0. If the edges are already aggregated to one row each with positive
    counts, set ``collapsed`` to avoid a shuffle.
    """
    edge_types = tuple(edge_types)
    links = cut_plan(_index_edge_types(edges, edge_types, versions))
    listed = _listed_vertex_rows(vertices)
    if partitioned := _try_bulk_partition(links, listed, len(edge_types), versions):
        if partitioned.count() >= MIN_TILED_LINKS:
            return _graph_from_partitioned_links(partitioned, listed, edge_types)
        links = partitioned.rows()
    elif not collapsed:
        links = cut_plan(_collapse(links, versions))
    return _build_graph_layout(
        links, _describe_vertices(links, listed, versions), edge_types, versions
    )


def restore_graph(
    links: DataFrame, vertices: DataFrame, edge_types: Iterable[str]
) -> LinkGraph:
    """Build a graph layout from aggregated edges and their ``vertices_with_degree_stats``, reusing their counts."""
    edge_types = tuple(edge_types)
    stats = vertices.select(
        "id",
        "true_rank",
        "out_links",
        "in_degree",
        "out_degree",
        expr("true AS member_copies"),
    )
    profiles = vertices.select(col("id").alias("src"), inline("profile"))
    type_counts = profiles.select(
        "src", _type_index(edge_types), col("n").alias("copies")
    )
    links = _index_edge_types(links, edge_types, ["copies"])
    if partitioned := _try_bulk_partition(
        links, stats, len(edge_types), ["copies"], counted=True
    ):
        return _graph_from_partitioned_links(
            partitioned, materialize(stats), edge_types, type_counts
        )
    return _build_graph_layout(links, stats, edge_types, ["copies"], type_counts)


def partition_count(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for narrow rows: a multiple of the cluster's core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    full_wave_partitions = cores * math.ceil(rows / (MAX_PARTITION_ROWS * cores))
    return max(
        MIN_PARTITIONS, min(full_wave_partitions, math.ceil(rows / MIN_PARTITION_ROWS))
    )


def _try_bulk_partition(
    links: DataFrame,
    listed: DataFrame | None,
    types: int,
    versions: Sequence[str],
    counted: bool = False,
) -> PartitionedLinks | None:
    """Partition links directly by tile, or return None if the graph is not eligible.

    Ids and counts must be integers, any ranks must be doubles, and the graph must be potentially large enough to tile.
    """
    endpoints = links.select(posexplode(array("src", "dst")).alias("end", "id"))
    if listed is not None:
        endpoints = endpoints.unionByName(listed.select("id"), allowMissingColumns=True)
        if listed.schema["true_rank"].dataType != DoubleType():
            return None
    spark = links.sparkSession
    id_type = endpoints.schema["id"].dataType
    if not all(
        isinstance(dtype, IntegralType)
        for dtype in (id_type, *(field.dataType for field in links.schema))
    ):
        return None
    with temporary_checkpoints():
        num_rows, num_ids = materialize(
            endpoints.agg(count_if(col("end") == 0), approx_count_distinct("id"))
        ).first()
    if min(num_rows, num_ids * num_ids * types) < MIN_TILED_LINKS:
        return None
    grid = plan_grid(
        num_ids,
        num_rows,
        partition_count(spark, num_rows + num_ids),
        spark.sparkContext.defaultParallelism,
    )
    with planned_in(_create_planner_session(spark, grid.rows * grid.columns)):
        return deal_links(links, grid, versions, id_type, counted)


def _graph_from_partitioned_links(
    dealt: PartitionedLinks,
    listed: DataFrame | None,
    edge_types: tuple[str, ...],
    type_counts: DataFrame | None = None,
) -> LinkGraph:
    with planned_in(
        _create_planner_session(
            dealt.pieces.sparkSession, dealt.grid.rows * dealt.grid.columns
        )
    ):
        tiled, vertex_stats = dealt.tiled(listed, type_counts)
    return replace(
        _build_lazy_graph(dealt.rows(), vertex_stats, edge_types, type_counts),
        tiled=tiled,
        dealt=dealt,
    )


def _build_graph_layout(
    links: DataFrame,
    vertex_stats: DataFrame,
    edge_types: tuple[str, ...],
    versions: Sequence[str],
    type_counts: DataFrame | None = None,
) -> LinkGraph:
    graph = _build_lazy_graph(links, materialize(vertex_stats), edge_types, type_counts)
    graph.place()
    return (
        replace(graph, tiled=_build_tiled_links(graph, versions))
        if graph.link_count >= MIN_TILED_LINKS
        else graph
    )


def _build_lazy_graph(
    links: DataFrame,
    known: DataFrame,
    edge_types: tuple[str, ...],
    type_counts: DataFrame | None,
) -> LinkGraph:
    """Build a graph that partitions its links by source on first access.

    The links' checkpoint has the same lifetime as the graph's own, regardless of when it is written.
    """
    links = _cast_link_ids(links, known.schema["id"].dataType)
    vertex_count, labelled_count, link_count, max_out_links = known.agg(
        count("*"),
        count("true_rank"),
        sum_or_zero("out_links"),
        coalesce(F.max("out_links"), lit(0)),
    ).first()

    partitions = partition_count(links.sparkSession, link_count + vertex_count)
    planner = _create_planner_session(links.sparkSession, partitions)
    hub_threshold = max(link_count / partitions, MIN_PARTITION_ROWS)
    partition_links = cache(
        partial(
            copy_context().run,
            _partition_by_source,
            links,
            known,
            planner,
            partitions,
            hub_threshold,
            max_out_links,
        )
    )
    counts = vertex_count, labelled_count, link_count
    return LinkGraph(
        known.drop("out_links"),
        partition_links,
        edge_types,
        partitions,
        *counts,
        planner,
        type_counts,
    )


def _partition_by_source(
    links: DataFrame,
    known: DataFrame,
    planner: SparkSession,
    partitions: int,
    hub_links: float,
    widest: int,
) -> PlacedLinks:
    placed = PlacedLinks(links.repartition(partitions, "src"))
    if widest > hub_links:
        slices = _hub_slice_counts(known, hub_links)
        sliced = links.filter(slices.isNotNull()).withColumn(
            "slice", pmod(xxhash64("dst", "type_index"), slices)
        )
        ordinary = links.filter(slices.isNull()).repartition(partitions, "src")
        placed = PlacedLinks(
            ordinary, sliced.repartition(partitions, "src", "slice"), slices
        )
    with planned_in(planner):
        return _stored(placed)


def _build_tiled_links(graph: LinkGraph, versions: Sequence[str]) -> TiledLinks:
    max_in_degree = graph.vertices.agg(F.max("in_degree")).first()[0]
    with graph.pinned():
        grid, vertex_index = index_vertices(
            graph.vertices, graph.vertex_count, graph.link_count, graph.partitions
        )
        sources = as_sources(vertex_index)
        if (counts := graph.type_counts) is None:
            sums = [F.sum(version).alias(version) for version in versions]
            counts = graph.placed.each(
                lambda df: df.groupBy("src", "type_index").agg(*sums)
            ).rows()
        links, counts = graph.placed.join_sources(sources).rows(), counts.join(
            sources.hint("shuffle_hash"), "src"
        )
        return tile_links(grid, vertex_index, links, counts, versions, max_in_degree)


def _stored(placed: PlacedLinks) -> PlacedLinks:
    """Sort the links by target within each partition, checkpoint them and delete the upstream shuffle files.

    The sort lets each iteration's map-side aggregation process one target at a time, and each partition emits one row
    per target regardless of its in-degree. Sorting here avoids sorting much wider rows in every ranking.
    """
    placed = placed.each(lambda df: df.sortWithinPartitions("dst"))
    sliced = None if placed.sliced is None else materialize(placed.sliced)
    return PlacedLinks(
        materialize(placed.ordinary, free_shuffles=True), sliced, placed.slices
    )


def _type_index(edge_types: Sequence[str]) -> Column:
    position = array_position(lit(list(edge_types)), col("edge_type"))
    return (
        when(position > 0, position - 1)
        .otherwise(fail_on_unweighted_type())
        .cast("int")
        .alias("type_index")
    )


def _index_edge_types(
    edges: DataFrame, edge_types: Sequence[str], versions: Sequence[str]
) -> DataFrame:
    with_copies = edges.withColumn("copies", edge_multiplicity(edges))
    return with_copies.filter(has_both_ends()).select(
        "src", "dst", _type_index(edge_types), *versions
    )


def _collapse(edges: DataFrame, versions: Sequence[str]) -> DataFrame:
    return (
        edges.groupBy("src", "dst", "type_index")
        .agg(*[greatest(F.sum(version), lit(0)).alias(version) for version in versions])
        .filter(any_of(col(version) > 0 for version in versions))
    )


def _listed_vertex_rows(vertices: DataFrame | None) -> DataFrame | None:
    if vertices is None:
        return None
    if "true_rank" not in vertices.columns:
        vertices = vertices.withColumn("true_rank", lit(None).cast("double"))
    return vertex_rows(vertices)


def _describe_vertices(
    links: DataFrame, listed: DataFrame | None, versions: Sequence[str]
) -> DataFrame:
    def when_endpoint(position: int, value: Column) -> Column:
        return when(col("end") == position, value)

    copies = col(versions[0])
    occurrences = links.select(
        *versions, posexplode(array("src", "dst")).alias("end", "id")
    ).select(
        "id",
        lit(None).cast("double").alias("true_rank"),
        when_endpoint(0, lit(1)).alias("out_links"),
        when_endpoint(0, copies).alias("out_degree"),
        when_endpoint(1, copies).alias("in_degree"),
        *[(col(version) > 0).alias(f"member_{version}") for version in versions],
    )
    if listed is not None:
        listed = listed.withColumns(
            {f"member_{version}": lit(True) for version in versions}
        )
        occurrences = occurrences.unionByName(listed, allowMissingColumns=True)
    return occurrences.groupBy("id").agg(
        F.min("true_rank").alias("true_rank"),
        *[
            sum_or_zero(degree).alias(degree)
            for degree in ("out_links", "in_degree", "out_degree")
        ],
        *[
            bool_or(f"member_{version}").alias(f"member_{version}")
            for version in versions
        ],
    )


def _cast_link_ids(links: DataFrame, id_type: DataType) -> DataFrame:
    """Cast ``src`` and ``dst`` to the vertex id type, since hash-partitioned join keys must have the same type.

    Columns that already match are skipped: a redundant cast makes a checkpoint lose its partitioning.
    """
    cols_to_cast = [
        name
        for name in ("src", "dst")
        if links.schema[name].dataType.simpleString() != id_type.simpleString()
    ]
    return links.withColumns({name: col(name).cast(id_type) for name in cols_to_cast})


def _hub_slice_counts(vertices: DataFrame, hub_links: float) -> Column:
    """Return an expression for the slice count of each ``src`` with more than ``hub_links`` links, otherwise null.

    Each hub has more links than an average partition, so there are fewer hubs than partitions. Hubs are looked
    up by the hash of their id, which works for any id type; a collision only causes unnecessary salting.
    """
    slices = ceil(col("out_links") / (hub_links * HUB_SLICE_SHARE))
    slices_by_hash = dict(
        vertices.filter(col("out_links") > hub_links)
        .select(xxhash64("id"), slices)
        .collect()
    )
    src_hash = xxhash64("src")
    return when(src_hash.isin(list(slices_by_hash)), look_up(slices_by_hash, src_hash))


def _create_planner_session(spark: SparkSession, partitions: int) -> SparkSession:
    return child_session(
        spark,
        {
            # Adaptive plans lose their partitioning at a checkpoint, which would shuffle the links every iteration.
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
            # Size estimates are unreliable in iterative plans, so disable automatic broadcast joins.
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Every iteration has the same plan: reuse the generated code and skip filter inference.
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.constraintPropagation.enabled": "false",
            # Sparse ids and probabilities compress poorly, and the cache is read every iteration.
            "spark.sql.inMemoryColumnarStorage.compressed": "false",
        },
    )
