"""Shortest-path hop counts, with no depth limit, over undirected edges ``(src_id, dst_id)``.

Chains and trees account for most of a graph's depth, so they are contracted first, as in Miller
and Reif, "Parallel Tree Contraction and Its Application" (1985): leaves are pruned and each chain
becomes one weighted edge. Distances are propagated over the remaining junctions, one weighted edge
per iteration, and then extended to the contracted nodes.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, so
losing an executor costs at most the current iteration. Each edge is stored in both directions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from martwright.operators.components import symmetrize_edges
from martwright.operators.joins import HotKeys, skew_aware_join
from martwright.operators.unions import union_all
from martwright.sizes import shuffle_partitions
from martwright.sources.storage import materialize, materialize_counted


def hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from any source to each reachable bigint ``element_id``.

    Contraction repeats as long as it halves the graph, so the total cost is at most twice that of
    the first round. Contracting a chain takes a number of iterations logarithmic in its length.
    """
    sources = materialize(
        sources.select(col("element_id").cast("bigint")).distinct(), "sources"
    )
    weighted_edges, edge_count = _materialize_shortest_edges(
        symmetrize_edges(edges).selectExpr("*", "1L AS length")
    )
    contracted_paths = []
    prev_edge_count = 2 * edge_count
    while 0 < edge_count <= prev_edge_count / 2:
        paths = _contract_chains(weighted_edges, sources)
        prev_edge_count = edge_count
        paths_to_junctions = paths.filter(col("dst_degree").isNull())
        contracted_paths.append(
            paths_to_junctions.filter(col("src_degree").isNotNull())
        )
        weighted_edges, edge_count = _materialize_shortest_edges(
            paths_to_junctions.filter(col("src_degree").isNull())
        )

    distances = _propagate_distances(weighted_edges, sources)
    for paths in reversed(contracted_paths):
        distances = distances.union(
            materialize(_extend_distances_along_chains(distances, paths), "distances")
        )
    return distances


def _materialize_shortest_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the minimum-``length`` edges per node pair, dropping self-loops."""
    pairs = edges.filter(col("src_id") != col("dst_id")).groupBy("src_id", "dst_id")
    return materialize_counted(pairs.agg(F.min("length").alias("length")), "steps")


def _contract_chains(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend each edge through degree-two nodes until it reaches a junction or a leaf.

    ``src_degree`` and ``dst_degree`` are null at a junction, which is a source or a node with three
    or more neighbors. Each iteration doubles a path by appending its continuation (pointer
    jumping). Paths on a cycle with no junction never terminate, but no source can reach them.
    """
    degrees = (
        edges.groupBy(col("src_id").alias("element_id")).count().filter("count <= 2")
    )
    degrees = materialize(degrees.join(sources, "element_id", "left_anti"), "degrees")
    paths = edges.selectExpr("*", "dst_id AS second", "src_id AS last_but_one")
    for endpoint in ("src", "dst"):
        endpoint_degrees = degrees.toDF(f"{endpoint}_id", f"{endpoint}_degree")
        paths = skew_aware_join(
            paths, endpoint_degrees, f"{endpoint}_id", "left", profile=edges
        )

    is_active = col("dst_degree").eqNullSafe(2)
    completed_paths = []
    prev_active_count = None
    while True:
        paths, active_count = materialize_counted(paths, "walks", is_active)
        completed_paths.append(paths.filter(~is_active))
        if active_count in (0, prev_active_count):
            return union_all(completed_paths)
        paths = paths.filter(is_active)
        prev_active_count = active_count
        next_paths = union_all([*completed_paths, paths]).filter("src_degree = 2")
        next_paths = next_paths.select(
            col("src_id").alias("dst_id"), struct("*").alias("next")
        )
        extended_paths = paths.join(next_paths, "dst_id").filter(
            col("next.second") != col("last_but_one")
        )
        endpoint_updates = {
            name: col("next")[name] for name in ("dst_id", "dst_degree", "last_but_one")
        }
        length = col("length") + col("next.length")
        paths = extended_paths.withColumns(endpoint_updates | {"length": length}).drop(
            "next"
        )


def _propagate_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Relax the frontier's edges until no distance improves (Bellman-Ford).

    The edges are partitioned once, with hot keys salted, so no iteration reshuffles them.
    """
    hot_keys = HotKeys.find(edges, ["src_id"])
    num_partitions = shuffle_partitions(edges.sparkSession)
    join_keys = hot_keys.join_columns
    adjacency = (
        hot_keys.spread(edges)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    distances = sources.selectExpr("element_id", "0L AS hops", "true AS is_new")
    improved = True
    try:
        while improved:
            frontier = distances.filter("is_new").select(
                col("element_id").alias("src_id"), "hops"
            )
            candidates = adjacency.join(hot_keys.copy(frontier), join_keys).selectExpr(
                "dst_id", "hops + length"
            )
            combined = distances.selectExpr("element_id", "hops", "hops AS so_far")
            combined = combined.union(
                candidates.withColumn("so_far", lit(None))
            ).groupBy("element_id")
            is_new = ~F.min("hops").eqNullSafe(F.min("so_far"))
            min_distances = combined.agg(
                F.min("hops").alias("hops"), is_new.alias("is_new")
            )
            distances, improved = materialize_counted(
                min_distances, "known", col("is_new")
            )
        return distances.drop("is_new")
    finally:
        adjacency.unpersist()


def _extend_distances_along_chains(distances: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each contracted node's shortest distance via the junctions its paths lead to."""
    reachable_paths = skew_aware_join(paths, distances.toDF("dst_id", "hops"), "dst_id")
    paths_by_start = reachable_paths.groupBy(col("src_id").alias("element_id"))
    return paths_by_start.agg(F.min(col("hops") + col("length")).alias("hops"))
