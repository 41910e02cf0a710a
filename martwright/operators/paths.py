"""Match two edge-disjoint three-edge paths without enumerating pairs of paths.

Paths are expanded backwards from their targets. Two techniques keep the cost linear in the edges:

* A match uses six edges, so each node needs only enough path suffixes to avoid the edges used by
  the rest of the match. Additional suffixes can be pruned without changing the result.
* The number of disjoint pairs is computed from per-path counts by inclusion-exclusion.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, sort_array, when

from martwright.operators.graph import PropertyGraph
from martwright.operators.joins import skew_aware_join
from martwright.operators.ranking import first_per_group
from martwright.operators.unions import union_labelled
from martwright.sources.storage import materialize, measured

# A match has five other edges, so keeping six last edges per node leaves at least one unused.
_LAST_EDGES_PER_NODE = 6
# A match has four edges outside a two-edge suffix, so five middle edges per last edge are enough.
_MIDDLE_EDGES_PER_LAST = 5
# Each of those four edges then appears in at most 6 + 5 of a node's suffixes.
_ENDINGS_PER_NODE = 4 * (_LAST_EDGES_PER_NODE + _MIDDLE_EDGES_PER_LAST) + 1


def find_nodes_reaching_both(
    graph: PropertyGraph,
    start_nodes: DataFrame,
    first_targets: DataFrame,
    second_targets: DataFrame,
) -> DataFrame:
    """Return the ``start_nodes`` with edge-disjoint directed three-edge paths to both target sets.

    Edge types and intermediate nodes are unconstrained, and parallel edges count as distinct.
    """
    target_sets = {"first": first_targets, "second": second_targets}
    targets = union_labelled(
        {label: df.select("element_id") for label, df in target_sets.items()}, "goal"
    )
    paths = _three_edge_paths(graph, measured(targets, "goals"))
    return start_nodes.join(_starts_of_disjoint_paths(paths), "element_id", "left_semi")


def _three_edge_paths(graph: PropertyGraph, targets: DataFrame) -> DataFrame:
    edges = graph.edges.select("element_id", "src_id", "dst_id")

    def prepend_edge(
        hop_edges: DataFrame, edge_column: str, paths: DataFrame
    ) -> DataFrame:
        hop_edges = hop_edges.withColumnRenamed("element_id", edge_column)
        paths = paths.withColumnRenamed("src_id", "dst_id")
        return skew_aware_join(hop_edges, paths, "dst_id", profile=edges).drop("dst_id")

    def filter_valid_sources(paths: DataFrame) -> DataFrame:
        return paths.join(graph.nodes.select("element_id").toDF("src_id"), "src_id")

    last_edges = prepend_edge(
        edges, "last", targets.withColumnRenamed("element_id", "src_id")
    )
    last_edges = first_per_group(
        last_edges, ["src_id", "goal"], ["last"], _LAST_EDGES_PER_NODE
    )

    suffixes = prepend_edge(edges, "middle", filter_valid_sources(last_edges)).filter(
        "middle != last"
    )
    last_edge_key = ["src_id", "goal", "last"]
    suffixes = first_per_group(
        suffixes, last_edge_key, ["middle"], _MIDDLE_EDGES_PER_LAST
    )
    suffixes = first_per_group(
        suffixes, ["src_id", "goal"], ["middle", "last"], _ENDINGS_PER_NODE
    )
    suffixes = materialize(filter_valid_sources(suffixes), "path-endings")

    return prepend_edge(edges, "opening", suffixes).filter(
        "opening NOT IN (middle, last)"
    )


def _starts_of_disjoint_paths(paths: DataFrame) -> DataFrame:
    """Return the nodes with an edge-disjoint pair of paths to the first and second target sets.

    The number of disjoint pairs is the sum, over all edge sets S, of (-1)^|S| times the counts of
    first paths and of second paths containing S. Each path has only eight edge subsets.
    """
    with_edges = paths.withColumn(
        "edges", sort_array(array("opening", "middle", "last"))
    )
    subsets = [
        array(*(col("edges")[index] for index in indices))
        for size in range(4)
        for indices in combinations(range(3), size)
    ]
    sign = when(F.size("shared").isin(0, 2), 1).otherwise(-1)
    return (
        with_edges.select("src_id", "goal", explode(array(*subsets)).alias("shared"))
        .groupBy("src_id", "shared")
        .agg(
            count_if(col("goal") == "first").alias("firsts"),
            count_if(col("goal") == "second").alias("seconds"),
        )
        .filter("firsts > 0 AND seconds > 0")
        .groupBy(col("src_id").alias("element_id"))
        .agg(
            F.sum(sign * col("firsts").cast("decimal(19,0)") * col("seconds")).alias(
                "pairs"
            )
        )
        .filter("pairs > 0")
    )
