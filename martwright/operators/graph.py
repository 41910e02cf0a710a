"""Property graphs stored as node and edge tables, with join-based fixed-length pattern matching.

Build a pattern edge by edge, ideally starting from its most selective node::

    graph.edges_from(host, "HOSTS").entering(listings, listing_name="node_name").rows
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
)

from martwright.operators.joins import skew_aware_join, prefilter_lookup
from martwright.operators.ranking import seeded_sample, random_draws
from martwright.operators.unions import union_all
from martwright.sizes import bounded_scans, fits_broadcast, estimate_task_count
from martwright.sources.storage import materialize, materialize_counted, measured
from martwright.sources.warehouse import Layer

# Oversampling factor for random edges, to compensate for dangling edges that get filtered out.
_CANDIDATES_PER_DRAW = 4


@dataclass(frozen=True)
class EdgeMatch:
    """A partial match: ``rows`` holds the ``candidates`` edges that pass every endpoint filter.

    Each filter is a skew-aware join that spreads a supernode's edges over many bounded-size tasks.
    """

    rows: DataFrame
    candidates: DataFrame

    def leaving(self, nodes: DataFrame, **properties: str) -> "EdgeMatch":
        """Keep the edges whose source is in ``nodes``, adding its aliased properties."""
        return self._joined(
            "src_id", nodes, "inner" if properties else "left_semi", properties
        )

    def entering(self, nodes: DataFrame, **properties: str) -> "EdgeMatch":
        """Keep the edges whose destination is in ``nodes``, adding its aliased properties."""
        return self._joined(
            "dst_id", nodes, "inner" if properties else "left_semi", properties
        )

    def between(self, nodes: DataFrame) -> "EdgeMatch":
        """Keep the edges with both endpoints in ``nodes``."""
        return self.leaving(nodes).entering(nodes)

    def avoiding(self, nodes: DataFrame) -> "EdgeMatch":
        """Keep the edges with neither endpoint in ``nodes``."""
        src_filtered = self._joined("src_id", nodes, "left_anti", {})
        return src_filtered._joined("dst_id", nodes, "left_anti", {})

    def measured(self) -> "EdgeMatch":
        """Return the same match with size statistics for planning downstream joins."""
        matched_edges = measured(self.rows, "matched-edges")
        return EdgeMatch(matched_edges, matched_edges)

    def _joined(
        self, join_key: str, nodes: DataFrame, how: str, properties: Mapping[str, str]
    ) -> "EdgeMatch":
        columns = (col(column).alias(name) for name, column in properties.items())
        lookup = nodes.select(col("element_id").alias(join_key), *columns)
        matched_edges = skew_aware_join(
            self.rows, lookup, join_key, how, profile=self.candidates, bounded=True
        )
        return EdgeMatch(matched_edges, self.candidates)


@dataclass(frozen=True)
class PropertyGraph:
    """A directed multigraph. Any additional columns in the two tables are properties.

    ``nodes`` has a unique ``element_id`` and an array of ``node_labels``. ``edges`` has a unique
    ``element_id``, the endpoints ``src_id`` and ``dst_id``, and an ``edge_type``.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def load(cls, layer: Layer) -> "PropertyGraph":
        """Load the graph stored in a layer."""
        return cls(layer["nodes"], layer["edges"])

    def store(self, layer: Layer) -> "PropertyGraph":
        """Overwrite the layer's graph with this one, and return the stored graph.

        Edges are truncated first and written last, so an interruption leaves no dangling edges.
        """
        if "edges" in layer:
            layer.replace("edges", self.edges.limit(0))
        nodes = layer.replace("nodes", self.nodes)
        return PropertyGraph(nodes, layer.replace("edges", self.edges))

    def labelled(self, label: str, **properties) -> DataFrame:
        """Return the nodes whose labels include ``label`` and whose given properties match."""
        nodes = self.nodes.filter(has_label(label))
        for name, value in properties.items():
            nodes = nodes.filter(col(name) == value)
        return nodes

    def match(self, *edge_types: str) -> EdgeMatch:
        """Start a pattern with the endpoints of every edge of the given types."""
        endpoints = self.edges.filter(col("edge_type").isin(*edge_types)).select(
            "src_id", "dst_id"
        )
        return EdgeMatch(endpoints, endpoints)

    def edges_from(self, nodes: DataFrame, *edge_types: str) -> EdgeMatch:
        """Start a pattern with the outgoing edges of a selective set of nodes.

        Size statistics are computed for the nodes and then their edges. If small enough they are
        broadcast, so the rest of the graph is scanned but not shuffled.
        """
        return self.match(*edge_types).leaving(_node_ids_with_stats(nodes)).measured()

    def edges_into(self, nodes: DataFrame, *edge_types: str) -> EdgeMatch:
        """Like :meth:`edges_from`, but for incoming edges."""
        return self.match(*edge_types).entering(_node_ids_with_stats(nodes)).measured()

    def match_all(self) -> EdgeMatch:
        """Start a pattern with every edge and all its columns."""
        return EdgeMatch(self.edges, self.edges)

    def without_dangling_edges(self) -> "PropertyGraph":
        """Return the graph without edges that have a null or unknown endpoint."""
        return PropertyGraph(self.nodes, self.match_all().between(self.nodes).rows)

    def random_edges(self, n: int, seed: int) -> DataFrame:
        """Sample non-dangling edges with :func:`random_draws`.

        For a large graph, only an oversampled set of candidates is validated. The result equals
        that of validating every edge, which is the fallback if too few candidates are valid.
        """
        node_ids = self.nodes.select("element_id")
        if not fits_broadcast(node_ids):
            candidates = seeded_sample(
                self.edges, "element_id", n * _CANDIDATES_PER_DRAW, seed
            )
            candidates = materialize(candidates, "lucky-edges")
            endpoints = candidates.select(
                explode(array("src_id", "dst_id")).alias("element_id")
            )
            valid_edges = (
                PropertyGraph(prefilter_lookup(node_ids, endpoints), candidates)
                .without_dangling_edges()
                .edges
            )
            valid_edges, valid_count = materialize_counted(valid_edges, "sound-edges")
            if valid_count >= n:
                return random_draws(valid_edges, "element_id", n, seed)
        return random_draws(self.without_dangling_edges().edges, "element_id", n, seed)

    def detach(self, condition: Column) -> "PropertyGraph":
        """Return the graph without the nodes matching the condition or their incident edges."""
        remaining_edges = (
            self.match_all()
            .avoiding(_node_ids_with_stats(self.nodes.filter(condition)))
            .rows
        )
        return PropertyGraph(
            self.nodes.filter(~condition.eqNullSafe(True)), remaining_edges
        )

    def with_degrees(self) -> DataFrame:
        """Return every node with its ``out_degree`` and ``in_degree``."""
        endpoint_expr = posexplode(array("src_id", "dst_id")).alias("end", "element_id")
        endpoints = self.edges.select(endpoint_expr)
        degrees = endpoints.groupBy("element_id").agg(
            count_if(col("end") == 0).alias("out_degree"),
            count_if(col("end") == 1).alias("in_degree"),
        )
        return self.nodes.join(degrees, "element_id", "left").fillna(
            0, ["out_degree", "in_degree"]
        )


@dataclass(frozen=True)
class NodeTable:
    """A table whose rows become nodes. ``properties`` maps property names to its columns."""

    label: str
    rows: DataFrame
    key: str
    properties: Mapping[str, str]

    def node_id(self, column: str) -> Column:
        """Build a node id from ``column``. The label prefix avoids key collisions across tables."""
        return concat(lit(f"{self.label}:"), col(column).cast("string"))


@dataclass(frozen=True)
class EdgeTable:
    """A table in which two columns reference nodes. Each distinct pair becomes an edge."""

    edge_type: str
    rows: DataFrame
    source: NodeTable
    source_column: str
    target: NodeTable
    target_column: str


def graph_from_tables(
    node_tables: Sequence[NodeTable], edge_tables: Sequence[EdgeTable]
) -> PropertyGraph:
    """Build a graph from relational tables, dropping dangling edges.

    Edge ids are unique but non-deterministic, so store the graph before relying on them.
    """

    def build_nodes(table: NodeTable) -> DataFrame:
        return table.rows.select(
            table.node_id(table.key).alias("element_id"),
            array(lit(table.label)).alias("node_labels"),
            *(col(column).alias(name) for name, column in table.properties.items()),
        )

    def build_edges(table: EdgeTable) -> DataFrame:
        valid_links = links = table.rows.select(
            table.source_column, table.target_column
        )
        num_tasks = estimate_task_count(links)
        for node_table, column in zip((table.source, table.target), links.columns):
            keys = node_table.rows.select(col(node_table.key).alias(column))
            valid_links = skew_aware_join(
                valid_links, keys, column, "left_semi", profile=links, tasks=num_tasks
            )
        return valid_links.distinct().select(
            table.source.node_id(table.source_column).alias("src_id"),
            table.target.node_id(table.target_column).alias("dst_id"),
            lit(table.edge_type).alias("edge_type"),
        )

    edges = union_all(map(build_edges, edge_tables))
    return PropertyGraph(
        union_all(map(build_nodes, node_tables), allow_missing_columns=True),
        edges.select(monotonically_increasing_id().alias("element_id"), "*"),
    )


def detach_delete(layer: Layer, condition: Column) -> PropertyGraph:
    """Delete matching nodes and their edges from a stored graph, and return the remaining graph.

    Edges are deleted first, so an interruption leaves none dangling and a rerun finishes the job.
    """
    graph = PropertyGraph.load(layer)
    with bounded_scans(graph.nodes, graph.edges):
        remaining = graph.detach(condition)
        edges = layer.replace("edges", remaining.edges)
        return PropertyGraph(layer.replace("nodes", remaining.nodes), edges)


def has_label(label: str) -> Column:
    """Return whether a node has the label, or null if its label array is null."""
    return array_contains("node_labels", label)


def label_set() -> Column:
    """Return a node's distinct labels, sorted and colon-separated, or an empty string if none."""
    return concat_ws(":", sort_array(array_distinct("node_labels")))


def count_incoming(
    edges: DataFrame, nodes: DataFrame, name: str, **group: str
) -> DataFrame:
    """Count the nodes' incoming edges as column ``name``, grouped by the ``group`` properties."""
    in_degrees = edges.groupBy(col("dst_id").alias("element_id")).agg(
        count("*").alias(name)
    )
    group_keys = (col(column).alias(alias) for alias, column in group.items())
    return (
        in_degrees.join(nodes, "element_id")
        .groupBy(*group_keys)
        .agg(F.sum(name).alias(name))
    )


def _node_ids_with_stats(nodes: DataFrame) -> DataFrame:
    return measured(nodes.select("element_id"), "nodes")
