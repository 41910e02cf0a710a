"""Fixed-length pattern queries on the lodging graph. Parallel edges count as separate matches.

Every pattern checks the labels of both endpoints of each edge, so it can run on a raw export.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, least, lit, sequence

from martwright.operators.graph import PropertyGraph, count_incoming, label_set
from martwright.operators.paths import find_nodes_reaching_both
from martwright.operators.ranking import nulls_last, random_draws
from martwright.operators.unions import union_labelled

# Maps each listing output column to its source node property.
LISTING_DETAILS = {
    "listing_id": "node_key",
    "listing_name": "node_name",
    "property_type": "property_type",
    "price": "price",
    "availability_365": "availability_365",
}

# Edge types that link people. Amenity and neighborhood edges would connect almost every node.
SOCIAL_EDGES = ("HOSTS", "WROTE", "REVIEWS")


def count_label_sets(nodes: DataFrame) -> DataFrame:
    """Return the ``node_count`` for each distinct ``label_set``."""
    return nodes.groupBy(label_set().alias("label_set")).agg(
        count("*").alias("node_count")
    )


def count_edge_patterns(graph: PropertyGraph) -> DataFrame:
    """Return the ``edge_count`` per source label set, ``edge_type`` and target label set."""
    nodes = graph.nodes.select("element_id", label_set().alias("label_set"))
    matches = graph.match_all().leaving(nodes, source_labels="label_set")
    return (
        matches.entering(nodes, target_labels="label_set")
        .rows.groupBy("source_labels", "edge_type", "target_labels")
        .agg(count("*").alias("edge_count"))
    )


def sample_nodes_and_edges(graph: PropertyGraph, n: int, seed: int) -> DataFrame:
    """Sample ``n`` nodes and ``n`` edges from an export, numbered within each ``kind``."""
    columns = [
        "element_id",
        "node_labels",
        "node_name",
        "src_id",
        "dst_id",
        "edge_type",
    ]
    projected = PropertyGraph(graph.nodes.select(columns), graph.edges.select(columns))
    nodes = random_draws(projected.nodes, "element_id", n, seed)
    return union_labelled(
        {"node": nodes, "edge": projected.random_edges(n, seed)}, "kind"
    )


def count_hosted(graph: PropertyGraph, host_location: str) -> DataFrame:
    """Count host-listing pairs for hosts in ``host_location``, as a single ``match_count`` row."""
    hosts = graph.labelled("Host", host_location=host_location)
    host_edges = graph.match("HOSTS").leaving(hosts).entering(graph.labelled("Listing"))
    return host_edges.rows.agg(count("*").alias("match_count"))


def cheapest_listings_for_host(graph: PropertyGraph, host_id: str, k: int) -> DataFrame:
    """Return the ``k`` cheapest listings for a host."""
    host = graph.labelled("Host", node_key=host_id)
    listings = graph.labelled("Listing")
    host_edges = graph.edges_from(host, "HOSTS").entering(listings, **LISTING_DETAILS)
    return _cheapest_listings(host_edges.rows, "dst_id", k)


def cheapest_listings_in_neighborhood(
    graph: PropertyGraph, name: str, bedrooms: int, k: int
) -> DataFrame:
    """Return the ``k`` cheapest listings for a neighborhood name and bedroom count."""
    neighborhoods = graph.labelled("Neighborhood", node_name=name)
    listings = graph.labelled("Listing", bedrooms=bedrooms)
    edges = graph.edges_into(neighborhoods, "IN_NEIGHBORHOOD")
    return _cheapest_listings(
        edges.leaving(listings, **LISTING_DETAILS).rows, "src_id", k
    )


def first_review_authors(graph: PropertyGraph, listing_id: str, k: int) -> DataFrame:
    """Return the users on a listing's first ``k`` user -> review -> listing paths, by user name.

    Parallel edges into the listing are aggregated to a count and exploded only after the limit.
    """
    review_edges = graph.edges_into(
        graph.labelled("Listing", node_key=listing_id), "REVIEWS"
    )
    path_counts = review_edges.rows.groupBy(col("src_id").alias("element_id")).count()
    review_nodes = graph.labelled("Review").join(path_counts, "element_id", "left_semi")
    author_edges = (
        graph.edges_into(review_nodes, "WROTE")
        .entering(path_counts, paths="count")
        .leaving(graph.labelled("User"), user_id="node_key", user_name="node_name")
    )
    order_by = nulls_last("user_name", "user_id")
    return (
        author_edges.rows.orderBy(*order_by)
        .limit(k)
        .withColumn("path", explode(sequence(lit(1), least("paths", lit(k)))))
        .select("user_id", "user_name")
        .orderBy(*order_by)
        .limit(k)
    )


def users_reaching_amenities(
    graph: PropertyGraph, first: str, second: str
) -> DataFrame:
    """Return the users with edge-disjoint three-hop paths to both amenities."""
    targets = [graph.labelled("Amenity", node_name=name) for name in (first, second)]
    users = find_nodes_reaching_both(graph, graph.labelled("User"), *targets)
    return users.selectExpr(
        "element_id", "node_key AS user_id", "node_name AS user_name"
    )


def top_amenities(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the top ``k`` amenity names by listing count."""
    return _top_by_listing_count(graph, "HAS", "Amenity", k, amenity_name="node_name")


def top_neighborhoods(graph: PropertyGraph, k: int) -> DataFrame:
    """Return the top ``k`` neighborhoods by listing count, grouped by name and id."""
    group = {"neighborhood_name": "node_name", "neighborhood_id": "node_key"}
    return _top_by_listing_count(graph, "IN_NEIGHBORHOOD", "Neighborhood", k, **group)


def social_edges(graph: PropertyGraph) -> DataFrame:
    """Return the endpoints of all hosting and review edges, excluding dangling edges."""
    return graph.match(*SOCIAL_EDGES).between(graph.nodes).rows


def _cheapest_listings(matches: DataFrame, listing_id_col: str, k: int) -> DataFrame:
    return (
        matches.orderBy(*nulls_last("price", listing_id_col))
        .limit(k)
        .select(*LISTING_DETAILS)
    )


def _top_by_listing_count(
    graph: PropertyGraph, edge_type: str, label: str, k: int, **group: str
) -> DataFrame:
    listing_edges = graph.match(edge_type).leaving(graph.labelled("Listing")).rows
    counts = count_incoming(
        listing_edges, graph.labelled(label), "listing_count", **group
    )
    return counts.orderBy(desc("listing_count"), *nulls_last(*group)).limit(k)
