"""The lodging graph jobs, ready to run on a folder that holds ``lodging_graph.parquet``."""

import logging
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.components import connected_components
from martwright.operators.distances import hop_distances
from martwright.operators.graph import detach_delete, has_label
from martwright.operators.ranking import nulls_last
from martwright.operators.unions import union_labelled
from martwright.plans.lodging import patterns, questions
from martwright.plans.lodging.loading import (
    build_load_report,
    read_export,
    reload_graph,
)
from martwright.sources.storage import materialize
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# IDs used by the single-host and single-listing queries.
HOST_ID = "5000000001"
LISTING_ID = "7000000001"


def graph_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored graph with the export and return loaded and rejected row counts."""
    export = read_export(spark, data_dir)
    return build_load_report(
        export, reload_graph(export, Warehouse.scratch(spark).layer("graph"))
    )


def graph_stored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the graph, then query the top results for every host, neighborhood and listing."""
    layer = Warehouse.scratch(spark).layer("graph")
    reload_graph(read_export(spark, data_dir), layer)
    return questions.run_graph_query(layer, "every_subject")


def graph_detach_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete listings with zero availability and their edges, and return the remaining elements."""
    layer = Warehouse.scratch(spark).layer("graph")
    never_available = has_label("Listing") & (col("availability_365") == 0)
    reload_graph(read_export(spark, data_dir, whole_rows=True), layer)
    remaining = detach_delete(layer, never_available)
    elements = remaining.nodes.unionByName(remaining.edges)
    return elements.select("element_id", "kind", "src_id", "dst_id", "edge_type")


def graph_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes per label set, for all nodes and for hosts only."""
    graph = read_export(spark, data_dir)
    scopes = {"all": graph.nodes, "Host": graph.labelled("Host")}
    counts = {
        scope: patterns.count_label_sets(nodes) for scope, nodes in scopes.items()
    }
    return union_labelled(counts, "node_scope")


def graph_edge_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges by edge type and endpoint labels."""
    return patterns.count_edge_patterns(read_export(spark, data_dir))


def graph_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten nodes and ten edges, using a new random seed on each call."""
    export = read_export(spark, data_dir, whole_rows=True)
    return patterns.sample_nodes_and_edges(export, n=10, seed=random.getrandbits(63))


def graph_host_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the host-listing pairs whose host is located in Austin."""
    return patterns.count_hosted(
        read_export(spark, data_dir), "Austin, Texas, United States"
    )


def graph_host_cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings for ``HOST_ID``."""
    return patterns.cheapest_listings_for_host(
        read_export(spark, data_dir), HOST_ID, k=10
    )


def graph_listing_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten review authors for ``LISTING_ID``, ordered by name."""
    return patterns.first_review_authors(read_export(spark, data_dir), LISTING_ID, k=10)


def graph_users_reaching_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with edge-disjoint three-hop paths to a washer and a dryer. Log the first ten."""
    users = patterns.users_reaching_amenities(
        read_export(spark, data_dir), "Washer", "Dryer"
    )
    users = materialize(users, "users")
    first_ten = (
        users.drop("element_id").orderBy(*nulls_last("user_name", "user_id")).take(10)
    )
    logger.info(
        "First users by name who reach both: %s", [tuple(user) for user in first_ten]
    )
    return users


def graph_cheapest_in_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest three-bedroom listings in Clarksville."""
    graph = read_export(spark, data_dir)
    return patterns.cheapest_listings_in_neighborhood(
        graph, "Clarksville", bedrooms=3, k=5
    )


def graph_top_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common amenities."""
    return patterns.top_amenities(read_export(spark, data_dir), k=5)


def graph_top_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five neighborhoods with the most listings."""
    return patterns.top_neighborhoods(read_export(spark, data_dir), k=5)


def graph_hop_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's hop distance from ``LISTING_ID`` over hosting and review edges."""
    graph = read_export(spark, data_dir)
    sources = graph.labelled("Listing", node_key=LISTING_ID)
    return hop_distances(patterns.social_edges(graph), sources)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's connected component and its size over hosting and review edges."""
    graph = read_export(spark, data_dir)
    return connected_components(graph.nodes, patterns.social_edges(graph))
