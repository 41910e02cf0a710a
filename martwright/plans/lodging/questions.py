"""Questions to a graph that is already stored: about one subject, or about all of them at once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, row_number, sequence

from martwright.operators.graph import EdgeMatch, PropertyGraph
from martwright.operators.ranking import first_per_group, nulls_last
from martwright.operators.unions import union_labelled
from martwright.plans.lodging import patterns
from martwright.sizes import fits_single_task, estimate_task_count
from martwright.sources.storage import measured
from martwright.sources.warehouse import Layer

BEDROOMS = 3
RESULT_LIMITS = {
    "host_listings": 10,
    "neighborhood_listings": 5,
    "listing_reviewers": 10,
}

# Each question by name: what it must be told, and how it is answered from a graph and that.
GRAPH_QUERIES: dict[str, tuple[list[str], Callable[..., DataFrame]]] = {
    "host_listings": (
        ["host id"],
        lambda graph, host: patterns.cheapest_listings_for_host(
            graph, host, RESULT_LIMITS["host_listings"]
        ),
    ),
    "neighborhood_listings": (
        ["neighborhood name"],
        lambda graph, name: patterns.cheapest_listings_in_neighborhood(
            graph, name, BEDROOMS, RESULT_LIMITS["neighborhood_listings"]
        ),
    ),
    "listing_reviewers": (
        ["listing id"],
        lambda graph, key: patterns.first_review_authors(
            graph, key, RESULT_LIMITS["listing_reviewers"]
        ),
    ),
    "hosted_from": (["host location"], patterns.count_hosted),
    "users_reaching_both": (
        ["amenity", "other amenity"],
        patterns.users_reaching_amenities,
    ),
    "top_amenities": ([], lambda graph: patterns.top_amenities(graph, 5)),
    "top_neighborhoods": ([], lambda graph: patterns.top_neighborhoods(graph, 5)),
    "every_subject": ([], lambda graph: top_answers_per_subject(graph)),
}

_ANSWER_COLUMNS = {
    "answer_key": "node_key",
    "answer_name": "node_name",
    "price": "price",
}
_ORDER_BY_PRICE = ["price", "answer_id"]
_ORDER_BY_NAME = ["answer_name", "answer_key", "answer_id"]


def run_graph_query(layer: Layer, question: str, *about: str) -> DataFrame:
    """Answer one of the ``QUESTIONS`` from the graph stored in a layer."""
    needs, answer = GRAPH_QUERIES[question]
    if len(about) != len(needs):
        raise ValueError(f"{question} must be told: {', '.join(needs) or 'nothing'}")
    return answer(PropertyGraph.load(layer), *about)


def top_answers_per_subject(graph: PropertyGraph) -> DataFrame:
    """The first ``PLACES`` answers of each host, neighborhood and listing, and its ``match_count``.

    Hosts and neighborhoods get their cheapest listings, the latter only those with ``BEDROOMS``.
    Listings get the authors of their reviews by name. Every path is a match, so answers may repeat.
    """
    hosted = graph.match("HOSTS").leaving(graph.labelled("Host"))
    hosted = hosted.entering(graph.labelled("Listing"), **_ANSWER_COLUMNS)
    located = graph.match("IN_NEIGHBORHOOD").entering(graph.labelled("Neighborhood"))
    located = located.leaving(
        graph.labelled("Listing", bedrooms=BEDROOMS), **_ANSWER_COLUMNS
    )
    matches = {
        "host_listings": (
            _single_hop_paths(hosted, "src_id", "dst_id"),
            _ORDER_BY_PRICE,
        ),
        "neighborhood_listings": (
            _single_hop_paths(located, "dst_id", "src_id"),
            _ORDER_BY_PRICE,
        ),
        "listing_reviewers": (
            _review_paths(graph, RESULT_LIMITS["listing_reviewers"]),
            _ORDER_BY_NAME,
        ),
    }
    ranked = {
        name: _rank_matches(*found, RESULT_LIMITS[name])
        for name, found in matches.items()
    }
    return union_labelled(ranked, "question")


def _single_hop_paths(edges: EdgeMatch, subject: str, answer: str) -> DataFrame:
    ends = f"{subject} AS subject_id", f"{answer} AS answer_id"
    return edges.measured().rows.selectExpr(
        *ends, *_ANSWER_COLUMNS, "1L AS repeats", "1L AS paths"
    )


def _review_paths(graph: PropertyGraph, k: int) -> DataFrame:
    """The paths from a user through a review to a listing, without multiplying parallel edges.

    Only a review's first ``k`` authors can have a place, and the first stands for all its paths.
    """
    wrote = graph.match("WROTE").entering(graph.labelled("Review"))
    wrote = wrote.leaving(graph.labelled("User"), **_ANSWER_COLUMNS)
    authors = _rank_matches(
        _single_hop_paths(wrote, "dst_id", "src_id"), _ORDER_BY_NAME, k
    )
    about = graph.match("REVIEWS").entering(graph.labelled("Listing"))
    merged = about.rows.groupBy("src_id", "dst_id").agg(count("*").alias("repeats"))
    carried = {
        name: name for name in ("place", "answer_id", *_ANSWER_COLUMNS, "match_count")
    }
    authors = measured(authors.withColumnRenamed("subject_id", "element_id"), "authors")
    found = (
        EdgeMatch(merged, about.candidates).leaving(authors, **carried).measured().rows
    )
    paths = "if(place = 1, repeats * match_count, 0) AS paths"
    return found.selectExpr(
        "dst_id AS subject_id", "answer_id", *_ANSWER_COLUMNS, "repeats", paths
    )


def _rank_matches(matches: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Give places to rows that each fill ``repeats`` places and count as ``paths`` matches."""
    counts = matches.groupBy("subject_id").agg(F.sum("paths").alias("match_count"))
    if not fits_single_task(matches):
        # By their compressed size, millions of subjects would be broadcast or sorted in few tasks.
        counts = counts.repartition(estimate_task_count(matches), "subject_id").hint(
            "merge"
        )
    repeat = explode(sequence(lit(1), least("repeats", lit(k))))
    place = row_number().over(
        Window.partitionBy("subject_id").orderBy(*nulls_last(*order))
    )
    return (
        first_per_group(matches, ["subject_id"], nulls_last(*order), k)
        .withColumn("repeat", repeat)
        .select(
            "subject_id",
            place.cast("bigint").alias("place"),
            "answer_id",
            *_ANSWER_COLUMNS,
        )
        .filter(col("place") <= k)
        .join(counts, "subject_id")
    )
