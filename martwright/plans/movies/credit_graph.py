"""The title catalog as a property graph of titles and people."""

from martwright.operators.graph import (
    EdgeTable,
    NodeTable,
    PropertyGraph,
    graph_from_tables,
)
from martwright.sources.tables import Tables


def build_credit_graph(staging: Tables) -> PropertyGraph:
    """Build a graph with deduplicated person -> title credit edges and episode -> series edges."""
    titles = NodeTable(
        "Title", staging["title_basics"], "tconst", {"node_name": "primary_title"}
    )
    people = NodeTable(
        "Person", staging["name_basics"], "nconst", {"node_name": "primary_name"}
    )
    credits = staging["title_principals"]
    episodes = staging["title_episode"]
    return graph_from_tables(
        [titles, people],
        [
            EdgeTable("CREDITED_IN", credits, people, "nconst", titles, "tconst"),
            EdgeTable(
                "EPISODE_OF", episodes, titles, "tconst", titles, "parent_tconst"
            ),
        ],
    )
