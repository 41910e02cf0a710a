"""Load the lodging graph from its export, which has one row per node or edge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from martwright.operators.graph import PropertyGraph
from martwright.operators.unions import union_labelled
from martwright.sizes import bounded_scans
from martwright.sources.tables import ParquetFolder, column_names
from martwright.sources.warehouse import Layer

NODE_FIELDS = """node_labels array<string>, node_key string, node_name string, host_location string,
    property_type string, price double, availability_365 bigint, bedrooms bigint"""
EDGE_FIELDS = "src_id bigint, dst_id bigint, edge_type string"
EXPORT_SCHEMA = f"element_id bigint, kind string, {NODE_FIELDS}, {EDGE_FIELDS}"


def read_export(
    spark: SparkSession, folder: str, whole_rows: bool = False
) -> PropertyGraph:
    """The graph in ``lodging_graph.parquet`` as exported, so some of its edges may dangle.

    Nodes and edges keep only their own fields, or with ``whole_rows`` all columns of the export.
    """
    export = ParquetFolder(spark, folder, {"lodging_graph": EXPORT_SCHEMA})[
        "lodging_graph"
    ]

    def select_elements(kind: str, schema: str) -> DataFrame:
        df = export.filter(col("kind") == kind)
        return df if whole_rows else df.select("element_id", *column_names(schema))

    return PropertyGraph(
        select_elements("node", NODE_FIELDS), select_elements("edge", EDGE_FIELDS)
    )


def reload_graph(export: PropertyGraph, layer: Layer) -> PropertyGraph:
    """Overwrite the stored graph with the export, dropping dangling edges."""
    with bounded_scans(export.nodes, export.edges):
        return export.without_dangling_edges().store(layer)


def build_load_report(export: PropertyGraph, stored: PropertyGraph) -> DataFrame:
    """Return loaded and rejected counts: one row for the nodes and one per exported edge type."""

    def reconcile_counts(
        exported: DataFrame, loaded: DataFrame, *keys: str
    ) -> DataFrame:
        sources = {"export": exported.select(*keys), "store": loaded.select(*keys)}
        combined = union_labelled(sources, "seen_in")
        loaded_count = count_if(col("seen_in") == "store")
        rejected_count = count_if(col("seen_in") == "export") - loaded_count
        return combined.groupBy(*keys).agg(
            loaded_count.alias("loaded_rows"), rejected_count.alias("rejected_rows")
        )

    node_counts = reconcile_counts(export.nodes, stored.nodes).withColumn(
        "edge_type", lit(None)
    )
    edge_counts = reconcile_counts(export.edges, stored.edges, "edge_type")
    return union_labelled({"edge": edge_counts, "node": node_counts}, "kind")
