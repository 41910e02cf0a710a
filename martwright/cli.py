"""Run martwright's jobs from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.operators.graph import detach_delete
from martwright.operators.integrity import check_constraints
from martwright.operators.profiling import count_rows
from martwright.plans.app_store import changes, documents, lookups, tables
from martwright.plans.app_store.flow import run_store_flow
from martwright.plans.catalog import QUERIES
from martwright.plans.lodging import questions
from martwright.plans.lodging.loading import (
    build_load_report,
    read_export,
    reload_graph,
)
from martwright.plans.movies import flow, staging, views
from martwright.plans.products import collection
from martwright.retention import find_expired_folders
from martwright.session import build_session
from martwright.sources.delimited import CSV, SINGLE_LINE_CSV
from martwright.sources.storage import clearing_scratch
from martwright.sources.warehouse import Layer, Warehouse
from martwright.streaming.app_store import AppCollection, ReviewTotals
from martwright.streaming.credits import CreditIngestor
from martwright.streaming.deliveries import read_parquet_stream

Command = Callable[[SparkSession, Namespace], None]

# Built-in queries persist no tables, so keep their scratch tables out of any shared metastore.
_IN_MEMORY_CATALOG_CONF = {"spark.sql.catalogImplementation": "in-memory"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and clean up its scratch directories."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    settings = _IN_MEMORY_CATALOG_CONF if options.command == "query" else {}
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    with clearing_scratch(spark):
        options.run(spark, options)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    _write_or_show(QUERIES[options.query](spark, options.input), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over a warehouse, whose tables and views are named <name>_<layer>.<table>."""
    warehouse = _open_warehouse(spark, options)
    for name in warehouse.layer_names():
        is_json = name == documents.LAYER
        (
            documents.open_collections(warehouse) if is_json else warehouse.layer(name)
        ).register_all()
    if flow.is_finished(warehouse):
        flow.publish(warehouse)
    result_df = spark.sql(options.statement)
    if options.store:
        layer, table = options.store
        result_df = warehouse.layer(layer).replace(table, result_df)
    _write_or_show(result_df, options)


def _movie_flow(spark: SparkSession, options: Namespace) -> None:
    """Build or resume the movie mart and publish its report views."""
    reports = flow.run_movie_flow(
        spark,
        options.input,
        options.warehouse,
        name=options.name,
        input_format=options.format,
        log_folder=options.logs,
        trial_rows=options.trial_rows,
    )
    for view in views.VIEWS:
        print(f"Published {reports.database}.{view}")


def _store_flow(spark: SparkSession, options: Namespace) -> None:
    """Load the app store, insert new apps, reprice, delete unreviewed apps and append reviews."""
    result = run_store_flow(
        spark, options.input, options.warehouse, options.name, options.factor
    )
    result.ledger.filter("inserted + updated + deleted > 0").show(50, truncate=False)
    result.violations.show(truncate=False)


def _store_load(spark: SparkSession, options: Namespace) -> None:
    """Append the seven app store CSV files to their tables, and check the foreign keys."""
    dialect = SINGLE_LINE_CSV if options.single_line else CSV
    loaded_tables = tables.bulk_load(
        options.input, _open_store_layer(spark, options), numbered=True, dialect=dialect
    )
    count_rows(loaded_tables).show(truncate=False)
    check_constraints(loaded_tables, tables.CONSTRAINTS).show(truncate=False)


def _store_add_apps(spark: SparkSession, options: Namespace) -> None:
    """Insert new apps from store records, accepting or rejecting each with all its child rows."""
    result = changes.add_apps(
        _open_store_layer(spark, options), _read_store_records(spark, options)
    )
    result.verdicts.groupBy("accepted").count().show()
    print(f"Rows inserted: {result.inserted}")


def _store_add_reviews(spark: SparkSession, options: Namespace) -> None:
    """Append reviews from store records, merge their apps and recompute those apps' totals."""
    layer = _open_store_layer(spark, options)
    records = _read_store_records(spark, options)
    apps = changes.append_reviews(layer, records["reviews"], records["apps"])
    print(f"Apps recounted: {apps.filter('refreshed').count()}")


def _store_delete_apps(spark: SparkSession, options: Namespace) -> None:
    """Delete apps matching a condition, cascading to their links, benefits, plans and features."""
    layer = _open_store_layer(spark, options)
    apps_to_delete = tables.get_latest_records(layer["apps"]).filter(options.where)
    print(f"Rows deleted: {changes.delete_apps(layer, apps_to_delete)}")


def _store_reprice(spark: SparkSession, options: Namespace) -> None:
    """Multiply the price of every paid plan."""
    print(
        f"Plans updated: {changes.scale_paid_prices(_open_store_layer(spark, options), options.factor)}"
    )


def _store_sort(spark: SparkSession, options: Namespace) -> None:
    """Write sorted copies of reviews and apps for fast lookups by author, app and rating."""
    layer = _open_store_layer(spark, options)
    count_rows(lookups.write_lookup_copies(layer, layer)).show(truncate=False)


def _store_lookup(spark: SparkSession, options: Namespace) -> None:
    """Query the sorted copies for all reviews of the highly rated apps that an author reviewed."""
    layer = _open_store_layer(spark, options)
    _write_or_show(
        lookups.find_related_reviews(layer, options.author, options.min_rating), options
    )


def _store_documents(spark: SparkSession, options: Namespace) -> None:
    """Migrate the warehouse written by store-load to nested JSON collections."""
    collections = documents.open_collections(_open_warehouse(spark, options))
    documents.migrate(Warehouse(spark, options.input).layer("store"), collections)
    documents.count_documents(collections).show(truncate=False)


def _store_refresh_documents(spark: SparkSession, options: Namespace) -> None:
    """Refresh the JSON collections from store records, preserving document ids."""
    collections = documents.open_collections(_open_warehouse(spark, options))
    documents.refresh(collections, _read_store_records(spark, options))
    documents.count_documents(collections).show(truncate=False)


def _graph_load(spark: SparkSession, options: Namespace) -> None:
    """Replace the stored lodging graph with an export."""
    export = read_export(spark, options.input)
    stored_graph = reload_graph(export, _open_warehouse(spark, options).layer("graph"))
    build_load_report(export, stored_graph).show(truncate=False)


def _graph_ask(spark: SparkSession, options: Namespace) -> None:
    """Run a query against the graph written by graph-load."""
    layer = _open_warehouse(spark, options).layer("graph")
    _write_or_show(
        questions.run_graph_query(layer, options.question, *options.about), options
    )


def _graph_delete(spark: SparkSession, options: Namespace) -> None:
    """Delete nodes matching a condition from the stored graph, along with their edges."""
    remaining_graph = detach_delete(
        _open_warehouse(spark, options).layer("graph"), expr(options.where)
    )
    count_rows({"nodes": remaining_graph.nodes, "edges": remaining_graph.edges}).show()


def _products_insert(spark: SparkSession, options: Namespace) -> None:
    """Insert JSON documents into the product collection; reject the batch if any id is invalid."""
    layer = _open_warehouse(spark, options).layer("food")
    inserted = collection.insert_products(
        layer, collection.read_documents(spark, options.input)
    )
    print(f"Products inserted: {inserted}")


def _products_remove(spark: SparkSession, options: Namespace) -> None:
    """Remove documents matching a condition from the product collection."""
    layer = _open_warehouse(spark, options).layer("food")
    removed = collection.remove_products(
        layer, layer[collection.TABLE].filter(options.where)
    )
    print(f"Products removed: {removed}")


def _stream_reviews(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update each app's review totals from a stream of store records."""
    records = read_parquet_stream(
        spark, options.inbox, tables.RECORD_SCHEMA, options.files_per_batch
    )
    ReviewTotals(spark, options.home).start(
        records, options.interval
    ).awaitTermination()


def _stream_apps(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update the app collection from a stream of store records."""
    records = read_parquet_stream(
        spark, options.inbox, tables.RECORD_SCHEMA, options.files_per_batch
    )
    AppCollection(spark, options.home).start(
        records, options.interval
    ).awaitTermination()


def _stream_credits(spark: SparkSession, options: Namespace) -> None:
    """Ingest a stream of credits, validating them against a movie mart's people and titles."""
    mart = Warehouse(spark, options.mart).layer("mart")
    ingestor = CreditIngestor(spark, options.home, mart["name_basics"], mart["title"])
    schema = staging.SCHEMAS["title_principals"]
    credits = read_parquet_stream(spark, options.inbox, schema, options.files_per_batch)
    ingestor.start(credits, options.interval).awaitTermination()


def _list_expired_versions(spark: SparkSession, options: Namespace) -> None:
    """Print the paths of expired table versions, one per line, for a retention job to delete."""
    for path in find_expired_folders(spark, options.folder, options.keep):
        print(path)


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name)


def _open_store_layer(spark: SparkSession, options: Namespace) -> Layer:
    return _open_warehouse(spark, options).layer("store")


def _read_store_records(spark: SparkSession, options: Namespace) -> tables.StoreRecords:
    return tables.StoreRecords(
        spark.read.schema(tables.RECORD_SCHEMA).parquet(options.input)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job_command(
        name: str, handler: Command, input_help: str | None = None
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        if input_help:
            subparser.add_argument("input", help=input_help)
        subparser.add_argument("warehouse", help="folder that holds the stored tables")
        subparser.add_argument(
            "--name",
            required=handler is _run_sql,
            help="prefix of the catalog databases",
        )
        return subparser

    def add_delete_command(name: str, handler: Command, target: str) -> None:
        add_job_command(name, handler).add_argument(
            "--where", required=True, help=f"SQL condition on {target}"
        )

    def add_stream_command(name: str, handler: Command) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("inbox", help="folder in which Parquet files arrive")
        subparser.add_argument(
            "home", help="folder that holds the stream's tables and checkpoint"
        )
        subparser.add_argument(
            "--interval", help="keep running, for example every '1 minute'"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files in a micro-batch"
        )
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from 'list'"
    )
    query_parser.add_argument("input", help="folder of <table>.parquet")
    sql_parser = add_job_command("sql", _run_sql)
    sql_parser.add_argument("statement", help="the SQL to run")
    sql_parser.add_argument(
        "--store", nargs=2, metavar=("LAYER", "TABLE"), help="table to keep it in"
    )
    lookup_parser = add_job_command("store-lookup", _store_lookup)
    lookup_parser.add_argument("author", help="the author, spelled exactly")
    lookup_parser.add_argument(
        "--min-rating", type=float, default=5.0, help="least rating of an app"
    )
    graph_ask_parser = add_job_command("graph-ask", _graph_ask)
    graph_ask_parser.add_argument("question", choices=questions.GRAPH_QUERIES)
    graph_ask_parser.add_argument(
        "about", nargs="*", help="the id, name or location, or two amenities"
    )
    for command_parser in (query_parser, sql_parser, lookup_parser, graph_ask_parser):
        command_parser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        command_parser.add_argument(
            "--rows", type=int, default=20, help="rows to preview without --output"
        )

    movie_flow_parser = add_job_command(
        "movie-flow", _movie_flow, "folder of the ten raw inputs"
    )
    movie_flow_parser.add_argument(
        "--format", choices=flow.INPUT_FORMATS, default="parquet"
    )
    movie_flow_parser.add_argument(
        "--trial-rows", type=int, help="first try normalizing so many rows"
    )
    movie_flow_parser.add_argument(
        "--logs", help="folder for text copies of the normalized tables"
    )

    store_flow_parser = add_job_command(
        "store-flow", _store_flow, "folder that holds store_records.parquet"
    )
    store_flow_parser.add_argument(
        "--factor", type=float, default=0.5, help="what to multiply prices by"
    )
    add_job_command("store-load", _store_load, "folder of <table>.csv").add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so a large file can be read by many tasks",
    )
    records_help = "Parquet file or folder of store records"
    add_job_command("store-add-apps", _store_add_apps, records_help)
    add_job_command("store-add-reviews", _store_add_reviews, records_help)
    add_delete_command("store-delete-apps", _store_delete_apps, "an app's newest line")
    add_job_command("store-reprice", _store_reprice).add_argument(
        "--factor", type=float, required=True
    )
    add_job_command("store-sort", _store_sort)
    add_job_command(
        "store-documents", _store_documents, "warehouse that store-load wrote"
    )
    add_job_command("store-refresh-documents", _store_refresh_documents, records_help)

    add_job_command(
        "graph-load", _graph_load, "folder that holds lodging_graph.parquet"
    )
    add_delete_command("graph-delete", _graph_delete, "a node")

    add_job_command("products-insert", _products_insert, "file or folder of JSON lines")
    add_delete_command("products-remove", _products_remove, "a product")

    add_stream_command("stream-reviews", _stream_reviews)
    add_stream_command("stream-apps", _stream_apps)
    credits_parser = add_stream_command("stream-credits", _stream_credits)
    credits_parser.add_argument(
        "--mart", required=True, help="warehouse that movie-flow wrote"
    )

    expired_parser = add_command("expired", _list_expired_versions)
    expired_parser.add_argument("folder", help="a warehouse, or the home of a stream")
    expired_parser.add_argument(
        "--keep", type=int, default=2, help="versions of each table to leave out"
    )
    return parser
