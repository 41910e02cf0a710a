"""End-to-end app store flow on one database: load, add apps, reprice, delete apps, add reviews.

Each completed step writes a small checkpoint table of row counts to the ``progress`` layer. A rerun
skips the checkpointed steps and repeats the interrupted one, which is safe as steps are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.integrity import check_constraints
from martwright.operators.profiling import count_rows
from martwright.operators.unions import union_labelled
from martwright.plans.app_store import changes
from martwright.plans.app_store.tables import (
    CONSTRAINTS,
    SCHEMAS,
    StoreRecords,
    get_latest_records,
    write_tables,
)
from martwright.sources.tables import Tables, summary_table
from martwright.sources.warehouse import Layer, Warehouse

# A step returns the rows it updated, keyed by table name.
_Change = Callable[[], dict[str, DataFrame]]


@dataclass(frozen=True)
class StoreOutcome:
    """The stored ``tables``, their foreign key ``violations``, and an audit ``ledger``.

    The ledger counts the rows ``inserted``, ``updated`` and ``deleted`` per ``change`` and table.
    """

    tables: Layer
    violations: DataFrame
    ledger: DataFrame


def run_store_flow(
    spark: SparkSession,
    input_folder: str,
    store_folder: str,
    name: str | None = None,
    price_factor: float = 0.5,
) -> StoreOutcome:
    """Write the initial load of ``store_records`` and apply the four changes, each exactly once.

    New apps from the incremental batches are inserted, paid prices are multiplied by
    ``price_factor``, apps with a ``reviews_count`` of 0 are deleted, and new reviews are appended.
    """
    warehouse = Warehouse(spark, store_folder, name)
    store = warehouse.layer("store")
    progress = warehouse.layer("progress")
    records = StoreRecords.read(spark, input_folder)
    incoming = records.later_deliveries()

    def load() -> dict[str, DataFrame]:
        write_tables(records.first_load(), store)
        return {}

    def add_apps() -> dict[str, DataFrame]:
        changes.add_apps(store, incoming)
        return {}

    def reprice() -> dict[str, DataFrame]:
        # Scaling is not idempotent, so every attempt starts from a snapshot of the original prices.
        if "old_plans" not in progress:
            progress.create("old_plans", store["pricing_plans"])
        else:
            store.replace("pricing_plans", progress["old_plans"])
        changes.scale_paid_prices(store, price_factor)
        return {"pricing_plans": progress["old_plans"].filter(changes.IS_PAID)}

    def delete_apps() -> dict[str, DataFrame]:
        changes.delete_apps(
            store, get_latest_records(store["apps"]).filter("reviews_count = 0")
        )
        return {}

    def add_reviews() -> dict[str, DataFrame]:
        return {
            "apps": changes.append_reviews(store, incoming["reviews"]).filter(
                "refreshed"
            )
        }

    steps: list[_Change] = [load, add_apps, reprice, delete_apps, add_reviews]
    for step in steps:
        if step.__name__ not in progress:
            tables_by_kind = {
                "updated": step(),
                "stored": {table: store[table] for table in SCHEMAS},
            }
            counts = {
                kind: count_rows(tables)
                for kind, tables in tables_by_kind.items()
                if tables
            }
            progress.create(step.__name__, union_labelled(counts, "kind"))
    ledger = _build_ledger({step.__name__: progress[step.__name__] for step in steps})
    return StoreOutcome(store, check_constraints(store, CONSTRAINTS), ledger)


def app_summaries(tables: Tables) -> DataFrame:
    """Return each app's rating, review count, child row counts and total plan price."""
    apps = get_latest_records(tables["apps"]).selectExpr(
        "id AS app_id", "rating", "reviews_count"
    )
    prices = (
        tables["pricing_plans"]
        .groupBy("app_id")
        .agg(F.sum("price").alias("price_total"))
    )
    summaries = changes.with_part_counts(apps, tables).join(prices, "app_id", "left")
    return summaries.withColumnRenamed("app_id", "id")


def _build_ledger(counts_by_step: dict[str, DataFrame]) -> DataFrame:
    """Diff row counts between consecutive steps. Assumes no step both inserts and deletes."""
    counts_df = union_labelled(counts_by_step, "change")
    counts = {
        (step, kind, table): count for step, kind, table, count in counts_df.collect()
    }
    rows = []
    previous_counts = dict.fromkeys(SCHEMAS, 0)
    for step in counts_by_step:
        for table in SCHEMAS:
            delta = counts[step, "stored", table] - previous_counts[table]
            previous_counts[table] += delta
            updated = counts.get((step, "updated", table), 0)
            rows.append((step, table, max(delta, 0), updated, max(-delta, 0)))
    schema = "change string, table_name string, inserted bigint, updated bigint, deleted bigint"
    return summary_table(counts_df.sparkSession, rows, schema)
