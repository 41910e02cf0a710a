"""End-to-end movie flow: raw inputs, staging, mart, normalized tables, audits and report views."""

from collections.abc import Sequence
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from martwright.concurrency import run_concurrently
from martwright.operators.integrity import (
    ForeignKey,
    PrimaryKeys,
    check_key_uniqueness,
    require_integrity,
)
from martwright.plans.movies import normalize, staging, trial, views
from martwright.plans.movies.mart import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SOURCES,
    DEDUP_ORDER,
    Mart,
)
from martwright.sources.delimited import SINGLE_LINE_CSV
from martwright.sources.tables import Tables
from martwright.sources.text_log import run_folder
from martwright.sources.warehouse import Layer, Warehouse

INPUT_FORMATS = {
    "parquet": staging.ParquetInputs,
    "delimited": staging.DelimitedInputs,
    "single-line": partial(staging.DelimitedInputs, csv=SINGLE_LINE_CSV),
}

_TABLE_LAYERS = ("staging", "mart", "normalized", "audit")


def run_movie_flow(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    name: str | None = None,
    input_format: str = "parquet",
    log_folder: str | None = None,
    trial_rows: int | None = None,
) -> Layer:
    """Build every table under ``output_folder``, publish the seven views and return their layer.

    Tables completed by an earlier run are skipped, so the flow is resumable and idempotent. To load
    newer inputs, pass a new output folder and the same ``name``. Tables are built under
    ``<name>_draft`` and promoted to ``name`` only after the referential integrity checks pass, so
    readers see the previous load until then.

    If ``trial_rows`` is set, normalization first runs on that many rows per job. The output is
    stored in the ``trial`` layer and must pass its audit before the full run starts. If
    ``log_folder`` is set, each run also writes both sets of tables as text to ``<time>/trial`` and
    ``<time>/normalized`` under that folder.
    """
    warehouse = Warehouse(spark, output_folder, name and f"{name}_draft")
    staged, mart_layer, normalized, audit = map(warehouse.layer, _TABLE_LAYERS)
    inputs = INPUT_FORMATS[input_format](spark, input_folder)
    staging.stage_inputs(inputs, staged, staged.lacking(staging.SCHEMAS))
    mart = Mart(staged, mart_layer)
    mart.build(mart_layer.lacking(SOURCES))
    log_root = log_folder and run_folder(log_folder)

    def normalize_and_audit() -> None:
        if trial_rows:
            trial_layer = warehouse.layer("trial")
            trial.write_trial(mart, trial_layer, trial_rows)
            if log_root:
                trial.log_trial(trial_layer, join(log_root, "trial"))
            _audit_constraints(
                trial_layer, trial.PRIMARY_KEYS, trial.FOREIGN_KEYS, audit, "trial_keys"
            )
        normalize.normalize_mart(
            mart_layer, normalized, log_root and join(log_root, "normalized")
        )
        _audit_constraints(
            normalized,
            normalize.PRIMARY_KEYS,
            normalize.FOREIGN_KEYS,
            audit,
            "normalized_keys",
        )

    run_concurrently(
        spark,
        normalize_and_audit,
        lambda: _audit_constraints(
            mart_layer, PRIMARY_KEYS, FOREIGN_KEYS, audit, "mart_keys"
        ),
    )
    return publish(Warehouse(spark, output_folder, name) if name else warehouse)


def is_finished(warehouse: Warehouse) -> bool:
    """Return whether all movie tables in the warehouse were built and passed their audits."""
    has_audits = "audit" in warehouse.layer_names()
    return has_audits and not warehouse.layer("audit").lacking(
        ["mart_keys", "normalized_keys"]
    )


def publish(warehouse: Warehouse) -> Layer:
    """Register a finished flow's tables and views under the warehouse name; return the view layer."""
    for layer in {*_TABLE_LAYERS, "trial"}.intersection(warehouse.layer_names()):
        warehouse.layer(layer).register_all()
    mart, normalized, reports = map(warehouse.layer, ("mart", "normalized", "reports"))
    for view in views.VIEWS:
        views.publish(view, mart, normalized, reports)
    return reports


def rebuild_mart(staged: Tables, warehouse: Warehouse) -> DataFrame:
    """Audit the staged keys, overwrite and validate all eight mart tables, and return their ledger.

    For deduplicated tables, distinct keys are counted during the build.
    """
    mart = Mart(staged, warehouse.layer("mart"))
    audit = warehouse.layer("audit")
    key_audit = mart.staged_key_audit(
        name for name in SOURCES if name not in DEDUP_ORDER
    )
    distinct_keys, _ = run_concurrently(
        warehouse.spark, mart.build, lambda: audit.replace("staged_keys", key_audit)
    )
    require_integrity(mart.layer, foreign_keys=FOREIGN_KEYS)
    return mart.ledger(distinct_keys)


def publish_report(staged: Tables, warehouse: Warehouse, view: str) -> DataFrame:
    """Build only the missing tables that ``view`` depends on, then publish it."""
    mart_layer, normalized, reports = map(
        warehouse.layer, ("mart", "normalized", "reports")
    )
    mart = Mart(staged, mart_layer)
    dependencies = views.get_view_dependencies(view)
    dependencies |= {
        fk.parent for fk in normalize.FOREIGN_KEYS if fk.child in dependencies
    }
    mart.build(mart_layer.lacking(dependencies.intersection(views.MART_TABLES)))
    normalize.normalize_mart(
        mart, normalized, names=dependencies.difference(views.MART_TABLES)
    )
    return views.publish(view, mart_layer, normalized, reports)


def _audit_constraints(
    layer: Layer,
    primary_keys: PrimaryKeys,
    foreign_keys: Sequence[ForeignKey],
    audit: Layer,
    audit_table: str,
) -> None:
    """Raise on foreign key violations, else write row and distinct key counts to ``audit_table``.

    The audit table doubles as a success marker, so a resumed run skips the checks.
    """
    if audit_table not in audit:
        require_integrity(layer, foreign_keys=foreign_keys)
        audit.create(audit_table, check_key_uniqueness(layer, primary_keys))
