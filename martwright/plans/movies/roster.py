"""Maintain a roster table of living people with inserts, updates and deletes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from martwright.functions.text import MISSING
from martwright.operators.changes import delete_rows, insert_rows, update_rows
from martwright.sources.tables import conform_to_schema
from martwright.sources.warehouse import Layer

TABLE = "people"
SCHEMA = (
    "nconst string, primary_name string, death_year string, last_update timestamp_ntz"
)


def create_roster(layer: Layer, people: DataFrame) -> None:
    """Create the roster table from staged people, with ``last_update`` set to null."""
    layer.create(
        TABLE,
        conform_to_schema(
            people.select("nconst", "primary_name", "death_year"), SCHEMA
        ),
    )


def reconcile_roster(
    layer: Layer, credits: DataFrame, updated_at: datetime
) -> dict[str, int]:
    """Insert missing credited people, timestamp rows with a null name, and delete deceased people.

    Each operation is committed before the next begins. Returns the affected row count for each.
    """
    new_people = (
        credits.select("nconst").distinct().join(layer[TABLE], "nconst", "left_anti")
    )
    assignments = {"last_update": lit(updated_at.isoformat()).cast("timestamp_ntz")}
    return {
        "inserted": insert_rows(layer, TABLE, new_people),
        "updated": update_rows(layer, TABLE, isnull("primary_name"), assignments),
        "deleted": delete_rows(layer, TABLE, col("death_year") != MISSING),
    }
