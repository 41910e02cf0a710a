"""Registry of the built-in queries by name, and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.app_store import queries as app_store
from martwright.plans.lodging import queries as lodging
from martwright.plans.movies import queries as movies
from martwright.plans.products import queries as products
from martwright.plans.retail import queries as retail

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (movies, app_store, lodging, products, retail)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def expected_sql(query: Query, name: str | None = None) -> str | None:
    """Read a query's reference SQL, or the sibling SQL file ``name``; return None if missing."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
