"""Expressions that generate surrogate keys and serialize or hash composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, sha1, struct, to_json, xxhash64


def hash_key(text: Column) -> Column:
    """Return a deterministic key: the SHA-1 of the UTF-8 text as 40 lowercase hex digits."""
    return sha1(text)


def random_key() -> Column:
    """Generate a UUID per row. Non-deterministic: materialize the rows before using the key."""
    return expr("uuid()")


def key_as_json(columns: Sequence[str]) -> Column:
    """Serialize the key columns as a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def key_fingerprint(columns: Sequence[str]) -> Column:
    """Hash a composite key to 64 bits, distinguishing ``(null, 'a')`` from ``('a', null)``."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
