"""Denormalize flat tables into documents with embedded related rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import measured


def embed_parent(
    df: DataFrame,
    fk_column: str,
    parents: DataFrame,
    parent_id: str,
    field: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Embed each row's parent, looked up by its unique id, as the struct column ``field``.

    Rows with a null or unmatched foreign key are kept with a null struct. When embedding several
    parents in sequence, pass the flat DataFrame as ``profile`` to use it for hot key detection.
    """
    parent_structs = _nest_as_struct(parents, parent_id, fk_column, field)
    return skew_aware_join(df, parent_structs, fk_column, "left", profile)


def build_subcollection(
    links: DataFrame,
    owners: DataFrame,
    owner_fk: str,
    members: DataFrame,
    member_fk: str,
    field: str,
    id_column: str = "id",
) -> DataFrame:
    """Nest members under their owners using a link table, with one row per nested document.

    Each row is keyed by both foreign keys and holds the member in the struct column ``field``.
    Unlike an array column, this scales even if one owner has most of the members. Links are
    deduplicated, and those with an unmatched owner or member are dropped.
    """
    pairs = links.select(owner_fk, member_fk)
    owner_ids = measured(owners.select(col(id_column).alias(owner_fk)), "owners")
    matched_pairs = skew_aware_join(pairs, owner_ids, owner_fk, "left_semi").distinct()
    member_structs = _nest_as_struct(members, id_column, member_fk, field)
    return skew_aware_join(matched_pairs, member_structs, member_fk, profile=pairs)


def _nest_as_struct(
    df: DataFrame, id_column: str, fk_column: str, field: str
) -> DataFrame:
    return df.select(col(id_column).alias(fk_column), struct(*df.columns).alias(field))
