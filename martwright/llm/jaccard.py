"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets and prune sets with too many unique shingles to match another.
   For most of a corpus the smallest hashes are enough to prove this, so the rest are never
   shuffled. In the remaining sets, shingles that occur in only one set are counted and dropped.
2. Compute prefix signatures for the remaining sets. Similar sets must share a signature.
3. Compare each set with a few pivots of its signatures, which connects a cluster of near-duplicates
   in time linear in its size.
4. Compare every cross-group pair that still shares a signature, unless their sketches rule out a
   match. Pairs within a group cannot change the result and are never generated.

Each step is materialized to shared storage, so losing an executor recomputes at most one step.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from martwright.llm import signatures
from martwright.llm.arrays import slice_by_size
from martwright.llm.corpus import deduplicate_by_id, select_texts
from martwright.llm.shingles import SKETCH_WORDS, Census
from martwright.operators.components import symmetrize_edges, connected_components
from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_all
from martwright.sources.storage import materialize, materialize_counted

_PIVOTS_PER_PASS = 3
# Stop pivot passes at this many remaining pairs per entry, or when two passes remove too few pairs.
_PAIRS_PER_ENTRY = 32
_MIN_GAIN = 0.2
_TOKENS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class NearDuplicates:
    """The result of near-duplicate detection.

    ``members`` has ``(doc_id, n_shingles, original_id, component_id)`` for every document.
    ``original_id`` is the canonical document (the smallest id with the same shingle set), and
    ``component_id`` is the smallest id in the connected component. ``links`` has
    ``(doc_id, other_id, similarity)`` for verified pairs of canonical documents: enough to span
    every component and explain why two documents share one. ``sets`` holds the shared shingles of
    the canonical documents that could have a match.
    """

    members: DataFrame
    links: DataFrame
    sets: DataFrame
    threshold: Fraction

    def all_links(self) -> DataFrame:
        """Return all similar pairs of canonical documents. Output is quadratic in cluster size."""
        entries = _filter_cross_group_entries(
            _entries(self.sets, self.threshold)[0], self.sets
        )
        pairs = _generate_remaining_pairs(
            entries, _aggregate_signature_groups(entries), self.threshold
        )
        return _verify(pairs, self.sets, self.threshold).select(self.links.columns)

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each.

        As expensive as :meth:`all_links`. Identical sets are counted, never expanded into pairs.
        """
        doc_counts = materialize(self.members.groupBy("original_id").count(), "copies")
        edges = symmetrize_edges(
            self.all_links().drop("similarity").toDF("src_id", "dst_id")
        )
        neighbor_counts = skew_aware_join(
            edges, doc_counts.toDF("dst_id", "count"), "dst_id"
        ).drop("dst_id")
        match_counts = doc_counts.withColumn("count", col("count") - 1).union(
            neighbor_counts
        )
        totals = match_counts.groupBy("original_id").agg(
            F.sum("count").alias("n_links")
        )
        return skew_aware_join(
            self.members, materialize(totals, "link-counts"), "original_id"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the document with the smallest id in each component, preserving all columns."""
        duplicate_ids = self.members.filter(
            col("doc_id") != col("component_id")
        ).select("doc_id")
        packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
        return packed.join(
            materialize(duplicate_ids, "copies"), "doc_id", "left_anti"
        ).select("row.*")


def find_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> NearDuplicates:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace and ASCII letters are lowercased. The threshold (0.5 to 1)
    is compared using integer arithmetic, so pairs exactly at it are linked. A text with fewer than
    ``width`` words forms one shingle, and a text that is null or has no words matches nothing.
    Texts are never truncated. Rows with a null id are dropped, rows are deduplicated by id, other
    columns are ignored, and empty input produces an empty result.
    """
    if width < 1 or not 0.5 <= threshold <= 1:
        raise ValueError("width must be at least 1 and threshold between 0.5 and 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with _eager_shuffle_cleanup(docs.sparkSession):
        census = Census.take(select_texts(docs), width, exact_threshold)
        canonical = census.documents.filter("size > 0").groupBy("fingerprint", "size")
        canonical = materialize(
            canonical.agg(F.min("doc_id").alias("original_id")), "originals"
        )
        sets = materialize(
            _select_candidate_sets(census, canonical, exact_threshold), "sets"
        )
        links = _find_spanning_links(sets, exact_threshold)
        components = _compute_components(sets, links)

    members = skew_aware_join(
        census.documents, canonical.drop("size"), "fingerprint", "left"
    )
    members = members.select("doc_id", "size", coalesce("original_id", "doc_id"))
    members = materialize(
        members.toDF("doc_id", "n_shingles", "original_id"), "members"
    )
    members = skew_aware_join(
        members, components.toDF("original_id", "group"), "original_id", "left"
    )
    members = members.withColumn("component_id", coalesce("group", "original_id")).drop(
        "group"
    )
    return NearDuplicates(members, links, sets, exact_threshold)


def _select_candidate_sets(
    census: Census, canonical: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size, tokens)`` for canonical documents with enough shared shingles."""
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap_expr = (
        f"(size * {numerator} + {denominator - 1}) div {denominator} AS least"
    )
    candidates = canonical.selectExpr("original_id AS doc_id", "size", min_overlap_expr)
    return census.shared_sets(census.screen(candidates))


def _entries(sets: DataFrame, threshold: Fraction) -> tuple[DataFrame, int]:
    """Return one entry per (set, signature) and the entry count. Each set is its own ``group``."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["size"].to_numpy(), _TOKENS_PER_CHUNK):
                yield signatures.compute_signatures(batch[rows], threshold)

    entries, entry_count = materialize_counted(
        sets.mapInArrow(compute_batch_signatures, signatures.SCHEMA), "entries"
    )
    return entries.withColumn("group", col("doc_id")), entry_count


def _find_spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified links that span every connected component."""
    entries, entry_count = _entries(sets, threshold)
    links, pair_counts = [], [math.inf, math.inf]
    for iteration in count():
        links.append(
            _verify(
                _generate_pivot_pairs(entries, iteration, threshold), sets, threshold
            )
        )
        entries = _filter_cross_group_entries(_merge_groups(entries, links[-1]), sets)
        group_stats = _aggregate_signature_groups(entries)
        pair_counts.append(_count_cross_group_pairs(group_stats))
        has_stalled = pair_counts[-1] > (1 - _MIN_GAIN) * pair_counts[-3]
        if has_stalled or pair_counts[-1] <= _PAIRS_PER_ENTRY * entry_count:
            break
    links.append(
        _verify(
            _generate_remaining_pairs(entries, group_stats, threshold), sets, threshold
        )
    )
    return union_all(links).select("doc_id", "other_id", "similarity")


def _generate_pivot_pairs(
    entries: DataFrame, iteration: int, threshold: Fraction
) -> DataFrame:
    """Pair each set with the few most frequent pivots among its signatures.

    In the first iteration, a signature's pivot is the set with the lowest fraction of rarer tokens.
    In a cluster of edited copies this is the one closest to the source, which most others match
    even if they do not match each other. Later iterations pick pivots pseudorandomly by hash.
    """
    depth = lit(0) if iteration else 1 - col("reach") / col("size")
    tiebreaker = xxhash64("doc_id", lit(iteration))
    pivot = struct(
        depth.alias("depth"),
        tiebreaker.alias("lot"),
        "doc_id",
        "size",
        "reach",
        "group",
    )
    pivots = (
        entries.filter("indexed").groupBy("signature").agg(F.min(pivot).alias("other"))
    )
    candidates = skew_aware_join(entries, pivots, "signature").filter(
        _is_candidate_pair(threshold)
    )
    pair_counts = candidates.groupBy(*_pair_columns()).count()
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "other_id")
    )
    return pair_counts.withColumn("place", rank).filter(
        col("place") <= _PIVOTS_PER_PASS
    )


def _merge_groups(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel each group with the highest-degree group among itself and its neighbors.

    A group only needs to lie within one component, so transitive closure is deferred to the end.
    """
    endpoint = explode(array("group", "other_group"))
    edges = links.select(endpoint.alias("own"), endpoint.alias("linked"))
    neighbors = skew_aware_join(
        edges, edges.groupBy("linked").count(), "linked"
    ).groupBy("own")
    labels = neighbors.agg(max_by("linked", struct("count", "linked"))).toDF(
        "group", "name"
    )
    labeled = skew_aware_join(entries, materialize(labels, "names"), "group", "left")
    return labeled.withColumn("group", coalesce("name", "group")).drop("name")


def _filter_cross_group_entries(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep entries whose signature could still connect two groups, and attach their sketches."""
    is_active = (F.min("group") < F.max("group")) & bool_or("indexed")
    signature_flags = entries.groupBy("signature").agg(is_active.alias("is_open"))
    active_signatures = materialize(
        signature_flags.filter("is_open").select("signature"), "signatures"
    )
    active_entries = entries.drop("sketch").join(
        active_signatures, "signature", "left_semi"
    )
    return materialize(
        active_entries.join(sets.select("doc_id", "sketch"), "doc_id"), "entries"
    )


def _aggregate_signature_groups(entries: DataFrame) -> DataFrame:
    """Return counts per (signature, group), with best-case bounds over its indexed entries."""
    bounds = struct(
        F.min(when(col("indexed"), col("size"))).alias("size"),
        F.max(when(col("indexed"), col("reach"))).alias("reach"),
        "group",
        when(F.count("*") == 1, first("sketch")).alias("sketch"),
    )
    counts = F.count("*").alias("members"), count_if("indexed").alias("targets")
    group_stats = entries.groupBy("signature", "group").agg(
        *counts, bounds.alias("other")
    )
    return materialize(group_stats.drop("group"), "parties")


def _count_cross_group_pairs(group_stats: DataFrame) -> float:
    """Count the (entry, indexed entry) pairs that share a signature but not a group."""
    n_entries = col("members").cast("double")
    n_indexed = col("targets")
    pairs = F.sum(n_entries) * F.sum(n_indexed) - F.sum(n_entries * n_indexed)
    by_signature = group_stats.groupBy("signature").agg(pairs.alias("pairs"))
    return by_signature.agg(F.sum("pairs")).first()[0] or 0


def _generate_remaining_pairs(
    entries: DataFrame, group_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate all cross-group candidate pairs by joining entries to groups, then to their members.

    Uses sort-merge joins: repeated sketches compress well, so entries that are small on disk may
    still be far too large to broadcast.
    """
    target_groups = (
        group_stats.filter("targets > 0").select("signature", "other").hint("merge")
    )
    is_at_least_as_large = col("size") >= col("other.size")
    is_candidate = (
        is_at_least_as_large
        & _is_candidate_pair(threshold)
        & _passes_bitmap_filter(threshold)
    )
    probes = entries.join(target_groups, "signature").filter(is_candidate)
    probes = probes.withColumn("rival", col("other.group")).drop("other")
    other = struct("doc_id", "size", "reach", "group", "sketch")
    targets = (
        entries.filter("indexed").select("signature", "group", other).hint("merge")
    )
    joined = probes.join(
        targets.toDF("signature", "rival", "other"), ["signature", "rival"]
    )
    return joined.filter(is_candidate).select(*_pair_columns())


def _pair_columns() -> list[Column]:
    other = col("other")
    entry_columns = col("doc_id"), col("group")
    return [
        *entry_columns,
        other.doc_id.alias("other_id"),
        other.group.alias("other_group"),
    ]


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Check that an entry and ``other`` are in different groups and could overlap enough."""
    max_overlap = least("reach", "other.reach")
    total_size = col("size") + col("other.size")
    return (col("group") != col("other.group")) & _is_similar(
        max_overlap, total_size, threshold
    )


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Reject a pair only if its sketches rule out a match (Sandes et al., "Bitmap Filter")."""
    left = col("sketch")
    right = col("other.sketch")
    xor_words = (left.words[i].bitwiseXOR(right.words[i]) for i in range(SKETCH_WORDS))
    max_overlap = shiftright(
        left.tokens + right.tokens - sum(map(bit_count, xor_words)), 1
    )
    return right.isNull() | _is_similar(
        max_overlap, col("size") + col("other.size"), threshold
    )


def _is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs that meet the threshold, with their groups and exact similarity."""
    ordered = {
        "doc_id": least("doc_id", "other_id"),
        "other_id": greatest("doc_id", "other_id"),
        "group": least("group", "other_group"),
        "other_group": greatest("group", "other_group"),
    }
    pairs = materialize(
        pairs.withColumns(ordered).select(*ordered).distinct(), "candidates"
    )
    other_sets = sets.drop("sketch").toDF("other_id", "other_size", "other_tokens")
    overlap = (
        size(array_intersect("tokens", "other_tokens")).cast("bigint").alias("overlap")
    )
    total_size = (col("size") + col("other_size")).alias("sizes")
    overlaps = (
        pairs.join(sets, "doc_id")
        .join(other_sets, "other_id")
        .select(*ordered, overlap, total_size)
    )
    overlap = col("overlap")
    total_size = col("sizes")
    matches = materialize(overlaps, "overlaps").filter(
        _is_similar(overlap, total_size, threshold)
    )
    return matches.withColumn("similarity", overlap / (total_size - overlap))


def _compute_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    nodes = sets.select("doc_id")
    edges = links.select("doc_id", "other_id")
    components = connected_components(
        nodes.toDF("element_id"), edges.toDF("src_id", "dst_id")
    )
    return materialize(components.select("element_id", "component_id"), "components")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as it is materialized."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, True)
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
