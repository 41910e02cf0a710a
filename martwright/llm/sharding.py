"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Implements straw selection from Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement
of Replicated Data" (2006), with exponential draws. Only built-in Spark functions are used.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    get,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from martwright.llm.corpus import deduplicate_by_id, deterministic_uniform
from martwright.operators.sorting import cluster_by
from martwright.sizes import shuffle_partitions


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_shard_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are distributed in proportion to shard weight.

    At each level, every child is scored as ``log(u) / weight``, where ``u`` is a uniform hash of
    the key and the child's name, and the highest score is selected. Scores are independent of
    siblings, so a key never moves between two siblings whose weights are unchanged. In particular,
    adding a shard in a new region moves keys only to that shard. A null key is assigned like any
    other value.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must differ")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        s.weight for s in tree
    ):
        raise ValueError("Weights must be finite, not negative and not all zero")

    def score_child(child: Column) -> Column:
        return struct(
            log(deterministic_uniform(key, child.seed)) / child.weight,
            child.node.alias("node"),
        )

    node = lit(0)
    for children_by_parent in _tree_level_literals(tree):
        node = array_max(transform(get(children_by_parent, node), score_child)).node
    return node


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Return ``(doc_id, shard, slot, row)`` per document, with all input columns in ``row``.

    Slots are consecutive from 0 and order a shard's documents pseudorandomly by a hash of their
    ids. They are computed per hash range (``lane``) so that no task sorts an entire shard.

    Assignment depends only on the id, so null, empty, long and duplicate texts get no special
    handling. Rows with a null id are dropped, rows are deduplicated by id, and empty input gives an
    empty result.
    """
    doc_id = col("doc_id").cast("bigint")
    sort_key = xxhash64(doc_id, lit("slot"))
    hash_range = shiftright(
        sort_key, 64 - shuffle_partitions(docs.sparkSession).bit_length()
    )
    assigned = deduplicate_by_id(docs).select(
        doc_id, shard_for_key(doc_id, tree), hash_range, struct("*")
    )
    assigned = assigned.toDF("doc_id", "shard", "lane", "row")

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    range_offsets = assigned.groupBy("shard", "lane").count()
    range_offsets = range_offsets.select(
        "shard", "lane", (running_count - col("count")).alias("first_slot")
    )
    rank_in_range = row_number().over(
        Window.partitionBy("shard", "lane").orderBy(sort_key, "doc_id")
    )
    slot = col("first_slot") + col("place") - 1
    ranked = assigned.withColumn("place", rank_in_range).join(
        range_offsets, ["shard", "lane"]
    )
    return ranked.select("doc_id", "shard", slot.alias("slot"), "row")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write :func:`assign_shards` output as Parquet, partitioned by shard and sorted by slot."""
    cluster_by(assigned, ["shard", "slot"]).write.partitionBy("shard").parquet(folder)


def _tree_level_literals(tree: Sequence[Shard]) -> list[Column]:
    """Build one literal per level, listing each parent's children as ``(seed, weight, node)``."""
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights = defaultdict(float)
        for shard in tree:
            if shard.weight:
                weights[
                    (shard.region, shard.rack, shard.number)[:depth]
                ] += shard.weight
        nodes = {
            path: path[-1] if depth == 3 else index
            for index, path in enumerate(weights)
        }
        children = [[] for _ in parents]
        for path, weight in weights.items():
            seed = xxhash.xxh3_64_intdigest(repr(path).encode()) >> 1
            child = f"named_struct('seed', {seed}L, 'weight', {weight}D, 'node', {nodes[path]:d})"
            children[parents[path[:-1]]].append(child)
        levels.append(
            array(*(expr(f"array({', '.join(siblings)})") for siblings in children))
        )
        parents = nodes
    return levels
