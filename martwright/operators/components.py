"""Connected components over undirected edges ``(src_id, dst_id)``.

Each iteration is materialized to the shared scratch directory. This truncates the lineage, so
losing an executor costs at most the current iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack

from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import materialize, materialize_counted


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component_id`` (the smallest bigint id in it) and ``component_size``.

    Each iteration merges the nodes connected within a partition, then continues on the much smaller
    contracted graph. The iteration count is logarithmic in the graph's size, regardless of its
    diameter. Labels are then propagated back from the last iteration to the first.
    """
    label_mappings = []
    while True:
        roots, row_count = materialize_counted(_cluster_within_tasks(edges), "clusters")
        if row_count == 0:
            break
        # A node has one root per partition it appears in. Use the smallest and link the rest to it.
        labels = roots.groupBy("element_id").agg(F.min("root").alias("label"))
        label_mappings.append(labels)
        edges = roots.join(labels, "element_id").select("root", "label").distinct()
        edges = edges.toDF("src_id", "dst_id")

    labelled_nodes = nodes.select("element_id", col("element_id").alias("label"))
    if label_mappings:
        merged_labels = label_mappings.pop()
        while label_mappings:
            merged_labels = materialize(
                _relabel(label_mappings.pop(), merged_labels), "labels"
            )
        labelled_nodes = materialize(_relabel(labelled_nodes, merged_labels), "labels")
    components = labelled_nodes.groupBy("label").agg(
        F.min("element_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_aware_join(labelled_nodes, components, "label").drop("label")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions with bigint endpoints, dropping self-loops."""
    src = col("src_id").cast("bigint")
    dst = col("dst_id").cast("bigint")
    symmetric_edges = edges.filter(src != dst).select(stack(lit(2), src, dst, dst, src))
    return symmetric_edges.toDF("src_id", "dst_id")


def _relabel(labels: DataFrame, merged_labels: DataFrame) -> DataFrame:
    """Apply a later iteration's label mapping, leaving unmapped labels unchanged."""
    mapping = merged_labels.toDF("label", "later")
    relabelled = skew_aware_join(labels, mapping, "label", "left")
    return relabelled.select("element_id", coalesce("later", "label").alias("label"))


def _cluster_within_tasks(edges: DataFrame) -> DataFrame:
    """Return ``(element_id, root)`` for each partition's nodes, with one root per local component.

    Rebalancing co-locates a node's edges in bounded-size partitions and splits skewed ones.
    The root is the node with the smallest hashed id, so a chain of increasing ids shrinks by a
    constant factor per iteration like any other graph.
    """

    def find_local_components(batches):
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        # Fibonacci hashing: the multiplier, 2**64 / phi, is odd and so permutes the 64-bit ids.
        hashed_ids = endpoints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        _, first_indices, inverse = np.unique(
            hashed_ids, return_index=True, return_inverse=True
        )
        ids, (left, right) = endpoints[first_indices], inverse.reshape(2, -1)
        root = np.arange(len(ids))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        yield pa.record_batch({"element_id": ids, "root": ids[root]})

    partitioned_edges = symmetrize_edges(edges).hint("rebalance", "src_id")
    return partitioned_edges.mapInArrow(
        find_local_components, "element_id bigint, root bigint"
    )
