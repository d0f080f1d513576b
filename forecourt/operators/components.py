"""Connected components, for grouping ids that are transitively linked.

Each iteration follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): their large-star step,
then a union-find within each partition in place of their small-star step. The edges are counted and repartitioned
so that no task holds more than about ``EDGES_PER_TASK`` of them.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.session import materialize

EDGES_PER_TASK = 2_000_000


def link_by_shared_keys(
    df: DataFrame, node_col: str, keys: Sequence[str], few_holders: bool = False
) -> DataFrame:
    """Link nodes that share a key to the smallest of them, their ``parent``: one edge per node, not per pair.

    The input is read and shuffled twice, so that a hot key is spread across tasks. Set ``few_holders`` to use a
    single shuffle when every key has only a few nodes.
    """
    if few_holders:
        with_parent = df.withColumn(
            "parent", F.min(node_col).over(Window.partitionBy(*keys))
        )
        return with_parent.filter(F.col(node_col) != F.col("parent"))
    node_ranges = df.groupBy(*keys).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("_last")
    )
    parents = node_ranges.filter(F.col("parent") < F.col("_last")).drop("_last")
    return lookup_join(df, parents, keys, "inner").filter(
        F.col(node_col) != F.col("parent")
    )


def with_component(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component``: the smallest id reachable from each node via ``edges`` between ``node_col`` and ``parent``."""
    endpoints = F.greatest(node_col, "parent").alias("child"), F.least(
        node_col, "parent"
    ).alias("parent")
    edges = materialize(edges.select(*endpoints).distinct())
    num_partitions = max(
        math.ceil(edges.count() / edges_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # After this first pass a child has at most one edge per partition, so partitioning by child can't be skewed.
    edges = materialize(
        _merge_within_partitions(edges.repartition(num_partitions, "child", "parent"))
    )
    while not _has_converged(edges):
        edges = materialize(
            _merge_within_partitions(
                _relink_to_min_parent(edges).repartition(num_partitions, "child")
            )
        )
    roots = edges.toDF(node_col, "component")
    return lookup_join(df, roots, [node_col]).withColumn(
        "component", F.coalesce("component", node_col)
    )


def _relink_to_min_parent(edges: DataFrame) -> DataFrame:
    """Relink each child to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(F.col("child").alias("parent")).agg(
        F.min(edges["parent"]).alias("grandparent")
    )
    return lookup_join(edges, min_parents, ["parent"]).select(
        "child", F.coalesce("grandparent", "parent").alias("parent")
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with one from each node to the smallest id reachable within the partition."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([endpoints.to_numpy() for endpoints in batch.columns])
            for batch in batches
        ]
        if not edge_arrays:
            return
        ids, indices = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        left, right = indices.reshape(2, -1)
        root = np.arange(len(ids))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            left, right = root[left], root[right]
        has_parent = ids != ids[root]
        yield pa.record_batch(
            [ids[has_parent], ids[root][has_parent]], ["child", "parent"]
        )

    return edges.mapInArrow(union_find, "child bigint, parent bigint")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("links") > 1)).isEmpty()
