"""Distributed connected components, computed without collecting the graph to the driver."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from counterhand.operators.hot_keys import lookup_join
from counterhand.sources.storage import checkpoint

_EDGE_SCHEMA = "node long, root long"
_BATCHES_PER_CHUNK = 200


def _contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
    """Replace the given edges with one edge from each non-root node to its smallest reachable node."""
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots, (left, right) = np.arange(len(nodes)), node_indices.reshape(2, -1)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    non_root = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[non_root], "root": nodes[roots[non_root]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoint_cols = pa.Table.from_batches(chunk).columns
        yield _contract_to_stars(
            np.concatenate([col.to_numpy() for col in endpoint_cols])
        )


def connected_components(
    input_edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its connected component.

    The input is an edge list with two id columns. Each iteration contracts the edges within a task
    into stars, merging all of a node's roots, then repoints every edge to its root's own root
    (pointer jumping). Each task emits a node at most once, so high-degree nodes do not cause skew.
    """
    input_edges = checkpoint(input_edges.toDF("node", "root"))
    edges = input_edges.mapInArrow(_contract_partition, _EDGE_SCHEMA)
    n_tasks = input_edges.count() // links_per_task + 1
    while True:
        stars = checkpoint(
            edges.repartition(n_tasks, "node").mapInArrow(
                _contract_partition, _EDGE_SCHEMA
            )
        )
        by_node = stars.groupBy(F.col("node").alias("root"))
        parents = checkpoint(
            by_node.agg(F.min("root").alias("parent"), count("*").alias("n"))
        )
        edges = checkpoint(lookup_join(stars, parents, "root", "node", "left"))
        if (
            edges.filter("parent IS NOT NULL").isEmpty()
            and parents.filter("n > 1").isEmpty()
        ):
            return stars
        edges = edges.select("node", coalesce("parent", "root"))
