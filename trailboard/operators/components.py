"""Connected components of a graph of any size and shape, by alternating star operations.

Each pass links every node to the least node near it: first the greater neighbours of a node (large
star), then the lesser ones (small star). Long chains fold to about half their length in a pass, so
the number of passes grows with the logarithm of the longest path, and the number of edges never
grows. Only minima and joins on a node are needed; Spark splits the join where one node has very
many neighbours. Once no more edges are left than one task can hold, it finishes them at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailboard.operators.lineage import discard, written

#: So many edges are finished in a single task.
FEW_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its least node.

    Nodes are numbers or strings; nulls and edges from a node to itself are left out.
    """
    edges, path = written(edges.select("a", "b").where("a != b"))
    known, previous = _summary(edges), None
    while known[0] > FEW_EDGES and known != previous:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges, new = written(_small_star(_large_star(both)).distinct())
        discard(edges.sparkSession, path)
        path = new
        previous, known = known, _summary(edges)
    if known[0] <= FEW_EDGES:
        kind = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInArrow(_finished, f"node {kind}, component {kind}")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _summary(edges: DataFrame) -> tuple:
    """The number of edges and a sum that shows whether they changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The component of every node of all given edges."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    nodes, ends = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
    root = least_members(len(nodes), *np.split(ends, 2))
    yield pa.RecordBatch.from_arrays([pa.array(nodes, table.schema[0].type), pa.array(nodes[root], table.schema[0].type)], ["node", "component"])


def least_members(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The least number that pairs of numbers below ``size`` link each number to."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[one], root[other]), np.maximum(root[one], root[other])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])  # link roots, then let every number point to its root
        while not np.array_equal(root, root[root]):
            root = root[root]


def _large_star(both: DataFrame) -> DataFrame:
    """Links the greater neighbours of each node to the least node among it and its neighbours."""
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(down: DataFrame) -> DataFrame:
    """Links each node and its lesser neighbours to the least of them; edges lead from greater to lesser nodes."""
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least)
