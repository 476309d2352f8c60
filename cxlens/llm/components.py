"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.batches import stored


def smallest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0 to n-1 over the edges ``a[i], b[i]``."""
    label = np.arange(n)
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (up := label[label]).tobytes() != label.tobytes():
            label = up


def _toward_smallest(edges: DataFrame, folder: str) -> DataFrame:
    """Each node's neighbours (``high, low``) with the smallest among them and the node (``least``).

    The smallest ones are written first: the join then shuffles both sides, and a node with very
    many neighbours can be split over tasks.
    """
    least = stored(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least")), folder)
    return edges.join(least, "node")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``, for every node with an edge.

    ``edges`` has the integer columns ``a, b``; loops and repeated edges do no harm. Edges are moved to
    ever smaller neighbours, first those of larger nodes, then those of smaller ones, until every
    node hangs on its component's smallest. This takes a number of rounds that grows with the
    logarithm of the node count; each is written under ``folder``, so a lost executor costs one round.
    """
    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
                  f"{folder}/round-0")
    seen, step = None, 0
    while True:
        state = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            return down.select("node", F.col("other").alias("component")).union(
                down.select("other", F.col("other")).distinct())
        seen, step = state, step + 1
        both = down.union(down.select("other", "node"))
        large = _toward_smallest(both, f"{folder}/least-{step}a").where("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other"))
        large = stored(large.distinct(), f"{folder}/large-{step}")
        small = _toward_smallest(large, f"{folder}/least-{step}b")
        moved = small.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        down = stored(moved.union(small.select("node", F.col("least"))).distinct(), f"{folder}/round-{step}")
