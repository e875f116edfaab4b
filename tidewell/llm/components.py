"""Connected components of a link table, computed with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that appears in ``links`` (a, b).

    Two kinds of steps alternate until nothing changes: every node links its
    larger neighbours to its smallest neighbour, then its smaller ones.  All
    links of a component end up as a star around its smallest node, after a
    number of rounds that grows with the logarithm of the component's size.
    Each round is checkpointed, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).checkpoint()
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        links = (small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def smaller_links(size: int, left: list[np.ndarray],
                  right: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Fewer links over ``size`` local nodes that connect the same groups.

    Each node ends up linked to the smallest node of its group, so there are
    fewer links than nodes.
    """
    a = np.concatenate(left) if left else np.empty(0, np.int64)
    b = np.concatenate(right) if right else np.empty(0, np.int64)
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further
    nodes = np.flatnonzero(root != np.arange(size))
    return [root[nodes]], [nodes]
