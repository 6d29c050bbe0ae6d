"""Connected components of links, in one task's arrays or across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a[i]`` - ``b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, label[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns a, b: long) with the smallest reachable node.

    Returns (node, component) for every node that has a link to another one. Links are
    rewired in turn to the smallest neighbour of their larger and of their smaller end until
    every component is a star around its smallest node. The minimum per node is taken before
    rows meet, so a node with very many links costs no more than others, and the number of
    links never grows. Every round is written to the shared folder.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = staged(links.where("a != b").select(a.alias("a"), b.alias("b")).distinct(), "links")
    while True:
        ends = F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                                F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above"))))
        nodes = edges.select(ends).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if nodes.where("below > 1 or (below = 1 and above = 1)").isEmpty():  # all are stars
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # every larger neighbour of a hub moves to the hub's smallest neighbour
        large = edges.join(low, edges.b == low.hub).select("a", F.col("low").alias("b")).distinct()
        large = staged(large, "links")
        # every node's smaller neighbours, and itself, move to the smallest of them
        low = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
        small = large.join(low, large.a == low.hub).select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = small.unionByName(low.select(F.col("hub").alias("a"), F.col("low").alias("b")))
        edges = staged(small.where("a != b").distinct(), "links")
