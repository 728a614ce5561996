"""Connected components of links between documents.

Across tasks, links are drawn towards the smallest id by alternating large-star
and small-star steps, each a join and an aggregate, until every component is a
star. Inside a task, links between the rows of one array are merged in NumPy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import materialize


def merge_links(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; ``parents`` holds the first row of each row's group."""
    while True:
        a, b = parents[left], parents[right]
        apart = a != b
        if not apart.any():
            return parents
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents = parents[parents]


def _with_least(links: DataFrame) -> DataFrame:
    """``node, other, least`` where ``least`` is the smallest id among a node and the others it links to."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"), F.xxhash64("node").alias("spread"))
    # The extra key makes both sides shuffle anew, so that Spark can split a node with very many links.
    return links.withColumn("spread", F.xxhash64("node")).join(least, ["node", "spread"]).drop("spread")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    Links with a null end and links of an id to itself are ignored; repeated links count once.
    """
    links = links.filter(F.col("a") != F.col("b"))
    links = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).filter(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _with_least(large)
        moved = small.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        kept = small.select("node", F.col("least").alias("other"))
        links = materialize(kept.unionByName(moved).distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
