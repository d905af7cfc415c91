"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node of ``edges`` (a, b).

    Each round links the neighbours of a node to the smallest of them, first the larger ones, then
    the others, until every node hangs directly on its component's smallest. The number of rounds
    grows with the logarithm of the graph's size. No node's neighbours are ever gathered.
    """
    links = written(_down(edges), "links")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _down(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = written(large, "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = written(_down(links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                              .unionByName(least.select("a", F.col("least").alias("b")))), "links")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
