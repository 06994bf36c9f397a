"""Connected components of a graph given by its links.

Every round links the neighbours of each node to the smallest of them, first
the larger neighbours, then the smaller ones. Each component shrinks to a star
around its smallest node within few rounds, as paths get shorter by a factor,
and no round holds more than one row per link and node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node in ``links``
    (columns a and b) that is not the smallest of its component."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = _state(links)
    while True:
        links = stored(_link_smaller(_link_larger(links)), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Two numbers that change whenever the links do."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of node and neighbours."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(smallest, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return smallest.select("a", F.col("low").alias("b")).union(moved).distinct()
