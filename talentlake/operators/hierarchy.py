"""Closure tables of parent-pointer hierarchies of any depth, with cycles.

Every node keeps the chain of its ancestors found so far. In each round a chain is
continued by the chain of its last node, so its length doubles: a tree of 1,000
levels takes about ten rounds, one join each. A chain ends at a null parent, at a
parent that is not a node, or before a node that it holds already (a cycle).

The rounds run on Spark; the driver only asks whether a chain is still open. Each
round is checkpointed to the session's checkpoint folder, so a lost executor
recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.session import checkpoint_dir


def ancestor_chains(edges: DataFrame, node: str, parent: str, emit_unknown_parent: bool = False) -> DataFrame:
    """``node``, ``chain`` (the node, its parent, and so on up) and ``in_cycle``, if the
    chain would return to a node on it. ``edges`` holds one row per node."""
    checkpoint_dir(edges.sparkSession)
    known = edges.select(F.col(node).alias("known"))
    links = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent")).join(known, F.col("parent") == F.col("known"), "left")
    goes_on = F.col("known").isNotNull()
    has_parent = F.col("parent").isNotNull() if emit_unknown_parent else goes_on
    chains = _ended_at_repeat(links.select("node", F.when(has_parent, F.array("node", "parent")).otherwise(F.array("node")).alias("chain"),
                                           goes_on.alias("open"), F.lit(False).alias("in_cycle"))).checkpoint(eager=True)
    while not chains.where("open").isEmpty():
        further = chains.select(F.col("node").alias("last"), F.col("chain").alias("more"), F.col("open").alias("still"), F.col("in_cycle").alias("returns"))
        continued = chains.where("open").join(further, F.element_at("chain", -1) == F.col("last")).select(
            "node", F.concat("chain", F.expr("slice(more, 2, size(more))")).alias("chain"), F.col("still").alias("open"), F.col("returns").alias("in_cycle"))
        chains = chains.where("not open").unionByName(_ended_at_repeat(continued)).checkpoint(eager=True)
    return chains.drop("open")


def _ended_at_repeat(chains: DataFrame) -> DataFrame:
    """After its first repeated node a chain only repeats itself, so its distinct nodes are all it holds."""
    repeats = F.size(F.array_distinct("chain")) < F.size("chain")
    return chains.select("node", F.array_distinct("chain").alias("chain"), (F.col("open") & ~repeats).alias("open"),
                         (F.col("in_cycle") | repeats).alias("in_cycle"))


def ancestor_closure(edges: DataFrame, node: str, parent: str, starts: DataFrame | None = None,
                     emit_unknown_parent: bool = False) -> DataFrame:
    """Rows (start, ancestor, depth, path, in_cycle) for every start node.

    ``edges`` holds one row per node with its parent (null for a root).
    ``starts`` (a one-column DataFrame of node ids, default every node)
    selects the chains to return. Depth 0 is the start itself. ``path`` runs
    from the ancestor down to the start. ``in_cycle`` is true on every row
    of a start whose chain returns to a node already on it.

    With ``emit_unknown_parent`` a parent that is not a node is still
    emitted as an ancestor, and its chain ends there.
    """
    chains = ancestor_chains(edges, node, parent, emit_unknown_parent).withColumnRenamed("node", "start")
    if starts is not None:
        wanted = starts.select(F.col(starts.columns[0]).alias("start")).distinct()
        chains = wanted.join(chains, "start", "left").select("start", F.coalesce("chain", F.array("start")).alias("chain"),
                                                             F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"))
    return chains.select("start", F.posexplode("chain").alias("depth", "ancestor"), "chain", "in_cycle").select(
        "start", "ancestor", "depth", F.reverse(F.slice("chain", F.lit(1), F.col("depth") + 1)).alias("path"), "in_cycle")
