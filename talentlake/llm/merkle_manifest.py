"""A Merkle manifest of a table: one root for all rows, one short proof per row.

Every row is hashed, and the hashes of each group (say, a source) form a tree in
which every 16 neighbours become one node. The groups' roots form a last tree.

The nodes of a tree are kept as an append log in the order in which they are
completed: children before their parent. Builders take aligned runs of 4096 leaves
each, so the nodes under a builder's top are one unbroken stretch of that log,
and the place of any node follows from the sizes of the complete subtrees before
it. Proofs read the siblings from those places without searching. Tops are built
into trees the same way until one is left, so a group of any size is spread over
many tasks, and none sees more than 4096 leaves at once.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.batches import groups, in_batches, small
from talentlake.llm.stored import stored

ARITY = 16
LEVELS = 3  # that one builder completes
RUN = ARITY ** LEVELS
PROOF = "array<struct<left: binary, right: binary>>"


def hash_row(*columns: Column) -> Column:
    """SHA-256 over the given values: ``-`` for null, else length in bytes, ``:`` and value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def levels_of(leaves: int, within_larger: bool) -> int:
    """Levels above the leaves of a run: all that a builder makes if the tree goes on above it."""
    levels = 0
    while within_larger and levels < LEVELS or ARITY ** levels < leaves:
        levels += 1
    return levels


def log_position(level: int, index: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Place of nodes in the log of a run of ``leaves`` leaves with ``levels`` levels above them.

    Before a node come all lower nodes up to its last leaf, the nodes of its level to
    its left, and the higher ones that were complete before its first leaf.
    """
    first = index * ARITY ** level
    end = np.minimum(first + ARITY ** level, leaves)
    return sum(-(-end // ARITY ** other) if other < level else first // ARITY ** other for other in range(levels + 1))


def build_log(leaves: list[bytes], levels: int) -> np.ndarray:
    """The nodes of a run in order of completion, 32 bytes each."""
    log = np.empty((sum(-(-len(leaves) // ARITY ** level) for level in range(levels + 1)), 32), np.uint8)
    nodes = leaves
    for level in range(levels + 1):
        if level:
            nodes = [hashlib.sha256(b"".join(nodes[at:at + ARITY]).hex().encode()).digest() for at in range(0, len(nodes), ARITY)]
        log[log_position(level, np.arange(len(nodes)), len(leaves), levels)] = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, 32)
    return log


def siblings(log: np.ndarray, leaves: int, levels: int) -> Iterator[list[dict[str, bytes]]]:
    """For each leaf of a run, the other nodes of its 16 on every level, from the bottom up."""
    runs = []
    for level in range(levels):
        data = log[log_position(level, np.arange(-(-leaves // ARITY ** level)), leaves, levels)].tobytes()
        runs.append([data[at:at + 32 * ARITY] for at in range(0, len(data), 32 * ARITY)])
    for place in range(leaves):
        proof = []
        for run in runs:
            at, place = place % ARITY * 32, place // ARITY
            proof.append({"left": run[place][:at], "right": run[place][at + 32:]})
        yield proof


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``nth``, their place in their group, and the group's size ``leaves``.

    Groups are sorted across tasks; what each task has of a group is counted, and
    the counts of earlier tasks are added.
    """
    kinds = {c: leaves.schema[c].dataType.simpleString() for c in ("group", "id", "leaf", "claim")}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, done = TaskContext.get().partitionId(), object(), 0
        for batch in small(batches):
            nth = []
            for group in batch.column(0).to_pylist():
                last, done = group, done + 1 if group == last else 0
                nth.append(done)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(nth, pa.int64()), pa.array([part] * len(nth), pa.int64())],
                                             [*kinds, "nth", "part"])

    spread = leaves.select(*kinds, F.monotonically_increasing_id().alias("row"))  # so that many equal rows do not stay together
    order = [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf", "row")]
    ordered = spread.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = ", ".join(f"{name} {kind}" for name, kind in (kinds | {"nth": "long", "part": "long"}).items())
    placed = stored(ordered.mapInArrow(count, schema), "manifest-leaves")
    sizes = placed.groupBy("group", "part").agg(F.count("*").alias("rows"))
    tasks = Window.partitionBy("group")
    earlier = F.sum("rows").over(tasks.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(F.col("group").alias("of"), F.col("part").alias("in_part"), F.coalesce(earlier, F.lit(0)).alias("before"),
                          F.sum("rows").over(tasks).alias("leaves"))
    here = F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    return placed.join(starts, here).select(*kinds, (F.col("nth") + F.col("before")).alias("nth"), "leaves")


def _logged(nodes: DataFrame) -> DataFrame:
    """The ``log`` and the ``top`` of every aligned run of ``nodes``, with the ids and claims of its leaves."""
    group, key = (nodes.schema[c].dataType.simpleString() for c in ("group", "id"))
    schema = f"group {group}, run long, leaves long, ids array<{key}>, claims array<binary>, log binary, top binary"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (group, run), rows in groups(batches, keys=2):
            _, _, leaves, _, ids, hashes, claims = zip(*rows)  # at most 4096 rows
            log = build_log(hashes, levels_of(len(ids), leaves[0] > RUN))
            yield group, run, leaves[0], ids, claims, log.tobytes(), log[-1].tobytes()

    runs = nodes.select("group", F.expr(f"nth div {RUN}").alias("run"), "leaves", "nth", "id", "leaf", "claim")
    ordered = runs.repartition("group", "run").sortWithinPartitions("group", "run", "nth")
    return stored(ordered.mapInArrow(in_batches(build, schema, rows=20), schema), "manifest-log")


def _trees(leaves: DataFrame) -> list[DataFrame]:
    """Logs of the leaves, then of the tops above them, until every group has one top."""
    tiers = [_logged(_numbered(leaves))]
    while not (larger := tiers[-1].where(F.col("leaves") > RUN)).isEmpty():
        tiers.append(_logged(larger.select("group", F.col("run").alias("id"), F.col("top").alias("leaf"), F.lit(None).cast("binary").alias("claim"),
                                           F.col("run").alias("nth"), F.ceil(F.col("leaves") / RUN).alias("leaves"))))
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    """``group`` and ``top`` of every finished tree."""
    return functools.reduce(DataFrame.unionByName, [tier.where(F.col("leaves") <= RUN).select("group", "top") for tier in tiers])


def _proofs(tiers: list[DataFrame], crown: DataFrame) -> DataFrame:
    """``id``, ``leaf``, ``claim`` and ``proof`` of every leaf, the proof going on as ``crown`` does for the leaf's group."""
    finished = crown.select("group", F.lit(0).cast("long").alias("run"), F.lit(False).alias("inner"), "proof", "subroot", "root")
    above = finished
    for tier in reversed(tiers):
        group, key = tier.schema["group"].dataType.simpleString(), tier.schema["ids"].dataType.elementType.simpleString()
        schema = f"group {group}, id {key}, leaf binary, claim binary, proof {PROOF}, subroot binary, root binary"

        def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in small(batches, rows=10):
                for group, leaves, ids, claims, log, proof, *roots in zip(*[column.to_pylist() for column in batch.columns]):
                    nodes, levels = np.frombuffer(log, np.uint8).reshape(-1, 32), levels_of(len(ids), leaves > RUN)
                    hashes = nodes[log_position(0, np.arange(len(ids)), len(ids), levels)]
                    for key, leaf, claim, below in zip(ids, hashes, claims, siblings(nodes, len(ids), levels)):
                        yield group, key, leaf.tobytes(), claim, below + proof, *roots

        tops = above.withColumnsRenamed({"group": "of", "run": "top_run"})
        here = F.col("group").eqNullSafe(F.col("of")) & (F.col("run") == F.col("top_run")) & ((F.col("leaves") > RUN) == F.col("inner"))
        placed = tier.join(tops, here).select("group", "leaves", "ids", "claims", "log", "proof", "subroot", "root")
        proven = placed.mapInArrow(in_batches(prove, schema), schema)
        if tier is not tiers[0]:  # its leaves are the tops of the tier below
            above = finished.unionByName(proven.select("group", F.col("id").alias("run"), F.lit(True).alias("inner"), "proof", "subroot", "root"))
    return proven


def manifest(leaves: DataFrame) -> DataFrame:
    """The proof of every row of ``leaves``: ``group``, ``id``, ``leaf`` (its hash) and
    ``claim`` (null, or its hash as found later, which is passed on).

    Adds the ``subroot`` of the group, the ``root`` of all and the ``proof``: on each
    level the hashes to the left and to the right, for ``folded``.

    Leaves stand in order of id, then hash; null groups and ids come first and count
    like any other. Repeated rows are leaves of their own. Other columns are not read.
    An empty table has no root and gives no rows.
    """
    tiers = _trees(leaves)
    nothing = F.lit(None).cast("binary")
    sources = _trees(_roots(tiers).select(F.lit(0).alias("group"), F.col("group").alias("id"), F.col("top").alias("leaf"), nothing.alias("claim")))
    crown = _roots(sources).select("group", F.array().cast(PROOF).alias("proof"), F.col("top").alias("subroot"), F.col("top").alias("root"))
    subroots = _proofs(sources, crown).select(F.col("id").alias("group"), "proof", F.col("leaf").alias("subroot"), "root")
    return _proofs(tiers, subroots)


def hexadecimal(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and a proof; it differs from the manifest's if the row was changed."""
    return F.unhex(F.aggregate(proof, hexadecimal(leaf), lambda node, level: F.sha2(
        F.concat(hexadecimal(level["left"]), node, hexadecimal(level["right"])).cast("binary"), 256)))
