import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlake.llm import merkle_manifest as merkle


def H(*hexes):
    return hashlib.sha256("".join(hexes).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [H(*nodes[at:at + 16]) for at in range(0, len(nodes), 16)]
    return nodes[0]


def completion_order(leaves, levels):
    """(level, index) of nodes as a recursive walk completes them."""
    order = []

    def walk(level, index):
        if level:
            for child in range(index * 16, min(index * 16 + 16, -(-leaves // 16 ** (level - 1)))):
                walk(level - 1, child)
        order.append((level, index))

    for top in range(-(-leaves // 16 ** levels)):
        walk(levels, top)
    return order


@pytest.mark.parametrize("leaves,levels", [(1, 0), (1, 3), (5, 1), (16, 1), (17, 2), (300, 3), (4096, 3)])
def test_positions_follow_from_subtree_sizes(leaves, levels):
    for place, (level, index) in enumerate(completion_order(leaves, levels)):
        assert merkle.log_position(level, np.array([index]), leaves, levels)[0] == place


def expected(rows):
    """Subroots and root of (group, id, leaf) rows."""
    trees = {}
    for group, _, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(group, []).append(leaf)
    subroots = {group: plain_root(leaves) for group, leaves in trees.items()}
    return subroots, plain_root(list(subroots.values()))


def check(spark, rows):
    table = spark.createDataFrame([(g, i, bytearray.fromhex(leaf), None) for g, i, leaf in rows], "group string, id long, leaf binary, claim binary")
    found = merkle.manifest(table).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "other", merkle.folded(F.unhex(F.sha2("leaf", 256)), F.col("proof"))).collect()
    subroots, root = expected(rows)
    assert sorted((r.group or "", r.id or 0, r.leaf.hex()) for r in found) == sorted((g or "", i or 0, leaf) for g, i, leaf in rows)
    for row in found:
        assert (row.subroot.hex(), row.root.hex()) == (subroots[row.group], root)
        assert row.again == row.root != row.other


def test_groups_of_odd_sizes(spark):
    rows = [(group, i, H(f"{group}{i}")) for group, size in [(None, 3), ("a", 1), ("é", 16), ("b", 33), ("B", 257)] for i in range(size)]
    check(spark, rows + [("b", None, H("no id")), ("b", 7, H("b7")), ("b", 7, H("another text"))])


def test_groups_over_several_builders(spark):
    check(spark, [(group, i, H(f"{group}{i}")) for group, size in [("large", 9_000), ("whole", 4_096), ("small", 20)] for i in range(size)])


def test_single_row_is_the_root(spark):
    check(spark, [("only", 1, H("x"))])


def test_empty_table(spark):
    assert merkle.manifest(spark.createDataFrame([], "group string, id long, leaf binary, claim binary")).count() == 0


def test_row_hash(spark):
    row = spark.createDataFrame([(12, None, "ü:")], "a long, b string, c string").select(merkle.hash_row(F.col("a"), F.col("b"), F.col("c")).alias("h")).first()
    assert row.h.hex() == hashlib.sha256("2:12-3:ü:".encode()).hexdigest()
