"""Hand-built cases for the reusable operators, odd rows included."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.dedupe import latest_per_key
from talentlake.operators.hierarchy import ancestor_chains, ancestor_closure
from talentlake.operators.history import versions_from_changes
from talentlake.operators.intervals import holding_intervals, lookup_as_of
from talentlake.operators.keys import assign_dense_keys, carry_keys
from talentlake.operators.quantiles import exact_median

D = dt.date


def test_versions_merge_unchanged_and_close_intervals(spark):
    rows = [("E1", D(2020, 1, 1), "a", None), ("E1", D(2021, 1, 1), "a", None),  # re-sent, no change
            ("E1", D(2022, 1, 1), "b", None), ("E1", D(2023, 1, 1), "a", None),  # flips back
            ("E2", D(2020, 5, 1), None, "x"), ("E2", D(2020, 6, 1), None, "x")]
    df = spark.createDataFrame(rows, "id string, eff date, a string, b string")
    v = versions_from_changes(df, ["id"], "eff", ["a", "b"]).orderBy("id", "valid_from").collect()
    got = [(r.id, r.valid_from, r.valid_to, r.is_current) for r in v]
    assert got == [("E1", D(2020, 1, 1), D(2021, 12, 31), False),
                   ("E1", D(2022, 1, 1), D(2022, 12, 31), False),
                   ("E1", D(2023, 1, 1), D(9999, 12, 31), True),
                   ("E2", D(2020, 5, 1), D(9999, 12, 31), True)]


def test_dense_keys_are_distinct_and_gapless(spark):
    df = spark.range(0, 1000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"))
    keys = [r.key for r in assign_dense_keys(df, "key", ["k"], buckets=7).collect()]
    assert sorted(keys) == list(range(1, 1001))


def test_carry_keys_keeps_old_and_continues_above_max(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("c", 5)], "k string, key int")
    new = spark.createDataFrame([("a",), ("c",), ("d",), ("e",)], "k string")
    out = {r.k: r.key for r in carry_keys(new, old, ["k"], "key", ["k"]).collect()}
    assert out["a"] == 1 and out["c"] == 5
    assert sorted([out["d"], out["e"]]) == [6, 7]


def test_latest_per_key_breaks_ties(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("a", 2, 11), ("b", None, 1)],
                               "k string, t int, id int")
    out = {r.k: r.id for r in latest_per_key(df, ["k"], [F.col("t").desc_nulls_last(),
                                                         F.col("id").desc()]).collect()}
    assert out == {"a": 11, "b": 1}


def test_lookup_as_of_matches_brute_force(spark):
    rnd = random.Random(7)
    recs = [(f"E{rnd.randint(1, 5)}", D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 400)), i, float(i))
            for i in range(60)]
    probes = [(f"E{rnd.randint(1, 6)}", D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 450)), j)
              for j in range(80)]
    r = spark.createDataFrame(recs, "emp string, d date, rid int, v double")
    p = spark.createDataFrame(probes, "emp string, on date, pid int")
    for strict in (False, True):
        iv = holding_intervals(r, "emp", "d", [F.col("rid")], strict=strict)
        got = {row.pid: row.v for row in lookup_as_of(p, "emp", "on", iv, "emp", {"v": "v"}).collect()}
        for emp, on, pid in probes:
            cands = [x for x in recs if x[0] == emp and (x[1] < on if strict else x[1] <= on)]
            want = max(cands, key=lambda x: (x[1], x[2]))[3] if cands else None
            assert got[pid] == want, (strict, emp, on)


def test_closure_walks_depths_and_flags_cycles(spark):
    edges = spark.createDataFrame(
        [("A", None), ("B", "A"), ("C", "B"), ("X", "Y"), ("Y", "X"), ("Z", "GONE")],
        "id string, parent string")
    rows = ancestor_closure(edges, "id", "parent").collect()
    got = {(r.start, r.ancestor): (r.depth, list(r.path), r.in_cycle) for r in rows}
    assert got[("C", "A")] == (2, ["A", "B", "C"], False)
    assert got[("X", "Y")] == (1, ["Y", "X"], True)
    assert got[("X", "X")] == (0, ["X"], True)
    assert ("Z", "GONE") not in got
    with_unknown = ancestor_closure(edges, "id", "parent", emit_unknown_parent=True).collect()
    assert any(r.start == "Z" and r.ancestor == "GONE" and r.depth == 1 for r in with_unknown)


def plain_chain(parents, node):
    chain = [node]
    while parents.get(chain[-1]) in parents:
        if parents[chain[-1]] in chain:
            return chain, True
        chain.append(parents[chain[-1]])
    return chain, False


def test_long_chains_take_few_rounds(spark, monkeypatch):
    parents = {i: i - 1 for i in range(1, 1000)} | {0: None}
    parents |= {2000 + i: 2000 + (i + 1) % 37 for i in range(37)} | {3000 + i: 3001 + i for i in range(50)} | {3050: 2005, 4000: 4000, 4001: 4000}
    rounds = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, **how: rounds.append(1) or checkpoint(df, **how))
    edges = spark.createDataFrame(list(parents.items()), "id int, parent int")
    got = {r.node: (r.chain, r.in_cycle) for r in ancestor_chains(edges, "id", "parent").collect()}
    assert got == {node: plain_chain(parents, node) for node in parents}
    assert len(rounds) <= 12


def test_exact_median_matches_numpy_with_skew_and_nulls(spark):
    rnd = random.Random(3)
    rows = [("g1", 100.0)] * 500 + [("g1", float(rnd.randint(0, 1000))) for _ in range(333)]
    rows += [("g2", float(x)) for x in (5, 1, 3, 2)] + [("g2", None)] + [(None, 7.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ("g1", "g2", None):
        vals = [v for k, v in rows if k == g and v is not None]
        assert abs(got[g] - float(np.median(vals))) < 1e-9
