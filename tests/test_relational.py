"""Relational building blocks on small made-up rows built here."""

from pyspark.sql import functions as F

from talentlake.operators import relational as R


def test_drill_across_does_not_multiply(spark):
    leavers = spark.createDataFrame([("2024-01", "D1", 2), ("2024-01", None, 1)], "m string, d string, leavers int")
    joiners = spark.createDataFrame([("2024-01", "D1", 5), ("2024-02", "D2", 1)], "m string, d string, joiners int")
    out = {(r.m, r.d): (r.leavers, r.joiners) for r in R.drill_across([leavers, joiners], ["m", "d"]).collect()}
    assert out == {("2024-01", "D1"): (2, 5), ("2024-01", None): (1, None), ("2024-02", "D2"): (None, 1)}


def test_roles_measures_threshold_and_sort(spark):
    dim = spark.createDataFrame([("D1", "Sales"), ("D2", "Ops")], "id string, name string")
    moves = spark.createDataFrame([("D1", "D2", 1.0), ("D1", "D2", 3.0), ("D2", "D1", None)],
                                  "a string, b string, v double")
    named = R.join_roles(moves, dim, "id", {"a": "from_name", "b": "to_name"}, "name")
    agg = R.summarize(named, ["from_name", "to_name"], means=["v"])
    kept = {(r.from_name, r.to_name): (r.rows, r.avg_v) for r in R.groups_over_threshold(agg, "rows", 2).collect()}
    assert kept == {("Sales", "Ops"): (2, 2.0)}
    cm = R.conditional_measures(named, ["from_name"], {"big": F.col("v") > 2}).collect()
    assert {r.from_name: r.big for r in cm} == {"Sales": 1, "Ops": 0}
    rows = spark.createDataFrame([(None,), ("b",), ("a",)], "k string")
    assert [r.k for r in R.sort_report(rows, [("k", "asc")]).collect()] == ["a", "b", None]
    assert [r.k for r in R.sort_report(rows, [("k", "desc")]).collect()] == [None, "b", "a"]
    pct = spark.createDataFrame([(1, 3), (1, 0)], "p int, w int").select(R.percent_of(F.col("p"), F.col("w")).alias("x"))
    assert [r.x for r in pct.collect()][1] is None and float(pct.first().x) == 33.33
