"""Incremental loads equal full rebuilds; keys stay stable."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.plans import dimensions as dims
from talentlake.operators.dedupe import latest_per_key
from talentlake.plans import incremental, silver
from talentlake.plans import snapshot as snap
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import landing, versions
from talentlake.sources.feeds import Feeds


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_merge_equals_rebuild(spark, small_dir):
    hris = Feeds(spark, small_dir).hris_employees
    merged = jobs.merge_employee_changes(spark, small_dir)
    full = dims.build_employee_dimension(hris)
    cols = [c for c in merged.columns if c != "employee_key"]
    assert _rows(merged, cols) == _rows(full, cols)
    assert merged.select("employee_key").distinct().count() == merged.count()


def test_merge_writes_a_version_and_stamps_what_changed(spark, small_dir, tmp_path):
    hris = Feeds(spark, small_dir).hris_employees
    incremental.merge_employee_changes_job(hris, str(tmp_path))
    before, after = (versions.read_version(spark, str(tmp_path / "dim_employee"), n) for n in (1, 2))
    cols = [c for c in before.columns if c != "updated_at"]
    old = {tuple(r) for r in before.select(*cols).collect()}
    changed = {True: set(), False: set()}
    for r in after.collect():
        changed[tuple(r[c] for c in cols) in old].add(r.updated_at)
    assert changed == {True: {dt.datetime(2025, 7, 1)}, False: {dt.datetime(2025, 7, 2)}}


def test_versions_join_on_their_key_without_a_shuffle(spark, tmp_path):
    now, folders = dt.datetime(2025, 1, 1), [str(tmp_path / name) for name in "ab"]
    for folder in folders:
        versions.write_version(spark.range(100).selectExpr("id", "id * 2 as double"), folder, now, by="id", buckets=3)
    assert versions.write_version(spark.range(7), folders[0], now, by="id", buckets=3) == 2
    for name in spark.read.parquet(f"{folders[0]}/versions").collect():
        spark.sql(f"DROP TABLE {name.name}")  # as in a session that did not write them
    a, b = versions.read_version(spark, folders[0], 1), versions.read_version(spark, folders[1])
    joined = a.join(b.hint("merge"), "id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 100 and versions.read_version(spark, folders[0]).count() == 7


def test_keys_are_stable_across_loads(spark, small_dir):
    k = jobs.assign_employee_keys(spark, small_dir)
    one = {(r.employee_id, r.valid_from): r.employee_key for r in k.filter("load_number = 1").collect()}
    two = {(r.employee_id, r.valid_from): r.employee_key for r in k.filter("load_number = 2").collect()}
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    for key, value in two.items():
        if key in one:
            assert one[key] == value
    new = sorted(v for key, v in two.items() if key not in one)
    assert new == list(range(len(one) + 1, len(one) + 1 + len(new)))


def test_upsert_is_repeatable(spark, small_dir):
    req = Feeds(spark, small_dir).requisitions.dropDuplicates(["requisition_id", "updated_at"])
    cut = F.lit("2025-01-01").cast("timestamp")
    t1 = incremental.upsert_requisitions(None, req.filter(F.col("updated_at") < cut), dt.datetime(2025, 1, 1))
    t2 = incremental.upsert_requisitions(t1, req.filter(F.col("updated_at") >= cut), dt.datetime(2026, 1, 1))
    t3 = incremental.upsert_requisitions(t2, req.filter(F.col("updated_at") >= cut), dt.datetime(2026, 1, 1))
    assert _rows(t2, t2.columns) == _rows(t3, t2.columns)
    assert t2.count() == req.select("requisition_id").distinct().count()


def test_snapshot_refresh_equals_full_write(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    base = tempfile.mkdtemp(prefix="snap-")
    full, part = os.path.join(base, "full"), os.path.join(base, "part")
    snap.write_snapshot(wh.employee_snapshot, full)
    snap.write_snapshot(wh.employee_snapshot, part)
    snap.write_snapshot(wh.snapshot_between("2024-06-01", "2024-07-31"), part, months=["2024-06", "2024-07"])
    snap.write_snapshot(wh.snapshot_between("2024-06-01", "2024-06-30"), part, months=["2024-06"])
    a, b = snap.read_snapshot(spark, full), snap.read_snapshot(spark, part)
    assert _rows(a, a.columns) == _rows(b, a.columns)


def test_a_large_month_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4MB")
    files = {}
    try:
        for name, n in (("small", 400), ("large", 400_000)):
            rows = spark.range(0, n, numPartitions=4).select(F.sha2(F.col("id").cast("string"), 256).alias("employee_id"),
                                                             F.lit(dt.date(2024, 6, 30)).alias("snapshot_date"), F.lit(20240630).alias("date_key"))
            snap.write_snapshot(rows, str(tmp_path / name))
            files[name] = len(list((tmp_path / name).glob("*/*/*.parquet")))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert files["small"] == 1 < files["large"]


def test_landing_round_trip_and_replay(spark, small_dir):
    src = os.path.join(small_dir, "hris_employees.parquet")
    bronze = os.path.join(tempfile.mkdtemp(prefix="bronze-"), "hris")
    landing.land_hris_extracts(spark, src, bronze)
    landing.land_hris_extracts(spark, src, bronze)  # landing twice changes nothing
    raw = spark.read.parquet(src)
    back = landing.read_bronze_extracts(spark, bronze)
    assert _rows(back.drop("year", "month", "day"), raw.columns) == _rows(raw, raw.columns)
    replayed = silver.clean_employee_records(landing.read_bronze_extracts(spark, bronze).drop("year", "month", "day"))
    direct = silver.clean_employee_records(raw)
    assert _rows(replayed, raw.columns) == _rows(direct, raw.columns)


def test_generic_scd2_merge_on_departments(spark, small_dir):
    org = Feeds(spark, small_dir).org_units
    cut = org.select(F.expr("percentile_approx(unix_micros(recorded_at), 0.6)").alias("c")).first().c
    first = org.filter(F.expr(f"unix_micros(recorded_at) < {cut}"))
    batch = org.filter(F.expr(f"unix_micros(recorded_at) >= {cut}"))
    order = [F.col("recorded_at").desc()]
    recs = latest_per_key(first, ["department_id", "effective_date"], order)
    dim1 = incremental.stamp_dimension(dims.build_department_dimension(first), dt.datetime(2025, 1, 1))
    incoming = latest_per_key(batch, ["department_id", "effective_date"], order)
    _, merged = incremental.merge_scd2(recs, dim1, incoming, "department_id", "effective_date", order,
                                       dims.DEPARTMENT_ATTRS, "department_key", dt.datetime(2025, 2, 1))
    full = dims.build_department_dimension(org)
    cols = ["department_id", *dims.DEPARTMENT_ATTRS, "valid_from", "valid_to", "is_current"]
    assert _rows(merged, cols) == _rows(full, cols)
    assert merged.select("department_key").distinct().count() == merged.count()
