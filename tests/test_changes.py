"""Stored tables change in the files that hold affected rows, and nowhere else."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.metrics import reporting
from talentlake.plans import quality, silver
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import changes, landing
from talentlake.sources.feeds import Feeds

NOW, LATER = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _files(spark, folder):
    return set(changes.files_of(changes.read_table(spark, folder, with_files=True)))


def test_only_named_files_are_replaced(spark, tmp_path):
    folder = str(tmp_path / "a table")
    rows = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (4, None)], "id int, part string")
    changes.create_table(rows, folder, NOW, ["part"])
    before = _files(spark, folder)
    stored = changes.read_table(spark, folder, with_files=True)
    hit = changes.files_of(stored.where("id = 1"))
    changes.replace_files(spark, folder, hit, stored.where(F.col(changes.FILE).isin(hit) & (F.col("id") != 1)), LATER, "test")
    assert sorted(r.id for r in changes.read_table(spark, folder).collect()) == [2, 3, 4]
    assert len(before) == 3 and before - _files(spark, folder) == set(hit) == set(changes.replaced_files(spark, folder))
    with pytest.raises(ValueError):
        changes.create_table(rows, folder, LATER)


def test_rows_of_a_write_that_was_not_logged_are_not_read(spark, tmp_path):
    folder = str(tmp_path)
    changes.create_table(spark.range(3), folder, NOW)
    spark.range(5).write.parquet(os.path.join(folder, "rows", "change=change-unfinished"))
    assert changes.read_table(spark, folder).count() == 3


def test_replaced_files_are_not_scanned(spark, tmp_path):
    folder = str(tmp_path)
    changes.create_table(spark.range(10).withColumn("part", F.col("id") % 5), folder, NOW, ["part"])
    hit = changes.files_of(changes.read_table(spark, folder, with_files=True).where("part = 2"))
    changes.replace_files(spark, folder, hit, changes.read_table(spark, folder).limit(0), LATER, "test")
    table = changes.read_table(spark, folder)
    for file in hit:  # unreadable from now on
        with open(file.removeprefix("file:"), "w") as broken:
            broken.write("not a table")
    assert sorted(r.id for r in table.collect()) == [0, 1, 3, 4, 5, 6, 8, 9]


def test_refreshed_headcount_equals_a_full_build(spark, small_dir, tmp_path):
    wh, folder = Warehouse(spark, small_dir), str(tmp_path)
    full = _rows(jobs.agg_monthly_headcount(spark, small_dir))
    stale = wh.lean_snapshot.where("date_key < 20251130 or employee_id like '%1'")
    reporting.store_monthly_headcount(stale, folder, NOW)
    assert _rows(reporting.monthly_headcount(spark, folder)) != full
    before = _files(spark, folder)
    reporting.refresh_monthly_headcount(wh, folder, "2025-11-30", "2025-12-31", LATER)
    assert _rows(reporting.monthly_headcount(spark, folder)) == full
    assert len(before - _files(spark, folder)) == 2
    by_date = {r.date_key: r.headcount for r in reporting.monthly_headcount(spark, folder, ["date_key"]).collect()}
    assert by_date == {r.date_key: r["count"] for r in wh.lean_snapshot.groupBy("date_key").count().collect()}


def test_replay_of_some_days_replaces_their_employees(spark, small_dir, tmp_path):
    hris = Feeds(spark, small_dir).hris_employees
    bronze, folder = str(tmp_path / "bronze"), str(tmp_path / "records")
    landing.land_hris_extracts(spark, os.path.join(small_dir, "hris_employees.parquet"), bronze)
    day = hris.agg(F.to_date(F.min("extracted_at")).alias("d")).first().d
    everyone, some = silver.clean_employee_records(hris), silver.clean_employee_records(hris.where(F.to_date("extracted_at") == F.lit(day)))
    changes.create_table(everyone, folder, NOW)
    silver.replay_extracts(spark, bronze, folder, LATER, [str(day)])
    expected = everyone.join(some.select("employee_id"), "employee_id", "left_anti").select(everyone.columns).unionByName(some)
    assert some.count() > 0 and _rows(changes.read_table(spark, folder)) == _rows(expected)
    assert _rows(jobs.replay_bronze(spark, small_dir)) == _rows(everyone)


def test_unique_keys_count_different_rows(spark, odd_dir):
    feeds = Feeds(spark, odd_dir)
    got = {(r.table_name, r.key_value): r.row_count for r in quality.check_unique_keys(feeds).collect()}
    expected = {}
    for table, keys in quality.NATURAL_KEYS.items():
        df = getattr(feeds, table)
        seen = {}
        texts = [quality.key_text(df, k).alias(f"_key{i}") for i, k in enumerate(keys)]
        for row in df.select(*texts, F.struct(*df.columns).alias("row")).collect():
            key = row[:len(keys)]
            if None not in key:
                seen.setdefault("|".join(key), set()).add(repr(row.row))
        expected |= {(table, key): len(rows) for key, rows in seen.items() if len(rows) > 1}
    assert expected and got == expected


def test_reviews_are_written_by_verdict(spark, small_dir, tmp_path):
    feeds, good, bad = Feeds(spark, small_dir), str(tmp_path / "good"), str(tmp_path / "bad")
    quality.quarantine_invalid_reviews(feeds.perf_reviews, feeds.job_events, good, bad)
    kept, quarantined = spark.read.parquet(good), spark.read.parquet(bad)
    assert kept.columns == feeds.perf_reviews.columns and quarantined.where(F.size("violations") == 0).count() == 0
    assert kept.count() + quarantined.count() == feeds.perf_reviews.select("review_id").distinct().count()
