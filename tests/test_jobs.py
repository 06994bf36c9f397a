"""Every job runs over the odd tables (nulls, repeats, repeated keys), and
the laws that tie jobs together hold on the small tables."""

import inspect

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from talentlake import jobs
from talentlake.sources.feeds import Feeds

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
    assert not any(c.startswith("_") for c in df.columns)


def test_employee_versions_do_not_overlap(spark, small_dir):
    dim = jobs.employee_dimension(spark, small_dir)
    w = Window.partitionBy("employee_id").orderBy("valid_from")
    bad = dim.withColumn("_next", F.lead("valid_from").over(w)).filter(
        (F.col("_next").isNotNull() & (F.col("valid_to") >= F.col("_next"))) | (F.col("valid_from") > F.col("valid_to")))
    assert bad.count() == 0
    current = dim.groupBy("employee_id").agg(F.sum(F.col("is_current").cast("int")).alias("n"))
    assert current.filter("n != 1").count() == 0
    assert dim.select("employee_key").distinct().count() == dim.count()


def test_snapshot_has_one_row_per_employee_and_date(spark, small_dir):
    snap = jobs.employee_snapshot(spark, small_dir)
    assert snap.groupBy("snapshot_date", "employee_id").count().filter("count > 1").count() == 0
    assert snap.filter(F.col("snapshot_date") != F.last_day("snapshot_date")).count() == 0


def test_channel_totals_agree_across_grains(spark, small_dir):
    a = jobs.channel_achievement(spark, small_dir).filter(F.col("product_id").isNull())
    sums = a.groupBy("aggregation_level").agg(F.sum("total_sales_amount").alias("s")).collect()
    values = {r.aggregation_level: r.s for r in sums}
    assert len(set(values.values())) == 1, values


def test_quarantine_partitions_reviews(spark, small_dir):
    flagged = jobs.quarantine_invalid_reviews(spark, small_dir)
    reviews = Feeds(spark, small_dir).perf_reviews
    assert flagged.count() == reviews.select("review_id").distinct().count()
    assert flagged.filter(F.col("is_quarantined") != (F.size("violations") > 0)).count() == 0


def test_masked_tokens_are_joinable_and_hide_ids(spark, small_dir):
    m = jobs.mask_employee_pii(spark, small_dir)
    c = jobs.clean_employee_records(spark, small_dir)
    assert m.select("employee_token").distinct().count() == c.count()
    assert m.join(c, F.col("employee_token") == F.col("employee_id")).count() == 0
