"""Streams equal their batch results, including a restart from checkpoint
and copies of rows delivered in a later file."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from talentlake.streaming import assignments, live


def _split_into_files(df, folder, parts, order_col):
    """Write the rows as ``parts`` files in event-time order, with a copy of
    the first file's rows delivered again in the last one."""
    ordered = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col, *df.columns[:1])))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part-{i:03d}")
        chunk = ordered.filter(F.col("_part") == i).drop("_part")
        if i == parts:
            chunk = chunk.unionByName(ordered.filter(F.col("_part") == 1).drop("_part").limit(5))
        chunk.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _arrive(paths, inbox, upto):
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(inbox, os.path.basename(p) + ".parquet")):
                os.link(os.path.join(p, f), os.path.join(inbox, os.path.basename(p) + ".parquet"))


def _same(a, b):
    """Equal as multisets (the tables here are small enough to collect)."""
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=repr)
    return rows_a == rows_b


def test_live_channel_sales_equals_batch_across_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-sales-")
    sales = spark.read.parquet(os.path.join(small_dir, "policy_sales.parquet"))
    paths = _split_into_files(sales, os.path.join(work, "parts"), 4, "booked_at")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    _arrive(paths, inbox, 2)
    stream = live.stream_feed(spark, small_dir, "policy_sales", max_files_per_trigger=1, folder=inbox)
    live.run_to_end(live.start_live_channel_sales(stream, work))
    _arrive(paths, inbox, 4)
    stream = live.stream_feed(spark, small_dir, "policy_sales", max_files_per_trigger=1, folder=inbox)
    live.run_to_end(live.start_live_channel_sales(stream, work))
    got = live.read_live_channel_sales(spark, work)
    d = sales.dropDuplicates(["sale_id"])
    want = d.groupBy("channel_id", "sale_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("policies").cast("bigint").alias("policies"),
        F.sum("sales_amount").cast("decimal(25,2)").alias("sales_amount"),
        F.sum("premium_amount").cast("decimal(25,2)").alias("premium_amount"))
    assert _same(got.select(*want.columns), want)


@pytest.mark.parametrize("order", ["effective_date", "position_id"])
def test_assignment_history_equals_batch_in_any_order_and_after_a_restart(spark, small_dir, tmp_path, order):
    events = spark.read.parquet(os.path.join(small_dir, "job_events.parquet"))
    # by effective date, events recorded late arrive after later ones; by position, dates come in any order
    paths = _split_into_files(events, str(tmp_path / "parts"), 3, order)
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for arrived in (1, 3):
        _arrive(paths, inbox, arrived)
        stream = live.stream_feed(spark, small_dir, "job_events", max_files_per_trigger=1, folder=inbox)
        live.run_to_end(assignments.start_assignment_history(stream, str(tmp_path)))
    got = assignments.read_assignment_history(spark, str(tmp_path))
    assert _same(got, assignments.assignment_history(events).select(*got.columns))


def test_a_batch_changes_only_the_versions_it_touches(spark, small_dir, tmp_path):
    events = spark.read.parquet(os.path.join(small_dir, "job_events.parquet"))
    person = events.where("event_type = 'promotion'").first().employee_id
    first, later = events.where("event_type = 'hire'"), events.where(f"employee_id = '{person}' or event_type = 'hire'")
    for rows in (first, later):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = live.stream_feed(spark, small_dir, "job_events", folder=str(tmp_path / "inbox"))
        live.run_to_end(assignments.start_assignment_history(stream, str(tmp_path)))
    written = spark.read.parquet(str(tmp_path / "versions"))
    last = written.agg(F.max("batch_id")).first()[0]
    assert {r.employee_id for r in written.where(F.col("batch_id") == last).collect()} == {person}


def test_live_headcount_and_landing(spark, small_dir):
    events = spark.read.parquet(os.path.join(small_dir, "job_events.parquet"))
    got = live.live_headcount(spark, small_dir)
    d = events.dropDuplicates(["event_id"])
    deltas = d.select(F.explode(F.when(F.col("event_type") == "hire", F.array(F.struct(
        F.col("department_id").alias("d"), F.lit(1).alias("v"))))
        .when(F.col("event_type") == "exit", F.array(F.struct(F.col("department_id").alias("d"), F.lit(-1).alias("v"))))
        .when(F.col("event_type") == "transfer", F.array_compact(F.array(
            F.struct(F.col("department_id").alias("d"), F.lit(1).alias("v")),
            F.when(F.col("previous_department_id").isNotNull(), F.struct(
                F.col("previous_department_id").alias("d"), F.lit(-1).alias("v"))))))).alias("m"))
    want = deltas.groupBy(F.col("m.d").alias("department_id")).agg(F.sum("m.v").cast("bigint").alias("headcount"))
    assert _same(got.select("department_id", "headcount"), want)
    landed = live.land_job_event_stream(spark, small_dir)
    assert _same(landed, events)
