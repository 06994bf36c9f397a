"""Rows that arrive late, in several files or in large sums are all counted."""

import datetime as dt
import os
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from talentlake import session
from talentlake.plans.channels import build_channel_achievement
from talentlake.streaming import live


def test_largest_channel_stays_in_the_fact(spark, small_dir):
    sales = spark.read.parquet(os.path.join(small_dir, "policy_sales.parquet")).dropDuplicates(["sale_id"])
    large = sales.limit(20).withColumns({"channel_id": F.lit("CH-BIG"), "sale_date": F.lit(dt.date(2024, 5, 1)), "product_id": F.lit("P"),
                                         "sales_amount": F.lit(Decimal("9999999999999.99")), "commission_amount": F.lit(Decimal("9999999999.99"))})
    periods = spark.read.parquet(os.path.join(small_dir, "channel_periods.parquet"))
    rows = build_channel_achievement(large, periods).collect()
    assert len(rows) == 10
    assert {r["total_sales_amount"] for r in rows} == {20 * Decimal("9999999999999.99")}
    assert {r["total_revenue"] for r in rows} == {20 * Decimal("9999999999.99")}


def split_newest_first(spark, source, name, order, folder):
    """The feed as a folder of four files, of which the newest rows come first."""
    feed = spark.read.parquet(os.path.join(source, f"{name}.parquet")).withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc(order))))
    for part in range(1, 5):
        feed.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_streams_count_rows_in_any_order_and_from_several_files(spark, small_dir, tmp_path):
    split_newest_first(spark, small_dir, "policy_sales", "booked_at", tmp_path)
    stream = live.stream_feed(spark, str(tmp_path), "policy_sales", max_files_per_trigger=1)
    live.run_to_end(live.start_live_channel_sales(stream, str(tmp_path / "sales")))
    got = live.read_live_channel_sales(spark, str(tmp_path / "sales")).agg(F.sum("sales")).first()[0]
    assert got == spark.read.parquet(os.path.join(small_dir, "policy_sales.parquet")).select("sale_id").distinct().count()

    split_newest_first(spark, small_dir, "job_events", "recorded_at", tmp_path)
    stream = live.stream_feed(spark, str(tmp_path), "job_events", max_files_per_trigger=1)
    live.run_to_end(live.start_live_headcount(stream, str(tmp_path / "headcount")))
    got = {tuple(r) for r in live.read_keyed_sink(spark, str(tmp_path / "headcount/sink"), ["department_id"]).select("department_id", "headcount").collect()}
    assert got == {tuple(r) for r in live.live_headcount(spark, small_dir).select("department_id", "headcount").collect()}


def test_a_cluster_needs_its_settings():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError):
        session.secret(cluster, "talentlake.privacy.tokenSecret", "local")
    with pytest.raises(ValueError):
        session.checkpoint_dir(cluster)
