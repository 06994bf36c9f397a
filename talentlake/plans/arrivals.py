"""Deliveries per feed and day, with an alert when a day's volume is unusual."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.sources.feeds import read_feed

ARRIVAL_TIMES = {"hris_employees": "extracted_at", "job_events": "recorded_at", "training_enrolments": "recorded_at",
                 "policy_sales": "booked_at"}
USUAL_DAYS = 28


def daily_arrivals(df: DataFrame, feed: str, arrived_at: str, key: str) -> DataFrame:
    """Rows and repeated rows of one feed for every day from its first to its
    last arrival. Rows are counted per key first, so no day is gathered into one task."""
    per_key = df.groupBy(F.to_date(arrived_at).alias("arrival_day"), F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    counted = per_key.groupBy("arrival_day").agg(F.sum("n").alias("row_count"), F.count("key").alias("ids"))
    days = df.agg(F.to_date(F.min(arrived_at)).alias("a"), F.to_date(F.max(arrived_at)).alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("arrival_day"))
    rows = F.coalesce("row_count", F.lit(0))
    return days.join(counted, "arrival_day", "left").select(
        F.lit(feed).alias("feed"), "arrival_day", rows.alias("row_count"), (rows - F.coalesce("ids", F.lit(0))).alias("repeated_rows"))


def with_alerts(arrivals: DataFrame) -> DataFrame:
    """Add ``usual_rows``, the mean of the 28 days before (null until there are
    as many), and ``alert``: below half or above twice of it."""
    by_day = Window.partitionBy("feed").orderBy("arrival_day")  # one row per day
    usual = F.when(F.row_number().over(by_day) > USUAL_DAYS, F.avg("row_count").over(by_day.rowsBetween(-USUAL_DAYS, -1)))
    unusual = (F.col("row_count") < F.col("usual_rows") / 2) | (F.col("row_count") > F.col("usual_rows") * 2)
    return arrivals.withColumn("usual_rows", usual).withColumn("alert", F.coalesce(unusual, F.lit(False)))


def monitor_feed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Daily deliveries of the feeds that arrive steadily."""
    feeds = {name: read_feed(spark, root, name) for name in ARRIVAL_TIMES}
    return with_alerts(functools.reduce(DataFrame.unionByName, [
        daily_arrivals(df, name, ARRIVAL_TIMES[name], df.columns[0]) for name, df in feeds.items()]))
