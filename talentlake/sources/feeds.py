"""Access to the raw feeds as they are landed: one Parquet dataset per feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

HR_FEEDS = (
    "hris_employees", "job_events", "requisitions", "perf_reviews",
    "training_enrolments", "engagement_surveys", "policy_sales", "org_units",
    "job_positions", "work_sites", "sales_channels", "channel_periods",
)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed. Columns are pruned and filters pushed by Catalyst.

    Days and months of the feeds' times are those of UTC, so the session is set to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(feed_path(root, name))


class Feeds:
    """Lazily opened raw feeds below one folder, accessed by attribute."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in HR_FEEDS:
            df = read_feed(self.spark, self.root, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def distinct_job_events(self) -> DataFrame:
        """job_events with redelivered copies (same event_id) removed."""
        return self.job_events.dropDuplicates(["event_id"])

    @cached_property
    def distinct_sales(self) -> DataFrame:
        """policy_sales with repeated sale_id rows counted once."""
        return self.policy_sales.dropDuplicates(["sale_id"])
