"""The compensation dimension: one entry per pay grade in use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.derived import OPEN_END
from talentlake.operators.keys import assign_dense_keys
from talentlake.session import scratch_path
from talentlake.sources.feeds import read_feed


def pay_grades(job_events: DataFrame) -> DataFrame:
    """One row per pay grade. What no feed tells has its declared default:
    monthly pay in VND, without overtime or commission. Redelivered events
    change neither an earliest date nor a maximum, so they need no removal."""
    def ever_paid(column: str):
        return F.coalesce(F.max(F.col(column) > 0), F.lit(False))

    grades = job_events.filter("pay_grade is not null").groupBy("pay_grade").agg(
        ever_paid("bonus_amount").alias("bonus_eligible"), ever_paid("stock_options_granted").alias("stock_option_eligible"),
        F.min("effective_date").alias("valid_from"))
    return assign_dense_keys(grades, "compensation_key", ["pay_grade"]).select(
        F.col("compensation_key").cast("int"), F.col("pay_grade").alias("compensation_id"),
        F.concat(F.lit("Band "), "pay_grade").alias("salary_band"), "pay_grade", F.lit("VND").alias("currency"),
        F.lit("Monthly").alias("pay_frequency"), F.lit(False).alias("overtime_eligible"), "bonus_eligible",
        F.lit(False).alias("commission_eligible"), "stock_option_eligible", "valid_from",
        F.lit(OPEN_END).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))


def compensation_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write the dimension table and read it back."""
    path = scratch_path(spark, f"dim-compensation-{uuid.uuid4().hex}")
    pay_grades(read_feed(spark, root, "job_events")).write.parquet(path)
    return spark.read.parquet(path)
