"""The nightly load: land, clean, validate, historise and model every
source into the star schema, writing tables in foreign-key order
(dimensions before the facts that reference them)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.metrics.reporting import calendar_dimension
from talentlake.plans import channels, facts, incremental, quality, silver
from talentlake.plans import snapshot as snap
from talentlake.plans.warehouse import Warehouse
from talentlake.session import measured_broadcasts
from talentlake.sources import landing


def load_warehouse(spark: SparkSession, root: str, target: str, now: dt.datetime | None = None,
                   tolerated: Sequence[str] = ("duplicate_record",)) -> DataFrame:
    """Run the whole load below ``target`` and return one row per written
    table with its layer, row count and path.

    Employee extracts are landed and validated first. An issue of a rule that is
    not ``tolerated`` stops the load with ``quality.BatchRejected`` before any
    silver or gold table is written; the log says which records to mend."""
    with measured_broadcasts(spark):
        return _load(spark, root, target, now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), tolerated)


def _load(spark: SparkSession, root: str, target: str, now: dt.datetime, tolerated: Sequence[str]) -> DataFrame:
    written: list[tuple[str, str, str]] = []

    def put(layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = f"{target.rstrip('/')}/{layer}/{name}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        written.append((layer, name, path))
        return path

    def put_and_use(layer: str, name: str, attr: str, df: DataFrame) -> None:
        """Write a table, then let every later step read the written copy:
        each layer is computed once, and its lineage ends at the files, so a
        lost executor recomputes from them rather than from the raw feeds."""
        path = put(layer, name, df)
        setattr(wh, attr, spark.read.parquet(path))

    # bronze
    bronze = f"{target.rstrip('/')}/bronze/hris_employees"
    landing.land_hris_extracts(spark, f"{root.rstrip('/')}/hris_employees.parquet", bronze)
    written.append(("bronze", "hris_employees", bronze))
    wh = Warehouse(spark, root)
    hris = landing.read_bronze_extracts(spark, bronze).drop("year", "month", "day")

    # quality gates and silver
    issue_log = f"{target.rstrip('/')}/quality/employee_batch_issues"
    quality.log_issues(quality.validate_employee_batch(hris), issue_log, tolerated)
    written.append(("quality", "employee_batch_issues", issue_log))
    put("silver", "employee_records", silver.clean_employee_records(hris))
    good_reviews, bad_reviews = facts.split_reviews(wh.feeds.perf_reviews)
    put("silver", "performance_reviews", good_reviews)
    put("quality", "quarantined_reviews", bad_reviews)
    _, bad_training = facts.split_enrolments(wh.feeds.training_enrolments)
    put("quality", "quarantined_enrolments", bad_training)

    # silver building blocks shared by several facts
    put_and_use("silver", "job_states", "job_states", wh.job_states)
    put_and_use("silver", "employee_versions", "employee_versions", wh.employee_versions)

    # gold dimensions, then facts
    put("gold", "dim_date", calendar_dimension(spark, "2020-01-01", "2030-12-31"))
    put_and_use("gold", "dim_location", "location_dim", wh.location_dim)
    put_and_use("gold", "dim_department", "department_dim", wh.department_dim)
    put_and_use("gold", "dim_position", "position_dim", wh.position_dim)
    put_and_use("gold", "dim_channel", "channel_dim", wh.channel_dim)
    put_and_use("gold", "dim_product", "product_dim", wh.product_dim)
    put_and_use("gold", "dim_employee", "employee_dim", incremental.stamp_dimension(wh.employee_dim, now))
    put("silver", "employee_day_records", incremental.employee_day_records(hris))
    put_and_use("gold", "fact_performance", "performance_fact", wh.performance_fact)

    snap_path = f"{target.rstrip('/')}/gold/fact_employee_snapshot"
    snap.write_snapshot(wh.employee_snapshot, snap_path)
    written.append(("gold", "fact_employee_snapshot", snap_path))
    put("gold", "fact_recruitment", wh.recruitment_fact)
    put("gold", "fact_training", wh.training_fact)
    put("gold", "fact_compensation_history", wh.compensation_history)
    put("gold", "fact_turnover", wh.turnover_fact)
    put("gold", "fact_employee_movement", wh.movement_fact)
    fact, bad_rates = channels.split_channel_achievement(wh.feeds.distinct_sales, wh.feeds.channel_periods)
    put("quality", "quarantined_channel_achievement", bad_rates)
    put("gold", "fact_channel_achievement", fact.withColumn("year", F.year("period_start")), ["year"])

    # the summary is a handful of counts of the written tables
    rows = [(layer, name, spark.read.parquet(path).count(), path) for layer, name, path in written]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, path string")
