"""Metrics over operational records: each reads the records it needs from a
folder of feeds and returns one row per group and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.metrics import external
from talentlake.metrics.workforce import active_rows
from talentlake.operators.asof import join_valid_version
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import operations


def attendance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hours worked, overtime and leave per employee and month."""
    return external.attendance_summary(operations.attendance(spark, root))


def safety_incident_rate(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per 200,000 hours worked, by month; no rate where no hours are recorded."""
    incidents = operations.cases(spark, root, "Safety Incident").select(
        F.col("case_id").alias("incident_id"), F.col("opened_at").alias("occurred_at"))
    return external.safety_incident_rate(incidents, operations.attendance(spark, root))


def grievance_resolution_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from filing to resolution, by month of resolution."""
    grievances = operations.cases(spark, root, "Grievance")
    return external.grievance_resolution_time(grievances.withColumnRenamed("opened_at", "filed_at"))


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings by quarter and severity."""
    findings = operations.cases(spark, root, "Audit Finding")
    return external.audit_findings(findings.select(F.col("case_id").alias("finding_id"), "severity", F.col("opened_at").alias("found_at")))


def benefits_utilization(spark: SparkSession, root: str, last_year: int | None = None) -> DataFrame:
    """Employees who used a benefit as a share of those entitled to it, by year, up to the last year of the data."""
    entitlements = operations.reward_records(spark, root, "Benefit")
    last_year = last_year or operations.last_benefit_year(entitlements) or 0
    return external.benefits_utilization(operations.benefit_years(entitlements, last_year), "year")


def salary_vs_market(spark: SparkSession, root: str) -> DataFrame:
    """Mean base pay at each year's end against the market's median, by job family and level."""
    wh = Warehouse(spark, root)
    staff = active_rows(wh).filter(F.month("snapshot_date") == 12)
    pay = join_valid_version(staff, wh.position_dim, "position_id", "position_id", "snapshot_date",
                             {"job_family": "job_family", "job_level": "job_level"})
    market = operations.reward_records(spark, root, "Market Pay").select(
        "job_family", "job_level", F.col("survey_year").alias("year"), F.col("market_p50").alias("market_salary"))
    return external.salary_vs_market(pay.withColumn("year", F.year("snapshot_date")), market)


def job_run_health(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and run time of each data job, by week."""
    return external.pipeline_health(operations.job_runs(spark, root), success="succeeded")


def usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Views, downloads and changes per resource, user and month."""
    return external.usage_summary(operations.data_accesses(spark, root))
