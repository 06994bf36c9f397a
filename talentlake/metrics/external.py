"""Metrics over operational records the HR feeds do not carry: market pay,
benefits, safety incidents, grievances, audits, attendance, pipeline runs
and data access. Each takes those records as DataFrames, so a team that
lands them can run the metric; column names are given per function."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D


def salary_vs_market(pay: DataFrame, market: DataFrame) -> DataFrame:
    """Internal mean pay against market pay per job family, level and year.

    ``pay``: (job_family, job_level, year, base_salary) rows, e.g. active
    snapshot rows with their position attributes; ``market``: (job_family,
    job_level, year, market_salary). Pay is averaged before the join."""
    internal = pay.groupBy("job_family", "job_level", "year").agg(
        F.count(F.lit(1)).alias("employees"), D.mean(F.col("base_salary")).alias("internal_salary"))
    m = market.groupBy("job_family", "job_level", "year").agg(D.mean(F.col("market_salary")).alias("market_salary"))
    df = internal.join(m, ["job_family", "job_level", "year"], "left")
    return df.withColumn("difference_percent", F.when(F.col("market_salary") > 0,
                                                      (F.col("internal_salary") / F.col("market_salary") - 1) * 100))


def benefits_utilization(enrolments: DataFrame, period: str = "month") -> DataFrame:
    """Employees using a benefit over those eligible, per benefit and period.

    ``enrolments``: (employee_id, benefit_id, period_date, eligible, used)."""
    out = enrolments.groupBy("benefit_id", F.trunc("period_date", period).alias("period_start")).agg(
        F.count_distinct(F.when(F.col("eligible"), F.col("employee_id"))).alias("eligible"),
        F.count_distinct(F.when(F.col("eligible") & F.col("used"), F.col("employee_id"))).alias("users"))
    return out.withColumn("utilization_percent", F.when(F.col("eligible") > 0, F.col("users") * 100.0 / F.col("eligible")))


def safety_incident_rate(incidents: DataFrame, attendance: DataFrame, period: str = "month") -> DataFrame:
    """Incidents per 200,000 hours worked; each side is aggregated per
    period before the two are joined.

    ``incidents``: (incident_id, occurred_at); ``attendance``: (work_date,
    hours_worked)."""
    inc = incidents.groupBy(F.trunc(F.to_date("occurred_at"), period).alias("period_start")).agg(
        F.count_distinct("incident_id").alias("incidents"))
    hrs = attendance.groupBy(F.trunc("work_date", period).alias("period_start")).agg(
        F.sum("hours_worked").cast("double").alias("hours_worked"))
    df = hrs.join(inc, "period_start", "full").na.fill({"incidents": 0, "hours_worked": 0.0})
    return df.withColumn("incident_rate", F.when(F.col("hours_worked") > 0,
                                                 F.col("incidents") * 200000.0 / F.col("hours_worked")))


def grievance_resolution_time(grievances: DataFrame, period: str = "month") -> DataFrame:
    """Mean days from filing to resolution of resolved grievances, per
    period of resolution. ``grievances``: (grievance_id, filed_at, resolved_at)."""
    done = grievances.filter(F.col("resolved_at").isNotNull())
    return done.groupBy(F.trunc(F.to_date("resolved_at"), period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("resolved"),
        D.mean(F.datediff(F.to_date("resolved_at"), F.to_date("filed_at"))).alias("avg_days_to_resolve"))


def audit_findings(findings: DataFrame) -> DataFrame:
    """Findings per severity and quarter. ``findings``: (finding_id, severity, found_at)."""
    return findings.groupBy(F.trunc(F.to_date("found_at"), "quarter").alias("quarter_start"), "severity").agg(
        F.count_distinct("finding_id").alias("findings"))


def attendance_summary(attendance: DataFrame, period: str = "month") -> DataFrame:
    """Hours worked, overtime and leave per employee and period.
    ``attendance``: (employee_id, work_date, hours_worked, overtime_hours, leave_hours)."""
    return attendance.groupBy("employee_id", F.trunc("work_date", period).alias("period_start")).agg(
        F.coalesce(F.sum("hours_worked"), F.lit(0)).alias("hours_worked"),
        F.coalesce(F.sum("overtime_hours"), F.lit(0)).alias("overtime_hours"),
        F.coalesce(F.sum("leave_hours"), F.lit(0)).alias("leave_hours"),
        F.count(F.lit(1)).alias("days_recorded"))


def pipeline_health(run_log: DataFrame, period: str = "week", success: str = "SUCCESS") -> DataFrame:
    """Success rate and run time per job and period.
    ``run_log``: (job_name, run_id, started_at, finished_at, status), with
    ``success`` as the status of a run that ended well."""
    secs = F.col("finished_at").cast("double") - F.col("started_at").cast("double")
    out = run_log.groupBy("job_name", F.date_trunc(period, "started_at").cast("date").alias("period_start")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == success, F.col("run_id"))).alias("succeeded"),
        D.mean(secs).alias("avg_seconds"),
        F.percentile_approx(secs, 0.95, 1000).alias("p95_seconds"))
    return out.withColumn("success_percent", F.col("succeeded") * 100.0 / F.col("runs"))


def usage_summary(access_log: DataFrame, period: str = "month") -> DataFrame:
    """Views, downloads and changes per resource and user.
    ``access_log``: (user_id, resource, action, at) with action view, download or change."""
    return access_log.groupBy("resource", "user_id", F.trunc(F.to_date("at"), period).alias("period_start")).agg(
        D.count_true(F.col("action") == "view").alias("views"),
        D.count_true(F.col("action") == "download").alias("downloads"),
        D.count_true(F.col("action") == "change").alias("changes"))
