"""Operational records beside the HR feeds: attendance, workplace cases, rewards
and the platform's own log. Each reader keeps the version of a record that holds
and writes codes one way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.cleaning import strip_ws
from talentlake.operators.dedupe import latest_per_key
from talentlake.sources.feeds import read_feed


def attendance(spark: SparkSession, root: str) -> DataFrame:
    """One row per employee and day: the last export, corrections included.

    Rows are dealt by employee before they are sorted: no task sorts a whole file,
    and what follows per employee needs no other shuffle."""
    hours = ["hours_worked", "overtime_hours", "leave_hours"]
    rows = read_feed(spark, root, "attendance_records").select("employee_id", "work_date", "exported_at", *hours)
    return latest_per_key(rows.repartition("employee_id"), ["employee_id", "work_date"],
                          [F.col("exported_at").desc(), *[F.col(c).desc() for c in hours]]).drop("exported_at")


def cases(spark: SparkSession, root: str, case_type: str) -> DataFrame:
    """The latest version of each case of one type; ``severity`` in title case."""
    rows = read_feed(spark, root, "workplace_cases").filter(F.col("case_type") == case_type)
    latest = latest_per_key(rows, ["case_id"], [F.col("updated_at").desc(), F.col("resolved_at").desc(), F.col("severity")])
    return latest.withColumn("severity", F.initcap(strip_ws(F.col("severity"))))


def reward_records(spark: SparkSession, root: str, record_type: str) -> DataFrame:
    """The latest version of each reward record of one type."""
    rows = read_feed(spark, root, "reward_records").filter(F.col("record_type") == record_type)
    return latest_per_key(rows, ["record_id"], [F.col("updated_at").desc(), F.size("uses").desc(), F.col("market_p50").desc()])


def last_benefit_year(entitlements: DataFrame) -> int | None:
    """The last year in which an entitlement began or was used."""
    years = entitlements.select(F.year(F.greatest("eligible_from", F.array_max("uses.used_on"))).alias("year"))
    return years.agg(F.max("year")).first()[0]


def benefit_years(entitlements: DataFrame, last_year: int) -> DataFrame:
    """One row per entitlement and calendar year in which it was open, up to
    ``last_year``; ``used`` tells whether it was used in that year while open."""
    until = F.coalesce("eligible_to", F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))
    years = entitlements.filter(F.col("eligible_from") <= until).withColumn(
        "year", F.explode(F.sequence(F.year("eligible_from"), F.year(until)))).filter(F.col("year") <= last_year)
    in_year = F.exists("uses", lambda u: (F.year(u["used_on"]) == F.col("year"))
                       & u["used_on"].between(F.col("eligible_from"), until))
    return years.select("employee_id", "benefit_id", F.make_date("year", F.lit(1), F.lit(1)).alias("period_date"),
                        F.lit(True).alias("eligible"), F.coalesce(in_year, F.lit(False)).alias("used"))


def job_runs(spark: SparkSession, root: str) -> DataFrame:
    """The last logged state of each run; a run that never reported an end stays 'running'."""
    rows = read_feed(spark, root, "platform_log").filter(F.col("entry_type") == "run")
    return latest_per_key(rows, ["entry_id"], [F.col("logged_at").desc(), F.col("finished_at").desc()]).select(
        F.col("entry_id").alias("run_id"), "job_name", "started_at", "finished_at", "status")


def data_accesses(spark: SparkSession, root: str) -> DataFrame:
    """Every view, download and change once; log-ins touch no resource and are left out."""
    rows = read_feed(spark, root, "platform_log").filter(F.col("entry_type") == "access")
    action = F.lower(strip_ws(F.col("action")))
    return (rows.withColumn("action", action).filter(F.col("action").isin("view", "download", "change"))
            .dropDuplicates(["entry_id"]).select("user_id", "resource", "action", F.col("logged_at").alias("at")))
