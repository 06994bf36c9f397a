"""The periodic employee snapshot: one row per employee per month end.

Each job state covers an interval of dates. Instead of joining every
employee to every calendar date (a range join that grows as employees x
days), each state's interval is clipped to the requested dates, to the
employee's hire and to the exit month, and only the month ends inside it
are generated with ``explode(sequence(...))``. That is a narrow, per-row
operation: the snapshot is produced without any join against the calendar.
Ratings are attached the same way, from rating intervals exploded to the
month ends they cover, with an equi-join on (employee_id, snapshot_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.functions.calendar import (last_month_end_on_or_before, literal_month_index,
                                           month_end_from_index, month_index)

SNAPSHOT_START = "2021-01-31"
SNAPSHOT_END = "2025-12-31"

SNAPSHOT_COLUMNS = ["snapshot_date", "date_key", "employee_id", "department_id", "position_id",
                    "location_id", "base_salary", "total_compensation", "tenure_days",
                    "tenure_years", "age_years", "is_active_employee", "is_new_hire",
                    "is_termination", "performance_score"]


def _month_grid(df: DataFrame, lo: F.Column, hi: F.Column, out: str = "snapshot_date") -> DataFrame:
    """Explode the month ends with index in [lo, hi] (none when lo > hi)."""
    seq = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return (df.withColumn("_idx", F.explode(seq))
            .withColumn(out, month_end_from_index(F.col("_idx"))).drop("_idx"))


def snapshot_states(states: DataFrame, start: str = SNAPSHOT_START,
                    end: str = SNAPSHOT_END) -> DataFrame:
    """Job state of each employee on each month end in [start, end]."""
    lo_all, hi_all = literal_month_index(start), literal_month_index(end)
    s = states.filter(F.col("hire_date").isNotNull() & (F.col("state_from") <= F.col("state_to")))
    lo = F.greatest(month_index(F.col("state_from")), month_index(F.col("hire_date")), F.lit(lo_all))
    hi_state = last_month_end_on_or_before(F.col("state_to"))
    hi = F.least(hi_state, F.coalesce(month_index(F.col("exit_date")), F.lit(hi_all)), F.lit(hi_all))
    keep = ["employee_id", "department_id", "position_id", "location_id", "base_salary",
            "total_compensation", "hire_date", "exit_date"]
    return _month_grid(s.select(*keep, "state_from", "state_to"), lo, hi).drop("state_from", "state_to")


def rating_on_month_ends(rating_records: DataFrame, start: str = SNAPSHOT_START,
                         end: str = SNAPSHOT_END) -> DataFrame:
    """(employee_id, snapshot_date, performance_score) for each month end a
    rating holds on; ``rating_records`` carry _from/_to intervals."""
    lo_all, hi_all = literal_month_index(start), literal_month_index(end)
    r = rating_records.filter(F.col("_from") <= F.col("_to"))
    lo = F.greatest(month_index(F.col("_from")), F.lit(lo_all))
    hi = F.least(last_month_end_on_or_before(F.col("_to")), F.lit(hi_all))
    r = r.select("employee_id", F.col("overall_rating").alias("performance_score"), "_from", "_to")
    return _month_grid(r, lo, hi).drop("_from", "_to")


def build_employee_snapshot(states: DataFrame, employee_dim: DataFrame | None, rating_records: DataFrame | None,
                            start: str = SNAPSHOT_START, end: str = SNAPSHOT_END) -> DataFrame:
    """The snapshot fact. Without ``employee_dim`` age_years is left null and
    without ``rating_records`` performance_score is: the lean form lets
    headcount-only reports skip the employee-extract and review pipelines
    entirely (Catalyst cannot drop an outer join on its own)."""
    snap = snapshot_states(states, start, end)
    if employee_dim is not None:
        births = employee_dim.filter("is_current").select(
            F.col("employee_id").alias("_b_emp"), F.col("date_of_birth").alias("_dob"))
        snap = snap.join(births, F.col("employee_id") == F.col("_b_emp"), "left").drop("_b_emp")
    else:
        snap = snap.withColumn("_dob", F.lit(None).cast("date"))
    if rating_records is not None:
        ratings = rating_on_month_ends(rating_records, start, end).withColumnRenamed(
            "employee_id", "_r_emp").withColumnRenamed("snapshot_date", "_r_date")
        snap = snap.join(ratings, (F.col("employee_id") == F.col("_r_emp"))
                         & (F.col("snapshot_date") == F.col("_r_date")), "left").drop("_r_emp", "_r_date")
    else:
        snap = snap.withColumn("performance_score", F.lit(None).cast("decimal(4,2)"))
    month = F.trunc(F.col("snapshot_date"), "month")
    is_term = F.coalesce(F.trunc(F.col("exit_date"), "month") == month, F.lit(False))
    tenure = F.datediff(F.least(F.col("snapshot_date"), F.coalesce(F.col("exit_date"), F.col("snapshot_date"))),
                        F.col("hire_date"))
    return (snap
            .withColumn("date_key", D.date_key(F.col("snapshot_date")))
            .withColumn("tenure_days", tenure.cast("int"))
            .withColumn("tenure_years", D.tenure_years(tenure))
            .withColumn("age_years", D.whole_years_between(F.col("_dob"), F.col("snapshot_date")))
            .withColumn("is_termination", is_term)
            .withColumn("is_active_employee", ~is_term)
            .withColumn("is_new_hire", (F.trunc(F.col("hire_date"), "month") == month) & ~is_term)
            .select(*SNAPSHOT_COLUMNS))


def write_snapshot(snapshot: DataFrame, path: str, months: list[str] | None = None) -> str:
    """Write the snapshot fact partitioned by year_number and, below it, by
    snapshot date, sorted within files by date then employee.

    With ``months`` (yyyy-MM) only those months are written; dynamic
    partition overwrite then replaces exactly their partitions and leaves
    every other month as it was, so a refresh is repeatable. Months are dealt
    to tasks by measured size: several tasks write a large month (and small
    ones dealt together with it), one task writes small ones."""
    df = snapshot.withColumn("year_number", (F.col("date_key") / 10000).cast("int"))
    if months:
        df = df.filter(F.date_format("snapshot_date", "yyyy-MM").isin(*months))
    (df.hint("rebalance", "year_number", "snapshot_date").sortWithinPartitions("year_number", "snapshot_date", "employee_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_number", "snapshot_date").parquet(path))
    return path


def read_snapshot(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS, F.col("year_number").cast("int"))
