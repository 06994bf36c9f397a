"""Compensation metrics: pay by level, cost per head, pay gap, percentiles
and the monthly cost of the workforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.metrics.workforce import (LATEST_MONTH_END, active_on, active_rows, month_end_calendar,
                                          with_employee_version)
from talentlake.operators.asof import join_valid_version
from talentlake.operators.quantiles import exact_median, value_counts
from talentlake.plans.warehouse import Warehouse


def with_job_level(df: DataFrame, wh: Warehouse, date_col: str = "snapshot_date",
                   out: str = "job_level") -> DataFrame:
    return join_valid_version(df, wh.position_dim, "position_id", "position_id", date_col,
                              {"job_level": out}, how="left", prefix="_pv")


def compensation_by_level(wh: Warehouse) -> DataFrame:
    q = active_rows(wh).filter(F.month("snapshot_date") % 3 == 0)
    q = with_job_level(q, wh)
    return q.groupBy(F.col("snapshot_date").alias("quarter_end"), "job_level").agg(
        F.count(F.lit(1)).alias("employees"), D.mean(F.col("base_salary")).alias("avg_base_salary"))


def compensation_cost_per_employee(wh: Warehouse) -> DataFrame:
    out = active_rows(wh).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.coalesce(F.sum("total_compensation"), F.lit(0)).cast("decimal(22,2)").alias("total_compensation"))
    return out.withColumn("cost_per_employee", F.col("total_compensation").cast("double") / F.col("headcount"))


def pay_gap(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    """Mean and median pay of men and women per level.

    Medians are exact and computed by :func:`exact_median`, which never
    gathers a whole level into one task."""
    rows = active_on(wh, on).filter(F.col("base_salary").isNotNull())
    rows = with_employee_version(rows, wh, {"gender": "gender"})
    rows = with_job_level(rows, wh).filter(F.col("gender").isin("Male", "Female"))
    # one pass over the rows: counts per distinct salary feed both the
    # means and the medians
    vals = value_counts(rows, ["job_level", "gender"], "base_salary")

    def side(g, what):
        hit = F.col("gender") == g
        if what == "count":
            return F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("bigint")
        total = F.sum(F.when(hit, F.col("base_salary") * F.col("_n")))
        return F.try_divide(total.cast("double"), F.sum(F.when(hit, F.col("_n"))).cast("double"))

    stats = vals.groupBy("job_level").agg(
        side("Male", "count").alias("male_count"), side("Female", "count").alias("female_count"),
        side("Male", "mean").alias("male_mean"), side("Female", "mean").alias("female_mean"))
    med = exact_median(vals, ["job_level", "gender"], "base_salary", counted=True)
    med = med.groupBy("job_level").agg(
        F.max(F.when(F.col("gender") == "Male", F.col("median"))).alias("male_median"),
        F.max(F.when(F.col("gender") == "Female", F.col("median"))).alias("female_median"))
    med = med.withColumnRenamed("job_level", "_m_level")
    df = stats.join(med, F.col("job_level").eqNullSafe(F.col("_m_level")), "left").drop("_m_level")

    def gap(m, f):
        return F.when(F.col(m) != 0, (F.col(m) - F.col(f)) * 100 / F.col(m))

    return df.select("job_level", "male_count", "female_count", "male_mean", "female_mean",
                     "male_median", "female_median", gap("male_mean", "female_mean").alias("mean_gap_percent"),
                     gap("male_median", "female_median").alias("median_gap_percent"))


def pay_percentiles_by_level(wh: Warehouse, year: int = 2025, accuracy: int = 10000) -> DataFrame:
    """Approximate pay percentiles with a mergeable sketch (map-side partial
    aggregation); relative rank error is about 1 / accuracy."""
    rows = active_rows(wh, f"{year}-01-01", f"{year}-12-31").filter(
        (F.year("snapshot_date") == year) & F.col("base_salary").isNotNull())
    rows = with_job_level(rows, wh)
    pct = F.percentile_approx("base_salary", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("job_level").agg(F.count(F.lit(1)).alias("row_count"), pct.alias("_p"))
    return out.select("job_level", "row_count", *[F.col("_p")[i].cast("decimal(12,2)").alias(n)
                                                   for i, n in enumerate(("p10", "p50", "p90"))])


def hr_costs(wh: Warehouse) -> DataFrame:
    """Each fact is summed per month on its own, then the parts are joined."""
    payroll = active_rows(wh).groupBy(F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.sum("total_compensation").alias("_pay"))
    recruiting = wh.recruitment_fact.groupBy(F.trunc("hire_date", "month").alias("month_start")).agg(
        F.sum("cost_per_hire").alias("_rec"))
    training = wh.training_fact.groupBy(F.trunc("training_date", "month").alias("month_start")).agg(
        F.sum("training_cost").alias("_trn"))
    cal = month_end_calendar(wh.spark).select(F.trunc("snapshot_date", "month").alias("month_start"))
    df = (cal.join(payroll, "month_start", "left").join(recruiting, "month_start", "left")
          .join(training, "month_start", "left"))
    df = df.select("month_start",
                   F.coalesce("_pay", F.lit(0)).cast("decimal(22,2)").alias("payroll_cost"),
                   F.coalesce("_rec", F.lit(0)).cast("decimal(22,2)").alias("recruiting_cost"),
                   F.coalesce("_trn", F.lit(0)).cast("decimal(22,2)").alias("training_cost"))
    return df.withColumn("total_cost", (F.col("payroll_cost") + F.col("recruiting_cost")
                                        + F.col("training_cost")).cast("decimal(24,2)"))
