"""Headcount, diversity, tenure and turnover metrics.

Counts over month ends come from the employee snapshot. Measures that would
otherwise need every employee on every date (mean tenure) are computed from
per-month sums and running totals over the small month calendar instead.
Rankings over the whole workforce (top performers) are resolved on the
bounded domain of score values, never by sorting all employees in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.functions.calendar import literal_month_index, month_end_from_index, month_index
from talentlake.operators.asof import join_valid_version
from talentlake.plans.snapshot import SNAPSHOT_END, SNAPSHOT_START
from talentlake.plans.warehouse import Warehouse

LATEST_MONTH_END = SNAPSHOT_END


def with_employee_version(snap: DataFrame, wh: Warehouse, columns: dict[str, str],
                          how: str = "left") -> DataFrame:
    """Attach attributes of the employee's dimension version valid on the
    snapshot date."""
    return join_valid_version(snap, wh.employee_versions, "employee_id", "employee_id",
                              "snapshot_date", columns, how=how, prefix="_ev")


def active_rows(wh: Warehouse, start: str | None = None, end: str | None = None,
                full: bool = False) -> DataFrame:
    """Active snapshot rows, expanded only for month ends in [start, end].

    Unless ``full``, age_years and performance_score are not computed (they
    are null), which keeps the employee-extract and review pipelines out of
    headcount-only plans."""
    if start is None and end is None:
        snap = wh.employee_snapshot if full else wh.lean_snapshot
    else:
        snap = wh.snapshot_between(start or SNAPSHOT_START, end or SNAPSHOT_END, full=full)
    return snap.filter(F.col("is_active_employee"))


def active_on(wh: Warehouse, on: str, full: bool = False) -> DataFrame:
    """Active snapshot rows of one month end."""
    return active_rows(wh, on, on, full=full).filter(F.col("snapshot_date") == F.lit(on).cast("date"))


def month_end_calendar(spark, start: str = SNAPSHOT_START, end: str = SNAPSHOT_END) -> DataFrame:
    lo, hi = literal_month_index(start), literal_month_index(end)
    return spark.range(lo, hi + 1).select(
        F.col("id").cast("int").alias("_idx"),
        month_end_from_index(F.col("id")).alias("snapshot_date"))


# ------------------------------------------------------------------ headcount

def headcount_by_dimension(wh: Warehouse) -> DataFrame:
    """Active employees with status Active per month end, in total and by
    department, location and employment type (one shuffle for all four)."""
    df = with_employee_version(active_rows(wh), wh,
                               {"employment_status": "_status", "employment_type": "_etype"},
                               how="inner")
    df = df.filter(F.col("_status") == "Active")
    dims = F.array(
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
        F.struct(F.lit("department").alias("dimension"), F.col("department_id").alias("value")),
        F.struct(F.lit("location").alias("dimension"), F.col("location_id").alias("value")),
        F.struct(F.lit("employment_type").alias("dimension"), F.col("_etype").alias("value")))
    return (df.select("snapshot_date", F.explode(dims).alias("_d"))
            .groupBy("snapshot_date", F.col("_d.dimension").alias("dimension"),
                     F.col("_d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("headcount")))


def manager_ratio(wh: Warehouse) -> DataFrame:
    df = with_employee_version(active_rows(wh), wh, {"is_manager": "_mgr"})
    out = df.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("employees"),
        D.count_true(F.col("_mgr")).alias("managers"))
    return out.withColumn("manager_ratio_percent",
                          D.percent_half_up(F.col("managers"), F.col("employees")))


def headcount_trend(wh: Warehouse) -> DataFrame:
    """Month-end headcount with change from the previous month.

    The window runs over the month calendar (sixty rows), not over
    employees, so its single partition stays tiny at any scale.
    """
    counts = active_rows(wh).groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("_hc"))
    cal = month_end_calendar(wh.spark)
    df = cal.join(counts, "snapshot_date", "left").withColumn(
        "headcount", F.coalesce(F.col("_hc"), F.lit(0)).cast("bigint"))
    w = Window.orderBy("_idx")
    prev = F.lag("headcount").over(w)
    return (df.withColumn("_prev", prev)
            .withColumn("change", (F.col("headcount") - F.col("_prev")).cast("bigint"))
            .withColumn("growth_percent", F.when(F.col("_prev") != 0,
                                                 F.col("change").cast("double") * 100 / F.col("_prev")))
            .select("snapshot_date", "headcount", "change", "growth_percent"))


def _latest_active(wh: Warehouse, on: str = LATEST_MONTH_END, full: bool = False) -> DataFrame:
    return active_on(wh, on, full=full)


def diversity_representation(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    df = with_employee_version(_latest_active(wh, on), wh, {"gender": "_g"})
    counts = df.groupBy("department_id", F.coalesce(F.col("_g"), F.lit("Unknown")).alias("gender")) \
        .agg(F.count(F.lit(1)).alias("headcount"))
    total = F.sum("headcount").over(Window.partitionBy("department_id"))
    return counts.withColumn("share_percent", F.col("headcount").cast("double") * 100 / total)


def age_band(age: F.Column) -> F.Column:
    return (F.when(age.isNull(), "Unknown").when(age < 25, "under 25").when(age < 35, "25-34")
            .when(age < 45, "35-44").when(age < 55, "45-54").otherwise("55+"))


def diversity_dashboard(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    df = with_employee_version(_latest_active(wh, on, full=True), wh, {"gender": "_g", "ethnicity": "_eth"})
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"),
                 F.coalesce(F.col("_g"), F.lit("Unknown")).alias("value")),
        F.struct(F.lit("ethnicity").alias("dimension"),
                 F.coalesce(F.col("_eth"), F.lit("Unknown")).alias("value")),
        F.struct(F.lit("age_band").alias("dimension"), age_band(F.col("age_years")).alias("value")),
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")))
    return (df.select("base_salary", F.explode(dims).alias("_d"))
            .groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("headcount"), D.mean(F.col("base_salary")).alias("avg_base_salary")))


# ------------------------------------------------------------------ tenure

def hire_and_exit_dates(wh: Warehouse) -> DataFrame:
    """One row per employee with the dates of their hire and exit events."""
    ev = wh.feeds.distinct_job_events
    return ev.groupBy("employee_id").agg(
        F.min(F.when(F.col("event_type") == "hire", F.col("effective_date"))).alias("hire_date"),
        F.max(F.when(F.col("event_type") == "exit", F.col("effective_date"))).alias("exit_date"))


def average_tenure(wh: Warehouse, start: str = SNAPSHOT_START, end: str = SNAPSHOT_END) -> DataFrame:
    """Mean tenure on each month end, leavers counted to their exit.

    The sum of tenures on a date D is (hired by D) * D - sum(hire days)
    minus, for those who left by D, (D - exit day). Hires and exits are
    summed per month (a table of a few hundred rows), and running sums over
    the calendar give every month end without expanding employees x dates.
    """
    people = hire_and_exit_dates(wh).filter(F.col("hire_date").isNotNull())
    epoch = F.lit("1970-01-01").cast("date")
    h_idx = month_index(F.col("hire_date"))
    hires = people.groupBy(h_idx.alias("_idx")).agg(
        F.count(F.lit(1)).alias("_nh"),
        F.sum(F.datediff(F.col("hire_date"), epoch).cast("bigint")).alias("_sh"))
    # an exit is counted from the later of its own month and the hire month,
    # so a (dirty) exit dated before the hire never counts before the hire
    e_idx = F.greatest(month_index(F.col("exit_date")), h_idx)
    exits = people.filter(F.col("exit_date").isNotNull()).groupBy(e_idx.alias("_idx")).agg(
        F.count(F.lit(1)).alias("_ne"),
        F.sum(F.datediff(F.col("exit_date"), epoch).cast("bigint")).alias("_se"))
    lo, hi = literal_month_index(start), literal_month_index(end)
    # every month from the earliest event up to the end, so running sums see all history
    bounds = people.agg(F.min(h_idx).alias("a")).select(F.least(F.col("a"), F.lit(lo)).alias("a"))
    months = (bounds.select(F.explode(F.sequence(F.col("a"), F.lit(hi))).alias("_idx"))
              .join(hires, "_idx", "left").join(exits, "_idx", "left").na.fill(0))
    running = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    df = (months
          .withColumn("nh", F.sum("_nh").over(running)).withColumn("sh", F.sum("_sh").over(running))
          .withColumn("ne", F.sum("_ne").over(running)).withColumn("se", F.sum("_se").over(running))
          .filter(F.col("_idx") >= lo)
          .withColumn("as_of_date", month_end_from_index(F.col("_idx")))
          .withColumn("_d", F.datediff(F.col("as_of_date"), epoch).cast("bigint")))
    total = (F.col("nh") * F.col("_d") - F.col("sh")) - (F.col("ne") * F.col("_d") - F.col("se"))
    return df.select("as_of_date", F.col("nh").cast("bigint").alias("employees"),
                     F.when(F.col("nh") > 0, total.cast("double") / F.col("nh")).alias("avg_tenure_days"))


def cohort_retention(wh: Warehouse, as_of: str = SNAPSHOT_END, since: str = "2021-01-01",
                     horizons: tuple[int, ...] = (3, 6, 12, 24)) -> DataFrame:
    people = hire_and_exit_dates(wh).filter(F.col("hire_date") >= F.lit(since).cast("date"))
    df = people.withColumn("horizon_months", F.explode(F.array(*[F.lit(h) for h in horizons])))
    reach = F.add_months(F.col("hire_date"), F.col("horizon_months"))
    df = df.filter(reach <= F.lit(as_of).cast("date"))
    stayed = F.col("exit_date").isNull() | (F.col("exit_date") > reach)
    out = df.groupBy(F.trunc("hire_date", "quarter").alias("cohort_start"),
                     F.col("horizon_months").cast("int").alias("horizon_months")).agg(
        F.count(F.lit(1)).alias("hired"), D.count_true(stayed).alias("retained"))
    return out.withColumn("retention_percent", F.col("retained").cast("double") * 100 / F.col("hired"))


# ------------------------------------------------------------------ turnover

def turnover_rates(wh: Warehouse, start: str = "2021-01-01", end: str = SNAPSHOT_END) -> DataFrame:
    t = wh.turnover_fact
    exits = t.groupBy(F.trunc("termination_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("exits"),
        D.count_true(F.col("termination_type") == "Voluntary").alias("voluntary_exits"),
        D.count_true(F.col("termination_type") == "Involuntary").alias("involuntary_exits"))
    heads = active_rows(wh).groupBy(F.trunc("snapshot_date", "month").alias("month_start")).agg(
        (F.count(F.lit(1)).cast("double") / 1.0).alias("mean_headcount"))
    cal = month_end_calendar(wh.spark, start, end).select(
        F.trunc("snapshot_date", "month").alias("month_start"))
    df = cal.join(exits, "month_start", "left").join(heads, "month_start", "left")
    df = (df.withColumn("exits", F.coalesce("exits", F.lit(0)).cast("bigint"))
          .withColumn("voluntary_exits", F.coalesce("voluntary_exits", F.lit(0)).cast("bigint"))
          .withColumn("involuntary_exits", F.coalesce("involuntary_exits", F.lit(0)).cast("bigint"))
          .withColumn("mean_headcount", F.coalesce("mean_headcount", F.lit(0.0))))

    def rate(c):
        return F.when(F.col("mean_headcount") != 0, F.col(c).cast("double") * 100 / F.col("mean_headcount"))

    return df.select("month_start", "exits", "voluntary_exits", "involuntary_exits", "mean_headcount",
                     rate("exits").alias("turnover_rate"), rate("voluntary_exits").alias("voluntary_rate"),
                     rate("involuntary_exits").alias("involuntary_rate"))


def turnover_ytd(wh: Warehouse) -> DataFrame:
    """Year-to-date exits and rate; windows run over months of one year."""
    r = turnover_rates(wh)
    w = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0)
    return (r.withColumn("ytd_exits", F.sum("exits").over(w).cast("bigint"))
            .withColumn("ytd_mean_headcount", F.avg("mean_headcount").over(w))
            .withColumn("ytd_turnover_rate", F.when(F.col("ytd_mean_headcount") != 0,
                                                    F.col("ytd_exits") * 100.0 / F.col("ytd_mean_headcount")))
            .select("month_start", "exits", "turnover_rate", "ytd_exits", "ytd_mean_headcount",
                    "ytd_turnover_rate"))


def rating_band(rating: F.Column) -> F.Column:
    return F.when(rating.isNull(), F.lit("none")).otherwise(F.floor(rating).cast("int").cast("string"))


def turnover_by_performance(wh: Warehouse, start: str = "2021-01-01", end: str = SNAPSHOT_END) -> DataFrame:
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    exits = (wh.turnover_fact.filter(F.col("termination_date").between(lo, hi))
             .groupBy(F.trunc("termination_date", "quarter").alias("quarter_start"),
                      rating_band(F.col("performance_score_last")).alias("rating_band"))
             .agg(F.count(F.lit(1)).alias("exits")))
    heads = (active_rows(wh, full=True).filter(F.col("snapshot_date").between(lo, hi))
             .groupBy(F.trunc("snapshot_date", "quarter").alias("quarter_start"),
                      rating_band(F.col("performance_score")).alias("rating_band"))
             .agg((F.count(F.lit(1)).cast("double") / 3).alias("mean_headcount")))
    df = exits.join(heads, ["quarter_start", "rating_band"], "full")
    df = (df.withColumn("exits", F.coalesce("exits", F.lit(0)).cast("bigint"))
          .withColumn("mean_headcount", F.coalesce("mean_headcount", F.lit(0.0))))
    return df.withColumn("turnover_rate", F.when(F.col("mean_headcount") != 0,
                                                 F.col("exits") * 100.0 / F.col("mean_headcount")))


def high_performer_retention(wh: Warehouse, first_year: int = 2022, last_year: int = 2025,
                             top_share: float = 0.2) -> DataFrame:
    """Retention of the top fifth by rating, ties at the cut-off included.

    The cut-off (k-th highest score) is found from counts per distinct
    score, a table bounded by the score's decimal(4,2) domain, so no task
    ever sorts the whole population.
    """
    year_ends = [f"{y - 1}-12-31" for y in range(first_year, last_year + 1)]
    pop = (active_rows(wh, f"{first_year - 1}-01-01", f"{last_year - 1}-12-31", full=True)
           .filter(F.col("snapshot_date").isin(*[F.lit(d).cast("date") for d in year_ends])
                   & F.col("performance_score").isNotNull())
           .select((F.year("snapshot_date") + 1).alias("year_number"), "employee_id",
                   "performance_score"))
    per_score = pop.groupBy("year_number", "performance_score").agg(F.count(F.lit(1)).alias("_n"))
    w_desc = Window.partitionBy("year_number").orderBy(F.col("performance_score").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    per_score = (per_score.withColumn("_at_or_above", F.sum("_n").over(w_desc))
                 .withColumn("_pop", F.sum("_n").over(Window.partitionBy("year_number"))))
    k = F.ceil(F.col("_pop") * F.lit(top_share).cast("decimal(3,2)"))
    cut = (per_score.filter(F.col("_at_or_above") >= k)
           .groupBy("year_number").agg(F.max("performance_score").alias("_cut"),
                                       F.first("_pop").alias("population")))
    exits = (wh.feeds.distinct_job_events.filter(F.col("event_type") == "exit")
             .select("employee_id", F.year("effective_date").alias("year_number")).distinct()
             .withColumn("_left", F.lit(True)))
    high = (pop.join(F.broadcast(cut), "year_number")
            .filter(F.col("performance_score") >= F.col("_cut"))
            .join(exits, ["employee_id", "year_number"], "left"))
    out = high.groupBy("year_number").agg(
        F.first("population").alias("population"),
        F.count(F.lit(1)).alias("high_performers"),
        F.count(F.when(F.col("_left").isNull(), F.lit(1))).alias("retained"))
    return out.select(F.col("year_number").cast("int"), F.col("population").cast("bigint"),
                      "high_performers", "retained",
                      (F.col("retained").cast("double") * 100 / F.col("high_performers")).alias("retention_percent"))
