"""Reporting tables and derived talent measures: the monthly HR summary,
person lifecycle, the snapshot summary table, succession bench, skill
demand, 360-degree feedback and the enriched calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.metrics.talent import latest_review_by
from talentlake.metrics.workforce import LATEST_MONTH_END, active_on, hire_and_exit_dates
from talentlake.operators.asof import join_valid_version
from talentlake.operators.dedupe import latest_per_key
from talentlake.operators.intervals import lookup_as_of
from talentlake.plans import facts
from talentlake.plans.warehouse import Warehouse
from talentlake.sources import changes


def hr_summary_report(wh: Warehouse) -> DataFrame:
    """Headcount, hires, exits and time to fill per month end and
    department; each fact is aggregated on its own before the join."""
    heads = wh.lean_snapshot.groupBy(F.col("snapshot_date").alias("month_end"), "department_id").agg(
        D.count_true(F.col("is_active_employee")).alias("_hc"), D.count_true(F.col("is_new_hire")).alias("_nh"))
    exits = wh.turnover_fact.groupBy(F.last_day("termination_date").alias("month_end"), "department_id").agg(
        F.count(F.lit(1)).alias("_ex"))
    fills = (wh.recruitment_fact.filter(F.col("hire_date").isNotNull())
             .groupBy(F.last_day("hire_date").alias("month_end"), "department_id")
             .agg(D.mean(F.col("time_to_fill_days")).alias("avg_time_to_fill_days")))
    keys = ["month_end", "department_id"]
    df = heads.join(exits, keys, "full").join(fills, keys, "full")
    df = df.select(*keys, F.coalesce("_hc", F.lit(0)).cast("bigint").alias("headcount"),
                   F.coalesce("_nh", F.lit(0)).cast("bigint").alias("new_hires"),
                   F.coalesce("_ex", F.lit(0)).cast("bigint").alias("exits"), "avg_time_to_fill_days")
    return df.select(*keys, "headcount", "new_hires", "exits",
                     F.when(F.col("headcount") != 0, F.col("exits") * 100.0 / F.col("headcount")).alias("turnover_rate"),
                     "avg_time_to_fill_days")


def employee_lifecycle_report(wh: Warehouse) -> DataFrame:
    people = hire_and_exit_dates(wh).filter(F.col("hire_date").isNotNull())
    moves = wh.movement_fact.groupBy(F.col("employee_id").alias("_m")).agg(
        F.count(F.lit(1)).alias("_moves"), D.count_true(F.col("movement_type") == "Promotion").alias("_promos"))
    pay = wh.compensation_history.groupBy(F.col("employee_id").alias("_p")).agg(F.count(F.lit(1)).alias("_pay"))
    trained = (wh.training_fact.filter(F.col("completion_status") == "Completed")
               .groupBy(F.col("employee_id").alias("_t")).agg(F.count(F.lit(1)).alias("_trn")))
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull())
    last = latest_per_key(rated, ["employee_id"], [F.col("review_date").desc(), F.col("review_id").desc()]).select(
        F.col("employee_id").alias("_r"), F.col("overall_rating").alias("last_rating"))
    df = (people.join(moves, F.col("employee_id") == F.col("_m"), "left")
          .join(pay, F.col("employee_id") == F.col("_p"), "left")
          .join(trained, F.col("employee_id") == F.col("_t"), "left")
          .join(last, F.col("employee_id") == F.col("_r"), "left"))

    def n(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return df.select("employee_id", "hire_date", "exit_date", n("_moves").alias("moves"),
                     n("_promos").alias("promotions"), n("_pay").alias("pay_changes"),
                     n("_trn").alias("trainings_completed"), "last_rating",
                     F.when(F.col("exit_date").isNotNull(), "Left").otherwise("Employed").alias("status"))


HEADCOUNT_SUMS = ("headcount", "new_hires", "terminations", "tenure_sum", "tenure_count")


def headcount_sums(snapshot: DataFrame) -> DataFrame:
    """The snapshot summed up by date, department and location. All measures are sums, so
    coarser summaries follow from this one without the snapshot."""
    return snapshot.groupBy("date_key", "department_id", "location_id").agg(
        F.count(F.lit(1)).alias("headcount"), D.count_true(F.col("is_new_hire")).alias("new_hires"),
        D.count_true(F.col("is_termination")).alias("terminations"),
        F.sum("tenure_years").alias("tenure_sum"), F.count("tenure_years").alias("tenure_count"))


def store_monthly_headcount(snapshot: DataFrame, folder: str, now: dt.datetime) -> None:
    """Store the headcount summary, one file or more per snapshot date."""
    changes.create_table(headcount_sums(snapshot), folder, now, ["date_key"])


def refresh_monthly_headcount(wh: Warehouse, folder: str, start: str, end: str, now: dt.datetime) -> None:
    """Compute the stored summary anew for the snapshot dates from ``start`` to ``end`` only."""
    first, last = (int(day.replace("-", "")) for day in (start, end))
    files = changes.files_of(changes.read_table(wh.spark, folder, with_files=True).where(F.col("date_key").between(first, last)))
    changes.replace_files(wh.spark, folder, files, headcount_sums(wh.snapshot_between(start, end, full=False)), now, f"{start} to {end}")


def monthly_headcount(spark: SparkSession, folder: str, by: Sequence[str] = ("date_key", "department_id", "location_id")) -> DataFrame:
    """Headcount, hires, exits and mean tenure from the stored summary, by any of its three keys."""
    sums = changes.read_table(spark, folder).groupBy(*by).agg(*[F.sum(c).alias(c) for c in HEADCOUNT_SUMS])
    mean = F.try_divide(F.col("tenure_sum").cast("double"), F.col("tenure_count").cast("double"))
    return sums.select(*by, "headcount", "new_hires", "terminations", mean.alias("avg_tenure"))


def succession_readiness(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    """Ready successors per key (management) position.

    Successors are active employees whose current position reports to the
    key position and whose latest review marks them Ready for promotion."""
    day = F.lit(on).cast("date")
    positions = wh.position_dim.filter((F.col("valid_from") <= day) & (day <= F.col("valid_to")))
    key_positions = positions.filter(F.col("is_management_role")).select(
        F.col("position_id").alias("key_position_id"), "position_title", "job_family", "job_level")
    people = active_on(wh, on).select("employee_id", "position_id")
    ready = latest_review_by(wh, on).select(F.col("employee_id").alias("_r_emp"), "promotion_readiness")
    people = people.join(ready, F.col("employee_id") == F.col("_r_emp"), "left")
    incumbents = people.groupBy(F.col("position_id").alias("key_position_id")).agg(
        F.count(F.lit(1)).alias("incumbents"))
    reports_to = positions.select(F.col("position_id").alias("_pos"), F.col("reports_to_position_id"))
    successors = (people.filter(F.col("promotion_readiness") == "Ready")
                  .join(reports_to, F.col("position_id") == F.col("_pos"))
                  .groupBy(F.col("reports_to_position_id").alias("key_position_id"))
                  .agg(F.count(F.lit(1)).alias("ready_successors")))
    df = (key_positions.join(incumbents, "key_position_id", "left").join(successors, "key_position_id", "left")
          .withColumn("incumbents", F.coalesce("incumbents", F.lit(0)).cast("bigint"))
          .withColumn("ready_successors", F.coalesce("ready_successors", F.lit(0)).cast("bigint")))
    return df.withColumn("successors_per_incumbent", F.when(F.col("incumbents") > 0,
                                                            F.col("ready_successors") / F.col("incumbents")))


def skill_demand_forecast(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    """Need and supply of each skill for the coming year.

    Need is the headcount of current positions requiring the skill plus
    the open requisitions for such positions (the planned hires); supply is
    active employees who completed training in it. gap = need - supply."""
    day = F.lit(on).cast("date")
    positions = wh.position_dim.filter((F.col("valid_from") <= day) & (day <= F.col("valid_to"))).select(
        F.col("position_id").alias("_pos"), F.explode(F.array_distinct("required_skills")).alias("skill"))
    positions = positions.filter(F.col("skill").isNotNull())
    people = active_on(wh, on).select("employee_id", "position_id")
    required = (people.join(positions, F.col("position_id") == F.col("_pos"))
                .groupBy("skill").agg(F.count(F.lit(1)).alias("_staffed")))
    opened = (wh.recruitment_fact.filter(F.col("status") == "Open")
              .join(positions, F.col("position_id") == F.col("_pos"))
              .groupBy("skill").agg(F.count(F.lit(1)).alias("_open")))
    held = (wh.training_fact.filter((F.col("completion_status") == "Completed") & (F.col("completion_date") <= day))
            .select(F.col("employee_id").alias("_h_emp"), "skill").distinct())
    supply = (people.join(held, F.col("employee_id") == F.col("_h_emp"))
              .groupBy("skill").agg(F.count(F.lit(1)).alias("_supply")))
    df = required.join(opened, "skill", "full").join(supply, "skill", "full")
    df = df.select("skill", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(o) for c, o in
                              (("_staffed", "staffed_need"), ("_open", "open_requisitions"), ("_supply", "supply"))])
    need = F.col("staffed_need") + F.col("open_requisitions")
    return df.select("skill", "staffed_need", "open_requisitions", need.alias("planned_need"), "supply",
                     (need - F.col("supply")).alias("gap"))


def feedback_360(wh: Warehouse) -> DataFrame:
    """360-degree score per employee and review cycle (year and type).

    Each review's reviewer is classed against the job states on the review
    date: the employee's manager ('manager'), someone the employee manages
    ('subordinate'), or anyone else ('peer'). The score is the mean of the
    three relation means that are present."""
    states = facts.state_intervals(wh.job_states)
    r = wh.performance_fact.filter(F.col("overall_rating").isNotNull() & F.col("reviewer_id").isNotNull())
    r = lookup_as_of(r, "employee_id", "review_date", states, "employee_id", {"manager_id": "_emp_mgr"})
    r = lookup_as_of(r, "reviewer_id", "review_date", states, "employee_id", {"manager_id": "_rev_mgr"})
    relation = (F.when(F.col("reviewer_id") == F.col("_emp_mgr"), "manager")
                .when(F.col("_rev_mgr") == F.col("employee_id"), "subordinate").otherwise("peer"))
    r = r.withColumn("_rel", relation)

    def rel_mean(name):
        return D.mean(F.when(F.col("_rel") == name, F.col("overall_rating"))).alias(f"{name}_score")

    out = r.groupBy("employee_id", F.year("review_date").cast("int").alias("cycle_year"), "review_type").agg(
        F.count(F.lit(1)).alias("reviews"), rel_mean("manager"), rel_mean("peer"), rel_mean("subordinate"))
    parts = [F.col(f"{n}_score") for n in ("manager", "peer", "subordinate")]
    present = sum((F.when(p.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for p in parts), F.lit(0))
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
    return out.withColumn("score_360", F.when(present > 0, total / present))


# Public holidays on fixed solar dates (month, day) with their names.
FIXED_HOLIDAYS = ((1, 1, "New Year's Day"), (4, 30, "Reunification Day"), (5, 1, "International Labour Day"),
                  (9, 2, "National Day"))


def calendar_columns(days: DataFrame, fiscal_start_month: int = 1,
                     extra_holidays: DataFrame | None = None) -> DataFrame:
    """Calendar attributes of a DataFrame of days (column full_date).

    The fiscal year starting in ``fiscal_start_month`` is named by the
    calendar year it ends in. Lunar-calendar holidays move every year; pass
    them as ``extra_holidays`` (columns holiday_date, holiday_name)."""
    fixed = F.lit(None).cast("string")
    for m, d, name in FIXED_HOLIDAYS:
        fixed = F.when((F.month("full_date") == m) & (F.dayofmonth("full_date") == d), F.lit(name)).otherwise(fixed)
    df = days.withColumn("holiday_name", fixed)
    if extra_holidays is not None:
        extra = extra_holidays.select(F.col("holiday_date").alias("_hd"), F.col("holiday_name").alias("_hn"))
        df = df.join(extra, F.col("full_date") == F.col("_hd"), "left").withColumn(
            "holiday_name", F.coalesce("holiday_name", "_hn")).drop("_hd", "_hn")
    shift = (13 - fiscal_start_month) % 12
    shifted = F.add_months(F.col("full_date"), shift)
    return df.select(
        D.date_key(F.col("full_date")).alias("date_key"), "full_date",
        F.year("full_date").cast("int").alias("year"), F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        F.rpad(F.date_format("full_date", "MMMM"), 9, " ").alias("month_name"),
        F.dayofmonth("full_date").cast("int").alias("day_of_month"),
        F.dayofyear("full_date").cast("int").alias("day_of_year"),
        F.weekofyear("full_date").cast("int").alias("iso_week"),
        (F.weekday("full_date") + 1).cast("int").alias("iso_weekday"),
        F.rpad(F.date_format("full_date", "EEEE"), 9, " ").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name",
        F.year(shifted).cast("int").alias("fiscal_year"), F.quarter(shifted).cast("int").alias("fiscal_quarter"))


def with_period_names(calendar: DataFrame, fiscal_start_month: int = 1) -> DataFrame:
    """Add ``quarter_name`` (Q1 to Q4) and ``fiscal_month``, counted from the start of the fiscal year."""
    fiscal_month = F.pmod(F.month("full_date") - fiscal_start_month, F.lit(12)) + 1
    return calendar.withColumns({"quarter_name": F.concat(F.lit("Q"), F.col("quarter").cast("string")), "fiscal_month": fiscal_month.cast("int")})


def calendar_dimension(spark: SparkSession, start: str, end: str, fiscal_start_month: int = 1,
                       extra_holidays: DataFrame | None = None) -> DataFrame:
    """One row per day from start to end with calendar attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                                 .alias("full_date"))
    return with_period_names(calendar_columns(days, fiscal_start_month, extra_holidays), fiscal_start_month)


def mark_holidays_and_fiscal_year(wh: Warehouse, fiscal_start_month: int = 4) -> DataFrame:
    """The calendar over whole years spanning the HR history."""
    span = wh.feeds.distinct_job_events.agg(F.min("effective_date").alias("a"), F.max("effective_date").alias("b"))
    days = span.select(F.explode(F.sequence(F.trunc("a", "year"), F.last_day(F.add_months(F.trunc("b", "year"), 11))))
                       .alias("full_date"))
    return calendar_columns(days, fiscal_start_month)
