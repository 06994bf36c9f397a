"""Audits of HR records: what was known when, who still uses the platform after
leaving, whose working time breaks a limit, and how fast new agents sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.calendar import last_month_end_on_or_before, literal_month_index, month_end_from_index, month_index
from talentlake.functions.cleaning import strip_ws
from talentlake.operators.dedupe import latest_per_key
from talentlake.plans.snapshot import SNAPSHOT_END, SNAPSHOT_START
from talentlake.sources import operations
from talentlake.sources.feeds import Feeds, read_feed

DAILY_HOURS, DAYS_IN_A_ROW, MONTHLY_OVERTIME, YEARLY_OVERTIME = 12, 6, 40, 200
SALES_START, SALES_END = "2022-01-01", "2025-12-31"


def working_time_limits(attendance: DataFrame, hours_per_day: float = DAILY_HOURS, days_in_a_row: int = DAYS_IN_A_ROW,
                        overtime_per_month: float = MONTHLY_OVERTIME, overtime_per_year: float = YEARLY_OVERTIME) -> DataFrame:
    """Employees and periods whose working time is above a limit.

    ``attendance`` has one row per employee_id and work_date; null hours count as 0.
    A run of working days ends at a day without work or without a record. Rows
    without employee or date are left out."""
    hours, overtime = (F.coalesce(c, F.lit(0)).cast("decimal(14,2)") for c in ("hours_worked", "overtime_hours"))
    days = attendance.filter("employee_id is not null and work_date is not null").select(
        "employee_id", "work_date", hours.alias("hours"), overtime.alias("overtime"))
    worked = (F.col("hours") > 0).cast("int")
    so_far = F.sum(worked).over(Window.partitionBy("employee_id").orderBy("work_date"))
    # Within a run, date and number of days worked grow together, so their difference names the run.
    days = days.withColumn("run", F.date_sub("work_date", so_far.cast("int")))

    def measure(name: str, limit: float, period: Column, start: Column, value: Column) -> Column:
        return F.struct(F.lit(name).alias("limit_name"), F.lit(limit).cast("decimal(14,2)").alias("allowed"), period.alias("period"),
                        start.alias("start"), value.cast("decimal(14,2)").alias("value"))

    day, month, year = F.col("work_date"), F.trunc("work_date", "month"), F.trunc("work_date", "year")
    measures = F.array(measure("hours_per_day", hours_per_day, day, day, F.col("hours")),
                       measure("days_in_a_row", days_in_a_row, F.col("run"), F.when(worked == 1, day), worked),
                       measure("overtime_per_month", overtime_per_month, month, month, F.col("overtime")),
                       measure("overtime_per_year", overtime_per_year, year, year, F.col("overtime")))
    # A day is a row of its own, so only days above the limit need to be grouped; zeros add nothing to a sum.
    counting = (F.col("value") != 0) & ((F.col("limit_name") != "hours_per_day") | (F.col("value") > F.col("allowed")))
    sums = days.select("employee_id", F.inline(measures)).filter(counting).groupBy("employee_id", "limit_name", "allowed", "period").agg(
        F.min("start").alias("period_start"), F.sum("value").cast("decimal(14,2)").alias("measured"))
    return sums.filter("measured > allowed").select("employee_id", "limit_name", "period_start", "measured")


def check_working_time_limits(spark: SparkSession, root: str) -> DataFrame:
    """Working time above the daily, weekly-rest, monthly and yearly limits."""
    return working_time_limits(operations.attendance(spark, root))


def leavers(events: DataFrame) -> DataFrame:
    """``employee_id``, ``exit_date`` and ``noted_at`` (when the exit was recorded) of everyone
    whose last exit is not followed by another hire."""
    exit_event = F.when(F.col("event_type") == "exit", F.struct("effective_date", "recorded_at", "event_id"))
    last = events.groupBy("employee_id").agg(F.max(exit_event).alias("exit"),
                                             F.max(F.when(F.col("event_type") == "hire", F.col("effective_date"))).alias("hired"))
    return last.filter("exit is not null and (hired is null or hired <= exit.effective_date)").select(
        "employee_id", F.col("exit.effective_date").alias("exit_date"), F.col("exit.recorded_at").alias("noted_at"))


def access_after_exit(accesses: DataFrame, gone: DataFrame) -> DataFrame:
    """Accesses (user_id, resource, action, logged_at) on days after the user's exit, per user and resource."""
    late = accesses.join(gone, accesses["user_id"] == gone["employee_id"]).filter(F.to_date("logged_at") > F.col("exit_date"))
    action = F.lower(strip_ws(F.col("action")))
    return late.groupBy("user_id", "resource", "exit_date").agg(
        F.count(F.lit(1)).alias("accesses"), F.count_if(action == "download").alias("downloads"),
        F.count_if(action == "change").alias("changes"), F.count_if(F.col("logged_at") > F.col("noted_at")).alias("accesses_after_notice"),
        F.max("logged_at").alias("last_access"))


def audit_leaver_access(spark: SparkSession, root: str) -> DataFrame:
    """Use of the data platform by people after they left, per resource."""
    log = read_feed(spark, root, "platform_log").filter("entry_type = 'access'").select("entry_id", "user_id", "resource", "action", "logged_at")
    accesses = latest_per_key(log, ["entry_id"], [F.col(c).desc() for c in ("logged_at", "user_id", "resource", "action")])
    return access_after_exit(accesses, leavers(read_feed(spark, root, "job_events")))


def _changes(events: DataFrame, known_from: Column, last: int, measure: str) -> DataFrame:
    """How each department's headcount changes by month end (as a month index), if events count from ``known_from`` on."""
    event_type = F.col("event_type")
    known = events.withColumn("known_from", known_from).filter("known_from is not null")
    so_far = Window.partitionBy("employee_id").orderBy("known_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("known_from").over(Window.partitionBy("employee_id").orderBy("known_from"))
    states = known.select(F.max(F.struct("effective_date", "recorded_at", "event_id", "department_id")).over(so_far)["department_id"].alias("department_id"),
                          F.count_if(event_type == "hire").over(so_far).alias("hires"), F.count_if(event_type == "exit").over(so_far).alias("exits"),
                          month_index(F.col("known_from")).alias("first"),
                          F.coalesce(last_month_end_on_or_before(F.date_sub(following, 1)) + 1, F.lit(last + 1)).alias("until"))
    held = states.filter("hires > 0 and exits = 0 and department_id is not null and first < until")
    change = F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias(measure)), F.struct(F.col("until").alias("month"), F.lit(-1).alias(measure)))
    return held.select("department_id", F.inline(change)).groupBy("department_id", "month").agg(F.sum(measure).alias(measure))


def headcount_known_at_the_time(events: DataFrame, start: str = SNAPSHOT_START, end: str = SNAPSHOT_END) -> DataFrame:
    """Headcount per department and month end from the events recorded by then, and from all events.

    Changes are summed by department and month before they are carried forward, so
    no row per employee and month is made. Repeated events make no difference."""
    first, last = literal_month_index(start), literal_month_index(end)
    events = events.filter("employee_id is not null and effective_date is not null").dropDuplicates(["event_id"])
    recorded = F.when(F.col("recorded_at").isNotNull(), F.greatest("effective_date", F.to_date("recorded_at")))
    changes = _changes(events, recorded, last, "reported").unionByName(
        _changes(events, F.col("effective_date"), last, "current"), allowMissingColumns=True).filter(F.col("month") <= last)
    months = F.explode(F.sequence(F.greatest("month", F.lit(first)), F.lit(last)))
    counts = changes.withColumn("month", months).groupBy("month", "department_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(f"{name}_headcount") for name in ("reported", "current")])
    return counts.filter("reported_headcount > 0 or current_headcount > 0").select(
        month_end_from_index(F.col("month")).alias("snapshot_date"), "department_id", "reported_headcount", "current_headcount",
        (F.col("current_headcount") - F.col("reported_headcount")).alias("restatement"))


def headcount_as_reported(spark: SparkSession, root: str) -> DataFrame:
    """Month-end headcount per department as known at the time, against today's knowledge."""
    return headcount_known_at_the_time(read_feed(spark, root, "job_events"))


def _full_months(start: Column, day: Column) -> Column:
    """Whole calendar months from ``start`` to ``day``; a start day that a month lacks becomes its last day."""
    months = month_index(day) - month_index(start)
    return months - (F.add_months(start, months) > day).cast("int")


def ramp_up(sales: DataFrame, events: DataFrame, start: str = SALES_START, end: str = SALES_END) -> DataFrame:
    """Sales per agent by full month since hire and year of hire, for agents hired from ``start`` on.

    ``sales`` and ``events`` hold each sale and event once. Sales outside an agent's full months do not count."""
    daily = sales.filter("agent_id is not null").groupBy("agent_id", "sale_date").agg(F.sum("sales_amount").alias("amount"))
    dates = events.groupBy("employee_id").agg(F.min(F.when(F.col("event_type") == "hire", F.col("effective_date"))).alias("hired"),
                                              F.max(F.when(F.col("event_type") == "exit", F.col("effective_date"))).alias("left"))
    after = F.date_add(F.least("left", F.lit(end).cast("date")), 1)
    agents = (dates.filter(F.col("hired") >= F.lit(start).cast("date")).withColumn("months", _full_months(F.col("hired"), after))
              .filter("months > 0").select("employee_id", "hired", "months", F.year("hired").alias("hire_year")))
    selling = daily.join(agents, daily["agent_id"] == agents["employee_id"])
    present = selling.groupBy("employee_id", "hire_year", "months").agg(F.lit(1).alias("one")).groupBy("hire_year", "months").agg(F.count("one").alias("n"))
    present = present.select("hire_year", "n", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("tenure_month")) \
        .groupBy("hire_year", "tenure_month").agg(F.sum("n").alias("agents"))
    sold = (selling.withColumn("tenure_month", _full_months(F.col("hired"), F.col("sale_date")))
            .filter("sale_date >= hired and tenure_month < months").groupBy("employee_id", "hire_year", "tenure_month").agg(F.sum("amount").alias("amount"))
            .groupBy("hire_year", "tenure_month").agg(F.count(F.lit(1)).alias("selling_agents"), F.sum("amount").alias("amount")))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(25,2)")
    return present.join(sold, ["hire_year", "tenure_month"], "left").select(
        "hire_year", "tenure_month", "agents", F.coalesce("selling_agents", F.lit(0)).cast("long").alias("selling_agents"),
        amount.alias("sales_amount"), (amount.cast("double") / F.col("agents")).alias("sales_per_agent"))


def agent_ramp_up(spark: SparkSession, root: str) -> DataFrame:
    """How sales per agent grow in the months after hire."""
    feeds = Feeds(spark, root)
    return ramp_up(feeds.distinct_sales, feeds.distinct_job_events)
