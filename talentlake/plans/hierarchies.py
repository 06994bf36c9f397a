"""Department, channel and management hierarchies and their roll-ups.

Roll-ups aggregate each node's own measure first and then join the small
per-node totals to the closure table, so a node holding a large share of
the rows is combined before any hierarchy join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.dedupe import latest_per_key
from talentlake.operators.hierarchy import ancestor_closure
from talentlake.plans.warehouse import Warehouse

ROLLUP_DATE = "2025-12-31"


def flatten_department_hierarchy(wh: Warehouse) -> DataFrame:
    cur = wh.department_dim.filter("is_current").select("department_id", "parent_department_id")
    c = ancestor_closure(cur, "department_id", "parent_department_id")
    return c.select(F.col("start").alias("department_id"), F.col("ancestor").alias("ancestor_id"),
                    "depth", "path", "in_cycle")


def latest_job_state(wh: Warehouse) -> DataFrame:
    """Each employee's latest event (by effective_date, recorded_at, event_id)."""
    return latest_per_key(wh.feeds.distinct_job_events, ["employee_id"],
                          [F.col("effective_date").desc(), F.col("recorded_at").desc(),
                           F.col("event_id").desc()])


def employee_reporting_chain(wh: Warehouse) -> DataFrame:
    latest = latest_job_state(wh).select("employee_id", "manager_id", "event_type")
    starts = latest.filter(F.col("event_type") != "exit").select("employee_id")
    # a manager id with no events of its own ends the chain without a row,
    # as a parent that is not a current department does in the org tree
    c = ancestor_closure(latest.select("employee_id", "manager_id"), "employee_id", "manager_id",
                         starts=starts)
    return c.filter(F.col("depth") >= 1).select(F.col("start").alias("employee_id"),
                                                F.col("ancestor").alias("manager_id"), "depth", "in_cycle")


def rollup_department_headcount(wh: Warehouse, on: str = ROLLUP_DATE) -> DataFrame:
    own = (wh.snapshot_between(on, on, full=False).filter(F.col("is_active_employee")
                                              & (F.col("snapshot_date") == F.lit(on).cast("date")))
           .groupBy("department_id").agg(F.count(F.lit(1)).alias("_own")))
    closure = flatten_department_hierarchy(wh).select("department_id", "ancestor_id")
    sub = (closure.join(own, "department_id")
           .groupBy(F.col("ancestor_id").alias("department_id")).agg(F.sum("_own").alias("_sub")))
    cur = wh.department_dim.filter("is_current").select("department_id")
    return (cur.join(own, "department_id", "left").join(sub, "department_id", "left")
            .select("department_id", F.coalesce("_own", F.lit(0)).cast("bigint").alias("own_headcount"),
                    F.coalesce("_sub", F.lit(0)).cast("bigint").alias("subtree_headcount")))


def rollup_channel_hierarchy(wh: Warehouse, year: int = 2025) -> DataFrame:
    sales = wh.feeds.distinct_sales.filter(F.year("sale_date") == year)
    own = sales.groupBy("channel_id").agg(F.sum("sales_amount").alias("_own"))
    cur = wh.channel_dim.filter("is_current").select("channel_id", "parent_channel_id")
    closure = ancestor_closure(cur, "channel_id", "parent_channel_id").select(
        F.col("start").alias("channel_id"), F.col("ancestor").alias("ancestor_id"))
    sub = (closure.join(own, "channel_id")
           .groupBy(F.col("ancestor_id").alias("channel_id")).agg(F.sum("_own").alias("_sub")))
    return (cur.select("channel_id").join(own, "channel_id", "left").join(sub, "channel_id", "left")
            .select("channel_id", F.coalesce("_own", F.lit(0)).cast("decimal(25,2)").alias("own_sales"),
                    F.coalesce("_sub", F.lit(0)).cast("decimal(25,2)").alias("subtree_sales")))


def team_performance(wh: Warehouse) -> DataFrame:
    chain = employee_reporting_chain(wh)
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull())
    latest = latest_per_key(rated, ["employee_id"], [F.col("review_date").desc(), F.col("review_id").desc()])
    latest = latest.select(F.col("employee_id").alias("_r_emp"), F.col("overall_rating").alias("_rating"))
    df = chain.join(latest, F.col("employee_id") == F.col("_r_emp"), "left")
    out = df.groupBy("manager_id").agg(
        F.count_distinct(F.when(F.col("depth") == 1, F.col("employee_id"))).alias("direct_reports"),
        F.count_distinct("employee_id").alias("team_size"),
        F.try_divide(F.sum("_rating").cast("double"), F.count("_rating").cast("double")).alias("avg_team_rating"))
    return out
