"""Internal mobility metrics over the movement fact.

Quarter grids are generated from a small range, and per-type grids by
exploding the type list, so filling zero counts never needs a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.operators.asof import join_valid_version
from talentlake.operators.intervals import holding_intervals, lookup_as_of
from talentlake.plans.warehouse import Warehouse

MOVEMENT_TYPES = ("Promotion", "Demotion", "Department Transfer", "Lateral Transfer",
                  "Location Transfer", "Manager Change")


def quarter_calendar(spark, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """First day of every quarter in the years given (a small table)."""
    n = (last_year - first_year + 1) * 4
    return spark.range(n).select(
        F.make_date(F.lit(first_year) + (F.col("id") / 4).cast("int"),
                    (F.col("id") % 4 * 3 + 1).cast("int"), F.lit(1)).alias("quarter_start"))


def quarter_mean_headcount(wh: Warehouse) -> DataFrame:
    return (wh.lean_snapshot.filter("is_active_employee")
            .groupBy(F.trunc("snapshot_date", "quarter").alias("quarter_start"))
            .agg((F.count(F.lit(1)).cast("double") / 3).alias("mean_headcount")))


def mobility_rates(wh: Warehouse) -> DataFrame:
    m = wh.movement_fact
    counts = m.groupBy(F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        D.count_true(F.col("movement_type") == "Promotion").alias("promotions"),
        D.count_true(F.col("movement_type") == "Lateral Transfer").alias("lateral_transfers"),
        D.count_true(F.col("movement_type") == "Department Transfer").alias("department_transfers"),
        F.count(F.lit(1)).alias("all_moves"))
    df = (quarter_calendar(wh.spark).join(counts, "quarter_start", "left")
          .join(quarter_mean_headcount(wh), "quarter_start", "left"))
    cols = ["promotions", "lateral_transfers", "department_transfers", "all_moves"]
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    df = df.withColumn("mean_headcount", F.coalesce("mean_headcount", F.lit(0.0)))

    def rate(c):
        return F.when(F.col("mean_headcount") != 0, F.col(c) * 100.0 / F.col("mean_headcount"))

    return df.select("quarter_start", *cols, "mean_headcount",
                     rate("promotions").alias("promotion_rate"),
                     rate("lateral_transfers").alias("lateral_transfer_rate"),
                     rate("department_transfers").alias("department_transfer_rate"),
                     rate("all_moves").alias("internal_mobility_rate"))


def average_time_in_role(wh: Warehouse) -> DataFrame:
    return wh.movement_fact.groupBy(F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("moves"), D.mean(F.col("time_in_previous_role_days")).alias("avg_days_in_role"))


def promotion_velocity(wh: Warehouse) -> DataFrame:
    p = wh.movement_fact.filter(F.col("movement_type") == "Promotion")
    w = Window.partitionBy("employee_id").orderBy("effective_date", "event_id")
    gaps = p.withColumn("_gap", F.datediff("effective_date", F.lag("effective_date").over(w)))
    gaps = gaps.filter(F.col("_gap").isNotNull())
    return gaps.groupBy(F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("intervals"), D.mean(F.col("_gap")).alias("avg_days_between_promotions"))


def movement_success_rate(wh: Warehouse, horizon_months: int = 12, as_of: str = "2025-12-31") -> DataFrame:
    """A move succeeds when the person stays the horizon and their first
    rating after the move is not below their last rating before it.

    Both look-ups are joins on employee_id with a date residual; an
    employee's reviews and exits are few, so no join fans out."""
    end = F.add_months(F.col("effective_date"), horizon_months)
    moves = (wh.movement_fact.filter(end <= F.lit(as_of).cast("date"))
             .select("event_id", "employee_id", "effective_date"))
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull())
    before = holding_intervals(rated, "employee_id", "review_date", [F.col("review_id")], strict=True)
    moves = lookup_as_of(moves, "employee_id", "effective_date", before, "employee_id",
                         {"overall_rating": "_before"})
    after = rated.select(F.col("employee_id").alias("_a_emp"), F.col("review_date").alias("_a_date"),
                         F.col("review_id").alias("_a_id"), F.col("overall_rating").alias("_a_rating"))
    joined = moves.join(after, (F.col("employee_id") == F.col("_a_emp"))
                        & (F.col("_a_date") > F.col("effective_date")) & (F.col("_a_date") <= end), "left")
    first_after = joined.groupBy("event_id", "employee_id", "effective_date", "_before").agg(
        F.min_by(F.col("_a_rating"), F.struct("_a_date", "_a_id")).alias("_after"),
        F.count("_a_emp").alias("_n_after"))
    exits = (wh.feeds.distinct_job_events.filter(F.col("event_type") == "exit")
             .select(F.col("employee_id").alias("_x_emp"), F.col("effective_date").alias("_x_date")))
    left = first_after.join(exits, (F.col("employee_id") == F.col("_x_emp"))
                            & (F.col("_x_date") > F.col("effective_date")) & (F.col("_x_date") <= end),
                            "left_semi")
    stayed = first_after.join(left.select("event_id").withColumn("_left", F.lit(True)), "event_id", "left")
    ok = (F.col("_left").isNull() & (F.col("_n_after") > 0)
          & (F.col("_before").isNull() | (F.col("_after") >= F.col("_before"))))
    out = stayed.groupBy(F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("moves"), D.count_true(ok).alias("successful"))
    return out.withColumn("success_percent", F.col("successful") * 100.0 / F.col("moves"))


def high_potential_movement_rate(wh: Warehouse) -> DataFrame:
    moves = wh.movement_fact.filter("is_high_potential").groupBy(
        F.trunc("effective_date", "quarter").alias("quarter_start")).agg(F.count(F.lit(1)).alias("hp_moves"))
    quarter_ends = (wh.lean_snapshot.filter(F.col("is_active_employee")
                                                & (F.month("snapshot_date") % 3 == 0))
                    .select("employee_id", "snapshot_date"))
    reviews = holding_intervals(wh.performance_fact, "employee_id", "review_date", [F.col("review_id")])
    hp = lookup_as_of(quarter_ends, "employee_id", "snapshot_date", reviews, "employee_id",
                      {"potential_rating": "_pot"}, how="inner")
    hp = hp.filter(F.col("_pot") == "High").groupBy(
        F.trunc("snapshot_date", "quarter").alias("quarter_start")).agg(F.count(F.lit(1)).alias("hp_employees"))
    df = quarter_calendar(wh.spark).join(moves, "quarter_start", "left").join(hp, "quarter_start", "left")
    df = (df.withColumn("hp_moves", F.coalesce("hp_moves", F.lit(0)).cast("bigint"))
          .withColumn("hp_employees", F.coalesce("hp_employees", F.lit(0)).cast("bigint")))
    return df.withColumn("rate_percent", F.when(F.col("hp_employees") != 0,
                                                F.col("hp_moves") * 100.0 / F.col("hp_employees")))


def internal_promotion_share(wh: Warehouse) -> DataFrame:
    promos = wh.movement_fact.filter(F.col("movement_type") == "Promotion").groupBy(
        F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("internal_promotions"))
    hires = wh.feeds.distinct_job_events.filter(F.col("event_type") == "hire").select(
        "position_id", "effective_date")
    hires = join_valid_version(hires, wh.position_dim, "position_id", "position_id", "effective_date",
                               {"job_level": "_lvl"}, how="inner")
    senior = hires.filter(F.col("_lvl").isNotNull() & (F.col("_lvl") != "Junior")).groupBy(
        F.trunc("effective_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("external_senior_hires"))
    df = quarter_calendar(wh.spark).join(promos, "quarter_start", "left").join(senior, "quarter_start", "left")
    df = (df.withColumn("internal_promotions", F.coalesce("internal_promotions", F.lit(0)).cast("bigint"))
          .withColumn("external_senior_hires", F.coalesce("external_senior_hires", F.lit(0)).cast("bigint")))
    both = F.col("internal_promotions") + F.col("external_senior_hires")
    return df.withColumn("share_percent", F.when(both != 0, F.col("internal_promotions") * 100.0 / both))


def mobility_trend(wh: Warehouse) -> DataFrame:
    counts = wh.movement_fact.groupBy(F.trunc("effective_date", "quarter").alias("quarter_start"),
                                      "movement_type").agg(F.count(F.lit(1)).alias("_n"))
    grid = quarter_calendar(wh.spark).withColumn(
        "movement_type", F.explode(F.array(*[F.lit(t) for t in MOVEMENT_TYPES])))
    df = grid.join(counts, ["quarter_start", "movement_type"], "left").withColumn(
        "moves", F.coalesce("_n", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("movement_type").orderBy("quarter_start")
    return df.select("quarter_start", "movement_type", "moves",
                     (F.col("moves") - F.lag("moves").over(w)).cast("bigint").alias("change"))
