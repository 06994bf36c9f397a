"""Recruitment, training and performance metrics and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.metrics.workforce import LATEST_MONTH_END, active_on, active_rows, month_end_calendar, rating_band
from talentlake.operators.asof import join_valid_version
from talentlake.operators.dedupe import latest_per_key
from talentlake.operators.intervals import lookup_as_of
from talentlake.plans import facts
from talentlake.plans.warehouse import Warehouse


def _sum_ratio(num: str, den: str, scale: float = 1.0) -> F.Column:
    return F.when(F.sum(den) != 0, F.sum(num).cast("double") * scale / F.sum(den))


# ------------------------------------------------------------------ recruitment

def recruitment_metrics(wh: Warehouse) -> DataFrame:
    r = wh.recruitment_fact
    hires = D.count_true(F.col("hired_employee_id").isNotNull())
    return r.groupBy(F.trunc("posted_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("requisitions"),
        hires.alias("hires"),
        D.mean(F.col("time_to_fill_days")).alias("avg_time_to_fill_days"),
        F.when(hires > 0, F.sum("cost_per_hire").cast("double") / hires).alias("cost_per_hire"),
        D.mean(F.col("number_of_applicants")).alias("applications_per_requisition"),
        _sum_ratio("number_of_offers", "number_of_interviews").alias("interview_to_offer_ratio"),
        _sum_ratio("offers_accepted", "number_of_offers", 100.0).alias("offer_acceptance_rate"))


def clean_source(col: F.Column) -> F.Column:
    s = F.lower(F.trim(col))
    return F.when(s.isNull() | (s == ""), F.lit("unknown")).otherwise(s)


def source_effectiveness(wh: Warehouse, min_rating: float = 4.0) -> DataFrame:
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull())
    first = latest_per_key(rated, ["employee_id"], [F.col("review_date").asc(), F.col("review_id").asc()])
    first = first.select(F.col("employee_id").alias("_emp"), F.col("overall_rating").alias("_first"))
    r = wh.recruitment_fact.join(first, F.col("hired_employee_id") == F.col("_emp"), "left")
    hired = F.col("hired_employee_id").isNotNull()
    out = r.groupBy(clean_source(F.col("source_channel")).alias("source")).agg(
        D.count_true(hired).alias("hires"),
        D.count_true(hired & (F.col("_first") >= min_rating)).alias("quality_hires"),
        F.sum("cost_per_hire").cast("decimal(22,2)").alias("total_cost"))
    return out.withColumn("quality_hires_per_million", F.when(
        F.col("total_cost") != 0, F.col("quality_hires") * 1e6 / F.col("total_cost").cast("double")))


def time_to_fill_by_department(wh: Warehouse) -> DataFrame:
    """Per department and company-wide in one aggregation (grouping sets)."""
    r = wh.recruitment_fact.filter(F.col("time_to_fill_days").isNotNull())
    out = r.rollup("department_id").agg(
        F.grouping("department_id").alias("_g"), F.count(F.lit(1)).alias("filled"),
        D.mean(F.col("time_to_fill_days")).alias("avg_time_to_fill_days"))
    return out.select(F.when(F.col("_g") == 1, "all").otherwise("department").alias("level"),
                      "department_id", "filled", "avg_time_to_fill_days")


FUNNEL_STAGES = (("applied", "number_of_applicants"), ("interviewed", "number_of_interviews"),
                 ("offered", "number_of_offers"), ("accepted", "offers_accepted"))


def recruitment_funnel(wh: Warehouse) -> DataFrame:
    sums = wh.recruitment_fact.groupBy("department_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(s) for s, c in FUNNEL_STAGES])
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i).alias("stage_order"),
                                F.col(s).alias("candidates"),
                                (F.col(FUNNEL_STAGES[i - 2][0]) if i > 1 else F.lit(None).cast("bigint"))
                                .alias("_prev"))
                       for i, (s, _) in enumerate(FUNNEL_STAGES, start=1)])
    df = sums.select("department_id", F.explode(stages).alias("_s")).select("department_id", "_s.*")
    return df.select("department_id", "stage", F.col("stage_order").cast("int"), "candidates",
                     F.when(F.col("_prev") > 0, F.col("candidates") * 100.0 / F.col("_prev"))
                     .alias("conversion_percent"))


def latest_review_by(wh: Warehouse, on: str) -> DataFrame:
    """Each employee's latest review dated on or before ``on``."""
    p = wh.performance_fact.filter(F.col("review_date") <= F.lit(on).cast("date"))
    return latest_per_key(p, ["employee_id"], [F.col("review_date").desc(), F.col("review_id").desc()])


def talent_bench_report(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    opened = wh.recruitment_fact.filter(F.col("status") == "Open").groupBy("department_id").agg(
        F.count(F.lit(1)).alias("open_requisitions"))
    ready_ids = latest_review_by(wh, "9999-12-31").filter(F.col("promotion_readiness") == "Ready").select(
        "employee_id")
    ready = (active_on(wh, on)
             .join(ready_ids, "employee_id", "left_semi")
             .groupBy("department_id").agg(F.count(F.lit(1)).alias("ready_employees")))
    df = opened.join(ready, "department_id", "full")
    df = (df.withColumn("open_requisitions", F.coalesce("open_requisitions", F.lit(0)).cast("bigint"))
          .withColumn("ready_employees", F.coalesce("ready_employees", F.lit(0)).cast("bigint")))
    return df.withColumn("coverage_ratio", F.when(F.col("open_requisitions") > 0,
                                                  F.col("ready_employees") / F.col("open_requisitions")))


# ------------------------------------------------------------------ training

def training_hours_per_employee(wh: Warehouse) -> DataFrame:
    done = wh.training_fact.filter(F.col("completion_status") == "Completed").groupBy(
        F.trunc("completion_date", "month").alias("month_start")).agg(F.sum("training_hours").alias("_h"))
    heads = active_rows(wh).groupBy(F.trunc("snapshot_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("_hc"))
    cal = month_end_calendar(wh.spark).select(F.trunc("snapshot_date", "month").alias("month_start"))
    df = cal.join(done, "month_start", "left").join(heads, "month_start", "left").select(
        "month_start", F.coalesce("_h", F.lit(0)).cast("decimal(16,2)").alias("training_hours"),
        F.coalesce("_hc", F.lit(0)).cast("bigint").alias("headcount"))
    return df.withColumn("hours_per_employee", F.when(F.col("headcount") != 0,
                                                      F.col("training_hours").cast("double") / F.col("headcount")))


def _completion(df: DataFrame, keys) -> DataFrame:
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("enrolled"),
                                D.count_true(F.col("completion_status") == "Completed").alias("completed"))
    return out.withColumn("completion_percent", F.col("completed") * 100.0 / F.col("enrolled"))


def training_completion_rate(wh: Warehouse) -> DataFrame:
    return _completion(wh.training_fact, [F.trunc("training_date", "month").alias("month_start")])


def training_completion_by_program(wh: Warehouse) -> DataFrame:
    t = lookup_as_of(wh.training_fact, "employee_id", "training_date",
                     facts.state_intervals(wh.job_states), "employee_id",
                     {"department_id": "department_id"})
    return _completion(t, ["program_id", "department_id"])


def training_compliance_rate(wh: Warehouse) -> DataFrame:
    t = wh.training_fact.filter(F.col("is_mandatory") & F.col("due_date").isNotNull())
    ok = (F.col("completion_status") == "Completed") & (F.col("completion_date") <= F.col("due_date"))
    out = t.groupBy(F.trunc("due_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("required"), D.count_true(ok).alias("compliant"))
    return out.withColumn("compliance_percent", F.col("compliant") * 100.0 / F.col("required"))


def skill_gap(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    """Required skills not yet gained, per current employee.

    Held skills are collected per employee (a handful of courses each), so
    the array set operations stay row-local."""
    day = F.lit(on).cast("date")
    people = active_on(wh, on).select(
        "employee_id", "position_id", "snapshot_date")
    people = join_valid_version(people, wh.position_dim, "position_id", "position_id", "snapshot_date",
                                {"required_skills": "_req"}, how="left")
    held = (wh.training_fact.filter((F.col("completion_status") == "Completed")
                                    & (F.col("completion_date") <= day))
            .groupBy(F.col("employee_id").alias("_h_emp")).agg(F.collect_set("skill").alias("_held")))
    df = people.join(held, F.col("employee_id") == F.col("_h_emp"), "left")
    req = F.array_distinct(F.coalesce(F.col("_req"), F.array().cast("array<string>")))
    req = F.filter(req, lambda s: s.isNotNull())
    held_arr = F.coalesce(F.col("_held"), F.array().cast("array<string>"))
    return df.select("employee_id", F.size(req).cast("int").alias("required"),
                     F.size(F.array_intersect(req, held_arr)).cast("int").alias("held_required"),
                     F.array_sort(F.array_except(req, held_arr)).alias("missing"))


# ------------------------------------------------------------------ performance

def _rated(wh: Warehouse) -> DataFrame:
    return wh.performance_fact.filter(F.col("overall_rating").isNotNull())


def rating_distribution(wh: Warehouse) -> DataFrame:
    counts = _rated(wh).groupBy(F.trunc("review_date", "quarter").alias("quarter_start"),
                                rating_band(F.col("overall_rating")).alias("rating_band")).agg(
        F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("quarter_start"))
    return counts.withColumn("share_percent", F.col("reviews") * 100.0 / total)


def goal_achievement_rate(wh: Warehouse) -> DataFrame:
    out = wh.performance_fact.groupBy(F.trunc("review_date", "quarter").alias("quarter_start")).agg(
        F.sum("goals_set").cast("bigint").alias("goals_set"), F.sum("goals_met").cast("bigint").alias("goals_met"))
    return out.withColumn("achievement_percent", F.when(F.col("goals_set") != 0,
                                                        F.col("goals_met") * 100.0 / F.col("goals_set")))


def performance_improvement_rate(wh: Warehouse, target: float = 3.0) -> DataFrame:
    w = Window.partitionBy("employee_id").orderBy("review_date", "review_id")
    r = _rated(wh).withColumn("_next", F.lead("overall_rating").over(w))
    below = r.filter((F.col("overall_rating") < target) & F.col("_next").isNotNull())
    out = below.groupBy(F.trunc("review_date", "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("below_target"),
        D.count_true(F.col("_next") > F.col("overall_rating")).alias("improved"))
    return out.withColumn("improvement_percent", F.col("improved") * 100.0 / F.col("below_target"))


def promotion_readiness_matrix(wh: Warehouse, on: str = LATEST_MONTH_END) -> DataFrame:
    people = active_on(wh, on).select("employee_id")
    latest = latest_review_by(wh, on).select(F.col("employee_id").alias("_r_emp"), "promotion_readiness",
                                             "potential_rating")
    df = people.join(latest, F.col("employee_id") == F.col("_r_emp"), "left")
    return df.groupBy(F.coalesce("promotion_readiness", F.lit("Unknown")).alias("promotion_readiness"),
                      F.coalesce("potential_rating", F.lit("Unknown")).alias("potential_rating")).agg(
        F.count(F.lit(1)).alias("employees"))


def development_plans(wh: Warehouse, on: str = LATEST_MONTH_END, since: str = "2025-01-01") -> DataFrame:
    day = F.lit(on).cast("date")
    people = active_on(wh, on).select("employee_id")
    latest = latest_review_by(wh, on).select(F.col("employee_id").alias("_r_emp"), "development_priority")
    t = wh.training_fact.filter(F.col("training_date").between(F.lit(since).cast("date"), day))
    t = t.groupBy(F.col("employee_id").alias("_t_emp")).agg(
        F.count(F.lit(1)).alias("_n"), D.count_true(F.col("completion_status") == "Completed").alias("_c"),
        F.sum("training_hours").alias("_h"))
    df = (people.join(latest, F.col("employee_id") == F.col("_r_emp"), "left")
          .join(t, F.col("employee_id") == F.col("_t_emp"), "left"))
    return df.select("employee_id", "development_priority",
                     F.coalesce("_n", F.lit(0)).cast("bigint").alias("enrolments"),
                     F.coalesce("_c", F.lit(0)).cast("bigint").alias("completed"),
                     F.coalesce("_h", F.lit(0)).cast("decimal(16,2)").alias("training_hours"))
