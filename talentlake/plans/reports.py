"""The warehouse's fifteen analytical reports over the star schema.

Each report's filter values (start dates, years, thresholds) are
parameters with sensible defaults. Joins to type-2 dimensions take the version valid on the fact's
date; dimensions are small reference tables, so adaptive execution
broadcasts them after measuring their size at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.operators.asof import join_valid_version
from talentlake.plans.warehouse import Warehouse


def _ym(date_col: str):
    return [F.year(date_col).cast("int").alias("year_number"),
            F.month(date_col).cast("int").alias("month_number")]


# ------------------------------------------------------------------ headcount

def headcount_by_department(wh: Warehouse, since: str = "2024-01-01") -> DataFrame:
    """Active headcount, hires and terminations per snapshot date and department."""
    snap = wh.snapshot_between(since, "9999-12-31", full=False).filter(
        F.col("snapshot_date") >= F.lit(since).cast("date"))
    df = join_valid_version(snap, wh.department_dim, "department_id", "department_id",
                            "snapshot_date", {"department_name": "department_name",
                                              "division": "division"})
    out = df.groupBy(*_ym("snapshot_date"), F.col("snapshot_date").alias("full_date"),
                     "department_name", "division").agg(
        D.count_true(F.col("is_active_employee")).alias("active_headcount"),
        D.count_true(F.col("is_new_hire")).alias("new_hires"),
        D.count_true(F.col("is_termination")).alias("terminations"))
    return out.orderBy(F.col("full_date").desc(), F.col("department_name").asc_nulls_last())


def headcount_by_position(wh: Warehouse) -> DataFrame:
    """Active employee-months, mean salary and tenure by month and position."""
    snap = wh.lean_snapshot.filter("is_active_employee")
    df = join_valid_version(snap, wh.position_dim, "position_id", "position_id", "snapshot_date",
                            {"position_title": "position_title", "job_family": "job_family",
                             "job_level": "job_level"})
    out = df.groupBy(*_ym("snapshot_date"), "position_title", "job_family", "job_level").agg(
        F.count(F.lit(1)).alias("headcount"),
        D.mean(F.col("base_salary")).alias("avg_salary"),
        D.mean(F.col("tenure_years")).alias("avg_tenure"))
    return out.orderBy(F.col("year_number").desc(), F.col("month_number").desc(),
                       F.col("headcount").desc())


def headcount_by_location(wh: Warehouse) -> DataFrame:
    """Headcount and management share by month and location, all dates."""
    loc = wh.location_dim.select(F.col("location_id").alias("_loc"), "location_name", "city",
                                 "country", "region")
    df = wh.lean_snapshot.join(loc, F.col("location_id") == F.col("_loc")).drop("_loc")
    df = join_valid_version(df, wh.position_dim, "position_id", "position_id", "snapshot_date",
                            {"is_management_role": "_mgmt"})
    out = df.groupBy(*_ym("snapshot_date"), "location_name", "city", "country", "region").agg(
        D.count_true(F.col("is_active_employee")).alias("headcount"),
        D.count_true(F.col("is_active_employee") & F.col("_mgmt")).alias("management_count"))
    out = out.withColumn("management_ratio_percent",
                         D.percent_half_up(F.col("management_count"), F.col("headcount")))
    return out.orderBy(F.col("year_number").desc(), F.col("month_number").desc(),
                       F.col("headcount").desc())


def headcount_multidimensional(wh: Warehouse) -> DataFrame:
    """Headcount, female share, mean age and tenure by month, department,
    family, level and region, counting only current employee versions."""
    snap = wh.employee_snapshot
    df = join_valid_version(snap, wh.employee_versions, "employee_id", "employee_id", "snapshot_date",
                            {"gender": "_gender", "is_current": "_emp_current"}, prefix="_e")
    df = df.filter(F.col("_emp_current"))
    df = join_valid_version(df, wh.department_dim, "department_id", "department_id",
                            "snapshot_date", {"department_name": "department_name"}, prefix="_dd")
    df = join_valid_version(df, wh.position_dim, "position_id", "position_id", "snapshot_date",
                            {"job_family": "job_family", "job_level": "job_level"}, prefix="_pp")
    loc = wh.location_dim.select(F.col("location_id").alias("_loc"), "region")
    df = df.join(loc, F.col("location_id") == F.col("_loc")).drop("_loc")
    active = F.col("is_active_employee")
    out = df.groupBy(*_ym("snapshot_date"), "department_name", "job_family", "job_level",
                     "region").agg(
        D.count_true(active).alias("headcount"),
        D.count_true(active & (F.col("_gender") == "Female")).alias("female_count"),
        D.mean(F.when(active, F.col("age_years"))).alias("avg_age"),
        D.mean(F.when(active, F.col("tenure_years"))).alias("avg_tenure"))
    out = out.filter(F.col("headcount") > 0).withColumn(
        "female_ratio_percent", D.percent_half_up(F.col("female_count"), F.col("headcount")))
    return out.select("year_number", "month_number", "department_name", "job_family", "job_level",
                      "region", "headcount", "female_count", "female_ratio_percent", "avg_age",
                      "avg_tenure").orderBy(F.col("year_number").desc(),
                                            F.col("month_number").desc(), F.col("headcount").desc())


# ------------------------------------------------------------------ recruitment

def recruitment_measures():
    """The six recruitment measures shared by the recruitment reports."""
    rate = F.when(F.col("number_of_offers") > 0,
                  F.col("offers_accepted").cast("decimal(20,6)") * 100 / F.col("number_of_offers"))
    return [F.count(F.lit(1)).alias("total_requisitions"),
            D.mean(F.col("cost_per_hire")).alias("avg_cost_per_hire"),
            D.mean(F.col("number_of_applicants")).alias("avg_applicants"),
            D.mean(F.col("number_of_interviews")).alias("avg_interviews"),
            D.mean(F.col("offers_accepted")).alias("avg_offers"),
            _mean_rate_half_up(rate).alias("offer_acceptance_rate")]


def _mean_rate_half_up(rate: F.Column) -> F.Column:
    """Mean of per-row percentages, half up to 2 places (exact decimal sum)."""
    exact_sum = F.sum(rate.cast("decimal(30,6)"))
    n = F.count(rate)
    return F.when(n > 0, F.round(exact_sum / n.cast("decimal(20,0)"), 2)).cast("decimal(5,2)")


def recruitment_by_position(wh: Warehouse) -> DataFrame:
    df = join_valid_version(wh.recruitment_fact, wh.position_dim, "position_id", "position_id",
                            "posted_date", {"position_title": "position_title"}, prefix="_pp")
    df = join_valid_version(df, wh.department_dim, "department_id", "department_id",
                            "posted_date", {"department_name": "department_name"}, prefix="_dd")
    return (df.groupBy("position_title", "department_name").agg(*recruitment_measures())
            .orderBy(F.col("total_requisitions").desc()))


def recruitment_by_source(wh: Warehouse) -> DataFrame:
    return (wh.recruitment_fact.groupBy("source_channel").agg(*recruitment_measures())
            .orderBy(F.col("total_requisitions").desc()))


def recruitment_by_department(wh: Warehouse) -> DataFrame:
    df = join_valid_version(wh.recruitment_fact, wh.department_dim, "department_id",
                            "department_id", "posted_date", {"department_name": "department_name"})
    return (df.groupBy("department_name").agg(*recruitment_measures())
            .orderBy(F.col("total_requisitions").desc()))


# ------------------------------------------------------------------ turnover

TURNOVER_GROUP = ["department_name", "division", "job_family", "job_level", "region"]


def _leavers(wh: Warehouse, from_year: int) -> DataFrame:
    t = wh.turnover_fact.filter(F.year("termination_date") >= from_year)
    t = join_valid_version(t, wh.department_dim, "department_id", "department_id",
                           "termination_date", {"department_name": "department_name",
                                                "division": "division"}, prefix="_dd")
    t = join_valid_version(t, wh.position_dim, "position_id", "position_id", "termination_date",
                           {"job_family": "job_family", "job_level": "job_level"}, prefix="_pp")
    loc = wh.location_dim.select(F.col("location_id").alias("_loc"), "region")
    return t.join(loc, F.col("location_id") == F.col("_loc")).drop("_loc")


def _leaver_measures():
    return [F.count(F.lit(1)).alias("total_leavers"),
            D.count_true(F.col("termination_type") == "Voluntary").alias("voluntary_leavers"),
            D.count_true(F.col("termination_type") == "Involuntary").alias("involuntary_leavers"),
            D.count_true(F.col("regrettable_loss")).alias("regrettable_losses"),
            D.mean(F.col("tenure_at_termination_years")).alias("avg_tenure_at_exit"),
            D.mean(F.col("performance_score_last")).alias("avg_last_performance")]


def turnover_analysis(wh: Warehouse, from_year: int = 2023) -> DataFrame:
    df = _leavers(wh, from_year)
    return (df.groupBy(*_ym("termination_date"), *TURNOVER_GROUP).agg(*_leaver_measures())
            .orderBy(F.col("year_number").desc(), F.col("month_number").desc(),
                     F.col("total_leavers").desc()))


def turnover_and_recruitment(wh: Warehouse, from_year: int = 2023) -> DataFrame:
    """Leavers paired with every requisition filled on their exit date,
    company-wide: the report defines the pairing by the date alone.

    The fan-out is the report's definition. To keep it from concentrating,
    recruitment is first reduced to per-day sums and counts so that each
    leaver meets one pre-aggregated row per day, and the per-pair measures
    are reconstructed by multiplying with the leaver counts.
    """
    leavers = _leavers(wh, from_year)
    rate = F.when(F.col("number_of_offers") > 0,
                  F.col("offers_accepted").cast("decimal(20,6)") * 100 / F.col("number_of_offers"))
    per_day = wh.recruitment_fact.filter(F.col("hire_date").isNotNull()).groupBy(
        F.col("hire_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count("hired_employee_id").alias("_joiners"),
        F.sum("cost_per_hire").alias("_cost_s"), F.count("cost_per_hire").alias("_cost_n"),
        F.sum("number_of_applicants").alias("_app_s"), F.count("number_of_applicants").alias("_app_n"),
        F.sum("number_of_interviews").alias("_int_s"), F.count("number_of_interviews").alias("_int_n"),
        F.sum("offers_accepted").alias("_off_s"), F.count("offers_accepted").alias("_off_n"),
        F.sum(rate.cast("decimal(30,6)")).alias("_rate_s"), F.count(rate).alias("_rate_n"))
    df = leavers.join(per_day, F.col("termination_date") == F.col("_day"), "left")
    # a leaver without pairs keeps one row
    df = df.withColumn("_mult", F.coalesce(F.col("_pairs"), F.lit(1)))
    out = df.groupBy(*_ym("termination_date"), *TURNOVER_GROUP).agg(
        F.sum("_mult").alias("total_leavers"),
        F.sum(F.when(F.col("termination_type") == "Voluntary", F.col("_mult"))).alias("_vol"),
        F.sum(F.when(F.col("termination_type") == "Involuntary", F.col("_mult"))).alias("_inv"),
        F.sum(F.when(F.col("regrettable_loss"), F.col("_mult"))).alias("_reg"),
        F.sum(F.col("tenure_at_termination_years") * F.col("_mult")).alias("_ten_s"),
        F.sum(F.when(F.col("tenure_at_termination_years").isNotNull(), F.col("_mult"))).alias("_ten_n"),
        F.sum(F.col("performance_score_last") * F.col("_mult")).alias("_perf_s"),
        F.sum(F.when(F.col("performance_score_last").isNotNull(), F.col("_mult"))).alias("_perf_n"),
        F.sum("_joiners").alias("total_joiners"),
        F.sum("_cost_s").alias("_cost_s"), F.sum("_cost_n").alias("_cost_n"),
        F.sum("_app_s").alias("_app_s"), F.sum("_app_n").alias("_app_n"),
        F.sum("_int_s").alias("_int_s"), F.sum("_int_n").alias("_int_n"),
        F.sum("_off_s").alias("_off_s"), F.sum("_off_n").alias("_off_n"),
        F.sum("_rate_s").alias("_rate_s"), F.sum("_rate_n").alias("_rate_n"))

    def ratio(s, n):
        return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))

    out = out.select(
        "year_number", "month_number", *TURNOVER_GROUP,
        F.col("total_leavers").cast("bigint").alias("total_leavers"),
        F.coalesce(F.col("_vol"), F.lit(0)).cast("bigint").alias("voluntary_leavers"),
        F.coalesce(F.col("_inv"), F.lit(0)).cast("bigint").alias("involuntary_leavers"),
        F.coalesce(F.col("_reg"), F.lit(0)).cast("bigint").alias("regrettable_losses"),
        ratio("_ten_s", "_ten_n").alias("avg_tenure_at_exit"),
        ratio("_perf_s", "_perf_n").alias("avg_last_performance"),
        F.coalesce(F.col("total_joiners"), F.lit(0)).cast("bigint").alias("total_joiners"),
        ratio("_cost_s", "_cost_n").alias("avg_cost_per_hire"),
        ratio("_app_s", "_app_n").alias("avg_applicants"),
        ratio("_int_s", "_int_n").alias("avg_interviews"),
        ratio("_off_s", "_off_n").alias("avg_offers"),
        F.when(F.col("_rate_n") > 0, F.round(F.col("_rate_s") / F.col("_rate_n").cast("decimal(20,0)"), 2))
        .cast("decimal(5,2)").alias("offer_acceptance_rate"))
    return out.orderBy(F.col("year_number").desc(), F.col("month_number").desc(),
                       F.col("total_leavers").desc())


# ------------------------------------------------------------------ mobility

def career_progression(wh: Warehouse, since: str = "2024-01-01") -> DataFrame:
    m = wh.movement_fact.filter(F.col("effective_date") >= F.lit(since).cast("date"))
    return (m.groupBy("movement_type", "previous_job_level", "new_job_level").agg(
        F.count(F.lit(1)).alias("movement_count"),
        D.mean(F.col("salary_change_percent")).alias("avg_salary_increase"),
        D.mean(F.col("time_in_previous_role_days")).alias("avg_time_in_role"))
        .orderBy(F.col("movement_count").desc()))


def department_mobility_matrix(wh: Warehouse, min_count: int = 5) -> DataFrame:
    m = wh.movement_fact.filter(F.col("movement_type").isin("Department Transfer", "Lateral Transfer"))
    m = join_valid_version(m, wh.department_dim, "previous_department_id", "department_id",
                           "effective_date", {"department_name": "from_department"}, prefix="_f")
    m = join_valid_version(m, wh.department_dim, "new_department_id", "department_id",
                           "effective_date", {"department_name": "to_department"}, prefix="_t")
    return (m.groupBy("from_department", "to_department").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        D.mean(F.col("salary_change_percent")).alias("avg_salary_change"))
        .filter(F.col("transfer_count") >= min_count))


def high_potential_movements(wh: Warehouse, since: str = "2024-01-01") -> DataFrame:
    m = wh.movement_fact.filter(F.col("is_high_potential")
                                & (F.col("effective_date") >= F.lit(since).cast("date")))
    m = join_valid_version(m, wh.employee_versions, "employee_id", "employee_id", "effective_date",
                           {"full_name": "full_name"}, prefix="_e")
    m = join_valid_version(m, wh.department_dim, "previous_department_id", "department_id",
                           "effective_date", {"department_name": "from_dept"}, prefix="_f")
    m = join_valid_version(m, wh.department_dim, "new_department_id", "department_id",
                           "effective_date", {"department_name": "to_dept"}, prefix="_t")
    return (m.select("employee_id", "full_name", "movement_type",
                     D.date_key(F.col("effective_date")).alias("movement_date_key"),
                     "salary_change_percent", "level_change", "from_dept", "to_dept")
            .orderBy(F.col("movement_date_key").desc()))


# ------------------------------------------------------------------ channels

def _monthly_channel_totals(wh: Warehouse) -> DataFrame:
    return wh.channel_rows("MONTHLY", by_product=False)


def monthly_channel_performance(wh: Warehouse, year: int = 2024) -> DataFrame:
    a = _monthly_channel_totals(wh).filter(F.year("period_start") == year)
    a = join_valid_version(a, wh.channel_dim, "channel_id", "channel_id", "period_start",
                           {"channel_name": "channel_name", "channel_type": "channel_type"})
    out = a.groupBy(F.year("period_start").cast("int").alias("year_number"),
                    F.month("period_start").alias("_m"),
                    F.rpad(F.date_format("period_start", "MMMM"), 9, " ").alias("month_name"),
                    "channel_name", "channel_type").agg(
        F.sum("total_sales_amount").cast("decimal(25,2)").alias("total_sales"),
        F.sum("total_premium_amount").cast("decimal(25,2)").alias("total_premium"),
        F.sum("number_of_policies_sold").cast("bigint").alias("total_policies"),
        D.mean(F.col("sales_achievement_rate")).alias("avg_achievement_rate"),
        D.count_true(F.col("is_target_achieved")).alias("months_target_achieved"))
    return (out.orderBy(F.col("_m"), F.col("total_sales").desc())
            .select("year_number", "month_name", "channel_name", "channel_type", "total_sales",
                    "total_premium", "total_policies", "avg_achievement_rate",
                    "months_target_achieved"))


def top_channels_by_product(wh: Warehouse, since: str = "2024-01-01",
                            min_sales: int = 1000000) -> DataFrame:
    a = wh.channel_rows("QUARTERLY", by_product=True).filter(
        F.col("product_id").isNotNull() & (F.col("period_start") >= F.lit(since).cast("date")))
    a = join_valid_version(a, wh.channel_dim, "channel_id", "channel_id", "period_start",
                           {"channel_name": "channel_name"})
    prod = wh.product_dim.select(F.col("product_id").alias("_pid"), "product_category")
    a = a.join(prod, F.col("product_id") == F.col("_pid")).drop("_pid")
    out = a.groupBy("channel_name", "product_category").agg(
        F.sum("total_sales_amount").cast("decimal(25,2)").alias("total_sales"),
        F.sum("commission_earned").cast("decimal(22,2)").alias("total_commission"),
        D.mean(F.col("customer_satisfaction_score")).alias("avg_satisfaction"),
        D.mean(F.col("conversion_rate")).alias("avg_conversion_rate"))
    return out.filter(F.col("total_sales") > min_sales).orderBy(F.col("total_sales").desc())


def channel_category_comparison(wh: Warehouse, since: str = "2024-01-01") -> DataFrame:
    a = _monthly_channel_totals(wh).filter(F.col("period_start") >= F.lit(since).cast("date"))
    a = join_valid_version(a, wh.channel_dim, "channel_id", "channel_id", "period_start",
                           {"channel_category": "channel_category", "valid_from": "_ver_from",
                            "channel_id": "_ver_id"}, prefix="_c")
    out = a.groupBy("channel_category").agg(
        F.count_distinct("_ver_id", "_ver_from").alias("channel_count"),
        F.sum("total_sales_amount").cast("decimal(25,2)").alias("total_sales"),
        D.mean(F.col("digital_conversion_rate")).alias("avg_digital_conversion"),
        D.mean(F.col("customer_acquisition_cost")).alias("avg_acquisition_cost"),
        F.sum("number_of_new_customers").cast("bigint").alias("total_new_customers"))
    return out.orderBy(F.col("total_sales").desc())
