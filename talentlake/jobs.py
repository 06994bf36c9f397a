"""Runnable jobs: each takes a Spark session and the folder holding the raw
feeds, and returns the DataFrame of one dimension, fact, report or metric.

These are the functions a scheduler or a notebook calls. Each builds a
fresh :class:`~talentlake.plans.warehouse.Warehouse` over the folder so the
plan it returns reads the feeds directly and Catalyst can prune columns and
push filters all the way to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.metrics import channels, mobility, pay, prediction, reporting, surveys, talent, workforce
from talentlake.plans import (governance, hierarchies, incremental, load, quality, reports, silver, snapshot,
                              views)
from talentlake.plans.warehouse import Warehouse
from talentlake.session import scratch_path
from talentlake.sources import changes, landing
from talentlake.sources.feeds import Feeds, feed_path
from talentlake.streaming import assignments, live


# ----------------------------------------------------------------- dimensions

def employee_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).employee_dim


def department_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).department_dim


def position_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).position_dim


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).location_dim


def channel_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).channel_dim


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).product_dim


# ----------------------------------------------------------------- facts

def employee_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).employee_snapshot


def recruitment_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).recruitment_fact


def performance_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).performance_fact


def training_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).training_fact


def compensation_history(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).compensation_history


def turnover_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).turnover_fact


def movement_fact(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).movement_fact


def channel_achievement(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).channel_achievement


# ----------------------------------------------------------------- reports

def headcount_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_by_department(Warehouse(spark, root))


def headcount_by_position(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_by_position(Warehouse(spark, root))


def headcount_by_location(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_by_location(Warehouse(spark, root))


def headcount_multidimensional(spark: SparkSession, root: str) -> DataFrame:
    return reports.headcount_multidimensional(Warehouse(spark, root))


def recruitment_by_position(spark: SparkSession, root: str) -> DataFrame:
    return reports.recruitment_by_position(Warehouse(spark, root))


def recruitment_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.recruitment_by_source(Warehouse(spark, root))


def recruitment_by_department(spark: SparkSession, root: str) -> DataFrame:
    return reports.recruitment_by_department(Warehouse(spark, root))


def turnover_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnover_analysis(Warehouse(spark, root))


def turnover_and_recruitment(spark: SparkSession, root: str) -> DataFrame:
    return reports.turnover_and_recruitment(Warehouse(spark, root))


def career_progression(spark: SparkSession, root: str) -> DataFrame:
    return reports.career_progression(Warehouse(spark, root))


def department_mobility_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_mobility_matrix(Warehouse(spark, root))


def high_potential_movements(spark: SparkSession, root: str) -> DataFrame:
    return reports.high_potential_movements(Warehouse(spark, root))


def monthly_channel_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_channel_performance(Warehouse(spark, root))


def top_channels_by_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_channels_by_product(Warehouse(spark, root))


def channel_category_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_category_comparison(Warehouse(spark, root))


# ----------------------------------------------------------------- workforce metrics


def headcount_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    return workforce.headcount_by_dimension(Warehouse(spark, root))


def manager_ratio(spark: SparkSession, root: str) -> DataFrame:
    return workforce.manager_ratio(Warehouse(spark, root))


def headcount_trend(spark: SparkSession, root: str) -> DataFrame:
    return workforce.headcount_trend(Warehouse(spark, root))


def diversity_representation(spark: SparkSession, root: str) -> DataFrame:
    return workforce.diversity_representation(Warehouse(spark, root))


def diversity_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return workforce.diversity_dashboard(Warehouse(spark, root))


def average_tenure(spark: SparkSession, root: str) -> DataFrame:
    return workforce.average_tenure(Warehouse(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return workforce.cohort_retention(Warehouse(spark, root))


def turnover_rates(spark: SparkSession, root: str) -> DataFrame:
    return workforce.turnover_rates(Warehouse(spark, root))


def turnover_ytd(spark: SparkSession, root: str) -> DataFrame:
    return workforce.turnover_ytd(Warehouse(spark, root))


def turnover_by_performance(spark: SparkSession, root: str) -> DataFrame:
    return workforce.turnover_by_performance(Warehouse(spark, root))


def high_performer_retention(spark: SparkSession, root: str) -> DataFrame:
    return workforce.high_performer_retention(Warehouse(spark, root))


# ----------------------------------------------------------------- mobility metrics


def mobility_rates(spark: SparkSession, root: str) -> DataFrame:
    return mobility.mobility_rates(Warehouse(spark, root))


def average_time_in_role(spark: SparkSession, root: str) -> DataFrame:
    return mobility.average_time_in_role(Warehouse(spark, root))


def promotion_velocity(spark: SparkSession, root: str) -> DataFrame:
    return mobility.promotion_velocity(Warehouse(spark, root))


def movement_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return mobility.movement_success_rate(Warehouse(spark, root))


def high_potential_movement_rate(spark: SparkSession, root: str) -> DataFrame:
    return mobility.high_potential_movement_rate(Warehouse(spark, root))


def internal_promotion_share(spark: SparkSession, root: str) -> DataFrame:
    return mobility.internal_promotion_share(Warehouse(spark, root))


def mobility_trend(spark: SparkSession, root: str) -> DataFrame:
    return mobility.mobility_trend(Warehouse(spark, root))


# ----------------------------------------------------------------- pay metrics


def compensation_by_level(spark: SparkSession, root: str) -> DataFrame:
    return pay.compensation_by_level(Warehouse(spark, root))


def compensation_cost_per_employee(spark: SparkSession, root: str) -> DataFrame:
    return pay.compensation_cost_per_employee(Warehouse(spark, root))


def pay_gap(spark: SparkSession, root: str) -> DataFrame:
    return pay.pay_gap(Warehouse(spark, root))


def pay_percentiles_by_level(spark: SparkSession, root: str) -> DataFrame:
    return pay.pay_percentiles_by_level(Warehouse(spark, root))


def hr_costs(spark: SparkSession, root: str) -> DataFrame:
    return pay.hr_costs(Warehouse(spark, root))


# ----------------------------------------------------------------- surveys metrics


def enps(spark: SparkSession, root: str) -> DataFrame:
    return surveys.enps(Warehouse(spark, root))


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    return surveys.engagement_score(Warehouse(spark, root))


def latest_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    return surveys.latest_satisfaction(Warehouse(spark, root))


def work_life_balance_index(spark: SparkSession, root: str) -> DataFrame:
    return surveys.work_life_balance_index(Warehouse(spark, root))


def diversity_inclusion_index(spark: SparkSession, root: str) -> DataFrame:
    return surveys.diversity_inclusion_index(Warehouse(spark, root))


# ----------------------------------------------------------------- talent metrics


def recruitment_metrics(spark: SparkSession, root: str) -> DataFrame:
    return talent.recruitment_metrics(Warehouse(spark, root))


def source_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return talent.source_effectiveness(Warehouse(spark, root))


def time_to_fill_by_department(spark: SparkSession, root: str) -> DataFrame:
    return talent.time_to_fill_by_department(Warehouse(spark, root))


def recruitment_funnel(spark: SparkSession, root: str) -> DataFrame:
    return talent.recruitment_funnel(Warehouse(spark, root))


def talent_bench_report(spark: SparkSession, root: str) -> DataFrame:
    return talent.talent_bench_report(Warehouse(spark, root))


def training_hours_per_employee(spark: SparkSession, root: str) -> DataFrame:
    return talent.training_hours_per_employee(Warehouse(spark, root))


def training_completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return talent.training_completion_rate(Warehouse(spark, root))


def training_completion_by_program(spark: SparkSession, root: str) -> DataFrame:
    return talent.training_completion_by_program(Warehouse(spark, root))


def training_compliance_rate(spark: SparkSession, root: str) -> DataFrame:
    return talent.training_compliance_rate(Warehouse(spark, root))


def skill_gap(spark: SparkSession, root: str) -> DataFrame:
    return talent.skill_gap(Warehouse(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return talent.rating_distribution(Warehouse(spark, root))


def goal_achievement_rate(spark: SparkSession, root: str) -> DataFrame:
    return talent.goal_achievement_rate(Warehouse(spark, root))


def performance_improvement_rate(spark: SparkSession, root: str) -> DataFrame:
    return talent.performance_improvement_rate(Warehouse(spark, root))


def promotion_readiness_matrix(spark: SparkSession, root: str) -> DataFrame:
    return talent.promotion_readiness_matrix(Warehouse(spark, root))


def development_plans(spark: SparkSession, root: str) -> DataFrame:
    return talent.development_plans(Warehouse(spark, root))


# ----------------------------------------------------------------- channel metrics


def channel_sales_metrics(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_sales_metrics(Warehouse(spark, root))


def customer_acquisition_rate(spark: SparkSession, root: str) -> DataFrame:
    return channels.customer_acquisition_rate(Warehouse(spark, root))


def channel_market_share(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_market_share(Warehouse(spark, root))


def digital_conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    return channels.digital_conversion_rate(Warehouse(spark, root))


def channel_trend(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_trend(Warehouse(spark, root))


def channel_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    return channels.channel_customer_reach(Warehouse(spark, root))


# ----------------------------------------------------------------- hierarchies


def flatten_department_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hierarchies.flatten_department_hierarchy(Warehouse(spark, root))


def employee_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    return hierarchies.employee_reporting_chain(Warehouse(spark, root))


def rollup_department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return hierarchies.rollup_department_headcount(Warehouse(spark, root))


def rollup_channel_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return hierarchies.rollup_channel_hierarchy(Warehouse(spark, root))


def team_performance(spark: SparkSession, root: str) -> DataFrame:
    return hierarchies.team_performance(Warehouse(spark, root))


# ----------------------------------------------------------------- silver, quality and privacy

def clean_employee_records(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_employee_records(Feeds(spark, root).hris_employees)


def validate_employee_batch(spark: SparkSession, root: str) -> DataFrame:
    """Log the issues of all employee extracts and return what the log holds."""
    log = _workdir(spark, "employee-issues")
    quality.log_issues(quality.validate_employee_batch(Feeds(spark, root).hris_employees), log, tolerated=quality.EMPLOYEE_RULES)
    return spark.read.parquet(log).drop("logged_at")


def quarantine_invalid_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Write good and quarantined reviews apart and return the verdict on each."""
    feeds, folder = Feeds(spark, root), _workdir(spark, "reviews")
    return quality.quarantine_invalid_reviews(feeds.perf_reviews, feeds.job_events, f"{folder}/silver", f"{folder}/quarantine")


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(Feeds(spark, root))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(Feeds(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_rules(Feeds(spark, root))


def quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_scorecard(Feeds(spark, root))


def batch_lineage(spark: SparkSession, root: str) -> DataFrame:
    return quality.batch_lineage(Feeds(spark, root).hris_employees)


def mask_employee_pii(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Current employee records for analysts; tokens depend on ``secret``, by default the session's."""
    records = silver.clean_employee_records(Feeds(spark, root).hris_employees)
    return governance.mask_employee_pii(records, secret or governance.token_secret(spark))


def encrypt_sensitive_columns(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Current employee records with national id and current pay encrypted with ``key``, by default the session's."""
    wh = Warehouse(spark, root)
    records = silver.clean_employee_records(wh.feeds.hris_employees).select(
        "employee_id", "national_id", "email", "phone")
    pay = hierarchies.latest_job_state(wh).select(
        F.col("employee_id").alias("_p_emp"), "base_salary", "total_compensation")
    df = records.join(pay, F.col("employee_id") == F.col("_p_emp"), "left").drop("_p_emp")
    return governance.encrypt_columns(df, list(governance.SENSITIVE_COLUMNS), key or governance.encryption_key(spark))


def erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables that name persons and erase long-gone leavers from all of them."""
    feeds, folder, now = Feeds(spark, root), _workdir(spark, "erasure"), _now()
    governance.store_subject_tables(feeds, folder, now)
    return governance.erase_subjects(spark, folder, governance.default_erasure_subjects(feeds), now)


def export_subjects(spark: SparkSession, root: str) -> DataFrame:
    feeds = Feeds(spark, root)
    return governance.export_subjects(feeds, governance.default_export_subjects(feeds))


def apply_survey_retention(spark: SparkSession, root: str) -> DataFrame:
    """Store the survey answers, take the expired ones out and read back what is left."""
    answers, folder, now = Feeds(spark, root).engagement_surveys, _workdir(spark, "surveys"), _now()
    governance.store_answers(answers, folder, now)
    governance.expire_answers(spark, folder, now)
    return changes.read_table(spark, folder).select(answers.columns)


# ----------------------------------------------------------------- reporting tables


def hr_summary_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.hr_summary_report(Warehouse(spark, root))


def employee_lifecycle_report(spark: SparkSession, root: str) -> DataFrame:
    return reporting.employee_lifecycle_report(Warehouse(spark, root))


def agg_monthly_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Store the headcount summary and read it back."""
    folder = _workdir(spark, "monthly-headcount")
    reporting.store_monthly_headcount(Warehouse(spark, root).lean_snapshot, folder, _now())
    return reporting.monthly_headcount(spark, folder)


def succession_readiness(spark: SparkSession, root: str) -> DataFrame:
    return reporting.succession_readiness(Warehouse(spark, root))


def skill_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return reporting.skill_demand_forecast(Warehouse(spark, root))


def feedback_360(spark: SparkSession, root: str) -> DataFrame:
    return reporting.feedback_360(Warehouse(spark, root))


def mark_holidays_and_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return reporting.mark_holidays_and_fiscal_year(Warehouse(spark, root))


# ----------------------------------------------------------------- streaming

def live_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    return live.live_channel_sales(spark, root)


def live_headcount(spark: SparkSession, root: str) -> DataFrame:
    return live.live_headcount(spark, root)


def land_job_event_stream(spark: SparkSession, root: str) -> DataFrame:
    return live.land_job_event_stream(spark, root)


def job_event_history(spark: SparkSession, root: str) -> DataFrame:
    return assignments.job_event_history(spark, root)


# ----------------------------------------------------------------- landing and incremental loads

def _workdir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"jobs/{name}-{uuid.uuid4().hex}")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def land_hris_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Land the extracts in a fresh bronze folder and read them back."""
    bronze = f"{_workdir(spark, 'bronze')}/hris_employees"
    landing.land_hris_extracts(spark, feed_path(root, "hris_employees"), bronze)
    return landing.read_bronze_extracts(spark, bronze)


def replay_bronze(spark: SparkSession, root: str, days: list[str] | None = None) -> DataFrame:
    """Land, then rebuild silver employee records from the extracts of ``days`` (yyyy-MM-dd), every landed day by default."""
    folder = _workdir(spark, "bronze")
    bronze, records = f"{folder}/hris_employees", f"{folder}/employee_records"
    landing.land_hris_extracts(spark, feed_path(root, "hris_employees"), bronze)
    changes.create_table(Feeds(spark, root).hris_employees.limit(0), records, _now())
    silver.replay_extracts(spark, bronze, records, _now(), days)
    return changes.read_table(spark, records)


def refresh_snapshot_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot fact, refresh its latest month again, read it back."""
    path = f"{_workdir(spark, 'snapshot')}/fact_employee_snapshot"
    wh = Warehouse(spark, root)
    snapshot.write_snapshot(wh.employee_snapshot, path)
    snapshot.write_snapshot(wh.snapshot_between("2025-12-31", "2025-12-31"), path, months=["2025-12"])
    return snapshot.read_snapshot(spark, path)


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load everything. The feeds' known faults are logged and do not stop it: later steps leave such values out."""
    return load.load_warehouse(spark, root, _workdir(spark, "warehouse"), tolerated=quality.EMPLOYEE_RULES)


def assign_employee_keys(spark: SparkSession, root: str) -> DataFrame:
    return incremental.assign_employee_keys(Feeds(spark, root).hris_employees)


def merge_employee_changes(spark: SparkSession, root: str) -> DataFrame:
    return incremental.merge_employee_changes_job(Feeds(spark, root).hris_employees, _workdir(spark, "employee-dimension"))


def upsert_requisitions(spark: SparkSession, root: str) -> DataFrame:
    return incremental.upsert_requisitions_job(Feeds(spark, root).requisitions, _workdir(spark, "requisitions"))


# ----------------------------------------------------------------- prediction

def flight_risk_score(spark: SparkSession, root: str) -> DataFrame:
    return prediction.flight_risk_score(Warehouse(spark, root))


def performance_prediction(spark: SparkSession, root: str) -> DataFrame:
    return prediction.performance_prediction(Warehouse(spark, root))


# ----------------------------------------------------------------- current-state views and calendar

def current_employees(spark: SparkSession, root: str) -> DataFrame:
    return views.current_employees(Warehouse(spark, root))


def current_departments(spark: SparkSession, root: str) -> DataFrame:
    return views.current_departments(Warehouse(spark, root))


def current_positions(spark: SparkSession, root: str) -> DataFrame:
    return views.current_positions(Warehouse(spark, root))


def current_channels(spark: SparkSession, root: str) -> DataFrame:
    return views.current_channels(Warehouse(spark, root))


def active_products(spark: SparkSession, root: str) -> DataFrame:
    return views.active_products(Warehouse(spark, root))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The plain calendar (fiscal year = calendar year, no holidays) over
    whole years spanning the HR history."""
    calendar = reporting.mark_holidays_and_fiscal_year(Warehouse(spark, root), fiscal_start_month=1)
    return reporting.with_period_names(calendar.drop("holiday_name", "is_holiday"))
