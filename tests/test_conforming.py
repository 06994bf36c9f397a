"""Conforming operators, views, declared constraints and the metrics over
operational records, on small made-up rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from talentlake.functions import conforming
from talentlake.metrics import external
from talentlake.metrics.reporting import calendar_dimension
from talentlake.plans import quality, views
from talentlake.plans.warehouse import Warehouse

D = dt.date
T = dt.datetime


def test_map_codes_keeps_and_flags_unmapped(spark):
    df = spark.createDataFrame([("hr",), ("FIN",), ("ops",), (None,)], "dept string")
    mapping = spark.createDataFrame([("hr", "HR"), ("FIN", "Finance")], "raw string, canonical string")
    out = {r.dept: r.dept_unmapped for r in conforming.map_codes(df, mapping, "dept").collect()}
    assert out == {"HR": False, "Finance": False, "ops": True, None: False}


def test_convert_currency_uses_latest_rate_on_or_before(spark):
    rates = spark.createDataFrame([("USD", D(2024, 1, 1), 24000.0), ("USD", D(2024, 6, 1), 25000.0)],
                                  "currency string, rate_date date, rate double")
    df = spark.createDataFrame([(1, "USD", D(2024, 3, 1), 2.0), (2, "USD", D(2024, 6, 1), 2.0),
                                (3, "USD", D(2023, 12, 31), 2.0), (4, "EUR", D(2024, 3, 1), 1.0)],
                               "id int, cur string, d date, amount double")
    out = {r.id: r.amount for r in conforming.convert_currency(df, rates, ["amount"], "cur", "d").collect()}
    assert out[1] == 48000 and out[2] == 50000 and out[3] is None and out[4] is None


def test_enforce_schema_flags_bad_casts_and_long_values(spark):
    df = spark.createDataFrame([("1", "abc"), ("x", "abcdefgh")], "n string, s string")
    out = conforming.enforce_schema(df, "n int, s string", {"s": 5}).orderBy("s").collect()
    assert out[0].n == 1 and out[0].schema_violations == []
    assert out[1].n is None and out[1].schema_violations == ["n: bad value", "s: too long"]


def test_defaults_audit_and_consolidation(spark):
    df = spark.createDataFrame([(1, None)], "id int, is_manager boolean")
    out = conforming.apply_column_defaults(df, {"is_manager": F.lit(False), "employment_type": F.lit("Full-time")})
    row = out.first()
    assert row.is_manager is None and row.employment_type == "Full-time"
    stamped = conforming.add_audit_columns(df, "HRIS", "b1", "loader", T(2025, 1, 1)).first()
    assert stamped.batch_id == "b1" and stamped.created_at == stamped.updated_at
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.0)], "id int, b double")
    both = conforming.consolidate_sources({"one": a, "two": b})
    assert set(both.columns) == {"id", "a", "b", "source_name"} and both.count() == 2


def test_calendar_has_iso_weekday_and_padded_names(spark):
    cal = {r.full_date: r for r in calendar_dimension(spark, "2024-03-29", "2024-04-01", 4).collect()}
    assert cal[D(2024, 4, 1)].iso_weekday == 1 and cal[D(2024, 3, 31)].iso_weekday == 7
    assert cal[D(2024, 4, 1)].month_name == "April    " and cal[D(2024, 4, 1)].fiscal_year == 2025
    assert [(cal[day].quarter_name, cal[day].fiscal_month) for day in (D(2024, 3, 31), D(2024, 4, 1))] == [("Q1", 12), ("Q2", 1)]
    assert cal[D(2024, 3, 31)].fiscal_year == 2024 and cal[D(2024, 3, 31)].fiscal_quarter == 4


def test_views_and_constraints_on_small_tables(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    cur = views.current_employees(wh)
    assert cur.count() == cur.select("employee_id").distinct().count()
    assert views.current_departments(wh).count() <= wh.department_dim.count()
    checks = quality.check_constraints(wh.feeds.hris_employees, "hris_employees", not_null=["employee_id"],
                                       domains={"employment_status": ["Active", "On Leave", "Terminated"]},
                                       ranges={"hire_date": (D(1950, 1, 1), None)})
    got = {r.rule: (r.failed_rows, r.checked_rows) for r in checks.collect()}
    n = wh.feeds.hris_employees.count()
    assert got["not_null:employee_id"] == (wh.feeds.hris_employees.filter("employee_id is null").count(), n)
    assert got["domain:employment_status"][0] == 0


def test_operational_record_metrics(spark):
    # made-up operational records for the test
    inc = spark.createDataFrame([("i1", T(2025, 1, 5)), ("i2", T(2025, 1, 9))], "incident_id string, occurred_at timestamp")
    att = spark.createDataFrame([(D(2025, 1, 2), 100000.0), (D(2025, 1, 3), 100000.0), (D(2025, 2, 3), 10.0)],
                                "work_date date, hours_worked double")
    rate = {r.period_start: r.incident_rate for r in external.safety_incident_rate(inc, att).collect()}
    assert rate[D(2025, 1, 1)] == 2.0 and rate[D(2025, 2, 1)] == 0.0
    gr = spark.createDataFrame([("g1", T(2025, 1, 1), T(2025, 1, 11)), ("g2", T(2025, 1, 1), None)],
                               "grievance_id string, filed_at timestamp, resolved_at timestamp")
    assert external.grievance_resolution_time(gr).first().avg_days_to_resolve == 10.0
    runs = spark.createDataFrame([("load", "r1", T(2025, 1, 6, 1), T(2025, 1, 6, 2), "SUCCESS"),
                                  ("load", "r2", T(2025, 1, 7, 1), T(2025, 1, 7, 1, 30), "FAILED")],
                                 "job_name string, run_id string, started_at timestamp, finished_at timestamp, status string")
    h = external.pipeline_health(runs).first()
    assert h.runs == 2 and h.success_percent == 50.0 and h.avg_seconds == 2700.0
    log = spark.createDataFrame([("u1", "dash", "view", T(2025, 1, 1)), ("u1", "dash", "download", T(2025, 1, 2))],
                                "user_id string, resource string, action string, at timestamp")
    u = external.usage_summary(log).first()
    assert (u.views, u.downloads, u.changes) == (1, 1, 0)
