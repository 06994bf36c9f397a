"""Load gate, consolidated employees, pay grades, arrivals and operational
records on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from talentlake.metrics import operations as metrics
from talentlake.plans import arrivals, compensation, conforming
from talentlake.sources import operations

D, T = dt.date, dt.datetime
EMPLOYEES = ("record_id long, employee_id string, source_system string, extracted_at timestamp, effective_date date, first_name string, "
             "last_name string, email string, phone string, date_of_birth string, gender string, ethnicity string, marital_status string, "
             "hire_date date, employment_status string, employment_type string, employee_level string, job_grade string, manager_id string")


def employees(spark, *changes):
    base = {"employee_id": "E1", "source_system": "A", "extracted_at": T(2025, 1, 1), "effective_date": D(2025, 1, 1), "first_name": "An",
            "last_name": "Le", "hire_date": D(2020, 1, 1), "employment_status": "Active", "employment_type": "Full-time"}
    return spark.createDataFrame([{"record_id": i, **base, **c} for i, c in enumerate(changes)], EMPLOYEES)


def test_gate_maps_codes_and_names_violations(spark):
    rows = employees(spark, {"gender": "F", "employment_status": " on leave\t", "employee_level": "vp"},
                     {"gender": "x", "first_name": None, "phone": "1" * 21, "employment_type": None}, {"record_id": 0})
    got = {r.record_id: r for r in conforming.conform_extracts(rows.filter("record_id > 0 or gender is not null")).collect()}
    assert (got[0].gender, got[0].employment_status, got[0].employee_level, got[0].violations) == ("Female", "On Leave", "VP", [])
    assert got[1].gender == "x" and not got[1].is_accepted
    assert got[1].violations == ["domain:gender", "length:phone", "required:employment_type", "required:first_name"]
    omitted = conforming.conform_extracts(rows.drop("employment_type").filter("record_id = 1")).first()
    assert omitted.employment_type == "Full-time"


def test_gate_writes_accepted_and_rejected_records(spark, tmp_path):
    rows = employees(spark, {"date_of_birth": "31/12/1990"}, {"last_name": None})
    silver, quarantine = conforming.write_conformed(rows, str(tmp_path), "b1", T(2025, 2, 1))
    kept, held = spark.read.parquet(silver).first(), spark.read.parquet(quarantine).first()
    assert (kept.record_id, kept.date_of_birth, kept.batch_id, kept.created_at) == (0, D(1990, 12, 31), "b1", T(2025, 2, 1))
    assert (held.record_id, held.violations) == (1, ["required:last_name"])


def test_consolidation_takes_latest_values_and_lists_differences(spark):
    rows = employees(spark, {"email": " A@x.vn ", "phone": "+84 90 1", "manager_id": "M1"},
                     {"source_system": "B", "effective_date": D(2025, 2, 1), "email": "", "phone": "0901", "manager_id": "M2"},
                     {"employee_id": "E2", "gender": "m"}, {"employee_id": None})
    got = {r.employee_id: r for r in conforming.consolidate(rows.unionAll(rows)).collect()}
    assert set(got) == {"E1", "E2"}
    assert (got["E1"].email, got["E1"].phone, got["E1"].manager_id) == ("a@x.vn", "0901", "M2")
    assert got["E1"].source_systems == ["A", "B"] and got["E1"].disagreements == ["manager_id"]
    assert got["E2"].gender == "Male" and got["E2"].disagreements == []


def test_pay_grades(spark):
    rows = spark.createDataFrame([("G1", 0, None, D(2021, 1, 1)), ("G1", 5, None, D(2020, 1, 1)), ("G2", None, 1, D(2022, 1, 1)), (None, 1, 1, D(2022, 1, 1))],
                                 "pay_grade string, bonus_amount int, stock_options_granted int, effective_date date")
    got = {r.pay_grade: (r.bonus_eligible, r.stock_option_eligible, r.valid_from) for r in compensation.pay_grades(rows).collect()}
    assert got == {"G1": (True, False, D(2020, 1, 1)), "G2": (False, True, D(2022, 1, 1))}


def test_missing_and_repeated_deliveries(spark):
    days = [T(2025, 1, 1) + dt.timedelta(days=i) for i in range(31) if i != 29]
    rows = [(i, d) for i, d in enumerate(days)] + [(29, days[29])] * 2
    df = spark.createDataFrame(rows, "id long, at timestamp")
    got = {r.arrival_day: r for r in arrivals.with_alerts(arrivals.daily_arrivals(df, "f", "at", "id")).collect()}
    assert len(got) == 31 and sum(r.row_count for r in got.values()) == len(rows)
    assert got[D(2025, 1, 28)].usual_rows is None and got[D(2025, 1, 29)].usual_rows == 1.0
    assert got[D(2025, 1, 30)].row_count == 0 and got[D(2025, 1, 30)].alert
    assert (got[D(2025, 1, 31)].row_count, got[D(2025, 1, 31)].repeated_rows) == (3, 2) and got[D(2025, 1, 31)].alert


def test_benefit_years_end_with_the_last_use(spark):
    uses = "array<struct<used_on: date, amount: decimal(12,2)>>"
    rows = spark.createDataFrame([(dt.date(2024, 3, 1), [(dt.date(2025, 1, 1), None), (dt.date(2026, 2, 1), None)]), (dt.date(2025, 3, 1), []),
                                  (dt.date(2023, 1, 1), None)], f"eligible_from date, uses {uses}")
    assert operations.last_benefit_year(rows) == 2026


def test_benefit_counts_as_used_only_while_open(spark):
    uses = "array<struct<used_on: date, amount: int>>"
    rows = spark.createDataFrame([("E1", "B", D(2023, 6, 1), D(2024, 6, 1), [(D(2023, 7, 1), 1), (D(2024, 7, 1), 1)]), ("E2", "B", D(2025, 1, 1), None, None)],
                                 f"employee_id string, benefit_id string, eligible_from date, eligible_to date, uses {uses}")
    got = {(r.employee_id, r.period_date.year): r.used for r in operations.benefit_years(rows, 2025).collect()}
    assert got == {("E1", 2023): True, ("E1", 2024): False, ("E2", 2025): False}


def test_corrected_attendance_counts_once(spark, tmp_path):
    rows = [("E1", D(2025, 1, 2), T(2025, 1, 3), 8.0, 0.0, None), ("E1", D(2025, 1, 2), T(2025, 1, 4), 6.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows + rows[:1], "employee_id string, work_date date, exported_at timestamp, hours_worked double, "
                                                "overtime_hours double, leave_hours double")
    df.write.parquet(f"{tmp_path}/attendance_records.parquet")
    got = metrics.attendance_summary(spark, str(tmp_path)).collect()
    assert [(r.hours_worked, r.overtime_hours, r.leave_hours, r.days_recorded) for r in got] == [(6.0, 1.0, 2.0, 1)]
