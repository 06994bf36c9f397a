"""Audits on small rows made up for the tests, and against plain Python."""

import calendar
import datetime as dt
from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

from talentlake.metrics import audits, operations
from talentlake.plans import quality

D, T = dt.date, dt.datetime
EVENTS = "event_id long, recorded_at timestamp, employee_id string, event_type string, effective_date date, department_id string"


def test_working_time_above_the_limits(spark):
    rows = [("E1", D(2025, 1, 27) + dt.timedelta(i), 8.0, 0.0) for i in range(7)]  # seven days across two months
    rows += [("E2", D(2025, 3, 1) + dt.timedelta(i), 8.0 if i != 4 else 0.0, None) for i in range(10)]  # rests on the fifth day
    rows += [("E3", D(2025, 5, 2 * i + 1), 12.5 if i == 3 else 12.0, 5.0) for i in range(8)] + [("E3", D(2025, 5, 20), None, 0.5)]
    rows += [("E4", D(2025, 1 + i, 9), 8.0, 20.0) for i in range(11)] + [(None, D(2025, 1, 1), 20.0, 0.0)]
    table = spark.createDataFrame(rows, "employee_id string, work_date date, hours_worked double, overtime_hours double")
    assert {tuple(r) for r in audits.working_time_limits(table).collect()} == {
        ("E1", "days_in_a_row", D(2025, 1, 27), Decimal(7)), ("E3", "hours_per_day", D(2025, 5, 7), Decimal("12.5")),
        ("E3", "overtime_per_month", D(2025, 5, 1), Decimal("40.5")), ("E4", "overtime_per_year", D(2025, 1, 1), Decimal(220))}


def test_attendance_is_shuffled_once(spark, tmp_path, capsys):
    rows = [("E1", D(2025, 1, 1), T(2025, 1, 2), 13.0, 0.0, None), ("E1", D(2025, 1, 1), T(2025, 1, 3), 8.0, 1.0, None),
            ("E1", D(2025, 1, 2), T(2025, 1, 3), 12.5, 0.0, None), ("E2", D(2025, 1, 1), T(2025, 1, 3), None, None, 8.0)]
    columns = "employee_id string, work_date date, exported_at timestamp, hours_worked decimal(4,2), overtime_hours decimal(4,2), leave_hours decimal(4,2)"
    rows = [(*row[:3], *[None if x is None else Decimal(x) for x in row[3:]]) for row in rows]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/attendance_records.parquet")
    limits, summary = audits.check_working_time_limits(spark, str(tmp_path)), operations.attendance_summary(spark, str(tmp_path))
    for df in limits, summary:
        capsys.readouterr()
        df.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in limits.collect()] == [("E1", "hours_per_day", D(2025, 1, 2), Decimal("12.5"))]
    assert {(r.employee_id, r.hours_worked, r.leave_hours, r.days_recorded) for r in summary.collect()} == {
        ("E1", Decimal("20.5"), 0, 2), ("E2", 0, 8, 1)}


def test_references_are_counted_together(spark, capsys):
    columns = {}
    for table, column in [key[:2] for key in quality.FOREIGN_KEYS] + list(quality.PARENTS.values()):
        columns.setdefault(table, {})[column] = "known"
    columns["policy_sales"]["agent_id"] = "gone"
    feeds = SimpleNamespace(**{table: spark.createDataFrame([tuple(row.values())] * 2, list(row)) for table, row in columns.items()})
    orphans = quality.check_foreign_keys(feeds)
    capsys.readouterr()
    orphans.explain()
    assert capsys.readouterr().out.count("HashAggregate(") == 4  # counts and parents' ids, each before and after a shuffle
    assert [tuple(r) for r in orphans.collect()] == [("policy_sales.agent_id", "gone", 2)]


def test_access_after_exit(spark):
    events = spark.createDataFrame([
        (1, T(2025, 1, 1), "E1", "exit", D(2025, 3, 1), "A"), (2, T(2025, 3, 10), "E1", "exit", D(2025, 3, 5), "A"),
        (3, T(2025, 1, 1), "E2", "exit", D(2025, 1, 5), "A"), (4, T(2025, 1, 1), "E2", "hire", D(2025, 2, 5), "A")], EVENTS)
    log = [("E1", "pay", " Download", T(2025, 3, 5, 23)), ("E1", "pay", " Download", T(2025, 3, 6)), ("E1", "pay", "login", T(2025, 3, 11)),
           ("E1", None, "CHANGE", T(2025, 3, 7)), ("E2", "pay", "view", T(2025, 3, 1)), (None, "pay", "view", T(2025, 3, 8))]
    log = spark.createDataFrame(log, "user_id string, resource string, action string, logged_at timestamp")
    assert {tuple(r) for r in audits.access_after_exit(log, audits.leavers(events)).collect()} == {
        ("E1", "pay", D(2025, 3, 5), 2, 1, 0, 1, T(2025, 3, 11)), ("E1", None, D(2025, 3, 5), 1, 0, 1, 0, T(2025, 3, 7))}


def plain_headcount(events, day, known):
    counts, people = Counter(), {}
    for e in events:
        if e.effective_date and e.effective_date <= day and known(e):
            people.setdefault(e.employee_id, []).append(e)
    for own in people.values():
        kinds = {e.event_type for e in own}
        if "hire" in kinds and "exit" not in kinds:
            counts[max(own, key=lambda e: (e.effective_date, e.recorded_at, e.event_id)).department_id] += 1
    return counts


def test_headcount_known_at_the_time(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/job_events.parquet")
    got = {(r[0], r[1]): tuple(r)[2:] for r in audits.headcount_as_reported(spark, small_dir).collect()}
    rows = list({e.event_id: e for e in events.filter("employee_id is not null").collect()}.values())
    want = {}
    for month in range(60):
        year, number = 2021 + month // 12, month % 12 + 1
        day = D(year, number, calendar.monthrange(year, number)[1])
        reported = plain_headcount(rows, day, lambda e: e.recorded_at.date() <= day)
        current = plain_headcount(rows, day, lambda e: True)
        for d in (reported.keys() | current.keys()) - {None}:
            want[day, d] = (reported[d], current[d], current[d] - reported[d])
    assert got == want and any(r[2] for r in want.values())


def test_sales_by_month_since_hire(spark):
    events = spark.createDataFrame([(1, None, "A", "hire", D(2025, 8, 31), None), (2, None, "B", "hire", D(2025, 9, 1), None),
                                    (3, None, "B", "exit", D(2025, 10, 31), None), (4, None, "C", "hire", D(2025, 9, 1), None),
                                    (5, None, "O", "hire", D(2021, 9, 1), None)], EVENTS)
    sales = [("A", D(2025, 9, 29), 10), ("A", D(2025, 9, 30), 20), ("A", D(2025, 12, 31), 5), ("A", D(2025, 8, 1), 99),
             ("B", D(2025, 9, 30), 7), ("B", D(2025, 11, 1), 99), ("O", D(2025, 9, 30), 99), (None, D(2025, 9, 30), 99)]
    got = audits.ramp_up(spark.createDataFrame(sales, "agent_id string, sale_date date, sales_amount int"), events).orderBy("tenure_month").collect()
    assert [tuple(r) for r in got] == [(2025, 0, 2, 2, 17, 8.5), (2025, 1, 2, 1, 20, 10.0), (2025, 2, 1, 0, 0, 0.0), (2025, 3, 1, 0, 0, 0.0)]
