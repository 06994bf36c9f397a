"""Calendar helpers: month-end grids and period starts, without range joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """Months since year 0: year * 12 + month - 1."""
    return F.year(d) * 12 + F.month(d) - 1


def month_end_from_index(idx: Column) -> Column:
    """Last day of the month with the given month_index."""
    first = F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
    return F.last_day(first)


def last_month_end_on_or_before(d: Column) -> Column:
    """Month index of the last month end on or before d."""
    return F.when(d == F.last_day(d), month_index(d)).otherwise(month_index(d) - 1)


def literal_month_index(day: str | dt.date) -> int:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.year * 12 + day.month - 1


def month_ends_between(spark, start: str, end: str):
    """One row per month end in [start, end] (a small calendar DataFrame)."""
    lo = literal_month_index(start)
    hi = literal_month_index(end)
    return (spark.range(lo, hi + 1).select(month_end_from_index(F.col("id")).alias("snapshot_date"))
            .filter((F.col("snapshot_date") >= F.lit(start).cast("date"))
                    & (F.col("snapshot_date") <= F.lit(end).cast("date"))))


def period_start(d: Column, grain: str) -> Column:
    """Start of the DAILY, WEEKLY (ISO, Monday), MONTHLY, QUARTERLY or YEARLY period."""
    grain = grain.upper()
    if grain == "DAILY":
        return d
    if grain == "WEEKLY":
        return F.date_trunc("week", d).cast("date")
    if grain == "MONTHLY":
        return F.trunc(d, "month")
    if grain == "QUARTERLY":
        return F.trunc(d, "quarter")
    if grain == "YEARLY":
        return F.trunc(d, "year")
    raise ValueError(f"unknown grain {grain}")
