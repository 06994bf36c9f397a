"""Silver cleaning of the landed employee extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import cleaning as C
from talentlake.operators.dedupe import latest_per_key
from talentlake.sources import changes, landing


def clean_employee_records(hris: DataFrame) -> DataFrame:
    """One current record per employee with normalised email and phone.

    Keyless rows are dropped; the kept row per employee_id is the one with
    the latest effective_date, then extracted_at, then record_id. The
    normalisations are idempotent, so cleaning a cleaned table changes
    nothing."""
    cols = hris.columns
    df = (hris.filter(F.col("employee_id").isNotNull())
          .withColumn("email", C.normalize_email(F.col("email")))
          .withColumn("phone", C.normalize_phone(F.col("phone"))))
    kept = latest_per_key(df, ["employee_id"], [F.col("effective_date").desc(), F.col("extracted_at").desc(),
                                                F.col("record_id").desc()])
    return kept.select(*cols)


def replay_extracts(spark: SparkSession, bronze: str, folder: str, now: dt.datetime, days: list[str] | None = None) -> None:
    """Clean the extracts landed on ``days`` (yyyy-MM-dd, all by default) again and put
    them in the place of their employees' records in the silver table in ``folder``.

    Only files that hold one of these employees are written anew."""
    landed = landing.read_bronze_extracts(spark, bronze, days)
    records = clean_employee_records(landed.drop("year", "month", "day"))
    replayed, stored = landed.select("employee_id"), changes.read_table(spark, folder, with_files=True)
    files = changes.files_of(stored.join(replayed, "employee_id", "left_semi"))
    others = stored.where(F.col(changes.FILE).isin(files)).join(replayed, "employee_id", "left_anti").drop(changes.FILE)
    changes.replace_files(spark, folder, files, others.unionByName(records), now, "replay")
