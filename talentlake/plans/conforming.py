"""Employee extracts on their way into the silver layer: a gate that enforces the
declared codes and lengths, and one consolidated record per employee over all
source systems."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import cleaning as C
from talentlake.functions.conforming import add_audit_columns, apply_column_defaults
from talentlake.session import scratch_path
from talentlake.sources.feeds import read_feed

CODES = {
    "gender": ["Male", "Female", "Other"],
    "marital_status": ["Single", "Married", "Divorced", "Widowed"],
    "employment_status": ["Active", "Terminated", "On Leave"],
    "employment_type": ["Full-time", "Part-time", "Contract", "Intern"],
    "employee_level": ["Junior", "Senior", "Lead", "Manager", "Director", "VP", "C-Level"],
}
REQUIRED = ["employee_id", "first_name", "last_name", "hire_date", "employment_status", "employment_type"]
MAX_LENGTHS = {"employee_id": 20, "first_name": 50, "last_name": 50, "email": 100, "phone": 20, "ethnicity": 50, "job_grade": 10}
DEFAULTS = {"employment_status": "Active", "employment_type": "Full-time", "is_manager": False}
CONFORMED = ["record_id", "employee_id", *CODES, "violations", "is_accepted"]


def conform_extracts(extracts: DataFrame) -> DataFrame:
    """All columns with codes in their declared spelling, ``violations`` (sorted
    'rule:column' texts) and ``is_accepted``. A code that matches no declared
    value stays as it was sent; a column that was not sent gets its default."""
    df = apply_column_defaults(extracts.dropDuplicates(["record_id"]), {c: F.lit(v) for c, v in DEFAULTS.items()})
    required = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in REQUIRED]
    too_long = [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTHS.items()]
    known = {c: C.canonical_choice(F.col(c), values) for c, values in CODES.items()}
    known["gender"] = C.normalize_gender(F.col("gender"))
    unknown = [F.when(F.col(c).isNotNull() & known[c].isNull(), F.lit(f"domain:{c}")) for c in CODES]
    df = df.withColumn("violations", F.array_sort(F.array_compact(F.array(*required, *too_long, *unknown))))
    return df.withColumns({c: F.coalesce(known[c], F.col(c)) for c in CODES}).withColumn("is_accepted", F.size("violations") == 0)


def write_conformed(extracts: DataFrame, target: str, batch_id: str, now: dt.datetime, user: str = "load") -> tuple[str, str]:
    """Write accepted records, in the declared types and with audit columns, and
    rejected ones with their violations; returns the two folders."""
    checked = conform_extracts(extracts)
    accepted = checked.filter("is_accepted").withColumn("date_of_birth", C.parse_date(F.col("date_of_birth")))
    accepted = add_audit_columns(accepted, "hris", batch_id, user, now).drop("source_system_name")  # each record names its own
    silver, quarantine = f"{target}/silver/employees", f"{target}/quarantine/employees"
    accepted.write.parquet(silver)
    checked.filter("not is_accepted").withColumn("batch_id", F.lit(batch_id)).write.parquet(quarantine)
    return silver, quarantine


def conform_employee_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Pass all employee extracts through the gate and list every record with its verdict, as written."""
    batch = uuid.uuid4().hex
    folders = write_conformed(read_feed(spark, root, "hris_employees"), scratch_path(spark, f"conformed-{batch}"), batch,
                              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    accepted, rejected = [spark.read.parquet(folder).select(*CONFORMED) for folder in folders]
    return accepted.unionByName(rejected)


def _attributes() -> dict[str, Column]:
    digits = C.normalize_phone(F.col("phone"))
    cleaned = {
        "email": F.lower(C.strip_ws(F.col("email"))), "phone": F.regexp_replace(digits, "^84", "0"),
        "date_of_birth": C.parse_date(F.col("date_of_birth")), "gender": C.normalize_gender(F.col("gender")),
        **{c: F.col(c) for c in ("marital_status", "employment_status", "employee_level", "manager_id")}}
    return {c: v if c == "date_of_birth" else F.nullif(v, F.lit("")) for c, v in cleaned.items()}


def consolidate(extracts: DataFrame) -> DataFrame:
    """One record per employee: each attribute's latest value that is not null,
    over all source systems, and the attributes on which the systems' latest
    values differ.

    Both steps are aggregates, so an employee with a long history is reduced
    before the shuffle."""
    values = _attributes()
    rows = extracts.filter("employee_id is not null").select(
        "employee_id", "source_system", F.struct("effective_date", "extracted_at", "record_id").alias("at"),
        *[v.alias(c) for c, v in values.items()])
    per_system = rows.groupBy("employee_id", "source_system").agg(
        *[F.max(F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))).alias(c) for c in values])
    differs = {c: F.min(F.col(c)["value"]) != F.max(F.col(c)["value"]) for c in values}
    return per_system.groupBy("employee_id").agg(
        *[F.max(c)["value"].alias(c) for c in values],
        F.array_sort(F.collect_set("source_system")).alias("source_systems"),
        F.array_sort(F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()]))).alias("disagreements"))


def consolidate_employee_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write the consolidated employee table and read it back."""
    path = scratch_path(spark, f"silver-consolidated-employees-{uuid.uuid4().hex}")
    consolidate(read_feed(spark, root, "hris_employees")).write.parquet(path)
    return spark.read.parquet(path)
