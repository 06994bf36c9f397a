"""Incremental loads: stable surrogate keys across loads, merging a batch
of employee extracts into the type-2 dimension, and upserting requisitions.

Parquet tables have no in-place MERGE, so every merge computes the next
state with joins and writes it as a new table version; the version being
read is never overwritten. Only the keys touched by a batch are rebuilt.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.operators.dedupe import latest_per_key, null_safe_equal
from talentlake.operators.history import versions_from_changes
from talentlake.operators.keys import assign_dense_keys, carry_keys
from talentlake.plans import dimensions as dims
from talentlake.sources.versions import read_version, write_version

# ------------------------------------------------------------------ stable keys


def assign_employee_keys(hris: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Keys of two loads: load 1 over extracts before ``cutoff``, load 2 over
    all; versions present in load 1 keep their keys, new ones continue
    densely above load 1's maximum."""
    first = hris.filter(F.col("extracted_at") < F.lit(cutoff).cast("timestamp"))
    load1 = dims.build_employee_dimension(first).select("employee_id", "valid_from", "employee_key")
    load2 = carry_keys(dims.employee_versions(hris).select("employee_id", "valid_from"), load1,
                       ["employee_id", "valid_from"], "employee_key", ["employee_id", "valid_from"])
    return (load1.select(F.lit(1).alias("load_number"), "employee_id", "valid_from", "employee_key")
            .unionByName(load2.select(F.lit(2).alias("load_number"), "employee_id", "valid_from", "employee_key")))


# ------------------------------------------------------------------ employee merge

DAY_RECORD_COLS = ["employee_id", "effective_date", "extracted_at", "record_id", *dims.EMPLOYEE_ATTRS]


def employee_day_records(hris: DataFrame) -> DataFrame:
    """Cleaned extract record holding per employee and effective date (the
    silver input of the dimension, kept beside it so a merge is exact)."""
    usable, _ = dims.split_employee_extracts(hris)
    latest = latest_per_key(usable, ["employee_id", "effective_date"],
                            [F.col("extracted_at").desc(), F.col("record_id").desc()])
    return dims.clean_employee_attributes(latest).select(*DAY_RECORD_COLS)


def merge_scd2(records: DataFrame, dimension: DataFrame, incoming: DataFrame, key: str, effective: str,
               order: list, attrs: list[str], key_name: str,
               now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge dated records into a type-2 dimension; returns (records, dimension).

    ``records`` are the dimension's source records (one per business key and
    effective date) and ``incoming`` the new ones in the same shape; for a
    key and date, the record first under ``order`` wins. Only business keys
    present in ``incoming`` are rebuilt, so a late change splits the version
    it falls in and a second change on one day replaces that day's version;
    every other key keeps its rows. A rebuilt version equal to an old one in
    key, start and attributes keeps its surrogate key and created_at; others
    get keys above the current maximum. ``now`` becomes the updated_at of new
    versions and of those whose end moved; a version that stays as it was
    keeps its own."""
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    touched = incoming.select(key).distinct()
    merged = latest_per_key(records.join(touched, key, "left_semi").unionByName(incoming), [key, effective], order)
    new_records = records.join(touched, key, "left_anti").unionByName(merged)

    rebuilt = versions_from_changes(merged, [key], effective, attrs).select(key, *attrs, *dims.HISTORY_COLS)
    match = [key, "valid_from", *attrs]
    old_keys = dimension.join(touched, key, "left_semi").select(
        *[F.col(c).alias(f"_o_{c}") for c in match], F.col(key_name).alias("_o_key"),
        F.col("created_at").alias("_o_created"), F.col("updated_at").alias("_o_updated"), F.col("valid_to").alias("_o_to"))
    cond = null_safe_equal([F.col(c) for c in match], [F.col(f"_o_{c}") for c in match])
    joined = rebuilt.join(old_keys, cond, "left").drop(*[f"_o_{c}" for c in match])
    kept = joined.filter(F.col("_o_key").isNotNull()).select(
        F.col("_o_key").alias(key_name), *rebuilt.columns, F.col("_o_created").alias("created_at"),
        F.when(F.col("valid_to") == F.col("_o_to"), F.col("_o_updated")).otherwise(stamp).alias("updated_at"))
    # the current maximum key is one scalar read on the driver
    offset = int(dimension.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("m")).first()["m"])
    fresh = assign_dense_keys(joined.filter(F.col("_o_key").isNull()).drop("_o_key", "_o_created", "_o_updated", "_o_to"),
                              "_k", [key, "valid_from"])
    fresh = fresh.select((F.col("_k") + F.lit(offset)).cast("int").alias(key_name), *rebuilt.columns,
                         stamp.alias("created_at"), stamp.alias("updated_at"))
    cols = [key_name, key, *attrs, *dims.HISTORY_COLS, "created_at", "updated_at"]
    untouched = dimension.join(touched, key, "left_anti").select(*cols)
    return new_records, untouched.unionByName(kept.select(*cols)).unionByName(fresh.select(*cols))


def merge_employee_changes(day_records: DataFrame, dimension: DataFrame, batch: DataFrame,
                           now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of raw employee extracts to the employee dimension;
    returns (new day records, new dimension). See :func:`merge_scd2`."""
    return merge_scd2(day_records, dimension, employee_day_records(batch), "employee_id", "effective_date",
                      [F.col("extracted_at").desc(), F.col("record_id").desc()], dims.EMPLOYEE_ATTRS,
                      "employee_key", now)


def stamp_dimension(dim: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add created_at and updated_at audit columns to a freshly built dimension."""
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    return dim.withColumn("created_at", stamp).withColumn("updated_at", stamp)


def merge_into_employee_dimension(spark: SparkSession, folder: str, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge a batch of extracts into the tables below ``folder``; returns the dimension's new version.

    Records and dimension are stored by employee, so the merge does not shuffle them."""
    records, dimension = (read_version(spark, os.path.join(folder, name)) for name in ("employee_day_records", "dim_employee"))
    records, dimension = merge_employee_changes(records, dimension, batch, now)
    write_version(dimension, os.path.join(folder, "dim_employee"), now, by="employee_id")
    write_version(records, os.path.join(folder, "employee_day_records"), now, by="employee_id")
    return read_version(spark, os.path.join(folder, "dim_employee"))


def merge_employee_changes_job(hris: DataFrame, folder: str, cutoff: str = "2025-07-01") -> DataFrame:
    """First load before ``cutoff``, then the rest merged in as one batch; both versions stay below ``folder``."""
    first = hris.filter(F.col("extracted_at") < F.lit(cutoff).cast("timestamp"))
    batch = hris.filter(F.col("extracted_at") >= F.lit(cutoff).cast("timestamp"))
    loaded = dt.datetime.fromisoformat(cutoff)
    write_version(stamp_dimension(dims.build_employee_dimension(first), loaded), os.path.join(folder, "dim_employee"), loaded, by="employee_id")
    write_version(employee_day_records(first), os.path.join(folder, "employee_day_records"), loaded, by="employee_id")
    merged = merge_into_employee_dimension(hris.sparkSession, folder, batch, loaded + dt.timedelta(days=1))
    return merged.select("employee_key", "employee_id", "full_name", "email", "gender", "date_of_birth",
                         "marital_status", "employment_status", "employee_level", "manager_id", "valid_from",
                         "valid_to", "is_current")


# ------------------------------------------------------------------ requisition upsert

REQUISITION_COLS = ["status", "position_id", "department_id", "posted_date", "hire_date", "hired_employee_id",
                    "recruiting_cost"]


def latest_requisition_rows(requisitions: DataFrame) -> DataFrame:
    return latest_per_key(requisitions, ["requisition_id"], [F.col("updated_at").desc()]).select(
        "requisition_id", *REQUISITION_COLS)


def upsert_rows(target: DataFrame | None, updates: DataFrame, keys: list[str], columns: list[str],
                now: dt.datetime) -> DataFrame:
    """Next version of ``target`` after upserting ``updates`` (one row per key).

    created_at is kept for existing rows; updated_at is restamped only when
    a row is inserted or one of ``columns`` changes (nulls compare equal),
    so repeating an upsert changes nothing. Rows absent from the updates
    stay. One full outer join on the keys."""
    stamp = F.lit(now).cast("timestamp")
    new = updates.select(*keys, *columns)
    if target is None:
        return new.withColumn("created_at", stamp).withColumn("updated_at", stamp)
    old = target.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in columns],
                        F.col("created_at").alias("_o_created"), F.col("updated_at").alias("_o_updated"))
    j = old.join(new.withColumn("_in_new", F.lit(True)), keys, "full")
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    in_old = F.col("_o_created").isNotNull()
    same = null_safe_equal([F.col(c) for c in columns], [F.col(f"_o_{c}") for c in columns])
    values = [F.when(in_new, F.col(c)).otherwise(F.col(f"_o_{c}")).alias(c) for c in columns]
    created = F.when(in_old, F.col("_o_created")).otherwise(stamp)
    updated = F.when(in_new & (~in_old | ~same), stamp).otherwise(F.col("_o_updated"))
    return j.select(*keys, *values, created.alias("created_at"), updated.alias("updated_at"))


def upsert_requisitions(table: DataFrame | None, updates: DataFrame, now: dt.datetime) -> DataFrame:
    """Upsert the latest version of each updated requisition."""
    return upsert_rows(table, latest_requisition_rows(updates), ["requisition_id"], REQUISITION_COLS, now)


def upsert_requisitions_job(requisitions: DataFrame, folder: str, cutoff: str = "2025-01-01",
                            second: str = "2026-01-01") -> DataFrame:
    """The updates before ``cutoff`` as a first load, then the others; both versions of the table stay in ``folder``."""
    distinct = requisitions.dropDuplicates(["requisition_id", "updated_at"])
    early = F.col("updated_at") < F.lit(cutoff).cast("timestamp")
    table = None
    for updates, at in ((distinct.filter(early), cutoff), (distinct.filter(~early), second)):
        now = dt.datetime.fromisoformat(at)
        write_version(upsert_requisitions(table, updates, now), folder, now, by="requisition_id")
        table = read_version(requisitions.sparkSession, folder)
    return table
