"""Conforming operators applied between bronze and silver: code mapping,
currency conversion, schema enforcement, column defaults and audit stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from talentlake.operators.intervals import holding_intervals, lookup_as_of


def map_codes(df: DataFrame, mapping: DataFrame, col: str, flag: str | None = None) -> DataFrame:
    """Replace ``col`` by its canonical value from ``mapping`` (columns
    ``raw`` and ``canonical``); unmapped values are kept and flagged.

    A mapping table is a small reference list, so AQE broadcasts it after
    measuring it; the join is a left equi-join on the raw value."""
    m = mapping.select(F.col("raw").alias("_raw"), F.col("canonical").alias("_canon")).dropDuplicates(["_raw"])
    out = df.join(m, F.col(col) == F.col("_raw"), "left")
    out = out.withColumn(flag or f"{col}_unmapped", F.col(col).isNotNull() & F.col("_canon").isNull())
    return out.withColumn(col, F.coalesce(F.col("_canon"), F.col(col))).drop("_raw", "_canon")


def convert_currency(df: DataFrame, rates: DataFrame, amounts: list[str], currency_col: str, on_date: str,
                     target_type: str = "decimal(15,2)") -> DataFrame:
    """Convert ``amounts`` at the latest rate on or before ``on_date``.

    ``rates`` holds (currency, rate_date, rate) meaning one unit of the
    currency in the target currency. Rates become validity intervals, so the
    look-up is an equi-join on the currency with a date range residual. Rows
    without a known rate get null amounts."""
    r = holding_intervals(rates, "currency", "rate_date", [F.col("rate")])
    out = lookup_as_of(df, currency_col, on_date, r, "currency", {"rate": "_rate"})
    for a in amounts:
        out = out.withColumn(a, (F.col(a) * F.col("_rate")).cast(target_type))
    return out.drop("_rate")


def enforce_schema(df: DataFrame, spec: StructType | str, max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Cast every column to its declared type with ``try_cast`` and add
    ``schema_violations``: columns whose value failed the cast or is longer
    than its declared length. Nothing is dropped."""
    spec = StructType.fromDDL(spec) if isinstance(spec, str) else spec
    max_lengths = max_lengths or {}
    issues = []
    cols = []
    for field in spec:
        raw = F.col(field.name)
        cast = raw.try_cast(field.dataType)
        cols.append(cast.alias(field.name))
        issues.append(F.when(raw.isNotNull() & cast.isNull(), F.lit(f"{field.name}: bad value")))
        if field.name in max_lengths and isinstance(field.dataType, StringType):
            issues.append(F.when(F.length(raw) > max_lengths[field.name], F.lit(f"{field.name}: too long")))
    return df.select(*cols, F.array_compact(F.array(*issues)).alias("schema_violations"))


def apply_column_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add omitted columns with their default; a column that is present
    keeps its values, explicit nulls included."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value)
    return out


def add_audit_columns(df: DataFrame, source: str, batch_id: str, user: str,
                      now: dt.datetime) -> DataFrame:
    """Stamp the six audit columns with caller-supplied values (no clock is read)."""
    ts = F.lit(now).cast("timestamp")
    return df.withColumns({"source_system_name": F.lit(source), "batch_id": F.lit(batch_id),
                           "created_by": F.lit(user), "created_at": ts, "updated_by": F.lit(user),
                           "updated_at": ts})


def consolidate_sources(frames: dict[str, DataFrame], tag: str = "source_name") -> DataFrame:
    """Stack one entity delivered by several systems, tagged by system; a
    column missing from one system is null there."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
