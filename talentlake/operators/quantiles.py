"""Exact order statistics without sorting a whole group in one task.

Values are first counted per distinct value (a map-side combined
aggregate), then cut into fixed-width value ranges. Running counts are
computed inside each range in parallel and shifted by the totals of the
ranges below, which form a table of at most groups x ranges rows. A value
held by a third of all rows is a single row after the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import checkpoint_dir

DEFAULT_RANGES = 1024


def _null_safe(groups: list[str], a: str, b: str):
    cond = F.lit(True)
    for g in groups:
        cond = cond & F.col(f"{a}.{g}").eqNullSafe(F.col(f"{b}.{g}"))
    return cond


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Rows per group and distinct non-null value (``_n``); partial
    aggregation combines a hot value on the map side."""
    return df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))


def cumulative_counts(df: DataFrame, groups: list[str], value: str,
                      ranges: int = DEFAULT_RANGES, counted: bool = False) -> DataFrame:
    """One row per group and distinct non-null ``value`` with ``_n`` (rows
    holding it), ``_cum`` (rows at or below it) and ``_total`` (group rows).
    A null group key is a group of its own. With ``counted`` the input is
    already the output of :func:`value_counts`."""
    groups = list(groups) or ["_all"]
    if "_all" in groups and "_all" not in df.columns:
        df = df.withColumn("_all", F.lit(0))
    vals = df if counted else value_counts(df, groups, value)
    # the per-value counts feed three branches below; materialising them in
    # the checkpoint folder computes the input plan once and cuts lineage
    checkpoint_dir(vals.sparkSession)
    vals = vals.checkpoint(eager=True)
    v = F.col(value).cast("double")
    bounds = vals.groupBy(*groups).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = F.greatest((F.col("b._hi") - F.col("b._lo")) / ranges, F.lit(1e-9))
    position = F.floor((F.col(f"v.{value}").cast("double") - F.col("b._lo")) / width)
    ranged = vals.alias("v").join(bounds.alias("b"), _null_safe(groups, "v", "b")).select(
        *[F.col(f"v.{g}").alias(g) for g in groups], F.col(f"v.{value}").alias(value),
        F.col("v._n").alias("_n"), F.least(position, F.lit(ranges - 1)).cast("int").alias("_range"))
    sums = ranged.groupBy(*groups, "_range").agg(F.sum("_n").alias("_rn"))
    below = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = (sums.withColumn("_offset", F.coalesce(F.sum("_rn").over(below), F.lit(0)))
            .withColumn("_total", F.sum("_rn").over(Window.partitionBy(*groups))).drop("_rn"))
    out = ranged.alias("r").join(
        sums.alias("s"), _null_safe(groups, "r", "s") & (F.col("r._range") == F.col("s._range"))).select(
        *[F.col(f"r.{g}").alias(g) for g in groups], F.col(f"r.{value}").alias(value),
        F.col("r._n").alias("_n"), F.col("r._range").alias("_range"), "_offset", "_total")
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (out.withColumn("_cum", F.sum("_n").over(inside) + F.col("_offset"))
            .drop("_range", "_offset"))


def _holds(rank):
    return (F.col("_cum") - F.col("_n") < rank) & (rank <= F.col("_cum"))


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median",
                 counted: bool = False) -> DataFrame:
    """Median per group; for an even count the mean of the two middle values."""
    c = cumulative_counts(df, groups, value, counted=counted)
    keys = list(groups) or ["_all"]
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.ceil((F.col("_total") + 1) / 2)
    v = F.col(value).cast("double")
    picked = c.select(*keys, F.when(_holds(lo_rank), v).alias("_a"), F.when(_holds(hi_rank), v).alias("_b"))
    res = picked.groupBy(*keys).agg(((F.max("_a") + F.max("_b")) / 2).alias(out))
    return res if groups else res.drop("_all")
