"""Surrogate keys that are dense, deterministic and computed in parallel.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
is neither dense nor stable. Instead rows are hashed into buckets, numbered
inside each bucket, and each bucket is shifted by the sizes of the buckets
before it. Only the per-bucket sizes (one row per bucket, a bounded table)
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def assign_dense_keys(df: DataFrame, key_name: str, order_cols: list[str],
                      start: int = 1, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_name`` with the distinct ints start, start+1, ... without gaps.

    ``order_cols`` must identify a row; they fix the bucket and the order
    inside it, so the numbering is the same on every run.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets)).cast("int")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = df.withColumn("_bucket", bucket).withColumn("_rn", F.row_number().over(w))
    sizes = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(key_name, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("int"))
            .drop("_bucket", "_rn", "_offset"))


def max_key(df: DataFrame, key_name: str) -> int:
    """The largest key in use (0 for an empty table); a single scalar."""
    row = df.agg(F.max(key_name).alias("m")).first()
    return int(row["m"] or 0)


def carry_keys(new: DataFrame, existing: DataFrame, match_cols: list[str],
               key_name: str, order_cols: list[str]) -> DataFrame:
    """Keep the key of rows that match an existing row on ``match_cols``;
    number the others densely above the existing maximum."""
    start = max_key(existing, key_name) + 1
    old = existing.select(*match_cols, key_name)
    matched = new.join(old, match_cols, "left")
    kept = matched.filter(F.col(key_name).isNotNull())
    fresh = assign_dense_keys(matched.filter(F.col(key_name).isNull()).drop(key_name),
                              key_name, order_cols, start=start)
    return kept.unionByName(fresh)
