"""Joins to the dimension version valid on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_valid_version(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                       date_col: str, columns: dict[str, str], how: str = "inner",
                       prefix: str = "_d") -> DataFrame:
    """Join each row to the version of ``dim`` whose [valid_from, valid_to]
    holds ``date_col``.

    This is an equi-join on the business key with a range residual, so Spark
    plans a hash or sort-merge join (broadcast when the dimension is small),
    never a range-only join. ``columns`` maps dimension column -> output name.
    """
    sel = [F.col(right_key).alias(f"{prefix}_key"),
           F.col("valid_from").alias(f"{prefix}_from"),
           F.col("valid_to").alias(f"{prefix}_to")]
    sel += [F.col(src).alias(dst) for src, dst in columns.items()]
    d = dim.select(*sel)
    cond = ((F.col(left_key) == F.col(f"{prefix}_key"))
            & (F.col(f"{prefix}_from") <= F.col(date_col))
            & (F.col(date_col) <= F.col(f"{prefix}_to")))
    return df.join(d, cond, how).drop(f"{prefix}_key", f"{prefix}_from", f"{prefix}_to")
