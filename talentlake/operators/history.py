"""Type-2 (slowly changing) history built with windows.

``versions_from_changes`` turns dated records into closed, non-overlapping
versions: consecutive records equal in every tracked attribute merge into
the earlier one, each version ends the day before the next one starts, and
the last one is open-ended and current. The work is one shuffle on the
business key followed by windows over the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.derived import OPEN_END
from talentlake.operators.dedupe import null_safe_equal


def versions_from_changes(df: DataFrame, key_cols: list[str], effective_col: str,
                          attr_cols: list[str]) -> DataFrame:
    """Build SCD2 versions (valid_from, valid_to, is_current) from records
    holding one row per key and effective date."""
    w = Window.partitionBy(*key_cols).orderBy(F.col(effective_col))
    prev_equal = null_safe_equal([F.col(c) for c in attr_cols],
                                 [F.lag(F.col(c)).over(w) for c in attr_cols])
    first = F.row_number().over(w) == 1
    changed = df.withColumn("_keep", first | ~prev_equal).filter("_keep").drop("_keep")
    nxt = F.lead(F.col(effective_col)).over(w)
    return (changed
            .withColumn("valid_from", F.col(effective_col))
            .withColumn("_next", nxt)
            .withColumn("valid_to", F.coalesce(F.date_sub(F.col("_next"), 1),
                                               F.lit(OPEN_END).cast("date")))
            .withColumn("is_current", F.col("_next").isNull())
            .drop("_next"))
