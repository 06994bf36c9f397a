"""Turn "latest record as of a date" lookups into equi-joins on intervals.

A record ordered last among its entity's records up to a date holds from its
own date until the day before the next record's date. Expressing that as a
[from, to] interval per record lets a fact row find its record with an
equi-join on the entity plus a range residual, instead of a range-only join
or a per-row scan of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions.derived import OPEN_END


def holding_intervals(df: DataFrame, entity: str, date_col: str, tiebreak: list[Column],
                      strict: bool = False) -> DataFrame:
    """Add ``_from``/``_to`` dates during which each record is the latest one.

    With ``strict=False`` the record applies to dates d with
    date <= d (latest record dated on or before d). With ``strict=True`` it
    applies to d with date < d (latest record dated before d). Records
    superseded on their own date get an empty interval (_from > _to).
    """
    w = Window.partitionBy(entity).orderBy(F.col(date_col), *tiebreak)
    nxt = F.lead(F.col(date_col)).over(w)
    end = F.lit(OPEN_END).cast("date")
    if strict:
        start = F.date_add(F.col(date_col), 1)
        stop = F.coalesce(nxt, end)
    else:
        start = F.col(date_col)
        stop = F.coalesce(F.date_sub(nxt, 1), end)
    return df.withColumn("_to", stop).withColumn("_from", start)


def lookup_as_of(df: DataFrame, entity_col: str, date_col: str, records: DataFrame,
                 record_entity: str, columns: dict[str, str], how: str = "left") -> DataFrame:
    """Attach ``columns`` of the record holding on each row's date.

    ``records`` must carry ``_from``/``_to`` from :func:`holding_intervals`.
    """
    sel = [F.col(record_entity).alias("_r_entity"), F.col("_from").alias("_r_from"),
           F.col("_to").alias("_r_to")]
    sel += [F.col(src).alias(dst) for src, dst in columns.items()]
    r = records.filter(F.col("_from") <= F.col("_to")).select(*sel)
    cond = ((F.col(entity_col) == F.col("_r_entity"))
            & (F.col("_r_from") <= F.col(date_col)) & (F.col(date_col) <= F.col("_r_to")))
    return df.join(r, cond, how).drop("_r_entity", "_r_from", "_r_to")
