"""Generic relational building blocks the reports are made of: star and
role joins, drill-across of separately aggregated facts, grouped measures,
thresholds and report sorting with explicit null order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str, list[str]]], how: str = "inner") -> DataFrame:
    """Join a fact to dimensions: each entry is (dimension, fact key,
    dimension key, columns to bring). Dimensions are small, so AQE
    broadcasts them once their size is measured."""
    out = fact
    for i, (dim, fkey, dkey, cols) in enumerate(dims):
        d = dim.select(F.col(dkey).alias(f"_k{i}"), *cols)
        out = out.join(d, F.col(fkey) == F.col(f"_k{i}"), how).drop(f"_k{i}")
    return out


def join_current_version(fact: DataFrame, dim: DataFrame, fkey: str, dkey: str, cols: dict[str, str],
                         how: str = "inner") -> DataFrame:
    """Join to the current version only (rows pointing at an older version
    drop out of an inner join, as a join on the current flag does)."""
    d = dim.filter("is_current").select(F.col(dkey).alias("_ck"), *[F.col(s).alias(t) for s, t in cols.items()])
    return fact.join(d, F.col(fkey) == F.col("_ck"), how).drop("_ck")


def join_roles(fact: DataFrame, dim: DataFrame, dkey: str, roles: dict[str, str], column: str,
               how: str = "inner") -> DataFrame:
    """Use one dimension in several roles: ``roles`` maps a fact key column
    to the output name of ``column`` for that role (e.g. from and to)."""
    out = fact
    for i, (fkey, out_name) in enumerate(roles.items()):
        d = dim.select(F.col(dkey).alias(f"_r{i}"), F.col(column).alias(out_name))
        out = out.join(d, F.col(fkey) == F.col(f"_r{i}"), how).drop(f"_r{i}")
    return out


def drill_across(frames: list[DataFrame], by: list[str]) -> DataFrame:
    """Combine facts aggregated separately to the same grain ``by`` with
    null-safe full outer joins, so no fact multiplies another's rows."""
    def combine(a: DataFrame, b: DataFrame) -> DataFrame:
        b2 = b.select(*[F.col(k).alias(f"_b_{k}") for k in by], *[c for c in b.columns if c not in by])
        cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in by])
        j = a.join(b2, cond, "full")
        keys = [F.coalesce(F.col(k), F.col(f"_b_{k}")).alias(k) for k in by]
        return j.select(*keys, *[c for c in a.columns if c not in by], *[c for c in b.columns if c not in by])
    return reduce(combine, frames)


def summarize(df: DataFrame, by: list[str], sums: list[str] = (), means: list[str] = (),
              counts_of: list[str] = ()) -> DataFrame:
    """Row count plus sums, exact means (as double) and non-null counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.sum(c).alias(f"sum_{c}") for c in sums]
    aggs += [D.mean(F.col(c)).alias(f"avg_{c}") for c in means]
    aggs += [F.count(c).alias(f"count_{c}") for c in counts_of]
    return df.groupBy(*by).agg(*aggs)


def conditional_measures(df: DataFrame, by: list[str], conditions: dict[str, Column],
                         mean_of: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """Counts of rows meeting each condition (null counts as not met), and
    means of a value over rows meeting a condition."""
    aggs = [D.count_true(cond).alias(name) for name, cond in conditions.items()]
    aggs += [D.mean(F.when(cond, value)).alias(name) for name, (cond, value) in (mean_of or {}).items()]
    return df.groupBy(*by).agg(*aggs)


def distinct_members(df: DataFrame, by: list[str], key: str, out: str = "members") -> DataFrame:
    return df.groupBy(*by).agg(F.count_distinct(key).alias(out))


def groups_over_threshold(agg: DataFrame, measure: str, threshold, strict: bool = False) -> DataFrame:
    """Keep aggregated groups whose measure reaches the threshold (HAVING)."""
    return agg.filter(F.col(measure) > threshold if strict else F.col(measure) >= threshold)


def percent_of(part: Column, whole: Column) -> Column:
    """Percent to two places, half up; null on a zero or null base."""
    return D.percent_half_up(part, whole)


def sort_report(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sort by (column, 'asc' | 'desc') with the null order of the serving
    database: nulls last ascending, first descending."""
    order = [F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_first() for c, d in keys]
    return df.orderBy(*order)
