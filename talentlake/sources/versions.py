"""Tables that are replaced as a whole, one version after the other.

Each version is a folder of its own, written in buckets of the table's key, so joins and
groupings on that key read it without a shuffle. A version counts once the table's log
names it; a write that fails leaves the version before it in place, and readers of an
old version are not disturbed.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32
LOG = "version int, name string, key string, buckets int, written_at timestamp"


def write_version(df: DataFrame, folder: str, now: dt.datetime, by: str, buckets: int = BUCKETS) -> int:
    """Write ``df`` as the next version of the table in ``folder``; returns its number.

    Use more ``buckets`` for larger tables; versions with equal numbers join best."""
    spark, name = df.sparkSession, f"version_{uuid.uuid4().hex}"
    (df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by).format("parquet")
     .option("path", os.path.join(folder, name)).saveAsTable(name))
    before = _entry(spark, folder)
    number = before.version + 1 if before else 1
    spark.createDataFrame([(number, name, by, buckets, now)], LOG).coalesce(1).write.mode("append").parquet(os.path.join(folder, "versions"))
    return number


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """One version of the table in ``folder``, the latest by default."""
    chosen = _entry(spark, folder, version)
    if not spark.catalog.tableExists(chosen.name):  # written by another session
        path = os.path.join(folder, chosen.name)
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {chosen.name} ({columns}) USING parquet CLUSTERED BY ({chosen.key}) SORTED BY ({chosen.key}) "
                  f"INTO {chosen.buckets} BUCKETS LOCATION '{path}'")
    return spark.table(chosen.name)


def _entry(spark: SparkSession, folder: str, version: int | None = None) -> Row | None:
    """The log's entry of a version, by default the last; None if the table has none."""
    try:
        log = spark.read.schema(LOG).parquet(os.path.join(folder, "versions"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    rows = log if version is None else log.where(F.col("version") == version)
    return rows.orderBy(F.desc("version")).first()
