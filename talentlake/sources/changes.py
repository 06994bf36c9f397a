"""Tables that change in a few files at a time.

A change writes the rows it touches anew, in a folder of its own, and logs which files
they replace. Readers leave replaced files out while they plan the scan, and see a change
only once it is logged, so a write that fails changes nothing and can be repeated.

Replaced files stay on storage for readers that are still at work on them.
``replaced_files`` names them for whoever deletes them.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILE = "_file"
LOG = "change string, columns string, partition_by array<string>, replaced array<string>, reason string, written_at timestamp"


def create_table(df: DataFrame, folder: str, now: dt.datetime, partition_by: Sequence[str] = (), reason: str = "first load") -> None:
    """Store ``df`` as a new table in ``folder``."""
    if _log(df.sparkSession, folder):
        raise ValueError(f"{folder} already holds a table")
    _write(df, folder, now, list(partition_by), [], reason)


def read_table(spark: SparkSession, folder: str, with_files: bool = False) -> DataFrame:
    """The table's rows; ``with_files`` adds the file of each row as ``_file``."""
    log = _log(spark, folder)
    if not log:
        raise ValueError(f"{folder} holds no table")
    columns = StructType.fromJson(json.loads(log[0].columns))
    path, replaced = F.col("_metadata.file_path"), [file for entry in log for file in entry.replaced]
    rows = spark.read.schema(StructType(columns.fields).add("change", "string")).parquet(os.path.join(folder, "rows"))
    rows = rows.where(F.col("change").isin([entry.change for entry in log]))
    if replaced:
        rows = rows.where(~path.isin(replaced))
    return rows.select(*columns.names, *([path.alias(FILE)] if with_files else []))


def files_of(rows: DataFrame) -> list[str]:
    """The distinct files of ``rows``, which were read with their files: at most as many as the table has."""
    return [row[FILE] for row in rows.select(FILE).distinct().collect()]


def replace_files(spark: SparkSession, folder: str, files: list[str], rows: DataFrame, now: dt.datetime, reason: str) -> None:
    """Put ``rows`` in the place of ``files``; all other files stay as they are."""
    first = _log(spark, folder)[0]
    names = StructType.fromJson(json.loads(first.columns)).names
    _write(rows.select(*names), folder, now, first.partition_by, files, reason)


def replaced_files(spark: SparkSession, folder: str) -> list[str]:
    """Files that no longer belong to the table and can be deleted once nobody reads them."""
    return sorted(file for entry in _log(spark, folder) for file in entry.replaced)


def _write(df: DataFrame, folder: str, now: dt.datetime, partition_by: list[str], replaced: list[str], reason: str) -> None:
    spark, change = df.sparkSession, f"change-{uuid.uuid4().hex}"
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(os.path.join(folder, "rows", f"change={change}"))
    entry = (change, df.schema.json(), partition_by, replaced, reason, now)
    spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(os.path.join(folder, "log"))


def _log(spark: SparkSession, folder: str) -> list[Row]:
    """All changes, the first load first; none if there is no table."""
    try:
        return spark.read.schema(LOG).parquet(os.path.join(folder, "log")).orderBy("written_at", F.size("replaced")).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
