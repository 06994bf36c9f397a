"""Bronze landing and source readers.

Extracts land unchanged, partitioned by source and extract day, so any
later layer can be rebuilt from them; a rerun of a day replaces that day's
partitions only (dynamic partition overwrite). Readers for text exports
keep malformed records in a corrupt-record column instead of failing, and
batches whose columns changed over time are read into the union of their
columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talentlake.sources import schemas

CORRUPT = "_corrupt_record"
BRONZE_PARTITIONS = ["source_system", "year", "month", "day"]


class SchemaMismatch(ValueError):
    """A landed file does not have the declared schema."""


def read_declared(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet with the declared schema, rejecting files whose own
    schema differs in names or types."""
    declared = StructType.fromDDL(ddl)
    actual = spark.read.parquet(path).schema
    got = [(f.name, f.dataType.simpleString()) for f in actual]
    want = [(f.name, f.dataType.simpleString()) for f in declared]
    if got != want:
        raise SchemaMismatch(f"{path}: expected {want}, found {got}")
    return spark.read.schema(declared).parquet(path)


def with_extract_day(df: DataFrame, ts: str = "extracted_at") -> DataFrame:
    return (df.withColumn("year", F.year(ts).cast("int")).withColumn("month", F.month(ts).cast("int"))
            .withColumn("day", F.dayofmonth(ts).cast("int")))


def land_hris_extracts(spark: SparkSession, source: str, bronze: str) -> str:
    """Land employee extracts in bronze, partitioned by source system and
    UTC extract day; rerunning a day replaces only that day's partitions."""
    df = with_extract_day(read_declared(spark, source, schemas.HRIS_EMPLOYEES))
    # rows of a source and day go into one file; only a very large day is
    # spread over several tasks
    (df.hint("rebalance", *BRONZE_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BRONZE_PARTITIONS).parquet(bronze))
    return bronze


def read_bronze_extracts(spark: SparkSession, bronze: str, days: list[str] | None = None) -> DataFrame:
    """Bronze extracts in the declared column order plus year, month, day;
    with ``days`` (yyyy-MM-dd) only those partitions are read (the filter
    is on partition columns, so Spark prunes the folders)."""
    df = spark.read.parquet(bronze)
    if days:
        cond = reduce(lambda a, b: a | b, [
            (F.col("year") == int(d[:4])) & (F.col("month") == int(d[5:7])) & (F.col("day") == int(d[8:10]))
            for d in days])
        df = df.filter(cond)
    cols = [f.name for f in StructType.fromDDL(schemas.HRIS_EMPLOYEES)]
    return df.select(*cols, F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


# ------------------------------------------------------------------ text exports

def read_csv_export(spark: SparkSession, path: str, ddl: str, header: bool = True) -> DataFrame:
    schema = StructType.fromDDL(ddl).add(StructField(CORRUPT, StringType()))
    return (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))


def read_json_export(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """JSON lines, or landed REST payloads saved one document per line."""
    schema = StructType.fromDDL(ddl).add(StructField(CORRUPT, StringType()))
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).json(path))


def read_xml_export(spark: SparkSession, path: str, ddl: str, row_tag: str) -> DataFrame:
    """XML files, or landed SOAP payloads, one record per ``row_tag``."""
    schema = StructType.fromDDL(ddl).add(StructField(CORRUPT, StringType()))
    return (spark.read.format("xml").schema(schema).option("rowTag", row_tag).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).load(path))


# ------------------------------------------------------------------ evolving batches

def read_evolving_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parquet batches whose column sets changed over time, read as one
    table with the union of their columns (missing ones null)."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def union_evolving(frames: list[DataFrame]) -> DataFrame:
    """The same for DataFrames from mixed formats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# ------------------------------------------------------------------ databases

def read_table_in_ranges(spark: SparkSession, url: str, table: str, split_column: str, lower: int,
                         upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a source table over JDBC in ``partitions`` parallel ranges of
    a numeric split column; each range is one query and one task."""
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  batch_size: int = 10000, writers: int = 8) -> None:
    """Load a gold table into a serving database over JDBC, replacing it
    (truncate keeps the table's grants and indexes)."""
    (df.repartition(writers).write.mode("overwrite").option("truncate", "true")
     .option("batchsize", batch_size).jdbc(url, table, properties=properties or {}))
