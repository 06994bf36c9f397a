"""Streaming jobs: live sales totals, live headcount and bronze landing of the
HR event stream.

Sources are file streams with a declared schema. Sinks are written with
``foreachBatch`` into folders keyed by batch id, so a micro-batch replayed
after a failure overwrites its own output instead of adding to it, and the
checkpoint makes a restarted query resume where it stopped.

Running totals are kept per group (channel and day, department), never per
person. Rows may arrive in any order and months late, so no watermark drops
any: the ids seen so far stay in the state store, which keeps them on disk
(RocksDB), partitioned like the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talentlake.operators.dedupe import latest_per_key
from talentlake.session import scratch_path
from talentlake.sources.feeds import feed_path

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_feed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                folder: str | None = None) -> DataFrame:
    """A feed read as a file stream with the feed's declared schema.

    ``folder`` is a directory files arrive in (every Parquet file in it is
    a part of the feed); without it the landed feed ``name`` below ``root``
    is streamed, be it one file or a folder of part files."""
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    schema = spark.read.parquet(feed_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder:
        return reader.parquet(folder)
    return reader.parquet(f"{root}/{name}.parque[t]")  # a pattern may name a file as well as a folder


def new_workdir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoint and sinks, below the
    session's shared checkpoint folder."""
    return scratch_path(spark, f"streams/{name}-{uuid.uuid4().hex}")


# ------------------------------------------------------------------ keyed sinks

def batch_writer(path: str):
    """foreachBatch function writing each batch to ``path/batch_id=N``;
    a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_keyed_sink(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row per key across the batch folders of a keyed sink."""
    rows = spark.read.parquet(path)
    return latest_per_key(rows, keys, [F.col("batch_id").desc()]).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()


# ------------------------------------------------------------------ live sales

def channel_day_totals(sales: DataFrame) -> DataFrame:
    """Running totals per channel and sale day over distinct sales."""
    distinct = sales.dropDuplicates(["sale_id"])
    return distinct.groupBy("channel_id", "sale_date").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("policies").cast("bigint").alias("policies"),
        F.sum("sales_amount").cast("decimal(25,2)").alias("sales_amount"),
        F.sum("premium_amount").cast("decimal(25,2)").alias("premium_amount"))


def start_live_channel_sales(stream: DataFrame, workdir: str, available_now: bool = True) -> StreamingQuery:
    w = (channel_day_totals(stream).writeStream.outputMode("update")
         .option("checkpointLocation", f"{workdir}/checkpoint").foreachBatch(batch_writer(f"{workdir}/sink")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_live_channel_sales(spark: SparkSession, workdir: str) -> DataFrame:
    return read_keyed_sink(spark, f"{workdir}/sink", ["channel_id", "sale_date"])


def live_channel_sales(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    workdir = workdir or new_workdir(spark, "live_channel_sales")
    run_to_end(start_live_channel_sales(stream_feed(spark, root, "policy_sales"), workdir))
    return read_live_channel_sales(spark, workdir)


# ------------------------------------------------------------------ live headcount

def department_deltas(events: DataFrame) -> DataFrame:
    """+1/-1 per department for hires, exits and transfers of distinct events."""
    distinct = events.dropDuplicates(["event_id"])
    t = F.col("event_type")
    moves = F.when(t == "hire", F.array(F.struct(F.col("department_id").alias("d"), F.lit(1).alias("v")))) \
        .when(t == "exit", F.array(F.struct(F.col("department_id").alias("d"), F.lit(-1).alias("v")))) \
        .when(t == "transfer", F.array_compact(F.array(
            F.struct(F.col("department_id").alias("d"), F.lit(1).alias("v")),
            F.when(F.col("previous_department_id").isNotNull(),
                   F.struct(F.col("previous_department_id").alias("d"), F.lit(-1).alias("v"))))))
    return (distinct.select(F.explode(moves).alias("_m"))
            .select(F.col("_m.d").alias("department_id"), F.col("_m.v").alias("delta")))


def start_live_headcount(stream: DataFrame, workdir: str, available_now: bool = True) -> StreamingQuery:
    counts = department_deltas(stream).groupBy("department_id").agg(F.sum("delta").cast("bigint").alias("headcount"))
    w = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{workdir}/checkpoint")
         .foreachBatch(batch_writer(f"{workdir}/sink")))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def live_headcount(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    workdir = workdir or new_workdir(spark, "live_headcount")
    run_to_end(start_live_headcount(stream_feed(spark, root, "job_events"), workdir))
    return read_keyed_sink(spark, f"{workdir}/sink", ["department_id"])


# ------------------------------------------------------------------ bronze landing

def start_event_landing(stream: DataFrame, bronze: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving event unchanged to bronze, partitioned by the
    recorded day. The file sink commits through its own log, so a restart
    from the checkpoint never lands a file twice."""
    w = (stream.withColumn("recorded_day", F.to_date("recorded_at")).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).option("path", bronze).partitionBy("recorded_day")
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_landed_events(spark: SparkSession, bronze: str) -> DataFrame:
    return spark.read.parquet(bronze).drop("recorded_day")


def land_job_event_stream(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    workdir = workdir or new_workdir(spark, "land_job_event_stream")
    stream = stream_feed(spark, root, "job_events")
    run_to_end(start_event_landing(stream, f"{workdir}/bronze", f"{workdir}/checkpoint"))
    return read_landed_events(spark, f"{workdir}/bronze").select(*stream.columns)
