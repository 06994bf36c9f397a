"""The assignment history of every employee, kept up to date by a stream of job events.

What is known of an employee is one event per effective date. It stays in the state
store under the employee's id, so a batch reads the state of the employees in it
and of nobody else, however long the stream has run. An event that arrives late, out
of order or again finds its date there and replaces what it holds only if it was
recorded later; no watermark drops any.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from talentlake.functions.derived import OPEN_END
from talentlake.operators.dedupe import latest_per_key
from talentlake.streaming.live import new_workdir, run_to_end, stream_feed

STATE_COLUMNS = ["department_id", "position_id", "location_id", "manager_id", "pay_grade", "base_salary", "total_compensation"]
EVENT_COLUMNS = ["recorded_at", "event_id", "event_type", *STATE_COLUMNS]
VERSION_COLUMNS = ["employee_id", "valid_from", "valid_to", "is_current", "event_type", *STATE_COLUMNS]
LAST_DAY = dt.date.fromisoformat(OPEN_END)


class AssignmentHistory(StatefulProcessor):
    """Keeps the event that holds on each effective date and gives the versions that an event changes."""

    def __init__(self, events: StructType):
        self._day = StructType([events["effective_date"]])
        self._event = StructType([events[c] for c in EVENT_COLUMNS])

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._days = handle.getMapState("days", self._day, self._event)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        arrived: dict[dt.date, tuple] = {}
        for row in rows:
            event = tuple(row[c] for c in EVENT_COLUMNS)
            held = arrived.get(row.effective_date)
            if held is None or event[:2] > held[:2]:
                arrived[row.effective_date] = event
        known = {day[0]: tuple(event) for day, event in self._days.iterator()} if self._days.exists() else {}
        newer = {day: event for day, event in arrived.items() if day not in known or event[:2] > known[day][:2]}
        for day, event in newer.items():
            self._days.updateValue((day,), event)
        versions = known | newer
        days = sorted(versions)
        for day, following in zip(days, [*days[1:], None]):
            # a version changes with its own event, or if another one now follows it
            if day in newer or following in newer and following not in known:
                until = following - dt.timedelta(days=1) if following else LAST_DAY
                yield Row(**dict(zip(VERSION_COLUMNS, (*key, day, until, following is None, *versions[day][2:]))))

    def close(self) -> None:
        pass


def changed_versions(events: DataFrame) -> DataFrame:
    """The versions that each batch of a stream of job events opens, replaces or closes."""
    kinds = {field.name: field.dataType.simpleString() for field in events.schema}
    kinds |= {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}
    ordered = events.withColumn("recorded_at", F.unix_micros("recorded_at"))  # a number, which the state store gives back as it was
    return ordered.select("employee_id", "effective_date", *EVENT_COLUMNS).groupBy("employee_id").transformWithState(
        statefulProcessor=AssignmentHistory(ordered.schema), outputStructType=StructType.fromDDL(", ".join(f"{c} {kinds[c]}" for c in VERSION_COLUMNS)),
        outputMode="Update", timeMode="None")


def start_assignment_history(events: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Write what each batch changes below ``folder``. A batch that is run again after a
    failure replaces its own files, and a restart goes on after the last whole batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, "versions", f"batch_id={batch_id}"))

    writer = changed_versions(events).writeStream.outputMode("update").option("checkpointLocation", os.path.join(folder, "checkpoint")).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions as they stand: for each employee and date, what the last batch that changed it wrote."""
    written = spark.read.parquet(os.path.join(folder, "versions"))
    latest = F.max_by(F.struct(*[c for c in VERSION_COLUMNS if c not in ("employee_id", "valid_from")]), "batch_id").alias("version")
    return written.groupBy("employee_id", "valid_from").agg(latest).select("employee_id", "valid_from", "version.*")


def job_event_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The assignment history after all job events below ``root`` have streamed by."""
    folder = folder or new_workdir(spark, "job_event_history")
    run_to_end(start_assignment_history(stream_feed(spark, root, "job_events"), folder))
    return read_assignment_history(spark, folder)


def assignment_history(events: DataFrame) -> DataFrame:
    """Effective-dated assignment versions from job events (batch form).

    Per employee and effective date the event with the latest recorded_at,
    then event_id, holds; equal consecutive states are kept."""
    distinct = events.dropDuplicates(["event_id"])
    day = latest_per_key(distinct, ["employee_id", "effective_date"],
                         [F.col("recorded_at").desc(), F.col("event_id").desc()])
    w = Window.partitionBy("employee_id").orderBy("effective_date")
    nxt = F.lead("effective_date").over(w)
    return day.select("employee_id", F.col("effective_date").alias("valid_from"),
                      F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END).cast("date")).alias("valid_to"),
                      nxt.isNull().alias("is_current"), "event_type", *STATE_COLUMNS)
