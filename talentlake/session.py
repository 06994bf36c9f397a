"""Spark session defaults for the library.

The settings matter at scale: adaptive execution re-plans joins and
coalesces shuffle partitions from runtime statistics, skew-join splitting
handles hot keys (one sales channel can hold a large share of all sales),
and the session time zone is pinned to UTC so that dates derived from
timestamps do not depend on the machine running the job.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast decisions are taken from runtime sizes (AQE), so a side is
    # broadcast only when its measured size is under this bound; larger
    # sides fall back to a sort-merge join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "talentlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)
    return spark


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Within this block, joins broadcast a table only after its rows were measured.

    Before that Spark goes by the size of the files, which is a small part of what
    the rows take in memory, and does not count rows that ``explode`` adds: the
    driver would build tables far over the threshold."""
    static, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key, None) for key in (static, adaptive)}
    spark.conf.set(adaptive, before[adaptive] or spark.conf.get(static))
    spark.conf.set(static, "-1")
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def secret(spark: SparkSession, key: str, local_value: str) -> str:
    """A secret from the session's settings; ``local_value`` stands in for it
    only where the session runs on one machine."""
    value = spark.conf.get(key, None)
    if not value and not _is_local(spark):
        raise ValueError(f"{key} must be set")
    return value or local_value


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only when it is unset
    (local runs and tests) a fresh folder is created and registered, so that
    lineage can still be cut with ``DataFrame.checkpoint()``.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and not _is_local(spark):
        raise ValueError("spark.checkpoint.dir must name a folder that driver and executors share")
    if not current and spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="talentlake-ckpt-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)
