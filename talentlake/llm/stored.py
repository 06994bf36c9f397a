"""Intermediate tables in the shared scratch folder.

Writing a table cuts its lineage: an executor lost later costs a re-read of
files that every executor sees, not a recomputation of what led to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from talentlake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
