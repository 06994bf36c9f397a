"""Arrow batches in portions that Python can hold as objects."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 500


def small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows`` rows."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Neighbouring rows with the same first ``keys`` values, which may span batches: these values and the rows."""
    rows = (row for batch in small(batches) for row in zip(*[column.to_pylist() for column in batch.columns]))
    return itertools.groupby(rows, key=operator.itemgetter(*range(keys)))


def in_batches(compute: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
               schema: str, rows: int = ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``compute``, which yields rows, as a function for ``mapInArrow``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(compute(batches), rows):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), fields)], schema=fields)

    return run
