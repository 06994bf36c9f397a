"""Concatenate and cut: documents become one endless row of token ids that is
cut into sequences of a fixed length.

Two passes give every document its place without a global sort or shuffle:

1. Each task encodes its documents, notes where each starts within the task and
   writes the ids. The task totals (one row per task) are summed up in task
   order, which gives each task its global offset.
2. Each document is cut at the multiples of the sequence length that fall into
   its range. A sequence that spans several documents, or several tasks, exists
   as one piece per document; the pieces share its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from talentlake.llm.batches import ROWS, small
from talentlake.llm.stored import stored
from talentlake.llm.token_ids import load_tokenizer

SEQUENCE_LENGTH = 2048
END_ID = 1
PIECE = ["doc_id", "sequence_id", "offset", "length", "ids"]  # what assembling reads of a piece


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``part`` (the task), ``start`` (ids before it in that task),
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit) per row of ``docs``.

    A null text counts as empty and gives only the end id. Repeated rows are
    encoded as often as they occur. Columns other than doc_id and text are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for rows in small(batches):
            ids = [tokenizer.encode(text or "").tobytes() + end for text in rows.column(1).to_pylist()]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.full(len(ids), part)), pa.array(starts), pa.array(lengths),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "start", "doc_tokens", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {key}, part long, start long, doc_tokens long, ids binary")


def _placed(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``position`` (ids of all documents before it) and ``ids`` per row of ``docs``."""
    encoded = stored(encode_documents(docs, tokenizer_path, end_id), "packing-ids")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # one row of two numbers per task of the first pass, so it is small at any size
    offsets = F.broadcast(totals.select("part", F.coalesce(before, F.lit(0)).alias("part_offset")))
    return encoded.join(offsets, "part").select(
        "doc_id", (F.col("part_offset") + F.col("start")).alias("position"), "ids")


def _cut(sequence_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts placed documents into the pieces that ``pack`` describes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small(batches):
            positions = rows.column(1).to_numpy(zero_copy_only=False)
            lengths = pc.binary_length(rows.column(2)).to_numpy(zero_copy_only=False).astype(np.int64) // 4
            first, last = positions // sequence_length, (positions + lengths - 1) // sequence_length
            pieces = last - first + 1
            row = np.repeat(np.arange(rows.num_rows), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] + nth
            begin = np.maximum(positions[row], sequence * sequence_length)
            end = np.minimum((positions + lengths)[row], (sequence + 1) * sequence_length)
            ids = rows.column(2).to_pylist()
            start = begin - positions[row]
            cut_ids = [ids[r][4 * s:4 * (s + n)] for r, s, n in zip(row.tolist(), start.tolist(), (end - begin).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(start), pa.array(end - begin), pa.array(lengths[row]),
                 pa.array(sequence), pa.array(begin - sequence * sequence_length), pa.array(cut_ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return cut


def pack(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document that lies in one sequence: ``doc_id``,
    ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids``.

    Every id of every document, its end id included, lies in exactly one piece.
    All sequences are full except the last. An empty table gives no pieces.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return _placed(docs, tokenizer_path, end_id).mapInArrow(_cut(sequence_length), f"doc_id {key}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def _assemble(key: DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins neighbouring pieces of a sequence, as far as one task has them."""
    names = ["sequence_id", "offset", "length", "doc_ids", "lengths", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(to_arrow_type(key)), pa.list_(pa.int64()), pa.binary()]

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list = [None, 0, 0, [], [], []]
        done: list[tuple] = []

        def finish() -> None:
            if now[2]:
                done.append((*now[:5], b"".join(now[5])))

        for batch in small(batches):
            for doc_id, sequence, offset, length, ids in zip(*[batch.column(name).to_pylist() for name in PIECE]):
                if sequence != now[0] or offset != now[1] + now[2]:
                    finish()
                    now = [sequence, offset, 0, [], [], []]
                now[2] += length
                for values, value in zip(now[3:], (doc_id, length, ids)):
                    values.append(value)
            if len(done) >= ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), kinds)], names)
                done.clear()
        finish()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), kinds)], names)

    return assemble


def _assembled_schema(key: DataType) -> str:
    return f"sequence_id long, offset long, length long, doc_ids array<{key.simpleString()}>, lengths array<long>, ids binary"


def _whole_sequences(parts: DataFrame, sequence_length: int) -> DataFrame:
    """Put together the sequences of which several tasks have a part."""
    whole = F.col("length") == sequence_length
    at_boundaries = (parts.where(~whole).groupBy("sequence_id")  # at most one row per piece of one sequence
                     .agg(F.sum("length").alias("length"), F.array_sort(F.collect_list(F.struct("offset", "doc_ids", "lengths", "ids"))).alias("parts"))
                     .select("sequence_id", "length", F.flatten("parts.doc_ids").alias("doc_ids"), F.flatten("parts.lengths").alias("lengths"),
                             F.expr("aggregate(parts.ids, cast('' as binary), (all, x) -> concat(all, x))").alias("ids")))
    return parts.where(whole).drop("offset").unionByName(at_boundaries)


def sequences(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences: ``sequence_id``, ``length``, ``doc_ids`` and ``lengths`` of
    their pieces in order, and ``ids`` (little-endian unsigned 32-bit).

    Pieces come in order, so a task puts together the sequences that lie wholly
    in its share. Only what it has of the others, at its boundaries, is shuffled.
    """
    key = pieces.schema["doc_id"].dataType
    return _whole_sequences(pieces.select(PIECE).mapInArrow(_assemble(key), _assembled_schema(key)), sequence_length)


def pack_sequences(docs: DataFrame, tokenizer_path: str, sequence_length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """``pack`` and then ``sequences``.

    Both steps run in one Python worker: two in a row would hold twice the
    memory, and every id would pass through the JVM once more."""
    key, cut = docs.schema["doc_id"].dataType, _cut(sequence_length)
    assemble = _assemble(key)
    parts = _placed(docs, tokenizer_path, end_id).mapInArrow(lambda batches: assemble(cut(batches)), _assembled_schema(key))
    return _whole_sequences(parts, sequence_length)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by their unsigned crc32 as ``ids_crc32``."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
