"""Token ids in binary shard files with keyed access.

Documents are laid out in ascending order of doc_id, one shard per range. A
shard file holds the raw ids of its documents one after the other, then where
each document starts, its key, and a minimal perfect hash that leads from a key
to its document through a stored fingerprint. A table of shards (path, first
and last key, numbers of documents and ids) lists the files that count: a task
that is run again writes a new file, and only the one it reports is listed.

Files are written by the tasks through pyarrow, so the folder may be in any
shared store that pyarrow reaches.
"""

from __future__ import annotations

import functools
import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm import perfect_hash
from talentlake.llm.batches import small
from talentlake.llm.stored import stored
from talentlake.llm.token_ids import load_tokenizer

END_ID = 1
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
SHARDS = "shard long, path string, first_key long, last_key long, n_docs long, n_ids long"
READ_BYTES = 8 << 20


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all ``docs`` (doc_id, text) into shard files below ``folder``; returns the shard table.

    A null text counts as empty and holds only the end id. Rows without doc_id
    come first. Repeated ids are stored side by side. An empty table writes no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        kind = "<u2" if max(tokenizer.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        end = np.array([end_id], dtype=kind).tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        shard = TaskContext.get().partitionId()
        path = f"{base}/ids-{shard:06d}-{uuid.uuid4().hex}.bin"
        keys, lengths, out = [], [], None
        for batch in small(batches):
            if out is None:
                out = store.open_output_stream(path)
            keys += batch.column(0).to_pylist()
            for text in batch.column(1).to_pylist():
                ids = tokenizer.encode(text or "").astype(kind).tobytes() + end
                lengths.append(len(ids) // int(kind[-1]))
                out.write(ids)
        if out is None:
            return
        with out:
            _write_index(out, keys, lengths, kind)
        present = [k for k in keys if k is not None]
        yield pa.RecordBatch.from_pydict(
            {"shard": [shard], "path": [f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"],
             "first_key": pa.array([min(present, default=None)], pa.int64()),
             "last_key": pa.array([max(present, default=None)], pa.int64()),
             "n_docs": [len(keys)], "n_ids": [sum(lengths)]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    return stored(ordered.mapInArrow(write, SHARDS), "id-shards")


def _write_index(out: pa.NativeFile, keys: list[int | None], lengths: list[int], kind: str) -> None:
    """Append the look-up part and, at the very end, its description and length."""
    has_key = np.array([k is not None for k in keys], dtype=bool)
    values = np.array([k or 0 for k in keys], dtype=np.int64)
    rows = np.flatnonzero(has_key)
    distinct, first = np.unique(values[rows], return_index=True)
    levels = perfect_hash.build(distinct)
    slot = perfect_hash.slots(levels, distinct)
    row_of, fingerprints = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.uint32)
    row_of[slot] = rows[first]
    fingerprints[slot] = fingerprint(distinct)
    arrays = [np.array(lengths, np.int64), values, has_key, row_of, fingerprints, *[np.packbits(x) for x in levels]]
    for array in arrays:
        out.write(array.tobytes())
    about = json.dumps({"ids": kind, "arrays": [[x.dtype.str, len(x)] for x in arrays],
                        "levels": [len(x) for x in levels]}).encode()
    out.write(about + struct.pack("<q", len(about)))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """32 bits of a hash that the perfect hash itself does not use."""
    return (perfect_hash.mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard file: its look-up part in memory, its ids read on demand."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        about_length = struct.unpack("<q", self._file.read_at(8, size - 8))[0]
        about = json.loads(self._file.read_at(about_length, size - 8 - about_length))
        self.kind = about["ids"]
        n_bytes = [np.dtype(kind).itemsize * n for kind, n in about["arrays"]]
        at, arrays = size - 8 - about_length - sum(n_bytes), []
        for (kind, _), n in zip(about["arrays"], n_bytes):
            arrays.append(np.frombuffer(self._file.read_at(n, at), dtype=kind))
            at += n
        self.lengths, self.keys, self.has_key, self._row_of, self._fingerprints = arrays[:5]
        self._levels = [np.unpackbits(bits, count=n).astype(bool) for bits, n in zip(arrays[5:], about["levels"])]
        self.starts = np.cumsum(self.lengths) - self.lengths
        new = (np.diff(self.keys) != 0) | (np.diff(self.has_key.astype(np.int8)) != 0)
        self._run_ends = np.append(np.flatnonzero(new) + 1, len(self.keys))

    def ids(self, first_row: int, last_row: int) -> bytes:
        """The ids of consecutive documents as little-endian unsigned 32-bit integers."""
        width = np.dtype(self.kind).itemsize
        begin, end = int(self.starts[first_row]), int(self.starts[last_row] + self.lengths[last_row])
        return np.frombuffer(self._file.read_at((end - begin) * width, begin * width), self.kind).astype("<u4").tobytes()

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        """The rows of distinct ``keys``, ascending; keys that the shard lacks have none."""
        slot = perfect_hash.slots(self._levels, keys)
        keys, slot = keys[slot >= 0], slot[slot >= 0]
        first = self._row_of[slot]
        first = np.sort(first[(self._fingerprints[slot] == fingerprint(keys)) & (self.keys[first] == keys)])
        repeats = self._run_ends[np.searchsorted(self._run_ends, first, side="right")] - first  # equal ids are neighbours
        return np.repeat(first - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())


def _documents(shard: Shard, rows: np.ndarray, ids_before: int) -> Iterator[pa.RecordBatch]:
    """The documents in ascending ``rows`` as ``DOCUMENTS``; neighbours are read together, about READ_BYTES at once."""
    portion = np.cumsum(shard.lengths[rows]) // (READ_BYTES // 4)
    for run in np.split(rows, np.flatnonzero((np.diff(rows) != 1) | (np.diff(portion) > 0)) + 1):
        if not len(run):
            continue
        ends = np.concatenate([[0], np.cumsum(shard.lengths[run])]) * 4
        ids = pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(shard.ids(run[0], run[-1]))])
        yield pa.RecordBatch.from_arrays([pa.array(shard.keys[run], mask=~shard.has_key[run]), pa.array(ids_before + shard.starts[run]),
                                          pa.array(shard.lengths[run]), ids], ["doc_id", "start", "n_tokens", "ids"])


def look_up(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored documents with one of ``keys`` (a doc_id column): ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    Each key goes to the one shard whose range holds it, whose perfect hash leads to the
    document. All documents with a repeated id are returned, and for a null key all
    without an id, which are the first of the first shard. Keys that are not stored return
    nothing. A task opens a shard once and reads neighbouring documents together."""
    listed = shards.select("path", "first_key", "n_ids").orderBy("shard").collect()  # one row per file
    before = np.cumsum([0, *[s.n_ids for s in listed]]).tolist()
    keyed = [number for number, s in enumerate(listed) if s.first_key is not None]
    first_keys = np.array([listed[number].first_key for number in keyed], np.int64)
    paths = [s.path for s in listed]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = functools.lru_cache(maxsize=8)(Shard)
        for batch in batches:
            column = batch.column(0)
            if column.null_count and paths:
                first = opened(paths[0])
                yield from _documents(first, np.flatnonzero(~first.has_key), 0)
            wanted = column.drop_null().to_numpy()
            home = np.searchsorted(first_keys, wanted, side="right") - 1
            for place in np.unique(home[home >= 0]).tolist():
                shard = opened(paths[keyed[place]])
                yield from _documents(shard, shard.rows_of(wanted[home == place]), before[keyed[place]])

    keys = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return keys.repartitionByRange(max(1, len(listed)), "doc_id").sortWithinPartitions("doc_id").mapInArrow(find, DOCUMENTS)
