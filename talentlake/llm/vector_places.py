"""What the vector searches share: clean vectors without repeats, and tasks that
hold the vectors of one place (a hash bucket or a ring around a pivot) against
the queries sent there.

Equal vectors are searched once, by the smallest ids that have them. Places with
many vectors are split into segments of bounded size, each of which gets the
place's queries. A task holds one segment and a block of queries at a time, and
returns its best hits per query only.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.stored import stored

SEGMENT_ROWS = 16_384
QUERY_ROWS = 1_024
MERGED_AT_ONCE = 1 << 21
PLACED = "place long, is_query boolean, id long, vector binary"
HITS = "query_class long, class_id long, score double"
HIT_LISTS = "query_class long, class_ids array<long>, scores array<double>"


def usable_vectors(vectors: DataFrame, column: str = "embedding", zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (little-endian doubles) of the rows whose vector is
    neither null nor empty and holds only finite components; without ``zero``, also
    not zero throughout. Rows without vec_id are left out."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array(v, dtype="<f8").tobytes() for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["vec_id", "vector"])

    value = F.col(column)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite)
    if not zero:
        kept = kept.where(F.exists(value, lambda x: x != 0))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), value.cast("array<double>")).mapInArrow(convert, "vec_id long, vector binary")


def stacked(vectors: list[bytes]) -> np.ndarray:
    """One row per vector; shorter ones count as filled up with zeros."""
    sizes = {len(v) for v in vectors}
    if len(sizes) > 1:
        vectors = [v.ljust(max(sizes), b"\0") for v in vectors]
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def vector_classes(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """One row per distinct vector: ``class_id`` (smallest vec_id), ``vector`` and
    ``ids``, its ``ids_kept`` smallest ids. No search can return more of them."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    first = vectors.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= ids_kept)
    return first.groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))


def split_places(index: DataFrame, probes: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Rows of both (as ``PLACED``, further columns alike), with places of more than
    ``segment_rows`` vectors cut into segments."""
    sizes = index.groupBy("place").agg(F.ceil(F.count("*") / segment_rows).cast("int").alias("segments"))
    own = F.pmod(F.xxhash64("id"), F.col("segments")).cast("int")
    one = index.join(sizes, "place").withColumn("segment", own)
    every = probes.join(sizes, "place").withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
    return one.unionByName(every).withColumn("place", F.xxhash64("place", "segment")).drop("segments", "segment")


class BestHits:
    """The best hits per query among those added; the same hit may be added again."""

    def __init__(self, kept: int):
        self._kept, self._size = kept, 0
        self._parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Hits of ``queries`` x ``ids`` by their score matrix."""
        if scores.shape[1] > self._kept:  # ties at the limit are all kept, for the ids to decide
            limit = -np.partition(-scores, self._kept - 1, axis=1)[:, self._kept - 1:self._kept]
            row, column = np.nonzero(scores >= limit)
        else:
            row, column = np.indices(scores.shape).reshape(2, -1)
        self.add_hits(queries[row], ids[column], scores[row, column])

    def add_hits(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._parts.append((queries, ids, scores))
        self._size += len(queries)
        if self._size > MERGED_AT_ONCE:
            self._parts = [self.merged()]
            self._size = len(self._parts[0][0])

    def full(self) -> bool:
        """Whether there are so many queries that their hits alone reach the limit for merging."""
        return self._size > MERGED_AT_ONCE // 2

    def merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not self._parts:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        query, found, score = (np.concatenate(x) for x in zip(*self._parts))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
        query, found, score = query[new], found[new], score[new]
        start = np.searchsorted(query, query)
        top = np.arange(len(query)) - start < self._kept
        return query[top], found[top], score[top]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of at most QUERY_ROWS, each with vectors or queries of one place only."""
    for batch in batches:
        changes = (np.diff(batch.column(0).to_numpy()) != 0) | np.diff(batch.column(1).to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for begin, end in itertools.pairwise(cuts):
            for at in range(begin, end, QUERY_ROWS):
                yield batch.slice(at, min(QUERY_ROWS, end - at))


def _hit_lists(best: BestHits) -> pa.RecordBatch:
    query, found, score = best.merged()
    starts = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    ends = pa.array(np.append(starts, len(query)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(query[starts]), pa.ListArray.from_arrays(ends, pa.array(found)),
                                       pa.ListArray.from_arrays(ends, pa.array(score))], ["query_class", "class_ids", "scores"])


def search_places(placed: DataFrame, kept: int, compare: Callable[[BestHits, pa.Table, pa.Table], None]) -> DataFrame:
    """Run ``compare(best, vectors, queries)`` for every place that has both, and
    return the ``kept`` best hits per query over all places as ``HITS``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, place = BestHits(kept), None
        held, asked = [], []  # the vectors of the place at hand, which come first, and a block of its queries

        def finish_block() -> None:
            if held and asked:
                compare(best, pa.Table.from_batches(held), pa.Table.from_batches(asked))
            asked.clear()

        for part in _parts(batches):
            if part.column(0)[0].as_py() != place:
                finish_block()
                held.clear()
                place = part.column(0)[0].as_py()
            if not part.column(1)[0].as_py():
                held.append(part)
                continue
            asked.append(part)
            if sum(block.num_rows for block in asked) >= QUERY_ROWS:
                finish_block()
                if best.full():
                    yield _hit_lists(best)
                    best = BestHits(kept)
        finish_block()
        yield _hit_lists(best)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestHits(kept)
        for batch in batches:
            row = np.repeat(batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy())
            best.add_hits(row, batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.merged()], ["query_class", "class_id", "score"])

    ordered = placed.repartition("place").sortWithinPartitions("place", "is_query")
    return ordered.mapInArrow(search, HIT_LISTS).repartition("query_class").mapInArrow(merge, HITS)


def expand_hits(hits: DataFrame, classes: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """From hits between distinct vectors to ``query_id``, ``rank``, ``vec_id`` and
    ``score`` between rows; ``queries`` has query_id and query_class."""
    found = hits.join(classes.select("class_id", "ids"), "class_id")
    pairs = (queries.join(found, "query_class").select("query_id", "score", F.explode("ids").alias("vec_id"))
             .where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def queries_and_classes(vectors: DataFrame, is_query: str, neighbours: int) -> tuple[DataFrame, DataFrame]:
    """The distinct vectors, and query_id and query_class of the rows for which the
    SQL condition ``is_query`` holds."""
    vectors = stored(vectors, "vectors")
    classes = stored(vector_classes(vectors, neighbours + 1), "distinct-vectors")
    queries = vectors.where(is_query).join(classes.select("vector", "class_id"), "vector")
    return stored(queries.select(F.col("vec_id").alias("query_id"), F.col("class_id").alias("query_class")), "queries"), classes
