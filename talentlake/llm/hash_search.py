"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each of several tables projects a vector on a few random directions and cuts the
projections into intervals; the interval numbers name the bucket. A query visits
its own bucket and those around it, in the order in which they are likely to
hold near vectors: the nearer the query lies to the borders it would have to
cross, the likelier. The candidates of all tables are compared exactly.

Vectors are hashed at length 1, so that the largest inner products belong to the
smallest distances: queries are scaled, and the others are divided by the length
of the longest and get one more component that fills them up. Queries that find
too few vectors are compared with all.

The defaults suit vectors of equal length with some 50 to 100 dimensions without clusters,
the hardest case: 95 of 100 true neighbours are found among two thirds of the
vectors. Clustered vectors need fewer probes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.vector_places import (PLACED, BestHits, expand_hits, queries_and_classes, search_places, split_places,
                                          stacked, usable_vectors)
from talentlake.llm.stored import stored

TABLES = 3
DIRECTIONS = 5
INTERVAL = 2.0
PROBES = 36
SEED = 7


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1, keepdims=True)


def longest_and_mean(vectors: DataFrame) -> tuple[float, float]:
    """Largest and mean length of ``vectors`` (column vector); 1 if there are none."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(lengths(stacked(batch.column(0).to_pylist()))[:, 0])], ["length"])

    longest, mean = vectors.select("vector").mapInArrow(measure, "length double").agg(F.max("length"), F.mean("length")).first()
    return longest or 1.0, mean or 1.0


def projections(vectors: np.ndarray, table: int, directions: int, interval: float) -> np.ndarray:
    """Place of each vector along each direction, in intervals, after filling it up
    to length 1 by one more component. Direction entries depend on their position
    only, so vectors may differ in their number of components."""
    rng = np.random.default_rng([SEED, table])
    shift = rng.uniform(0, 1, directions)
    filling = np.sqrt(np.maximum(0, 1 - lengths(vectors) ** 2)) * np.random.default_rng([SEED, table, 1]).standard_normal(directions)
    return (vectors @ rng.standard_normal((vectors.shape[1], directions)) + filling) / interval + shift


def bucket_ids(intervals: np.ndarray, table: int) -> np.ndarray:
    """One number per row of interval numbers, different between tables."""
    name = np.full(intervals.shape[:-1], table + 1, dtype=np.int64)
    with np.errstate(over="ignore"):
        for i in range(intervals.shape[-1]):
            name = name * np.int64(1_000_003) + intervals[..., i]
    return name


def probed_buckets(places: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` likeliest buckets of each query, likeliest first."""
    own = np.floor(places)
    above = places - own  # distance to the lower border; 1 - above to the upper
    moves = np.array(list(itertools.product((-1, 0, 1), repeat=places.shape[1])))
    cost = (above ** 2) @ (moves == -1).T + ((1 - above) ** 2) @ (moves == 1).T
    order = np.argsort(cost, axis=1, kind="stable")[:, :probes]
    return bucket_ids(own.astype(np.int64)[:, None, :] + moves[order], table)


def nearest_vectors(vectors: DataFrame, is_query: str, neighbours: int = 20, column: str = "embedding", tables: int = TABLES,
                    directions: int = DIRECTIONS, interval: float = INTERVAL, probes: int = PROBES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each row of ``vectors`` that
    meets ``is_query``, the rows found with the largest inner product, itself left out.

    Ties go to the smaller vec_id. Null, zero and non-finite vectors neither ask
    nor answer. Equal vectors are all found together. Every query gets
    ``neighbours`` rows, or all others if there are fewer.
    """
    queries, classes = queries_and_classes(usable_vectors(vectors, column, zero=False), is_query, neighbours)

    def place(as_queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                values = stacked(batch.column(1).to_pylist())
                values = values / (lengths(values) if as_queries else most)
                for table in range(tables):
                    at = projections(values, table, directions, interval)
                    buckets = probed_buckets(at, table, probes) if as_queries else \
                        bucket_ids(np.floor(at).astype(np.int64), table)[:, None]
                    row = pa.array(np.repeat(np.arange(len(values)), buckets.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(buckets.ravel()), pa.array(np.full(buckets.size, as_queries)),
                         batch.column(0).take(row), batch.column(1).take(row)], ["place", "is_query", "id", "vector"])
        return run

    def compare(best: BestHits, held: pa.Table, asked: pa.Table) -> None:
        scores = stacked_pair(asked, held)
        best.add(asked["id"].to_numpy(), held["id"].to_numpy(), scores)

    distinct = classes.select("class_id", "vector")
    most, mean = longest_and_mean(distinct)
    interval *= math.sqrt(2 - min(1, mean / most))  # filling up shorter vectors moves them away from the queries
    asked = distinct.join(queries.select("query_class").distinct(), distinct["class_id"] == queries["query_class"], "left_semi")
    placed = split_places(distinct.mapInArrow(place(False), PLACED), asked.mapInArrow(place(True), PLACED))
    hits = stored(search_places(placed, neighbours + 1, compare), "hits")
    served = hits.groupBy("query_class").count().where(F.col("count") > neighbours)
    lacking = stored(asked.join(served, F.col("class_id") == F.col("query_class"), "left_anti"), "lacking-queries")
    if not lacking.isEmpty():
        everywhere = [df.select(F.lit(0).cast("long").alias("place"), F.lit(of_queries).alias("is_query"), F.col("class_id").alias("id"), "vector")
                      for df, of_queries in ((distinct, False), (lacking, True))]
        found = search_places(split_places(*everywhere), neighbours + 1, compare)
        hits = hits.join(lacking, F.col("query_class") == lacking["class_id"], "left_anti").unionByName(found)
    return expand_hits(hits, classes, queries, neighbours)


def stacked_pair(asked: pa.Table, held: pa.Table) -> np.ndarray:
    """Inner products of all queries and vectors of a place."""
    both = stacked([*asked["vector"].to_pylist(), *held["vector"].to_pylist()])
    return both[:asked.num_rows] @ both[asked.num_rows:].T
