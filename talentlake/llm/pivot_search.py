"""Exact search for the largest inner products with a pivot-distance index.

Every vector belongs to its nearest pivot and is ordered by its distance to it,
so the vectors of a pivot form rings. By the triangle inequality, a vector at
distance r from the pivot is at least |d - r| away from a query at distance d,
which bounds their inner product from above. A query first searches the ring it
lies in, then the rings whose bound can still beat the scores found there. In a
ring it goes outwards from its own distance. Better scores raise the limit on the
way, and the search stops at the distance from which no vector can reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.llm.stored import stored
from talentlake.llm.vector_places import BestHits, expand_hits, queries_and_classes, search_places, split_places, stacked, usable_vectors

PIVOTS = 8
RINGS = 4
STEP_ROWS = 1024
BLOCK_QUERIES = 64
RING = "place long, is_query boolean, id long, vector binary, distance double, enough double"


def quantised(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Integer components floor(scale * x), held as doubles, in which their sums are exact."""
    return np.floor(scale * vectors)


def distance_steps(radius: np.ndarray) -> list[np.ndarray]:
    """The positions of vectors by their distance to the pivot, in steps of STEP_ROWS."""
    order = np.argsort(radius, kind="stable")
    return np.split(order, range(STEP_ROWS, len(order), STEP_ROWS))


def compare_outwards(best: BestHits, vectors_held: pa.Table, vectors_asked: pa.Table, kept: int, scale: int) -> None:
    """Hold each query against the vectors of a ring, those at about its own distance
    to the pivot first, until no other can be among its ``kept`` best."""
    both = quantised(stacked([*vectors_asked["vector"].to_pylist(), *vectors_held["vector"].to_pylist()]), scale)
    wanted, own = both[:vectors_asked.num_rows], both[vectors_asked.num_rows:]
    ids, asking = vectors_held["id"].to_numpy(), vectors_asked["id"].to_numpy()
    radius, distance = vectors_held["distance"].to_numpy(), vectors_asked["distance"].to_numpy()
    enough = vectors_asked["enough"].to_numpy(zero_copy_only=False).astype(float)
    best_known = np.full((len(wanted), kept), -np.inf)
    squares, longest = np.linalg.norm(wanted, axis=1) ** 2, (np.linalg.norm(own, axis=1) ** 2).max()
    steps = distance_steps(radius)
    low, high = (np.array([radius[step[end]] for step in steps]) for end in (0, -1))
    by_distance = np.argsort(distance, kind="stable")
    for block in np.split(by_distance, range(BLOCK_QUERIES, len(by_distance), BLOCK_QUERIES)):
        away = np.maximum(0, np.maximum(low - distance[block[-1]], distance[block[0]] - high))
        for number in np.argsort(away, kind="stable"):
            limit = np.fmax(enough[block], best_known[block].min(axis=1))
            if (squares[block] + longest - away[number] ** 2 < 2 * limit - 1).all():
                break  # every step further out is bounded lower still
            gap = np.maximum(0, np.maximum(low[number] - distance[block], distance[block] - high[number]))
            going = block[squares[block] + longest - gap ** 2 >= 2 * limit - 1]
            if len(going):
                scores = wanted[going] @ own[steps[number]].T
                best.add(asking[going], ids[steps[number]], scores)
                known = np.concatenate([best_known[going], scores], axis=1)
                best_known[going] = np.partition(known, -kept, axis=1)[:, -kept:]


def best_products(vectors: DataFrame, is_query: str, neighbours: int = 5, column: str = "embedding", scale: int = 256,
                  pivots: int = PIVOTS, rings: int = RINGS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (long): for each row that meets
    ``is_query``, the rows with the largest inner product of quantised vectors.

    The result is exact. Ties go to the smaller vec_id. Null and non-finite vectors
    neither ask nor answer. The pivots are a fixed number of vectors chosen by hash.
    """
    queries, classes = queries_and_classes(usable_vectors(vectors, column), is_query, neighbours)
    chosen = classes.orderBy(F.xxhash64("vector"), "class_id").select("vector").limit(pivots).collect()
    if not chosen:
        return expand_hits(vectors.sparkSession.createDataFrame([], "query_class long, class_id long, score double"),
                           classes, queries, neighbours).withColumn("score", F.col("score").cast("long"))
    pivot_vectors = [bytes(row["vector"]) for row in chosen]

    def distances(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each vector to each pivot, and its own length."""
        both = quantised(stacked([*pivot_vectors, *values]), scale)
        centres, own = both[:len(pivot_vectors)], both[len(pivot_vectors):]
        return np.stack([np.linalg.norm(own - c, axis=1) for c in centres], axis=1), np.linalg.norm(own, axis=1)

    def to_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away, length = distances(batch.column(1).to_pylist())
                nearest = away.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(away.min(axis=1)), pa.array(length)],
                                                 ["id", "vector", "pivot", "distance", "length"])

    keyed = stored(classes.select(F.col("class_id").alias("id"), "vector").mapInArrow(
        to_pivot, "id long, vector binary, pivot long, distance double, length double"), "pivot-distances")
    cuts = F.percentile_approx("distance", [i / rings for i in range(1, rings)], 1000) if rings > 1 else F.array().cast("array<double>")
    borders = {row["pivot"]: row["cuts"] for row in keyed.groupBy("pivot").agg(cuts.alias("cuts")).collect()}  # at most one row per pivot
    ring = F.lit(0)
    for pivot, cut in borders.items():
        ring = F.when(F.col("pivot") == pivot, sum((F.col("distance") > c).cast("int") for c in cut) + F.lit(0)).otherwise(ring)
    index = keyed.withColumn("place", (F.col("pivot") * rings + ring).cast("long"))
    # one row per ring: its range of distances and its greatest length
    extent = {row["place"]: (row["pivot"], row["low"], row["high"], row["length"]) for row in index.groupBy("place", "pivot").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("length").alias("length")).collect()}
    held = index.select("place", F.lit(False).alias("is_query"), "id", "vector", "distance", F.lit(None).cast("double").alias("enough"))
    asked = index.join(queries.select(F.col("query_class").alias("id")).distinct(), "id", "left_semi")

    def compare(best: BestHits, vectors_held: pa.Table, vectors_asked: pa.Table) -> None:
        compare_outwards(best, vectors_held, vectors_asked, neighbours + 1, scale)

    home = asked.select("place", F.lit(True).alias("is_query"), "id", "vector", "distance", F.lit(None).cast("double").alias("enough"))
    first = stored(search_places(split_places(held, home), neighbours + 1, compare), "first-ring")
    reached = first.groupBy("query_class").agg(F.when(F.count("*") > neighbours, F.min("score")).alias("enough"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the rings that can still hold a better vector."""
        for batch in batches:
            if not batch.num_rows:
                continue
            away, length = distances(batch.column(1).to_pylist())
            home_place, enough = batch.column(2).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False).astype(float)
            for place, (pivot, low, high, longest) in extent.items():
                gap = np.maximum(0, np.maximum(low - away[:, pivot], away[:, pivot] - high))
                going = pa.array(np.flatnonzero((home_place != place) & ~((length ** 2 + longest ** 2 - gap ** 2) / 2 < enough - 0.5)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(going), place)), pa.array(np.full(len(going), True)), batch.column(0).take(going),
                     batch.column(1).take(going), pa.array(away[:, pivot]).take(going), batch.column(3).take(going)],
                    ["place", "is_query", "id", "vector", "distance", "enough"])

    others = asked.join(reached, asked["id"] == reached["query_class"], "left").select("id", "vector", "place", "enough").mapInArrow(spread, RING)
    rest = search_places(split_places(held, others), neighbours + 1, compare)
    hits = first.unionByName(rest)  # up to twice as many as wanted, which the final ranking sorts out
    return expand_hits(hits, classes, queries, neighbours).withColumn("score", F.col("score").cast("long"))
