"""Vector searches against brute force."""

import os

import numpy as np
import pyarrow as pa
import pytest

from talentlake.llm import pivot_search
from talentlake.llm.hash_search import nearest_vectors
from talentlake.llm.pivot_search import best_products
from talentlake.llm.vector_places import BestHits


def brute_force(rows, is_query, neighbours, quantise):
    """Ids and scores of the best rows per query, ties to the smaller id."""
    ids = np.array([i for i, _ in rows])
    values = np.array([v for _, v in rows], dtype=float)
    values = np.floor(256 * values) if quantise else values
    found = {}
    for at in np.flatnonzero([is_query(i) for i in ids]):
        scores = values @ values[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:neighbours]
        found[int(ids[at])] = [(int(ids[j]), float(scores[j])) for j in order]
    return found


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        own = found.setdefault(r["query_id"], [])
        own.append((r["vec_id"], float(r["score"])))
        assert r["rank"] == len(own)
    return found


@pytest.fixture(scope="module")
def vectors(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))


def test_hashing_finds_nine_of_ten_neighbours(vectors):
    want = brute_force([(r[0], r[1]) for r in vectors.select("vec_id", "embedding").collect()], lambda i: i % 100 == 0, 20, False)
    got = answers(nearest_vectors(vectors, "vec_id % 100 = 0"))
    hits = [len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want]
    assert np.mean(hits) / 20 >= 0.9
    for q in want:
        exact = dict(want[q])
        assert len(got[q]) == 20 and all(abs(exact.get(i, s) - s) < 1e-12 for i, s in got[q])


@pytest.mark.parametrize("length", ["10", "1 + vec_id % 7", "if(vec_id = 7, 100, 1)"])
def test_hashing_vectors_of_any_length(vectors, length):
    scaled = vectors.selectExpr("vec_id", f"transform(embedding, x -> x * ({length})) AS embedding")
    want = brute_force([(r[0], r[1]) for r in scaled.collect()], lambda i: i % 50 == 0, 20, False)
    got = answers(nearest_vectors(scaled, "vec_id % 50 = 0"))
    assert all(len(got[q]) == 20 for q in want)
    recall = np.mean([len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want]) / 20
    assert recall >= 0.9


def test_small_tables_are_searched_in_full(vectors):
    got = answers(nearest_vectors(vectors.orderBy("vec_id").limit(15), "true"))
    assert [len(found) for found in got.values()] == [14] * 15


def test_pivot_search_is_exact(vectors):
    want = brute_force([(r[0], r[1]) for r in vectors.select("vec_id", "embedding").collect()], lambda i: i % 50 == 0, 5, True)
    assert answers(best_products(vectors, "vec_id % 50 = 0")) == want


def test_pivot_search_stops_where_no_vector_can_be_better(spark, monkeypatch):
    """Vectors made up for the test: equally long, in tight groups, so that most are far from a query."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 8))
    values = centres[np.arange(4000) % 40] + rng.standard_normal((4000, 8)) * 0.01
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(values)]
    monkeypatch.setattr(pivot_search, "STEP_ROWS", 50)
    asked, held = (pa.table({"id": [i for i, _ in some], "vector": [np.array(v).tobytes() for _, v in some]}) for some in (rows[::50], rows))
    pivot = np.floor(256 * np.array(rows[7][1]))
    near = lambda some: np.linalg.norm(np.floor(256 * np.array([v for _, v in some])) - pivot, axis=1)
    asked = asked.append_column("distance", pa.array(near(rows[::50]))).append_column("enough", pa.array([None] * 80, pa.float64()))
    held = held.append_column("distance", pa.array(near(rows)))
    compared = []

    class Counting(BestHits):
        def add(self, queries, ids, scores):
            compared.append(scores.size)
            super().add(queries, ids, scores)

    best = Counting(6)
    pivot_search.compare_outwards(best, held, asked, 6, 256)
    assert sum(compared) < 80 * 4000 / 2
    query, found, _ = best.merged()
    want = brute_force(rows, lambda i: i % 50 == 0, 5, True)
    assert all([i for i in found[query == q].tolist() if i != q][:5] == [i for i, _ in want[q]] for q in want)


@pytest.mark.parametrize("search, quantise", [(nearest_vectors, False), (best_products, True)])
def test_odd_vectors(spark, search, quantise):
    """Vectors made up for the test: clusters, many equal ones, and some that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 6)) * 3
    rows = [(i, (centres[i % 4] + rng.standard_normal(6) * 0.01).tolist()) for i in range(200)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(200, 300)]
    odd = [(300, None), (310, [float("nan")] * 6), (320, [float("inf")] * 6), (330, [None] * 6), (340, []), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = answers(search(table, "vec_id % 10 = 0", neighbours=7))
    want = brute_force(rows, lambda i: i % 10 == 0, 7, quantise)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
    assert search(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert answers(search(table.where("vec_id in (0, 1)"), "vec_id = 0")).get(0, [(1, 0)])[0][0] == 1
