import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm.vector_search import deal, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def clustered(n, dims=32, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, dims))
    return (centres[rng.integers(0, 40, n)] + 0.4 * rng.standard_normal((n, dims))).astype(np.float32)


def plain(vectors, queries, k=20):
    """Exact neighbours of every query, by all inner products."""
    ids, raw = np.array(list(vectors)), np.array(list(vectors.values()), np.float64)
    out = {}
    for q in queries:
        score = (raw * np.asarray(vectors[q], np.float64)).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def found(spark, rows, **options):
    out = {}
    df = spark.createDataFrame(rows, SCHEMA)
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        own = out.setdefault(r.query_id, [])
        own.append((r.vec_id, r.score))
        assert r.rank == len(own)
    return out


def test_recall_and_scores(spark):
    vectors = {i: v for i, v in enumerate(clustered(6000))}
    got = found(spark, [(i, v.tolist(), 0) for i, v in vectors.items()])
    expected = plain(vectors, [i for i in vectors if i % 20 == 0])
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))
    for q, near in got.items():
        assert len(near) == 20
        assert all(s == pytest.approx(float(np.dot(vectors[q].astype(float), vectors[i].astype(float)))) for i, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))


def test_unusable_vectors_take_no_part_and_ties_go_to_the_smaller_key(spark):
    same = [1.0, 2.0]
    rows = [(i, same, 0) for i in range(60)] + [(100, None, 0), (120, [0.0, 0.0], 0), (140, [1.0, None], 0), (160, [math.nan, 1.0], 0),
                                                (180, [math.inf, 1.0], 0), (None, same, 0), (200, [], 0)]
    got = found(spark, rows)
    assert set(got) == {0, 20, 40}
    assert [i for i, _ in got[20]] == list(range(20)) and [i for i, _ in got[0]] == list(range(1, 21))


def test_each_length_is_searched_by_itself(spark):
    rows = [(i, [1.0, float(i)], 0) for i in range(30)] + [(100, [1.0, 2.0, 3.0], 0)]
    assert {q: len(near) for q, near in found(spark, rows).items()} == {0: 20, 20: 20}
    got = found(spark, rows + [(101, [1.0, 0.0, 0.0], 0)])
    assert got[100] == [(101, 1.0)] and {i for i, _ in got[20]} <= set(range(30))


def test_a_query_whose_lists_hold_too_few_searches_all(spark):
    vectors = {i: v for i, v in enumerate(clustered(200))}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], SCHEMA)
    rows = nearest_vectors(df, F.col("vec_id") % 20 == 0, recall=0.01).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in rows} == {i: 20 for i in range(0, 200, 20)}


def test_a_list_with_a_third_of_all_rows_is_cut_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr("costlens.llm.vector_search.LIST_ROWS", 50)
    listed = spark.range(3000).selectExpr("id AS vec_id", "array(1D) AS vector", "IF(id % 3 = 0, 0, int(1 + id % 60)) AS list")
    asked = spark.range(600).selectExpr("id AS query_id", "array(1D) AS asked", "1D AS bound", "array(0, int(1 + id % 60)) AS lists")
    queries, vectors = deal(asked, listed)
    group = ["list", "vector_part", "query_part"]
    for side in (queries, vectors):
        assert max(r["count"] for r in side.groupBy(*group).count().collect()) <= 100
    met = queries.join(vectors, group).filter("list = 0").select("query_id", "vec_id")
    assert met.count() == met.distinct().count() == 600 * 1000


def test_copies_beyond_one_part_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr("costlens.llm.vector_search.LIST_ROWS", 7)
    vectors = {i: [1.0, 2.0] if i % 3 else [2.0, float(i % 5)] for i in range(300)}
    got = found(spark, [(i, v, 0) for i, v in vectors.items()], recall=1.0)  # in all lists, as ties lie in many
    assert got == plain(vectors, range(0, 300, 20))


def test_few_or_no_vectors(spark):
    assert found(spark, [(0, [1.0], 0), (1, [2.0], 0)]) == {0: [(1, 2.0)]}
    assert found(spark, [(0, [1.0], 0)]) == {}
    assert found(spark, []) == {}
