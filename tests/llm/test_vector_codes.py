import hashlib
import math

import numpy as np
import pytest

from costlens.llm.vector_codes import Balls, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, n_entries, n_rounds=4):
    """``({vec_id: (code, error)}, digest)`` by comparing every part with every entry."""
    parts = {i: [[math.floor(1024 * float(np.float32(x))) for x in v][p * len(v) // 4:(p + 1) * len(v) // 4] for p in range(4)] for i, v in rows}
    books = [[parts[i][p] for i in sorted(parts)[:n_entries]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: [min((far(own[p], e), k) for k, e in enumerate(books[p])) for p in range(4)] for i, own in parts.items()}
    for _ in range(n_rounds):
        found = assign()
        for p in range(4):
            for k in range(len(books[p])):
                members = [parts[i][p] for i in parts if found[i][p][1] == k]
                if members:
                    books[p][k] = [sum(x) // len(members) for x in zip(*members)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in assign().items()}, hashlib.sha256(text.encode()).hexdigest()


def vectors(n, dims=8, seed=3):
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((12, dims))[rng.integers(0, 12, n)] + 0.1 * rng.standard_normal((n, dims))
    points[n // 2:n // 2 + n // 6] = points[0]  # many copies
    return [(i * 3 + 1, p.astype(np.float32).tolist()) for i, p in enumerate(points)]


def test_codes_match_plain_k_means(spark):
    rows = vectors(240)
    df = spark.createDataFrame([(i, v, i % 3) for i, v in reversed(rows)], SCHEMA).repartition(5)
    got = vector_codes(df, n_entries=16).collect()
    expected, digest = plain_codes(rows, 16)
    assert {r.doc.vec_id: (r.code, r.error) for r in got} == expected
    assert {r.codebooks_sha256 for r in got} == {digest}


@pytest.mark.parametrize("spread", [3, 2000, 1 << 24])  # ties, exact in doubles, beyond them
def test_balls_find_the_nearest_entry_from_any_other(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (60, 4))
    points = rng.integers(-spread, spread, (3000, 4))
    index, far = Balls(entries).assign(points, rng.integers(0, 60, 3000))
    plain = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (index == plain.argmin(1)).all() and (far == plain.min(1)).all()
    assert (nearest_entries(points, entries)[0] == plain.argmin(1)).all()


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 0), (1, [1.0, 2.0, 3.0, 4.0, 5.0], 0), (None, [0.0] * 5, None), (2, None, 0), (3, [1.0, None], 0),
            (4, [math.nan], 0), (5, [-math.inf], 0), (6, [], 0), (7, [3e38, -3e38, 0.0, -0.0001], 0)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS code", "'x' AS doc", "'x' AS error")
    got = {(r.doc.vec_id, len(r.doc.embedding)): (r.code, r.error) for r in vector_codes(df).collect()}
    assert got == {(1, 5): ([0] * 4, 0), (None, 5): ([2, 2, 2, 0], 0), (6, 0): ([0] * 4, 0), (7, 4): ([0] * 4, 0)}
    assert vector_codes(df.limit(0)).count() == 0
