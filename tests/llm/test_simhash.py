import random

import pytest
import xxhash

from costlens.operators.components import components
from costlens.llm.simhash import cuts_for, links, near_duplicates
from tests.llm.rows import documents, odd_documents


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(pairs, nodes):
    """Least member of each node's component, by repeated sweeps."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_match_comparing_every_pair(spark):
    rows = [r for r in odd_documents() if r[0] is not None]
    got = near_duplicates(documents(spark, rows)).select("doc.doc_id", "doc.text", "fingerprint", "component_id", "first").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in got}
    root = grouped([(a, b) for i, a in enumerate(prints) for b in list(prints)[:i]
                    if (prints[a] ^ prints[b]).bit_count() <= 4], prints)
    for r in got:
        assert r.fingerprint % (1 << 64) == prints[r.doc_id]
        assert r.component_id == root[r.doc_id]
    firsts = [r.component_id for r in got if r["first"]]
    assert sorted(firsts) == sorted(set(root.values()))


@pytest.mark.parametrize("cuts", [None, 3, 4])
def test_links_lose_no_near_pair(spark, cuts):
    rng = random.Random(5)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(25):
            v = base
            for b in rng.sample(range(64), rng.randrange(7)):
                v ^= 1 << b
            values.add(v - (1 << 64) if v >> 63 else v)
    values = sorted(values)
    unsigned = lambda v: v % (1 << 64)
    expected = grouped([(a, b) for i, a in enumerate(values) for b in values[:i] if (unsigned(a) ^ unsigned(b)).bit_count() <= 4], values)
    edges = links(spark.createDataFrame([(v,) for v in values], "fp long"), 4, cuts)
    assert all((unsigned(r.a) ^ unsigned(r.b)).bit_count() <= 4 for r in edges.collect())
    got = {r.node: r.root for r in components(edges).collect()}
    assert {v: got.get(v, v) for v in values} == expected


def test_wider_parts_for_more_fingerprints():
    assert [cuts_for(n, 4) for n in (0, 10 ** 8, 2 * 10 ** 8, 10 ** 11)] == [2, 2, 3, 3]


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(3)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    pairs = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in pairs]
    rng.shuffle(pairs)
    out = components(spark.createDataFrame([*pairs, (500, 500)], "a long, b long")).collect()
    nodes = {n for p in pairs for n in p}
    assert len(out) == len(nodes)
    assert {r.node: r.root for r in out} == grouped(pairs, nodes)


def test_null_keys_and_repeated_rows_leave_one_row_each(spark):
    out = near_duplicates(documents(spark)).select("doc.doc_id", "component_id", "first", "fingerprint").collect()
    assert len(out) == len(odd_documents())
    assert sum(r["first"] for r in out if r.doc_id == 5) == 1
    nulls = [r for r in out if r.doc_id is None]
    assert [r.component_id for r in nulls] == [None, None] and sum(r["first"] for r in nulls) == 1


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
