import pytest

from pyspark.sql import functions as F

from costlens.llm.mixing import mix, source_targets
from costlens.llm.running_sums import sums_before
from tests.llm.rows import documents, odd_documents, prose


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, full = sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * w[s] / sum(w[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 1000, "c": 5, "d": 7, None: 300}, {"a": 0, "b": 0}, {"b": 5},
    {f"s{i:02}": i * i for i in range(20)}, {"a": 2, "B": 2, "é": 900, "\U0001f600": 3, "￮": 40},
])
def test_targets_match_sharing_the_excess_in_turns(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.mix_source: r.target for r in source_targets(df, (5, 2, 1), 3).collect()}
    assert got == {k: pytest.approx(v) for k, v in plain_targets(sizes).items()}


def test_running_sums_match_a_plain_loop(spark):
    rows = [(None if i == 40 else f"s{i * 7919 % 1000:03}", i % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, n long").repartition(5)
    got = {r.name: (r.place, r.total) for r in sums_before(df, [F.col("name").asc_nulls_last()], {"place": F.lit(1), "total": F.col("n")}).collect()}
    total, expected = 0, {}
    for place, (name, n) in enumerate(sorted(rows, key=lambda r: (r[0] is None, r[0] or ""))):
        expected[name] = (place, total)
        total += n
    assert got == expected


def test_taken_words_come_within_half_a_document_of_the_target(spark):
    rows = [(i, prose(i, 5 + i % 40), "en", ["a", "b", "c", None][min(i % 9, 3)], 0) for i in range(3000)]
    out = mix(documents(spark, rows)).select("doc.source", "size", "target", "copies").collect()
    assert len(out) == len(rows)
    for source in ("a", "b", "c", None):
        own = [r for r in out if r.source == source]
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) / 2 + 1e-6
        assert len({r.copies for r in own}) <= 2 and max(r.copies for r in own) <= 3


def test_odd_rows_keep_their_place_and_reruns_agree(spark):
    docs = documents(spark)
    pick = lambda df: sorted((r.doc_id or -1, r["size"], r.copies) for r in mix(df).select("doc.doc_id", "size", "copies").collect())
    first = pick(docs)
    assert len(first) == len(odd_documents()) and first == pick(docs.repartition(7, "text"))
    assert all(0 <= c <= 3 for _, _, c in first)


def test_no_documents(spark):
    assert mix(documents(spark, [])).count() == 0
