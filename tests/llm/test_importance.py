import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from costlens.llm.hashed_ngrams import text_features
from costlens.llm.importance import resample
from costlens.llm.radix_order import with_rank
from tests.llm.rows import documents, odd_documents, prose

TARGET = [prose(i, 80, 60) for i in range(5)] + [None, "", "Ünïcode w1 W1 w1"]


def plain_features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(rows, target):
    """``(n_features, weight, score, rank)`` of each ``(doc_id, text)`` row, one at a time."""
    found = [plain_features(text) for _, text in rows]
    source, wanted = Counter(b for _, f in found for b in f), Counter(b for t in target for b in plain_features(t)[1])
    n, m = sum(source.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 10000) / ((source[b] + 1) * (m + 10000))))
    out = []
    for (key, _), (words, features) in zip(rows, found):
        weight = sum(map(gain, features)) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:25 * len(able) // 100]):
        row[4] = rank + 1
    return [tuple(r[:5]) for r in out]


def order(rows):
    return sorted(rows, key=lambda r: [(x is None, x or 0) for x in r])


def test_sample_matches_a_plain_one(spark):
    rows = odd_documents() + [(200 + i, prose(i, 25, 60), "en", "a", 0) for i in range(40)]
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = resample(documents(spark, rows), target).select("doc.doc_id", "n_features", "weight", "score", "rank").collect()
    assert order(map(tuple, got)) == order(plain_sample([r[:2] for r in rows], TARGET))


def test_texts_like_the_target_are_drawn_more_often(spark):
    rows = [(i, prose(i, 60, 60 if i % 4 == 0 else 5000), "en", "a", 0) for i in range(400)]
    # Enough target texts to outweigh the smoothing of 10,000 buckets.
    target = spark.createDataFrame([(prose(1000 + i, 80, 60),) for i in range(200)], "text string")
    drawn = [r.doc_id for r in resample(documents(spark, rows), target).filter("rank IS NOT NULL").select("doc.doc_id").collect()]
    assert len(drawn) == 100 and sum(i % 4 == 0 for i in drawn) > 50


def test_features_of_long_words_and_sliced_columns():
    texts = ["x" * 70 + " Ab " + "é" * 500 + " c", None, "", "a", "\x00b\x7fc d", "z" * 65]
    for column in (pa.array(texts), pa.array(["skipped"] + texts)[1:]):
        words, buckets = text_features(column)
        for text, n, own in zip(texts, words, buckets):
            expected = plain_features(text)
            assert n == len(expected[0]) and sorted(np.frombuffer(own, "<u4")) == sorted(expected[1])


def test_ranks_over_wide_ranges_nulls_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr("costlens.llm.radix_order.BLOCK_BITS", 5)  # many blocks from few rows
    values = [-2**63, 2**63 - 1, None, 0, -1, 5] + [7] * 100 + list(range(-300, 300, 7))
    rows = [(v, i % 3) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [tuple(r) for r in with_rank(df, ["b", "a"]).orderBy("rank").select("b", "a", "rank").collect()]
    expected = sorted(((b, a) for a, b in rows), key=lambda r: (r[0], r[1] is None, r[1] or 0))
    assert got == [(b, a, i + 1) for i, (b, a) in enumerate(expected)]
    assert [r.rank for r in with_rank(df.select(F.lit(None).cast("long").alias("a")), ["a"]).orderBy("rank").collect()] == list(range(1, len(rows) + 1))


def test_no_documents_or_no_target(spark):
    none = spark.createDataFrame([], "text string")
    assert resample(documents(spark, []), none).count() == 0
    got = resample(documents(spark, [(i, prose(i, 30), "en", "a", 0) for i in range(8)]), none)
    assert sorted(r.rank for r in got.filter("rank IS NOT NULL").collect()) == [1, 2]
