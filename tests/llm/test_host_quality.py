import re

import pytest

from costlens.llm.host_quality import HostRules, host_quality, shrunk_rates
from tests.llm.rows import documents, odd_documents

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def counted(text):
    """The six counts of one text, step by step."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_a_plain_count_on_odd_rows(spark):
    got = host_quality(documents(spark)).select("doc.doc_id", "doc.text", *COUNTS, "base_failed").collect()
    assert len(got) == len(odd_documents())
    for row in got:
        expected = counted(row.text)
        assert tuple(row[2:8]) == expected, row.doc_id
        assert row.base_failed == (expected[0] < 50 or 100 * expected[5] > 50 * expected[0])


def test_a_host_of_failures_is_rejected_and_a_small_one_is_not(spark):
    good = " ".join(f"g{i}" for i in range(80))
    rows = [(i, good if i % 10 == 0 else "too short", "en", "bad.example", 0) for i in range(200)]
    rows += [(1000 + i, good, "en", f"good{i % 20}.example", 0) for i in range(400)]
    rows += [(5000, good, "en", "tiny.example", 0), (5001, "too short", "en", "tiny.example", 0)]
    out = {r.doc_id: r for r in host_quality(documents(spark, rows)).select("doc.doc_id", "kept", "host_rejected", "rate_short").collect()}
    assert out[0].host_rejected and not out[0].kept
    assert all(out[1000 + i].kept for i in range(400))
    assert out[5000].kept and out[5000].rate_short < 0.5  # one of two failed; the prior pulls it down


def test_without_difference_between_hosts_all_get_the_corpus_rate(spark):
    hosts = spark.createDataFrame([("a", 10, 5), ("b", 20, 10)], "host string, n long, k_short long")
    assert [r.rate_short for r in shrunk_rates(hosts, ["short"]).collect()] == [pytest.approx(0.5)] * 2


def test_no_documents(spark):
    assert host_quality(documents(spark, [])).count() == 0


def test_filters_on_the_verdict_keep_the_input_columns(spark):
    docs = documents(spark)
    kept = host_quality(docs, rules=HostRules(min_words=10)).filter("kept").select("doc.*")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
