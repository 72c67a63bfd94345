import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from costlens.llm.token_sections import SPLIT, line_lengths, read_ranks, section_tokens
from tests.llm.rows import documents, odd_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding():
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def byte_owners(text):
    """The line number of every byte of a text."""
    return [i for i, line in enumerate(text.split("\n")) for _ in (line + "\n").encode()][:len(text.encode())]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_lines_match_walking_through_the_tokens(spark, encoding, rule):
    rows = odd_documents() + [(900, "ab\n\n\n  cd\n\U0001f600\U0001f600\né\n", "en", "a", 0)]
    got = section_tokens(documents(spark, rows), RANKS, line_lengths(F.col("text")), rule=rule).select("doc.doc_id", "doc.text", "section", "start", "end", "tokens").collect()
    found = {}
    for r in got:
        found.setdefault((r.doc_id, r.text), {})[r.section] = r
    assert len(found) == len({r[:2] for r in rows})
    for (_, text), sections in found.items():
        text = text or ""
        owners, at = byte_owners(text), 0
        expected = np.zeros(len(text.split("\n")))
        for token in encoding.encode_ordinary(text):
            n = len(encoding.decode_single_token_bytes(token))
            own = owners[at:at + n]
            at += n
            if rule == "share":
                np.add.at(expected, own, 1 / n)
            else:
                expected[own[0 if rule == "first" else -1]] += 1
        assert [sections[i].tokens for i in range(len(expected))] == pytest.approx(expected.tolist())
        assert "".join(text[sections[i].start:sections[i].end] for i in range(len(expected))) == text


def test_sections_of_any_lengths(spark, encoding):
    docs = documents(spark, [(1, "title words then the body", "en", "a", 0), (2, "x", "en", "a", 0)])
    fields = F.when(F.col("doc_id") == 1, F.array(F.lit(12), F.lit(100)))
    out = section_tokens(docs, RANKS, fields).select("doc.doc_id", "section", "tokens").orderBy("doc_id", "section").collect()
    assert [r.section for r in out] == [0, 1, None]
    assert out[0].tokens + out[1].tokens == len(encoding.encode_ordinary("title words then the body"))


def test_no_documents(spark):
    assert section_tokens(documents(spark, []), RANKS, line_lengths(F.col("text"))).count() == 0
