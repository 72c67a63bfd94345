import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from costlens.llm.packing import best_fit, pack, tokenized_pieces
from tests.llm.rows import documents, odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up to sit on the seams of the tokenizer: contractions, signs, marks, special tokens.
TRICKY = [
    "It's, don't; WE'LL!! (x)...'s", "a.b,c d-e_f 'quoted' \"x\"", "J̌ H̱ é Å ſ İIı", "x<|endoftext|>y <|ENDOFTEXT|> <|",
    "tab\tnl\nvt\x0bff\x0ccr\r end", "3.14 1,000,000 ½٤", "café.'s naïve’s ….", "ΣΣ οΣ.", "你好，世界。 한국어 x", "≮ a≮",
]


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = odd_documents() + [(1000 + i, t, "en", "t", 0) for i, t in enumerate(TRICKY)]
    got = tokenized_pieces(documents(spark, rows), VOCABULARY, capacity=512).select("doc.doc_id", "doc.text", "piece", "start", "length", "ids").collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    by_doc = {}
    for r in got:
        by_doc.setdefault((r.doc_id, r.text), []).append(r)
    assert len(by_doc) == len({r[:2] for r in rows})
    for (doc_id, text), pieces in by_doc.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(r[:2] == (doc_id, text) for r in rows)
        assert len(pieces) == copies * math.ceil(len(ids) / 512)
        for p in pieces:
            assert np.frombuffer(p.ids, "<u4").tolist() == ids[p.start:p.start + 512]
            assert p.start == p.piece * 512 and p.length == len(p.ids) // 4


def check_places(rows, capacity):
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in bins.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    return len(bins)


@pytest.mark.parametrize("per_partition", [50, 1 << 16])
def test_sequences_are_gapless_and_few(spark, per_partition):
    rng = np.random.default_rng(2)
    lengths = np.minimum(rng.lognormal(5, 1.2, 3000).astype(int) + 1, 1000).tolist() + [1000, 1000, 1, 1]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    out = pack(df, capacity=1000, items_per_partition=per_partition, slack=0).select("doc.length", "sequence_id", "offset").collect()
    assert len(out) == len(lengths)
    assert check_places(out, 1000) <= math.ceil(sum(lengths) / 1000) * 1.02


def test_items_that_never_fit_together_end_the_rounds(spark):
    df = spark.createDataFrame([(600,)] * 300, "length long")
    out = pack(df, capacity=1000, items_per_partition=20).select("doc.length", "sequence_id", "offset").collect()
    assert check_places(out, 1000) == 300


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets = best_fit(np.array([7, 6, 4, 3, 10]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 4] and offsets.tolist() == [0, 0, 6, 7, 0]


def test_no_documents(spark):
    assert pack(tokenized_pieces(documents(spark, []), VOCABULARY)).count() == 0


def test_without_a_least_gain_rounds_go_on_until_nothing_merges(spark):
    # Halves of a sequence and a little more: only the few short pieces ever merge.
    rows = [(i, 2100 if i % 50 else 100) for i in range(2000)]
    pieces = spark.createDataFrame(rows, "id int, length int")
    count = lambda **options: pack(pieces, items_per_partition=100, **options).select("sequence_id").distinct().count()
    assert count(least_gain=0) <= count(least_gain=0.5)
    assert count(least_gain=0) == 1960
