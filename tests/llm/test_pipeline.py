import corpus_pipeline
from tests.llm.rows import EXTRA, documents, odd_documents, prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_the_layout_and_their_decisions_hold(spark):
    mail = "write to jo@corp.example now "  # made-up address
    rows = odd_documents() + [(1000 + i, mail + prose(i + 500, 120, 5000), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(2000 + i, rows[-1][1], "en", "s1", 0) for i in range(20)]
    docs = documents(spark, rows)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), f"test-{name}")
        assert docs.columns == [*COLUMNS, *EXTRA]
        kept[name] = docs.collect()
    assert min(len((r.text or "").split()) for r in kept["quality_rules"]) >= 50
    assert len([r for r in kept["near_duplicates"] if r.doc_id >= 1059]) == 1
    assert len(kept["personal_data"]) == len(kept["near_duplicates"])
    assert all("@" not in r.text and r.n_chars == len(r.text) for r in kept["personal_data"] if r.doc_id >= 1000)
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert sum(r.length for r in packed.filter("start = 0").collect()) > 0
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in kept["source_mix"]}


def test_an_empty_table_stays_empty(spark):
    docs = documents(spark, [], extra=False)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == COLUMNS
        docs = corpus_pipeline.stored(stage(spark, docs, ""), f"test-empty-{name}")
        assert docs.count() == 0


def test_null_and_wordless_texts_pass_the_later_stages(spark):
    rows = [(1, None, None, None, None), (2, "", "en", None, 0), (3, "one two", "en", "a", 7), (3, "one two", "en", "a", 7)]
    clean = corpus_pipeline.remove_personal_data(spark, documents(spark, rows, extra=False), "")
    assert sorted((r.doc_id, r.text, r.n_chars) for r in clean.collect() if r.doc_id > 1) == [(2, "", 0), (3, "one two", 7), (3, "one two", 7)]
    assert [r.text for r in clean.filter("doc_id = 1").collect()] == [None]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows, extra=False), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, rows, extra=False), "")
    assert sorted((r.doc_id, r.length > 1) for r in packed.collect()) == [(1, False), (2, False), (3, True), (3, True)]
