import random

import pytest
from pyspark.sql import functions as F

from costlens.llm.rule_ensemble import holds, quality_scores, tree_rules
from tests.llm.rows import documents, odd_documents, prose


def junk(i):
    """Made-up bad texts: symbols on every word, shouting, or one word over and over."""
    words = prose(i, 30 + i % 40).split()
    return " ".join([w + "&&%" for w in words] if i % 3 == 0 else [w.upper() + "!!" for w in words] if i % 3 == 1 else words[:1] * 60)


def labelled(n):
    rng = random.Random(5)
    rows = [(i, junk(i) if rng.random() < 0.3 else f"{prose(i, 20 + i % 90)}.", "en", "a", 0) for i in range(n)]
    return rows, [(i, int(text.endswith(".") and "%" not in text)) for i, text, *_ in rows]


@pytest.fixture(scope="module")
def scored(spark):
    rows, labels = labelled(600)
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    odd = [(None if r[0] is None else 10_000 + r[0], *r[1:]) for r in odd_documents()]
    df = quality_scores(documents(spark, rows + odd), marks, F.col("doc_id") % 4 != 2)
    return dict(labels), [(r.doc.doc_id, r.doc.text, r.score, r.predicted) for r in df.collect()], len(rows + odd)


def test_labels_held_out_are_predicted(scored):
    labels, got, _ = scored
    held = [(labels[i], predicted) for i, _, _, predicted in got if i is not None and i < 10_000 and i % 4 == 2]
    assert len(held) == 150 and sum(a == b for a, b in held) >= 0.95 * len(held)


def test_every_row_has_a_score_and_equal_texts_score_alike(scored):
    _, got, n = scored
    assert len(got) == n and all(0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in got)
    by_text = {}
    for _, text, score, _ in got:
        assert by_text.setdefault(text or "", score) == score


def test_without_both_labels_all_score_the_same(spark):
    docs, labels = documents(spark, labelled(20)[0]), "doc_id long, quality int"
    score = lambda rows: {round(r.score, 9) for r in quality_scores(docs, spark.createDataFrame(rows, labels), F.lit(True)).collect()}
    assert score([]) == {0.5} and score([(i, 1) for i in range(8)] + [(9, None)]) == {0.9}
    assert quality_scores(documents(spark, []), spark.createDataFrame([], labels), F.lit(True)).count() == 0


def test_rules_are_the_paths_of_a_tree(spark):
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=2
  If (feature 0 <= 0.5)
   Predict: 0.0
  Else (feature 0 > 0.5)
   If (feature 0 <= 2.0E-3)
    Predict: 1.0
   Else (feature 0 > 2.0E-3)
    Predict: 0.0
"""
    low, high = (("a", False, 0.5),), (("a", True, 0.5),)
    assert tree_rules(tree, ["a", "b"]) == {low, high, (("a", False, 0.002), ("a", True, 0.5))}
    df = spark.createDataFrame([(0.4,), (0.6,)], "a double")
    assert [r[0] for r in df.select(holds(high)).collect()] == [False, True]
