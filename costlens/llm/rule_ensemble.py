"""Text quality by a sparse ensemble of rules.

Shallow trees over text statistics suggest the rules: every path from a root is
a conjunction of comparisons.  A lasso logistic regression on the rules keeps
the few that matter and weighs them, and what is left compiles into one Spark
column expression, so scoring needs neither models nor Python.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored
from costlens.llm.text_counts import with_text_counts

TRAINING_ROWS = 200_000   # about as many labelled rows are used at most, taken by a hash of their keys
N_TREES, DEPTH = 30, 3
PENALTY = 0.001

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rules:
    """Weighted conjunctions: ``(weight, ((statistic, above, threshold), ...))``."""

    intercept: float
    weighted: tuple[tuple[float, tuple[tuple[str, bool, float], ...]], ...] = ()

    def score(self) -> Column:
        """Probability of label 1, over columns named like the statistics."""
        total = F.lit(self.intercept)
        for weight, rule in self.weighted:
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    tests = [F.col(name) > value if above else F.col(name) <= value for name, above, value in rule]
    out = tests[0]
    for test in tests[1:]:
        out = out & test
    return out


def statistics() -> dict[str, Column]:
    """Statistics of a text, over its column ``text`` and the counts of ``with_text_counts``."""
    without = lambda drop: F.length("text") - F.length(F.translate("text", drop, ""))
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "words_per_line": F.col("n_words") / lines,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
        "symbols": F.col("n_symbols") / chars,
        "capitals": without(_CAPITALS) / chars,
        "digits": without("0123456789") / chars,
        "stops": without(".?") / words,
        "exclamations": without("!") / words,
        "commas": without(",;:") / words,
        "markup": without("{}[]()=_/\\@~^") / chars,
    }


def tree_rules(tree: str, names: Sequence[str]) -> set[tuple[tuple[str, bool, float], ...]]:
    """All paths from the root of a tree, given as its ``toDebugString``.

    Repeated tests of one statistic on the same side shrink to the strictest.
    """
    rules, path = set(), []
    for depth, feature, sign, value in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree, re.M):
        path[len(depth) - 2:] = [(names[int(feature)], sign == ">", float(value))]
        strictest: dict[tuple[str, bool], float] = {}
        for name, above, limit in path:
            known = strictest.get((name, above), limit)
            strictest[name, above] = max(known, limit) if above else min(known, limit)
        rules.add(tuple(sorted((name, above, limit) for (name, above), limit in strictest.items())))
    return rules


def fit_rules(examples: DataFrame, names: Sequence[str], label: str = "label", seed: int = 3) -> Rules:
    """Learn rules over the statistics ``names`` from rows labelled 0 or 1.

    Without rows of both labels there is nothing to tell apart: the score is
    then the same for every text, the smoothed share of label 1.
    """
    seen = {r[0]: r[1] for r in examples.groupBy(F.col(label).cast("int")).count().collect()}
    if not (seen.get(0) and seen.get(1)):
        ones, zeros = seen.get(1, 0), seen.get(0, 0)
        return Rules(float(log((ones + 1) / (zeros + 1))))
    rows = examples.select(F.col(label).cast("double").alias("label"), *names)
    forest = RandomForestClassifier(numTrees=N_TREES, maxDepth=DEPTH, seed=seed, bootstrap=False, featureSubsetStrategy="onethird").fit(
        rows.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, names) for tree in forest.trees)))
    binary = rows.select("label", array_to_vector(F.array(*[F.when(holds(r), 1.0).otherwise(0.0) for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, tol=1e-4).fit(binary)
    weighted = tuple((float(w), rule) for w, rule in zip(lasso.coefficients.toArray(), rules) if w)
    return Rules(float(lasso.intercept), weighted)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text", key: str = "doc_id",
                   label: str = "quality", accept_at: float = 0.7, max_rows: int = TRAINING_ROWS,
                   returning: Sequence[str] | None = None) -> DataFrame:
    """Score every document by rules learned from the labelled ones.

    Returns ``doc`` (the input row), ``score`` (0 to 1, higher where label 1 is
    likelier) and ``predicted`` (1 from ``accept_at`` on).  ``labels`` has the
    columns ``key`` and ``label`` (0 or 1; null: not labelled); only rows where
    ``learn_from`` holds, a condition on the key, are learned from, of them a
    share that keeps about ``max_rows``.  Only the text decides on a score.

    A null text counts as empty, and empty texts are scored like any other.
    Repeated rows and copies of a text score alike; a key labelled twice counts
    twice, and a null key has no label.
    """
    rows = docs.select(doc_struct(docs, returning), F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    measures = statistics()
    rows = stored(with_text_counts(rows, "text").select("doc", "key", *[c.alias(n) for n, c in measures.items()]), "text-statistics")
    known = labels.filter(learn_from & F.col(label).isin(0, 1)).select(F.col(key).alias("labelled"), F.col(label).alias("label"))
    share = int(min(1.0, max_rows / max(known.count(), 1)) * 1_000_000)
    known = known.filter(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < share)
    examples = stored(rows.join(known, F.col("key") == F.col("labelled")).select("label", *measures), "rule-examples")
    score = fit_rules(examples, list(measures)).score()
    return rows.select("doc", score.alias("score")).withColumn("predicted", (F.col("score") >= accept_at).cast("int"))
