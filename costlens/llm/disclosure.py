"""Information-theoretic sanitisation of personal data.

Removing an address or a number is not enough if the words around it give its
owner away.  Over the whole corpus, each term's co-occurrence with each
protected entity (a found address or number) tells how much of the entity's
information the term discloses: their pointwise mutual information over the
information of the entity itself, 1 when the term never appears without it.
Terms above one threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.personal_spans import matches, personal_spans
from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored


@dataclass(frozen=True)
class Disclosure:
    """Thresholds of the share of an entity's information that a term gives away.

    An entity in a single text meets every rare word of that text, and of two
    texts about one subject the same words: what gives it away can't be told
    from chance.  So terms are judged for entities in ``min_texts`` texts or
    more.  Of rarer entities only the addresses and numbers themselves go.
    An address that stands in a large share of all texts meets many a rare word
    by accident; a term counts only if fewer than ``by_chance`` of all terms
    would be expected to meet the entity as often without any bond.
    """

    generalise_at: float = 0.93
    remove_at: float = 0.98
    min_texts: int = 3         # texts in which term and entity must meet
    by_chance: float = 0.01    # terms that may meet an entity so often by accident


def terms(text: Column) -> Column:
    """Lower-cased runs of letters and digits, each once."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def disclosing_terms(docs: DataFrame, text: str = "text", limits: Disclosure = Disclosure()) -> DataFrame:
    """``(text_key, removed, generalised)``: the disclosing terms in each text that has any.

    Copies of a text count once.  A term meets an entity wherever both stand in
    one text.  Terms are counted for each set of entities found together, not
    for each entity, and go on only with those entities of the set that they
    could give away, being rare enough themselves.  Only terms that met an
    entity often enough are looked for in the rest of the corpus.
    """
    texts = docs.select(F.col(text).alias("text")).filter("text IS NOT NULL")
    names = F.array_distinct(F.transform(personal_spans(F.col("text")), lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    # A generator keeps the search from being repeated for the filter.
    holding = texts.select("text", F.inline(F.array(F.struct(names.alias("names"))))).filter(F.size("names") > 0)
    holding = stored(holding.select(_text_key(F.col("text")).alias("text_key"), "names", terms(F.col("text")).alias("terms")).distinct(),
                     "entity-texts")
    mentions = holding.select("text_key", F.explode("names").alias("name"))
    # Entities found in exactly the same texts are given away alike and count as
    # one, so a list of addresses that has copies doesn't pair each with each term.
    mark = lambda seed: F.bit_xor(F.xxhash64("text_key", F.lit(seed)))
    entities = mentions.groupBy(F.col("name").alias("named")).agg(
        F.struct(F.count(F.lit(1)).alias("texts"), mark(1).alias("mark"), mark(2).alias("other_mark")).alias("entity")).filter(
        F.col("entity.texts") >= limits.min_texts)
    found_in = mentions.join(entities, F.col("name") == F.col("named")).groupBy(F.col("text_key").alias("met_in")).agg(
        F.sort_array(F.collect_set("entity")).alias("entities"))
    together = F.struct(F.xxhash64("entities").alias("hash"), F.xxhash64(F.lit(1), "entities").alias("other_hash"))
    company = stored(holding.join(found_in, F.col("text_key") == F.col("met_in")).select(together.alias("set"), "entities", "terms"),
                     "entity-sets")
    # Texts that hold any entity and the term are a lower bound of the texts
    # that use it: enough to rule out most terms before reading the corpus again.
    near = stored(holding.select(F.explode("terms").alias("met")).groupBy("met").agg(F.count(F.lit(1)).alias("term_texts")), "near-terms")
    n_texts, n_terms = max(texts.count(), 2), max(near.count(), 1)
    counted = company.select("set", F.explode("terms").alias("term")).groupBy("set", "term").agg(F.count(F.lit(1)).alias("in_set"))
    counted = counted.join(near.filter(F.col("term_texts") >= limits.min_texts), F.col("term") == F.col("met"))
    sets = company.groupBy(F.col("set").alias("of_set")).agg(F.any_value("entities").alias("entities"))
    open_to = F.filter("entities", lambda e: _share_told(
        n_texts, e["texts"], F.least(e["texts"], F.col("term_texts"))) >= limits.generalise_at)
    pairs = (counted.join(sets, F.col("set") == F.col("of_set")).select("term", "term_texts", "in_set", F.explode(open_to).alias("entity"))
             .groupBy("entity", "term", "term_texts").agg(F.sum("in_set").alias("both"))
             .select("term", "term_texts", "both", F.col("entity.texts").alias("entity_texts")))
    told_much = _share_told(n_texts, F.col("entity_texts"), F.col("both")) >= limits.generalise_at
    no_accident = F.col("both") * _information(n_texts, F.col("entity_texts")) >= math.log(n_terms / limits.by_chance)
    pairs = stored(pairs.filter((F.col("both") >= limits.min_texts) & told_much & no_accident)
                   .select("term", "both", "entity_texts").distinct(), "entity-pairs")
    wanted = stored(pairs.select(F.col("term").alias("wanted")).distinct(), "wanted-terms")
    uses = (texts.select(_text_key(F.col("text")).alias("text_key"), F.explode(terms(F.col("text"))).alias("term"))
            .join(wanted, F.col("term") == F.col("wanted"), "left_semi").distinct())
    uses = stored(uses, "term-uses")
    spread = uses.groupBy(F.col("term").alias("used")).agg(F.count(F.lit(1)).alias("term_texts"))
    told = stored(pairs.join(spread, F.col("term") == F.col("used")).groupBy(F.col("term").alias("told"))
                  .agg(F.max(_share_told(n_texts, F.col("entity_texts"), F.col("both"))).alias("share")).filter(F.col("share") >= limits.generalise_at), "disclosing-terms")
    gone = F.col("share") >= limits.remove_at
    return uses.join(told, F.col("term") == F.col("told")).groupBy("text_key").agg(
        F.collect_set(F.when(gone, F.col("term"))).alias("removed"),
        F.collect_set(F.when(~gone, F.col("term"))).alias("generalised"))


def _information(n_texts: int, entity_texts: Column) -> Column:
    """What learning that a text holds the entity is worth, in nats."""
    return -F.log(F.least(entity_texts / n_texts, F.lit(0.5)))


def _share_told(n_texts: int, entity_texts: Column, both: Column) -> Column:
    """Mutual information of the entity and a term in ``term_texts`` texts over the entity's information."""
    return 1 + F.log(F.least(both / F.col("term_texts"), F.lit(1.0))) / _information(n_texts, entity_texts)


def _term_spans(text: Column, words: Column, kind: str) -> Column:
    """Whole-word uses of the given terms, in any case."""
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(words, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return matches(text, pattern, F.lit(kind))


def sanitise(docs: DataFrame, text: str = "text", limits: Disclosure = Disclosure(),
             returning: Sequence[str] | None = None) -> DataFrame:
    """Find what must go from every document.

    Returns ``doc`` (the input row), ``base`` (spans of addresses and numbers)
    and ``spans``: those and the disclosing terms, kinds ``general`` and
    ``removed``, that lie outside them.  A null text is empty.  Repeated texts
    get equal spans.
    """
    found = stored(disclosing_terms(docs, text, limits), "disclosing-texts")
    rows = docs.select(doc_struct(docs, returning), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("own_key", _text_key(F.col("text")))
    rows = rows.join(found, F.col("own_key") == F.col("text_key"), "left")
    rows = rows.withColumn("base", personal_spans(F.col("text")))
    # A generator keeps the search from being repeated for every later use of its result.
    rows = rows.select("doc", "text", "generalised", "removed", F.inline(F.array(F.struct("base"))))
    outside = lambda s: ~F.exists("base", lambda b: (s["start"] < b["end"]) & (b["start"] < s["end"]))
    extra = [F.when(F.size(words) > 0, F.filter(_term_spans(F.col("text"), F.col(words), kind), outside))
             .otherwise(F.array()) for words, kind in (("generalised", "general"), ("removed", "removed"))]
    return rows.select("doc", F.inline(F.array(F.struct("base", F.concat("base", *extra).alias("spans")))))
