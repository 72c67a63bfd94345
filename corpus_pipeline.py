"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, root)`` that works on every
document the stage before it kept.  All but the last return the columns of the
documents table, further columns included, whatever their names.  :func:`run`
writes each stage's result and reads it back, so a lost executor costs one
stage's tasks at most.

An empty table passes through every stage as an empty table.  Nulls in other
columns than the text are kept; what each stage does with odd texts, ties and
repeated rows stands with it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.disclosure import sanitise
from costlens.llm.host_quality import host_quality
from costlens.llm.mixing import mix
from costlens.llm.packing import pack, tokenized_pieces
from costlens.llm.personal_spans import redact
from costlens.llm.queries import read_table
from costlens.llm.scratch import stored
from costlens.llm.simhash import near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a failing source.

    Null, empty and wordless texts are too short and go.  Repeated rows are
    judged alike.  Documents without a source share one.
    """
    return host_quality(docs).filter("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: one with the least ``doc_id``.

    Of rows that repeat that ``doc_id`` a single one stays.  Null and wordless
    texts are one group; a null ``doc_id`` counts as larger than all others.
    """
    return near_duplicates(docs).filter(F.col("first")).select("doc.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind.

    Every row stays.  A null text stays null, equal texts stay equal, and
    ``n_chars`` is renewed where a text changed.
    """
    found = sanitise(docs).withColumn("clean", redact(F.col("doc.text"), F.col("spans")))
    length = F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(F.col("doc.n_chars"))
    return found.select(F.col("doc").withField("text", F.col("clean")).withField("n_chars", length).alias("doc")).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their shares.

    Rows alike in ``doc_id`` and text are taken or left together.  Texts without
    a word have no size and count for no share.  Documents without a source are
    a source of their own.
    """
    return mix(docs).select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 4096 tokens.

    A null or empty text is a single end mark.  Longer documents than a sequence
    are cut; repeated rows are placed one by one.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer, returning=["doc_id"])
    packed = pack(pieces.select("doc.doc_id", "piece", "start", "length", "ids"))
    return packed.select("doc.*", "sequence_id", "offset")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
