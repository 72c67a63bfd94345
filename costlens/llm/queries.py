"""Ready-made runs of the text operators over whole input tables.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` and
returns one row per input row (or per piece, turn group or neighbour) with the
identifiers and figures a check or report needs; the operators themselves also
return the texts, spans or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.disclosure import sanitise
from costlens.llm.host_quality import host_quality
from costlens.llm.importance import resample
from costlens.llm.mixing import mix, taken
from costlens.llm.packing import pack, tokenized_pieces
from costlens.llm.personal_spans import KINDS, span_list
from costlens.llm.rule_ensemble import quality_scores
from costlens.llm.scratch import scratch_path, stored
from costlens.llm.shuffling import shard_of, text_bytes, with_slots, write_shuffled
from costlens.llm.simhash import near_duplicates
from costlens.llm.token_sections import line_lengths, section_tokens
from costlens.llm.vector_codes import vector_codes
from costlens.llm.vector_search import nearest_vectors
from costlens.llm.warc import find_entries, read_records, write_index, write_warc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether it and its source pass the quality rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return host_quality(docs, returning=["doc_id"]).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rejected", "rate_short", "rate_repetitive", "rate_symbols", "rate_dup_lines")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(docs, returning=["doc_id"]).select(
        "doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of the sources at weights 5, 2, 1."""
    mixed = mix(read_table(spark, root, "documents").select("doc_id", "text", "source"),
                returning=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken(mixed).alias("taken"), "copies")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counted = section_tokens(docs, ranks, line_lengths(F.col("text")), returning=["doc_id"])
    return counted.select("doc.doc_id", F.col("section").alias("line"), "start", "end", F.col("tokens").cast("long").alias("n_tokens"))


def shuffled_shards(spark: SparkSession, root: str, n_shards: int = 24, seed: int = 11) -> DataFrame:
    """Write all documents as shuffled shards and list where each one lies."""
    docs = read_table(spark, root, "documents")
    written = write_shuffled(docs, scratch_path(spark, "shards"), n_shards=n_shards, seed=seed)
    text = F.col("doc.text")
    return with_slots(written).select(
        "doc.doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        shard_of(F.col("doc.doc_id"), n_shards + 1, seed).alias("grown_shard"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every tokenized piece of a document in sequences of 4096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer, returning=["doc_id"])
    packed = pack(pieces.select("doc.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc.*", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and terms that would give it away."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = sanitise(docs, returning=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", *[count(k) for k in KINDS], F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the archives, and look every URL up to read its records back."""
    pages, index = read_table(spark, root, "pages"), scratch_path(spark, "warc-index")
    write_index(write_warc(pages, scratch_path(spark, "warc")), index)
    found = read_records(find_entries(spark, index, pages))
    return found.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to", "url_key")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    drawn = resample(docs, read_table(spark, root, "benchmark"), returning=["doc_id"])
    return drawn.select("doc.doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte code of every embedding, with its error and that of all embeddings of its label."""
    vectors = read_table(spark, root, "embeddings")
    coded = vector_codes(vectors, returning=["vec_id", "label"]).select("doc.*", "code", "error", "codebooks_sha256")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    index = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", index.alias("code"), "error", "label_error", "codebooks_sha256")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality_scores(docs, read_table(spark, root, "labels"), ~held_out, returning=["doc_id"])
    return scored.select("doc.doc_id", "score", "predicted").select("doc_id", held_out.alias("held_out"), "score", "predicted")
