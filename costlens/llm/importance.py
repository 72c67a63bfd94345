"""Importance resampling towards a target distribution.

Documents whose word n-grams are more usual in the target texts than in the
corpus are drawn more often.  Hashed n-gram counts of both give each bucket a
gain, a document's weight is the mean gain of its features, and adding Gumbel
noise to the weights turns taking the highest scores into a draw without
replacement.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.hashed_ngrams import N_BUCKETS, hashed_ngrams
from costlens.llm.radix_order import with_rank
from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored


def bucket_counts(features: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many of all features fall into each bucket.

    Every task adds up its own rows first, so ``n_buckets`` rows a task are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), "<u4"), minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(held, pa.int32()), "n": pa.array(total[held], pa.int64())})

    sums = features.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(n_buckets, np.int64)
    for row in sums.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, target over source."""
    n, all_source, all_target = len(source), float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((float(target[b]) + 1) * all_source / ((float(source[b]) + 1) * all_target)))
                     for b in range(n)], np.int64)


def resample(docs: DataFrame, target: DataFrame, text: str = "text", key: str = "doc_id", target_text: str = "text",
             percent: int = 25, min_words: int = 20, seed: int = 7, returning: Sequence[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, likelier ones first.

    Returns for every document ``doc`` (the input row), ``n_features``,
    ``weight`` (mean gain of its features, rounded down; 0 without any),
    ``score`` (weight plus Gumbel noise that seed and key decide) and ``rank``:
    1, 2, 3, ... by falling score, ties to the smaller key, null if not drawn.
    Null and empty texts have no features and are never drawn.  Null keys draw
    like an empty key and come after equal scores.  Repeated rows score alike
    and count each time.  An empty target makes no feature likelier by its text.
    """
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sums = [int(gains[np.frombuffer(b.as_buffer(), "<u4")].sum()) // max(len(b.as_buffer()) // 4, 1) for b in column]
            yield pa.array(sums, pa.int64())

    rows = docs.select(doc_struct(docs, returning), F.col(key).cast("long").alias("key"), hashed_ngrams(F.col(text)).alias("found"))
    rows = stored(rows.select("doc", "key", "found.*", F.monotonically_increasing_id().alias("row")), "ngram-buckets")
    wanted = target.select(hashed_ngrams(F.col(target_text)).alias("found")).select("found.*")
    gains = bucket_gains(bucket_counts(rows), bucket_counts(wanted))

    drawn_by = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn_by, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = rows.select("doc", "key", "row", "n_words", (F.octet_length("buckets") / 4).cast("long").alias("n_features"),
                         F.arrow_udf(weigh, "long")("buckets").alias("weight"))
    scored = stored(scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "importance-scores")

    eligible = scored.filter(F.col("n_words") >= min_words)
    n_drawn = percent * eligible.count() // 100
    ranked = with_rank(eligible.select((-F.col("score")).alias("falling"), "key", F.col("row").alias("ranked_row")), ["falling", "key"])
    ranked = ranked.filter(F.col("rank") <= n_drawn).select("ranked_row", "rank")
    return scored.join(ranked, F.col("row") == F.col("ranked_row"), "left").select("doc", "n_features", "weight", "score", "rank")
