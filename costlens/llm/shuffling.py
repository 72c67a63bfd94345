"""Two-pass external shuffle into shards.

The first pass scatters documents by seeded hashes into buckets that fit a
task's memory; the second shuffles each bucket (Fisher-Yates) and writes it.
A shard is a run of whole buckets, so its size has no limit, and a reader that
follows bucket and place sees a uniform order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored

BUCKET_BYTES = 32 << 20


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) and 8 more for its key."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard that draws the highest hash for this key.

    Key and shard count alone decide, and a further shard takes keys only into
    itself: each other shard's draw stays as it was.
    """
    draws = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)), lambda s: F.struct(
        F.xxhash64(F.lit(seed), key, s).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def write_shuffled(docs: DataFrame, path: str, text: str = "text", key: str = "doc_id", n_shards: int = 24,
                   seed: int = 11, bucket_bytes: int = BUCKET_BYTES, returning: Sequence[str] | None = None) -> DataFrame:
    """Write ``docs`` to ``path`` as shuffled shards and return them as a table.

    Files lie under ``shard=<s>/bucket=<b>/`` with the columns ``doc`` (the
    input row) and ``place`` (0 upwards in the bucket, the order of the file).

    Each shard gets as many buckets as its bytes need, and a row's bucket also
    depends on the row, so a key or text that a third of the rows share is
    spread over many buckets of its one shard.  The order inside a bucket comes
    from the seed and the rows, not from their arrival.  ``docs`` should list
    its rows in a repeatable order, as a table does.  Null keys share a shard.
    """
    rows = docs.select(doc_struct(docs, returning), shard_of(F.col(key), n_shards, seed).alias("shard"),
                       text_bytes(F.col(text)).alias("bytes"),
                       F.xxhash64(F.lit(seed + 1), key, text, F.monotonically_increasing_id()).alias("ticket"))
    sizes = {r.shard: r.bytes for r in rows.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    buckets = [sizes.get(s, 0) // bucket_bytes + 1 for s in range(n_shards)]
    rows = rows.drop("bytes").withColumn("bucket", F.pmod("ticket", F.get(F.array(*map(F.lit, buckets)), F.col("shard"))))
    schema = rows.drop("ticket").withColumn("place", F.lit(0).cast("long")).schema

    def shuffled(bucket: tuple, table: pa.Table) -> pa.Table:
        arrival_free = np.argsort(table["ticket"].to_numpy(), kind="stable")
        rng = np.random.default_rng([seed, *(x.as_py() for x in bucket)])
        order = arrival_free[rng.permutation(len(arrival_free))]
        return table.drop_columns("ticket").take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    # As many tasks as buckets, so that a task's share doesn't grow with the corpus.
    (rows.repartition(sum(buckets), "shard", "bucket").groupBy("shard", "bucket").applyInArrow(shuffled, schema)
     .sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard", "bucket").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Written rows as ``doc``, ``shard`` and ``slot``, the row's place in its shard."""
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")), "bucket-starts")
    return rows.join(starts, ["shard", "bucket"]).select("doc", "shard", (F.col("start") + F.col("place")).alias("slot"))
