"""Mix sources to target weights by hash thresholds.

Every document has a fixed place in [0, 2^48) from a hash.  A source that must
give half of its words takes the documents below the place where half of its
words lie.  That place comes from a histogram of words by source and leading
hash bits; only the bucket in which the budget ends is looked at again, by the
next bits.  So nothing is sorted, and a larger budget only adds documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.running_sums import sums_before
from costlens.llm.scratch import stored
from costlens.llm.text_counts import word_count

PLACE_BITS = 48
LEVEL_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """``(mix_source, source_size, target)`` from ``(source, source_size)``.

    Sources in code point order (null last) take the weights in turn, repeating,
    and share the sum of all sizes.  A target stops at ``max_copies`` times its
    source's size; the excess goes to the others by weight until none is above.

    With sources in order of size per weight, those below some point are full
    and the rest share what is left in proportion: running sums find the point.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    named = sums_before(sizes.select("source", "source_size"), [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    ranked = named.withColumn("weight", F.get(listed, F.col("place") % len(weights))).withColumn(
        "full", F.col("source_size") * max_copies).withColumn("room", F.col("full") / F.col("weight"))
    ranked = sums_before(ranked, [F.col("room").asc(), F.col("source").asc_nulls_last()],
                         {"full_before": F.col("full"), "weight_before": F.col("weight")})
    ranked = stored(ranked, "mix-sources")
    total = ranked.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    level = (F.lit(total["size"]) - F.col("full_before")) / (F.lit(total["weight"]) - F.col("weight_before"))
    # The level of the first source that isn't full holds for all after it.
    order = F.struct("room", F.col("source").isNull().alias("none"), "source")
    shared = ranked.withColumn("level", level).filter("room >= level").agg(F.min_by("level", order)).first()[0]
    return ranked.select(F.col("source").alias("mix_source"), "source_size", F.least(
        F.col("full").cast("double"), F.coalesce(F.lit(shared).cast("double") * F.col("weight"), F.col("full"))).alias("target"))


def _boundary(words: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(mix_source, threshold)``: documents placed below it hold the budget.

    ``budgets`` has ``mix_source`` and ``budget``.  Each level narrows the one
    bucket per source in which the budget ends, until the last bit.
    """
    state = budgets.select("mix_source", "budget", F.lit(0).cast("long").alias("start"))
    for shift in range(PLACE_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = words.join(state, F.col("source").eqNullSafe(F.col("mix_source"))).filter(
            F.shiftright("place", shift + LEVEL_BITS) == F.shiftright("start", shift + LEVEL_BITS))
        buckets = inside.groupBy("mix_source", "budget", F.shiftright("place", shift).alias("bucket")).agg(
            F.sum("size").alias("size"))
        upto = Window.partitionBy("mix_source").orderBy("bucket")
        passed = buckets.withColumn("sum", F.sum("size").over(upto)).filter("sum > budget")
        ends = passed.groupBy(F.col("mix_source").alias("end_source")).agg(
            F.min(F.struct("bucket", (F.col("sum") - F.col("size")).alias("below"), "size")).alias("end"))
        state = stored(state.join(ends, F.col("mix_source").eqNullSafe(F.col("end_source"))).select(
            "mix_source", (F.col("budget") - F.col("end.below")).alias("budget"),
            F.shiftleft("end.bucket", shift).alias("start"), F.col("end.size").alias("last")), "mix-boundary")
    # The place that straddles the budget is taken if that comes nearer.
    return state.select("mix_source", F.when(F.col("budget") * 2 >= F.col("last"), F.col("start") + 1)
                        .otherwise(F.col("start")).alias("threshold"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, seed: int = 17,
        returning: Sequence[str] | None = None) -> DataFrame:
    """How many copies of each document a mix with the given source weights takes.

    Returns ``doc`` (the input row), ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (0 to ``max_copies``).  Whole passes over a source
    give every document one copy each, and the documents below the source's
    threshold one more, so a source misses its target by at most half a
    document.  Texts without a word have size 0.  A null source is a source of
    its own.  The place comes from key and text alone: reruns agree, and rows
    alike in both are taken or left together.
    """
    rows = docs.select(doc_struct(docs, returning), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 64 - PLACE_BITS).alias("place"))
    words = stored(rows.select("source", "size", "place"), "mix-words")
    sizes = words.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_copies), "mix-targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("passes", passes).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size"))
    thresholds = _boundary(words, budgets).withColumnRenamed("mix_source", "cut_source")
    plan = stored(budgets.join(thresholds, F.col("mix_source").eqNullSafe(F.col("cut_source")), "left")
                  .drop("cut_source", "budget"), "mix-plan")
    extra = (F.col("place") < F.coalesce("threshold", F.lit(0))).cast("long")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc", "size", "source_size", "target",
        F.least(F.col("passes") + extra, F.lit(max_copies)).cast("long").alias("copies"))


def taken(mixed: DataFrame) -> Column:
    return mixed["size"] * mixed["copies"]
