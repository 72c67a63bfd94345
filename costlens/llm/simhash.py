"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints at most ``d`` bits apart meet in the middle: some value lies
within ``d / 2`` bits of both.  So each fingerprint emits every value within
``d / 2`` bits, values are shuffled, and all fingerprints that share one are
within ``d`` bits of each other: linking each to the least of them loses no
connection and makes no pair of its own for each two members.

Only fingerprints with a partner in reach emit their ball.  Those are found
with the same idea on parts of fingerprints: of two within ``d`` bits, one half
is within ``d / 2`` bits, and its much smaller ball finds the candidates, whose
full distance is then checked.  Where there are so many fingerprints that halves
would often meet by chance, each part leaves out only a third of the bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored
from costlens.operators.components import components

SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of one text; 0 for one without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), last[at:at + _CHUNK].tolist())
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(last), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int) -> Column:
    """SimHash of a text over runs of ``shingle`` words, A-Z lower-cased."""

    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text)


def ball(bits: int, radius: int) -> Column:
    """Masks that flip up to ``radius`` of the lowest ``bits`` bits."""
    masks = [sum(1 << b for b in flips) for r in range(radius + 1) for flips in itertools.combinations(range(bits), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.expr("array(" + ",".join(f"{m}L" if m > -(1 << 63) else "(-9223372036854775807L - 1L)" for m in signed) + ")")


def _part(cuts: int, max_distance: int) -> tuple[int, int]:
    """Bits in a part that leaves out one of ``cuts`` cuts, and its ball's radius.

    Of two fingerprints within reach, some cut holds at least its share of the
    differing bits; the part without it differs in the others at most.
    """
    return 64 - -(-64 // cuts), -(-(max_distance - -(-max_distance // cuts)) // 2)


def cuts_for(n: int, max_distance: int) -> int:
    """Least number of cuts with which a ball value meets about one of ``n`` fingerprints by chance, or fewer."""
    for cuts in range(2, 64):
        bits, radius = _part(cuts, max_distance)
        if n * sum(math.comb(bits, r) for r in range(radius + 1)) <= 1 << bits:
            return cuts
    return 64


def links(fingerprints: DataFrame, max_distance: int, cuts: int | None = None) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``fp`` within ``max_distance`` bits.

    ``fingerprints`` holds distinct values.  Two values in reach of each other
    get connected, directly or through the least value in reach of both.
    ``cuts`` changes the cost alone; by default the number of values sets it.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    cuts = cuts or cuts_for(fingerprints.count(), max_distance)
    bits, radius = _part(cuts, max_distance)
    turned = lambda by: F.shiftrightunsigned("fp", by).bitwiseOR(F.shiftleft("fp", 64 - by))
    parts = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), turned(side * 64 // cuts).bitwiseAND((1 << bits) - 1).alias("part"))
                                for side in range(cuts)]))
    probes = (fingerprints.select("fp", parts.alias("p")).select("fp", "p.side", "p.part", F.explode(ball(bits, radius)).alias("mask"))
              .select("fp", "side", F.col("part").bitwiseXOR(F.col("mask")).alias("near")))
    other = probes.toDF("other", "other_side", "other_near")
    # The planner takes the balls for as small as the fingerprints they came from: no broadcast.
    paired = probes.hint("merge").join(
        other,
        (F.col("near") == F.col("other_near")) & (F.col("side") == F.col("other_side")) & (F.col("fp") != F.col("other"))
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_distance),
        "left_semi").select("fp").distinct()
    paired = stored(paired, "simhash-paired")
    emitted = paired.repartition("fp").select("fp", F.explode(ball(64, max_distance // 2)).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("value"))
    least = F.min("fp").over(Window.partitionBy("value"))
    return (emitted.select(F.col("fp").alias("a"), least.alias("b")).filter("a <> b").distinct()
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                    shingle: int = 4, max_distance: int = 4,
                    returning: Sequence[str] | None = None) -> DataFrame:
    """Group documents whose SimHash fingerprints link up within ``max_distance`` bits.

    Returns ``doc`` (the input row), ``fingerprint``, ``component_id`` (least
    ``key`` reachable, itself included) and ``first``: true for exactly one row
    of each group, one with the least key.  Texts without a word (null, empty)
    have fingerprint 0 and are linked like any other.  Null keys count as
    larger than all others; a group with no other key has a null
    ``component_id``.  Repeated rows fall into one group.
    """
    rows = docs.select(doc_struct(docs, returning), F.col(key).alias("key"), simhash(F.col(text), shingle).alias("fp"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    order = F.struct(F.col("key").isNull().alias("none"), F.col("key").alias("key"), F.col("row").alias("row"))
    nodes = stored(rows.groupBy("fp").agg(F.min(order).alias("head")), "fingerprint-heads")
    roots = components(links(nodes.select("fp"), max_distance))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "head", F.coalesce("root", "fp").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("head").alias("group_head")).withColumnRenamed("root", "group_root")
    groups = rooted.join(heads, F.col("root") == F.col("group_root")).select(F.col("fp").alias("group_fp"), "group_head")
    groups = stored(groups, "fingerprint-groups")
    # Both sides grow with the corpus, so both are shuffled.  The narrow one, with
    # one row per fingerprint, is hashed: the texts are never sorted or spilled.
    return rows.join(groups.hint("shuffle_hash"), F.col("fp") == F.col("group_fp")).select(
        "doc", F.col("fp").alias("fingerprint"), F.col("group_head.key").alias("component_id"),
        (F.col("row") == F.col("group_head.row")).alias("first"))
