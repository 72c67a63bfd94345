"""Pack tokenized documents into sequences of fixed length, best fit first.

Partitions of bounded size pack their pieces on their own: longest piece first,
each into the fullest sequence that still takes it.  Nearly full sequences are
done.  The others go on as single items, mixed anew over fewer partitions, and
are packed again, until one partition holds them all or nothing merges any more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored
from costlens.llm.word_tokens import WordTokenizer, slices

ITEMS_PER_PARTITION = 1 << 16


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; a bin is named by the index of its first item.

    Items are taken in the given order.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by what is left in them
    rooms = 0                                                      # bit r: some bin has r left
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        wide = rooms >> length
        if wide:
            room = length + (wide & -wide).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, i
        bins[i], offsets[i] = own, capacity - room
        by_room[room - length].append(own)
        rooms |= 1 << (room - length)
    return bins, offsets


def _pack_partition(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found)
        items, lengths = table["item"].to_numpy(), table["length"].to_numpy()
        order = np.lexsort((items, -lengths))
        items, lengths = items[order], lengths[order]
        bins, offsets = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (items, items[bins], offsets, filled[bins])], ["item", "bin", "shift", "filled"])
    return run


def pack(pieces: DataFrame, length: str = "length", capacity: int = 4096, slack: int = 8,
         items_per_partition: int = ITEMS_PER_PARTITION, least_gain: float = 0.02) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Lengths lie between 0 and ``capacity``.  A sequence with at most ``slack``
    tokens left is done.  ``sequence_id`` is any number; offsets follow each
    other without a gap from 0.  Returns ``doc`` (the input row) and the two.
    No task holds more than about ``items_per_partition`` lengths.

    While several partitions are left, rounds end once one merges less than
    ``least_gain`` of its sequences: a further round could spare no more than
    about that share.  With 0 they end when a round merges nothing.
    """
    rows = stored(pieces.select(F.struct("*").alias("doc"), F.col(length).cast("long").alias("length"),
                                F.monotonically_increasing_id().alias("row")), "pack-rows")
    places = rows.select("row", F.col("row").alias("bin"), F.lit(0).cast("long").alias("offset"))
    items = rows.select(F.col("row").alias("item"), "length")
    n, level = items.count(), 0
    while n:
        parts = -(-n // items_per_partition)
        dealt = items.repartition(parts, F.xxhash64(F.lit(level), "item"))
        merged = stored(dealt.mapInArrow(_pack_partition(capacity), "item long, bin long, shift long, filled long"), "pack-level")
        moved = merged.select("item", F.col("bin").alias("into"), "shift")
        places = places.join(moved, F.col("bin") == F.col("item"), "left").select(
            "row", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
        places = stored(places, "pack-places")
        items = merged.filter(F.col("item") == F.col("bin")).filter(F.col("filled") < capacity - slack).select(
            "item", F.col("filled").alias("length"))
        before, n, level = n, items.count(), level + 1
        if parts == 1 or n == before or n > (1 - least_gain) * before:
            break
    placed = places.toDF("placed_row", "sequence_id", "offset")
    # Three numbers a piece are hashed, so the rows with the token ids are never sorted or spilled.
    return rows.join(placed.hint("shuffle_hash"), F.col("row") == F.col("placed_row")).select("doc", "sequence_id", "offset")


def _cut(ids: np.ndarray, counts: np.ndarray, capacity: int, end_id: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Close each text's ids with ``end_id`` and cut them: the text's index of
    every piece, and the columns piece, start, length and ids."""
    ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
    counts = counts + 1
    cuts = -(-counts // capacity)
    own = np.repeat(np.arange(len(counts)), cuts)
    piece = np.arange(len(own)) - (np.cumsum(cuts) - cuts)[own]
    start = piece * capacity
    length = np.minimum(counts[own] - start, capacity)
    ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32) * 4
    data = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
    return own, [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data]


def tokenized_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 4096, end_id: int = 1,
                     returning: Sequence[str] | None = None) -> DataFrame:
    """Every document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Returns ``doc`` (the input row), ``piece`` (from 0), ``start``, ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers).  Only documents longer
    than ``capacity`` are cut.  A null or empty text is the end id alone.
    """
    rows = docs.select(doc_struct(docs, returning), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["doc"], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            for part in slices(batch, batch["text"]):
                own, columns = _cut(*encoder.encode(part["text"]), capacity, end_id)
                yield pa.RecordBatch.from_arrays([part["doc"].take(pa.array(own)), *columns], schema.names)

    return rows.mapInArrow(pieces, schema)
