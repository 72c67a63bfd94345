"""Hashed word n-grams of texts, whole batches at a time.

Texts are lower-cased (A-Z only); words are runs of letters, digits and
non-ASCII characters.  A feature is a word or two neighbouring words joined by
one space, and its bucket is its CRC-32 modulo the number of buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens.llm.word_tokens import slices

N_BUCKETS = 10_000
_LONG_WORD = 64

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def crc32_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of many runs of bytes, each going on from the CRC in ``before``.

    All runs advance one byte at a time together, the longest first; the few
    very long ones are left to zlib.
    """
    before = np.zeros(len(starts), np.uint32) if before is None else before
    order = np.argsort(-sizes, kind="stable")
    at, left, state = starts[order], sizes[order], ~before[order]
    n_long = int(np.searchsorted(-left, -_LONG_WORD, side="left"))
    longest = int(left[n_long]) if n_long < len(left) else 0
    active = len(left) - np.searchsorted(left[::-1], np.arange(longest), side="right")
    for step, upto in enumerate(active.tolist()):
        some = slice(n_long, upto)
        byte = data[at[some] + step]
        state[some] = _CRC[(state[some] ^ byte) & 0xFF] ^ (state[some] >> np.uint32(8))
    out = np.empty(len(starts), np.uint32)
    out[order] = ~state
    for i in order[:n_long].tolist():
        out[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]], int(before[i]))
    return out


def text_features(texts: pa.Array, n_buckets: int = N_BUCKETS) -> tuple[np.ndarray, list[bytes]]:
    """Words per text, and the buckets of its features as little-endian 32-bit integers."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    ends = offsets[1:] - offsets[0]
    # One space after each text parts it from the next one.
    data = np.full(len(raw) + len(texts), 32, np.uint8)
    data[np.arange(len(raw)) + np.repeat(np.arange(len(texts)), np.diff(offsets))] = _LOWER[raw]
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = turns[::2], turns[1::2]
    sizes = stops - starts
    owner = np.searchsorted(ends + np.arange(len(texts)), starts, side="right")
    words = np.bincount(owner, minlength=len(texts))
    single = crc32_runs(data, starts, sizes)
    paired = np.flatnonzero(owner[1:] == owner[:-1])
    spaced = _CRC[(~single[paired] ^ 32) & 0xFF] ^ (~single[paired] >> np.uint32(8))
    double = crc32_runs(data, starts[paired + 1], sizes[paired + 1], ~spaced)
    buckets = np.concatenate((single, double)) % np.uint32(n_buckets)
    by_text = np.argsort(np.concatenate((owner, owner[paired])), kind="stable")
    buckets = buckets[by_text].astype("<u4").tobytes()
    cuts = np.concatenate(([0], np.cumsum(words + np.maximum(words - 1, 0)))) * 4
    return words, [buckets[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def hashed_ngrams(text: Column, n_buckets: int = N_BUCKETS) -> Column:
    """``(n_words, buckets)`` of a text: its words, and 4 bytes a feature; a null text has none."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [text_features(part, n_buckets) for part in slices(column, column)]
            yield pa.StructArray.from_arrays(
                [pa.array([int(n) for words, _ in parts for n in words], pa.int64()),
                 pa.array([b for _, buckets in parts for b in buckets], pa.binary())], ["n_words", "buckets"])

    return F.arrow_udf(batches, "struct<n_words: long, buckets: binary>")(text)
