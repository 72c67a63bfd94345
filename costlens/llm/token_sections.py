"""Token counts by section, from one encoding of the whole document.

Encoding sections one by one would give other tokens than the model sees, so
each document is encoded once and its tokens are joined to sections by
character span.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct

#: Split pattern of the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def line_lengths(text: Column) -> Column:
    """Lengths in code points of a text's lines, each with its line feed."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.length(line) + 1)


def crossing_counts(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each span ``[start, end)``; tokens lie end to end from 0.

    ``rule`` places a token that crosses a boundary: ``first`` and ``last`` give
    it to the span with its first or last byte, ``share`` splits it by bytes.
    """
    if rule == "share":
        upto = lambda x: np.interp(x, np.concatenate(([0], token_ends)), np.arange(len(token_ends) + 1))
    elif rule == "last":
        upto = lambda x: np.searchsorted(token_ends, x, side="right").astype(float)
    elif rule == "first":
        begins = np.concatenate(([0], token_ends[:-1])) if len(token_ends) else token_ends
        upto = lambda x: np.searchsorted(begins, x, side="left").astype(float)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return upto(ends) - upto(starts)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token's bytes in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _batch_sections(encode, sizes: np.ndarray, texts: list[str], lengths: pa.ListArray, rule: str) -> pa.Array:
    """Sections of some texts, laid end to end: one search places all boundaries."""
    raw = np.frombuffer("".join(texts).encode(), np.uint8)
    byte_of = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # by code point
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    text_starts = np.concatenate(([0], text_ends[:-1]))
    offsets = lengths.offsets.to_numpy() - lengths.offsets[0].as_py()
    own = np.repeat(np.arange(len(texts)), np.diff(offsets))
    upto = np.concatenate(([0], np.cumsum(lengths.flatten().to_numpy().astype(np.int64))))
    ends = np.minimum(upto[1:] - upto[offsets[own]] + text_starts[own], text_ends[own])
    starts = np.minimum(upto[:-1] - upto[offsets[own]] + text_starts[own], text_ends[own])
    ids = np.concatenate([encode(t) for t in texts]) if texts else np.empty(0, np.int64)
    tokens = crossing_counts(np.cumsum(sizes[ids.astype(np.int64)]), byte_of[starts], byte_of[ends], rule)
    sections = pa.StructArray.from_arrays(
        [pa.array(starts - text_starts[own]), pa.array(ends - text_starts[own]), pa.array(tokens, pa.float64())],
        ["start", "end", "tokens"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sections)


def section_tokens(docs: DataFrame, ranks: str, lengths: Column, text: str = "text", rule: str = "first",
                   returning: Sequence[str] | None = None) -> DataFrame:
    """Count the tokens of each section of each document.

    ``lengths`` gives the sections as consecutive lengths in code points (of
    lines, see :func:`line_lengths`, or of fields joined into one text); what
    reaches past the end of the text is cut off.  ``ranks`` is the path of a
    byte-level rank file, and ``rule`` places tokens that cross a boundary, see
    :func:`crossing_counts`.

    Returns ``doc`` (the input row), ``section`` (from 0), ``start``, ``end``
    (code points) and ``tokens``.  A document's sections add up to its tokens
    if they cover its text.  A null text is empty; a document without sections
    keeps one row with null section.
    """

    def batches(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        vocabulary = read_ranks(ranks)
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, rank in vocabulary.items():
            sizes[rank] = len(token)
        encode = lambda t: np.array(encoding.encode_ordinary(t), np.int64)
        for texts, spans in columns:
            done = [_batch_sections(encode, sizes, [t or "" for t in texts[at:at + 500].to_pylist()], spans[at:at + 500], rule)
                    for at in range(0, len(texts), 500)]
            yield pa.concat_arrays(done)

    sections = F.arrow_udf(batches, "array<struct<start: bigint, end: bigint, tokens: double>>")
    known = F.coalesce(lengths.cast("array<int>"), F.array().cast("array<int>"))
    rows = docs.select(doc_struct(docs, returning), sections(F.col(text), known).alias("sections"))
    return rows.select("doc", F.posexplode_outer("sections").alias("section", "s")).select(
        "doc", "section", "s.start", "s.end", "s.tokens")
