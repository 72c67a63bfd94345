"""Product codes of vectors, with codebooks fitted by ball k-means.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry of its position's codebook.  An entry and its members form a
ball.  Only entries whose distance from it is at most twice the ball's radius
can take members from it: its neighbours.  Members nearer to the entry than
half the way to the nearest neighbour are its stable core and keep their entry
unseen; the half-way distances to further neighbours cut the rest into rings,
and a member is compared only with the neighbours its ring can reach.

Components are whole numbers, so distances and ties are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.rows import doc_struct
from costlens.llm.scratch import stored

SCALE = 1024
LIMIT = 1 << 25        # larger components count as this, so that squared distances fit 64 bits
_ROWS_AT_ONCE = 8192


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole(vector: Column, n_parts: int) -> Column:
    """Components times ``SCALE``, rounded down, with zeros added to fill the last part."""
    scaled = F.transform(vector, lambda x: F.when(F.abs(x) * SCALE < LIMIT, F.floor(x.cast("double") * SCALE).cast("int"))
                         .otherwise(F.signum(x).cast("int") * LIMIT))
    return F.concat(scaled, F.array_repeat(F.lit(0), F.pmod(-F.size(vector), F.lit(n_parts))))


def _exact(*arrays: np.ndarray) -> list[np.ndarray]:
    """The arrays in a type in which their squared distances come out exact."""
    top = max(int(np.abs(a).max(initial=0)) for a in arrays)
    kind = np.float64 if 4 * top * top * max(arrays[0].shape[1], 1) < 1 << 53 else np.int64
    return [a.astype(kind) for a in arrays]


def _to_all(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each point's nearest entry, ties to the lower index."""
    points, entries = _exact(points, entries)
    apart = _to_all(points, entries)
    best = apart.argmin(1)
    return best, apart[np.arange(len(points)), best].astype(np.int64)


class Balls:
    """The entries of one codebook and the distances between them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Squared half-way distances, times four to stay whole.
        apart = _to_all(*_exact(entries, entries)).astype(np.int64)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, :-1]
        self.reach = np.take_along_axis(apart, self.order, axis=1)

    def assign(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:func:`nearest_entries` for points that belonged to the entries ``home`` before."""
        points, entries = _exact(points, self.entries)
        own = points - entries[home]
        far = (own * own).sum(1)
        best, least = home.copy(), far.copy()
        moving = np.flatnonzero(4 * far >= self.reach[home, 0]) if self.reach.shape[1] else np.empty(0, int)
        moving = moving[np.argsort(home[moving], kind="stable")]  # the rest are stable cores
        cuts = np.flatnonzero(np.diff(home[moving], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(moving)]):
            members, entry = moving[a:b], home[moving[a]]
            ring = np.searchsorted(self.reach[entry], 4 * far[members], side="right")
            neighbours = self.order[entry, :ring.max()]
            apart = _to_all(points[members], entries[neighbours])
            apart[np.arange(len(neighbours)) >= ring[:, None]] = np.inf if apart.dtype == np.float64 else np.iinfo(np.int64).max
            nearest = apart.min(1)
            index = np.where(apart == nearest[:, None], neighbours, len(entries)).min(1)
            better = (nearest < far[members]) | ((nearest == far[members]) & (index < entry))
            best[members[better]], least[members[better]] = index[better], nearest[better]
        return best, least.astype(np.int64)


def _parts(column: pa.Array, n_parts: int) -> np.ndarray:
    """Rows x parts x components."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(len(column), n_parts, len(values) // max(len(column) * n_parts, 1))


def _assign(codebooks: np.ndarray, first: bool):
    """Code and squared distance of each vector's parts, as a function of Arrow batches."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        balls = None if first else [Balls(entries) for entries in codebooks]
        for vectors, codes in batches:
            found = [(np.empty((0, len(codebooks)), np.int64), np.empty(0, np.int64))]
            for at in range(0, len(vectors), _ROWS_AT_ONCE):
                parts = _parts(vectors.slice(at, _ROWS_AT_ONCE), len(codebooks))
                if first:
                    own = [nearest_entries(parts[:, p], entries) for p, entries in enumerate(codebooks)]
                else:
                    home = _parts(codes.slice(at, _ROWS_AT_ONCE), len(codebooks))[:, :, 0]
                    own = [ball.assign(parts[:, p], home[:, p]) for p, ball in enumerate(balls)]
                found.append((np.stack([o[0] for o in own], 1), sum(o[1] for o in own)))
            code, error = (np.concatenate(c) for c in zip(*found))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(code.ravel(), pa.int32()), len(codebooks)).cast(pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(error)], ["code", "error"])
    return F.arrow_udf(run, "struct<code: array<int>, error: long>")


def _means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by its members' mean, rounded down; unused ones stay.

    Each task adds up its own rows, so the codebooks' size times the tasks is shuffled.
    """
    n_parts, n_entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            parts, code = _parts(batch.column(0), n_parts), _parts(batch.column(1), n_parts)[:, :, 0]
            for p in range(n_parts):
                np.add.at(sums[p, :, :width], code[:, p], parts[:, p])
                sums[p, :, width] += np.bincount(code[:, p], minlength=n_entries)
        used = np.flatnonzero(sums[:, :, width].ravel())
        flat = sums.reshape(-1, width + 1)[used]
        yield pa.record_batch({"entry": pa.array(np.repeat(used, width + 1), pa.int32()),
                               "place": pa.array(np.tile(np.arange(width + 1), len(used)), pa.int32()),
                               "total": pa.array(flat.ravel(), pa.int64())})

    totals = assigned.select("vector", "found.code").mapInArrow(add, "entry int, place int, total long").groupBy(
        "entry", "place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
    sums[totals["entry"].to_numpy(), totals["place"].to_numpy()] = totals["total"].to_numpy()
    count = sums[:, width:]
    return np.where(count > 0, sums[:, :width] // np.maximum(count, 1), codebooks.reshape(len(sums), width)).reshape(codebooks.shape)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", n_parts: int = 4,
                 n_entries: int = 256, n_rounds: int = 4, returning: Sequence[str] | None = None) -> DataFrame:
    """Compress vectors to one codebook index for each of ``n_parts`` parts.

    Returns ``doc`` (the input row), ``code`` (indexes in part order), ``error``
    (squared distances of the parts from their entries, summed, in units of
    1/1024) and ``codebooks_sha256``.  The codebooks start as the parts of the
    ``n_entries`` vectors with the smallest keys and are refined in
    ``n_rounds`` rounds over all vectors.

    Vectors that are null or hold a null or non-finite component are left out.
    Vectors of different lengths can't share codebooks, so each length gets its
    own; zeros fill up a length that the parts don't divide.  Components beyond
    32,768 count as that.  Null keys come last, equal keys in the order of their
    vectors, and repeated rows are coded alike.
    """
    if n_entries > 256:
        raise ValueError("an index has to fit one byte")
    rows = vectors.filter(finite(F.col(vector))).select(
        doc_struct(vectors, returning), F.col(key).alias("key"), F.size(vector).alias("length"), whole(F.col(vector), n_parts).alias("vector"))
    rows = stored(rows, "whole-vectors")
    lengths = [r.length for r in rows.select("length").distinct().orderBy("length").collect()]
    coded = [_codes(rows.filter(F.col("length") == n), n_parts, n_entries, n_rounds) for n in lengths]
    empty = rows.select("doc", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"),
                        F.lit("").alias("codebooks_sha256")).limit(0)
    return reduce(DataFrame.union, coded) if coded else empty


def _codes(rows: DataFrame, n_parts: int, n_entries: int, n_rounds: int) -> DataFrame:
    start = rows.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(n_entries).toArrow()["vector"]
    codebooks = _parts(start.combine_chunks(), n_parts).transpose(1, 0, 2)
    assigned = rows.select("doc", "vector", F.array().cast("array<int>").alias("old"))
    for n in range(n_rounds + 1):
        assigned = stored(assigned.select("doc", "vector", _assign(codebooks, n == 0)("vector", "old").alias("found")), "vector-codes")
        if n < n_rounds:
            codebooks = _means(assigned, codebooks)
            assigned = assigned.select("doc", "vector", F.col("found.code").alias("old"))
    return assigned.select("doc", "found.code", "found.error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))
