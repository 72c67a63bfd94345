"""Nearest vectors by inner product, with an adaptive dimension scan.

Vectors are assigned to lists around centroids, and a query looks at the lists
nearest to it.  Within a list, distances grow one block of rotated dimensions
at a time.  After each block a test asks whether a candidate's full distance
can still beat the best known ones, given what has been seen of it; most are
given up after a fraction of their dimensions.  What remains is scored exactly.

Largest inner product becomes smallest distance by one more dimension that
brings all vectors to equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.scratch import stored

SAMPLE = 20_000        # vectors the centroids and first bounds are fitted on
LIST_ROWS = 4096       # lists with more vectors or queries are split
BLOCK = 16             # dimensions per step
_EPSILON = 2.1         # how many standard errors a candidate may fall behind


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


class Space:
    """Rotated, length-equalised coordinates and the list centroids."""

    def __init__(self, sample: np.ndarray, longest: float, n_lists: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1] + 1,) * 2))[0]
        self.sample = sample
        points = self.rotate(sample)
        self.centroids = points[rng.choice(len(points), min(n_lists, len(points)), replace=False)]
        for _ in range(8):
            own = self.nearest(points, 1)[:, 0]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, own, points)
            n = np.bincount(own, minlength=len(sums))[:, None]
            self.centroids = np.where(n > 0, sums / np.maximum(n, 1), self.centroids)
        self.home = self.nearest(points, 1)[:, 0]

    def rotate(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))
        return np.column_stack((vectors, rest)) @ self.rotation

    def nearest(self, points: np.ndarray, n: int) -> np.ndarray:
        far = (self.centroids ** 2).sum(1) - 2 * points @ self.centroids.T
        n = min(n, far.shape[1])
        return np.argpartition(far, n - 1, axis=1)[:, :n]

    def probes(self, k: int, recall: float, trials: int = 500) -> int:
        """How many lists hold this share of the ``k`` nearest, tried on the sample.

        Neighbours in all data are nearer than those in a sample of it, so the
        whole search finds at least as many.
        """
        asked = self.sample[:trials]
        near = asked @ self.sample.T
        near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        k = min(k, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        far = (self.centroids ** 2).sum(1) - 2 * self.rotate(asked, query=True) @ self.centroids.T
        place = np.argsort(np.argsort(far, axis=1), axis=1)
        return 1 + int(np.quantile(np.take_along_axis(place, self.home[best], axis=1), recall, method="higher"))

    def plan(self, asked: np.ndarray, probes: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Lists to look at, and a squared distance within which they surely
        hold more than ``k`` vectors."""
        lists = self.nearest(self.rotate(asked, query=True), probes)
        looked = np.zeros((len(asked), len(self.centroids)), bool)
        np.put_along_axis(looked, lists, True, axis=1)
        known = np.where(looked[:, self.home], asked @ self.sample.T, -np.inf)
        # Half as many again make up for the query itself and for vectors the scan gives up wrongly.
        at = known.shape[1] - (k + k // 2 + 2)
        last = np.partition(known, at, axis=1)[:, at] if at >= 0 else np.full(len(asked), -np.inf)
        scale = (asked ** 2).sum(1) + self.longest ** 2
        return lists, scale * (1 + 1e-9) - 2 * last  # with room for rounding, as near equal vectors cancel out


def scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products, each row summed alike so that equal vectors tie."""
    return (vectors * query).sum(1)


def scan(points: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Rows whose squared distance may lie within ``bound``, by blocks of dimensions."""
    dims = points.shape[1]
    alive, seen = np.arange(len(points)), np.zeros(len(points))
    for at in range(0, dims, BLOCK):
        part = points[alive, at:at + BLOCK] - query[at:at + BLOCK]
        seen = seen + np.einsum("ij,ij->i", part, part)
        upto = min(at + BLOCK, dims)
        slack = 1.0 if upto == dims else (1 + _EPSILON / np.sqrt(upto)) ** 2
        keep = seen * dims <= bound * upto * slack
        alive, seen = alive[keep], seen[keep]
    return alive


def _search_list(space: Space, k: int):
    def run(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(vectors):
            ids, raw = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
            order = np.argsort(ids, kind="stable")
            ids, raw = ids[order], raw[order]
            points, asked = space.rotate(raw), matrix(queries["asked"])
            turned = space.rotate(asked, query=True)
            for own, query, point, bound in zip(queries["query_id"].to_pylist(), asked, turned, queries["bound"].to_pylist()):
                near = scan(points, point, bound)
                near = near[ids[near] != own]
                score = scores(raw[near], query)
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), own), ids[near][best], score[best]))
        return pa.table({n: pa.array(np.concatenate(c)) for n, c in zip(("query_id", "vec_id", "score"), zip(*out))})
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                    k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` vectors of largest inner product found for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (double,
    on the original vectors), nearest first, ties to the smaller key.  The rows
    where ``is_query`` holds are searched for among all rows but themselves.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do null keys.  Vectors of different lengths have no inner product,
    so each length is searched by itself.

    Centroids and first bounds come from up to ``SAMPLE`` vectors, taken by
    hash; every vector is indexed.  There are about sqrt(n) lists, and a query
    looks at as many as the sample needs to reach ``recall``.  Lists with many
    vectors or queries are split by hashes, so equal vectors, however many, don't
    meet in one task, and each task keeps only its ``k`` best.
    """
    rows = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n"), F.max("asks").alias("asked"))
    found = [_nearest_of_length(rows.filter(F.size("vector") == own.dims), own.n, k, recall)
             for own in lengths.filter("asked AND n > 1").orderBy("dims").collect()]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found)


def deal(asked: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and vectors by ``list``, ``vector_part`` and ``query_part``.

    A list with many vectors, or that many queries look at, is cut into parts of
    about ``LIST_ROWS`` on both sides, by hash.  Every part of its queries meets
    every part of its vectors, each pair in a group of its own.
    """
    asked = stored(asked, "query-plans")
    lists = asked.select("query_id", F.explode("lists").alias("list"))
    n = F.count(F.lit(1)).alias("n")
    sizes = listed.groupBy("list").agg(n).join(lists.groupBy(F.col("list").alias("asked_list")).agg(n.alias("asking")), F.col("list") == F.col("asked_list"))
    parts = lambda rows: F.ceil(F.col(rows) / LIST_ROWS).cast("int")
    sizes = stored(sizes.select(F.col("list").alias("sized"), parts("n").alias("vector_parts"), parts("asking").alias("query_parts")), "list-sizes")
    own = lambda key, of: F.pmod(F.xxhash64(key), F.col(of)).cast("int")
    every = lambda of: F.explode(F.sequence(F.lit(0), F.col(of) - 1))
    queries = asked.select("query_id", "asked", "bound", F.explode("lists").alias("list")).join(sizes, F.col("list") == F.col("sized"))
    vectors = listed.join(sizes, F.col("list") == F.col("sized"))
    return (queries.select("list", every("vector_parts").alias("vector_part"), own("query_id", "query_parts").alias("query_part"), "query_id", "asked", "bound"),
            vectors.select("list", own("vec_id", "vector_parts").alias("vector_part"), every("query_parts").alias("query_part"), "vec_id", "vector"))


def _nearest_of_length(rows: DataFrame, n_rows: int, k: int, recall: float) -> DataFrame:
    """:func:`nearest_vectors` for ``(vec_id, vector, asks)`` rows of one length."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = rows.agg(F.max(norm)).first()[0]
    sample = rows.select("vector", "vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    space = Space(matrix(sample["vector"]), longest * (1 + 1e-12), round(n_rows ** 0.5))
    probes = space.probes(k, recall)

    def homes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(space.nearest(space.rotate(matrix(batch)), 1)[:, 0], pa.int32())

    def plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            asked = matrix(batch)
            parts = [space.plan(asked[at:at + 256], probes, k) for at in range(0, len(asked), 256)]
            lists = [own for part in parts for own in part[0].tolist()]
            bounds = np.concatenate([part[1] for part in parts]) if parts else np.empty(0)
            yield pa.StructArray.from_arrays(
                [pa.array(lists, pa.list_(pa.int32())), pa.array(bounds, pa.float64())], ["lists", "bound"])

    listed = stored(rows.withColumn("list", F.arrow_udf(homes, "int")("vector")), "vector-lists")
    asked = listed.filter("asks").withColumn("plan", F.arrow_udf(plans, "struct<lists: array<int>, bound: double>")("vector"))
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "plan.bound", F.col("plan.lists").alias("lists"))

    def search(asked: DataFrame) -> DataFrame:
        queries, vectors = deal(asked, listed)
        found = queries.groupBy("list", "vector_part", "query_part").cogroup(vectors.groupBy("list", "vector_part", "query_part")).applyInArrow(
            _search_list(space, k), "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = stored(search(asked), "neighbours")
    served = found.filter(F.col("rank") == min(k, n_rows - 1)).select(F.col("query_id").alias("served"))
    short = stored(listed.filter("asks").join(served, F.col("vec_id") == F.col("served"), "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    # Too few in the lists looked at: look at all, and give up no candidate early.
    again = short.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.lit(float("inf")).alias("bound"),
                         F.sequence(F.lit(0), F.lit(len(space.centroids) - 1)).alias("lists"))
    kept = found.join(short.select(F.col("vec_id").alias("short")), F.col("query_id") == F.col("short"), "left_anti")
    return kept.union(search(again))
