"""Exact search for the vectors with the largest inner product, by KD-trees over shards.

Vectors are integers: floor(1024 x) of each component. Each task splits its vectors at the median of the widest dimension
until leaves are small, and keeps each leaf's tight bounding box. A query's largest possible
product with a box bounds all vectors in it, so leaves are visited best first and no
leaf whose bound is below the query's k-th score so far. That score carries over from one
shard to the next.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.components import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALE = 1024
LEAF = 256
SHARD = 16_384
# Queries that one pass over all vectors answers; more take more passes.
BLOCK = 8_192
# Scores are 64-bit numbers; what lies beyond counts as the furthest of them.
LEAST, MOST = -2 ** 63, 2 ** 63 - 1


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the components as whole numbers; vectors that are null, empty, or hold a null or non-finite component are left out."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0) & fine)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("vector")))


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers per leaf of a tree split at medians."""
    todo, out = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            out.append(rows)
            continue
        own = points[rows]
        axis = int((own.max(axis=0) - own.min(axis=0)).argmax())
        order = np.argpartition(own[:, axis], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return out


def _products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """All inner products of whole-number vectors, exact unless they pass 64 bits."""
    scores = queries @ points.T
    if float(np.abs(queries).max()) * float(np.abs(points).max()) * points.shape[1] < 2 ** 53:
        return scores.astype(np.int64)
    # Floating-point sums may be rounded here. 64-bit ones are right whenever the result fits, even if a sum on the way does not.
    exact = queries.astype(np.int64) @ points.astype(np.int64).T
    return np.where(np.abs(scores) < 2.0 ** 63 * (1 - 1e-9), exact, np.where(scores > 0, MOST, LEAST + 1))


class Nearest:
    """The best ``k`` (score, id) of each query so far, over any number of shards."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), LEAST)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, points: np.ndarray) -> None:
        leaves = kd_leaves(points)
        low, high = (np.array([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
        bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        bounds = np.maximum(bounds + np.abs(bounds) * 1e-12, LEAST)  # never below the true bound by rounding
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(self.ids))
        for turn in range(len(leaves)):
            active = active[bounds[active, order[active, turn]] >= self.scores[active, -1]]
            if not len(active):
                break
            for leaf in np.unique(order[active, turn]):
                self._visit(active[order[active, turn] == leaf], ids[leaves[leaf]], points[leaves[leaf]])

    def _visit(self, asking: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        scores = _products(self.queries[asking], points)
        scores[self.ids[asking][:, None] == ids[None]] = LEAST
        scores = np.concatenate([self.scores[asking], scores], axis=1)
        found = np.concatenate([self.found[asking], np.broadcast_to(ids, (len(asking), len(ids)))], axis=1)
        best = np.lexsort((found, ~scores), axis=1)[:, :self.k]
        self.scores[asking], self.found[asking] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[int]]]]:
    blocks = queries.count() // BLOCK + 1
    for i in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect()
        if rows:
            yield [(r["vec_id"], r["vector"]) for r in rows]


def _arrays(ids: list[int], vectors: list[list[int]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, as exact floating-point whole numbers."""
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        points = np.array([vectors[r] for r in rows], np.float64)
        yield int(size), np.array(ids)[rows], points.clip(-2.0 ** 63, np.nextafter(2.0 ** 63, 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors of the largest inner product, itself excepted.

    Both tables hold vec_id and embedding. Returns query_id, rank (from 1), vec_id and score; equal scores rank by
    vec_id. Only vectors of the query's dimension compare. Scores beyond 64 bits count as the furthest 64-bit number. Queries are answered
    block by block, each in one pass over all vectors that ends before the next begins.
    """
    points = stored(whole_vectors(vectors), "vectors")
    spark = vectors.sparkSession

    def search(block: list[tuple[int, list[int]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def work(batches):
            asked = {size: Nearest(ids, own, k) for size, ids, own in _arrays(*map(list, zip(*shared.value, strict=True)))}
            ids, rows = [], []

            def look() -> None:
                for size, own, found in _arrays(ids, rows):
                    if size in asked:
                        asked[size].search(own, found)

            for batch in batches:
                ids += batch.column(0).to_pylist()
                rows += batch.column(1).to_pylist()
                if len(ids) >= SHARD:
                    look()
                    ids, rows = [], []
            if ids:
                look()
            for near in asked.values():
                query, place = np.nonzero(near.scores > LEAST)
                yield pa.RecordBatch.from_arrays([pa.array(near.ids[query]), pa.array(near.found[query, place]),
                                                  pa.array(near.scores[query, place])], names=["query_id", "vec_id", "score"])

        done = stored(points.mapInArrow(work, "query_id long, vec_id long, score long"), "nearest")
        shared.destroy()
        return done

    found = [search(block) for block in _query_blocks(whole_vectors(queries))]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
