"""Approximate nearest neighbours by counting collisions on random projections.

Every vector is projected on random lines and each line's values are sorted. A
query opens a window around its own value on every line, and the vectors in most of
the windows are compared with it exactly. The farthest of the best of them tells how
wide the windows must be to show every nearer vector reliably: vectors in enough of
those windows are compared too, and no others. The vectors lie in blocks, each with its own sorted lines, and queries
visit all blocks, so no task holds more than a block and a share of the queries.
"""

from __future__ import annotations

from collections.abc import Callable
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalflow.llm.texts import stored
from fiscalflow.session import ship_package

# At most 255, as windows are counted in single bytes. Fewer lines tell near and far vectors apart less well.
LINES = 240
# A vector is compared if it lies in this share of a query's windows.
THRESHOLD = 0.75
# Chance that a neighbour as far as the last one found has been compared when a search ends.
CERTAINTY = 0.9985
# Vectors compared first, for each neighbour wanted.
FIRST = 8
BLOCK, QUERIES = 4096, 2048


def _reach() -> float:
    """Half a window's width, in distances, at which the windows show a vector with ``CERTAINTY``."""
    low, high = 0.1, 10.0
    for _ in range(40):
        width = (low + high) / 2
        share = erf(width / sqrt(2))
        spare = 3 * sqrt(share * (1 - share) / LINES)  # about three deviations below the mean
        low, high = (width, high) if share - spare < THRESHOLD else (low, width)
    return high


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, seed: int = 5) -> list:
    """For each query the ids and distances of its ``k`` nearest vectors but itself, nearest first."""
    lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES))
    values, places = (vectors @ lines).T, (queries @ lines).T
    order = np.argsort(values, axis=1)
    values = np.take_along_axis(values, order, 1)
    # Small unsigned numbers: places below a window wrap round to large ones, so one comparison tells what is inside.
    ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
    np.put_along_axis(ranks, order, np.arange(len(vectors), dtype=ranks.dtype)[None], 1)
    shifted, inside = np.empty_like(ranks), np.empty(ranks.shape, bool)

    def windows(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First rank and number of ranks in the window of each query (rows) on each line."""
        low = np.array([np.searchsorted(line, at - half) for line, at in zip(values, places, strict=True)])
        high = np.array([np.searchsorted(line, at + half, "right") for line, at in zip(values, places, strict=True)])
        return low.T.astype(ranks.dtype), (high - low).T.astype(ranks.dtype)

    def shared(low: np.ndarray, size: np.ndarray) -> np.ndarray:
        """In how many of a query's windows each vector lies."""
        np.less(np.subtract(ranks, low[:, None], out=shifted), size[:, None], out=inside)
        return np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)

    def closest(query: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(((vectors[some] - query) ** 2).sum(1))
        best = np.lexsort((ids[some], distances))[:k]
        return some[best], distances[best]

    # Windows around half of the vectors: those in most of them show how far the k-th neighbour is at most.
    middle = values[:, len(vectors) // 2]
    half = np.median(np.abs(values[:, :: max(1, len(vectors) // 64)] - middle[:, None]))
    firsts, farthest = [], np.zeros(len(queries))
    for i, (query, me, low, size) in enumerate(zip(queries, own, *windows(np.full(len(queries), half)), strict=True)):
        counts = shared(low, size)
        counts[ids == me] = 0
        some = np.argpartition(counts, -FIRST * k)[-FIRST * k :] if len(counts) > FIRST * k else np.arange(len(counts))
        found, distances = closest(query, some[ids[some] != me])
        firsts.append(found)
        farthest[i] = distances[-1] if len(found) == k else np.inf
    # Equal vectors may differ in the last digits of their projections.
    half = _reach() * farthest + 1e-10 * np.sqrt((queries**2).sum(1))
    results = []
    for query, me, first, low, size in zip(queries, own, firsts, *windows(half), strict=True):
        close = shared(low, size) >= THRESHOLD * LINES
        close[first] = True
        found, distances = closest(query, np.flatnonzero(close & (ids != me)))
        results.append((ids[found], distances))
    return results


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, but for itself.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact distance; ties go to the smaller ``vec_id``.
    Rows without ``vec_id`` and vectors that are null, empty, zero or hold anything but
    finite numbers take no part, and only vectors of one length are compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where("vec_id is not null").where(finite & F.exists("v", lambda x: x != 0))

    def dealt(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        parts = 1 + rows.count() // size
        return rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn("size", F.size("v")), parts

    def visitor(shared: Broadcast) -> Callable[[tuple, pa.Table], pa.Table]:
        def visit(key: tuple, block: pa.Table) -> pa.Table:
            own, values = shared.value
            size = key[1].as_py()
            fitting = [i for i, value in enumerate(values) if len(value) == size]
            columns = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
            if fitting:
                held = np.array(block["v"].to_pylist())
                asking, which = np.array([values[i] for i in fitting]), own[fitting]
                for me, (ids, distances) in zip(which, search(held, block["vec_id"].to_numpy(), asking, which, k), strict=True):
                    for column, part in zip(columns, (np.full(len(ids), me), ids, distances), strict=True):
                        column.append(part)
            return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, columns), strict=True)))

        return visit

    every, _ = dealt(stored(usable(vectors), "vectors"), BLOCK)
    asked, shares = dealt(stored(usable(queries), "queries"), QUERIES)
    results = []
    # Queries go in shares of bounded size: one more share is one more pass over the blocks.
    for share in range(shares):
        rows = asked.where(F.col("part") == share).select("vec_id", "v").toArrow()
        shared = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), rows["v"].to_pylist()))
        results.append(every.groupBy("part", "size").applyInArrow(visitor(shared), "query_id long, vec_id long, score double"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
