"""Exact search for the highest inner products with ball trees.

Each block of vectors gets a ball tree: every node knows the centre and radius
of a ball around its vectors, so ``query . centre + |query| * radius`` bounds
all inner products below it. Nodes are visited in order of that bound, and the
search ends once the bound falls below the k-th best score so far. A first,
small tree of the longest vectors is searched ahead of the others and hands its k-th
score on to all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.vector_blocks import search_blocks, usable

SCALE = 256
LEAF_ROWS = 128
# Rows of the tree that is searched first; it is sent to every task.
FIRST_ROWS = 2048
# Inner products below this are exact in doubles.
_EXACT = 2.0**53


class BallTree:
    """A ball tree over integer vectors; ``k`` rows are found for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._k = k
        centres, radii, self._nodes = [], [], []
        order = np.arange(len(ids))
        waiting = [(0, len(ids), -1)]
        while waiting:
            start, end, parent = waiting.pop()
            rows = vectors[order[start:end]]
            centre = rows.mean(axis=0)
            node = len(self._nodes)
            centres.append(centre)
            radii.append(np.sqrt(((rows - centre) ** 2).sum(axis=1).max()))
            self._nodes.append((start, end, []))
            if parent >= 0:
                self._nodes[parent][2].append(node)
            if end - start > LEAF_ROWS:
                # Split at the median along the line between two far points.
                far = rows[np.argmax(((rows - centre) ** 2).sum(axis=1))]
                other = rows[np.argmax(((rows - far) ** 2).sum(axis=1))]
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(rows @ (other - far), middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self._centres, self._radii = np.array(centres), np.array(radii)
        self._ids, self._vectors = ids[order], vectors[order]
        self._longest = np.sqrt((vectors**2).sum(axis=1).max())

    def _scores(self, start: int, end: int, query: np.ndarray, length: float) -> np.ndarray:
        if length * self._longest < _EXACT:
            return self._vectors[start:end] @ query
        return self._vectors[start:end].astype(np.int64) @ query.astype(np.int64)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of each query's best rows with at least the score in ``bounds``."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        reach = queries @ self._centres.T + lengths[:, None] * self._radii
        # Rounding must not make a bound too low.
        reach += 1e-9 * (1 + lengths[:, None] * (self._longest + self._radii))
        for row, own in enumerate(query_ids):
            kth = -np.inf if np.isnan(bounds[row]) else bounds[row]
            ids, scores = np.zeros(0, self._ids.dtype), np.zeros(0, np.int64)
            waiting = [(-reach[row, 0], 0)]
            while waiting and -waiting[0][0] >= kth:
                start, end, below = self._nodes[heapq.heappop(waiting)[1]]
                for node in below:
                    heapq.heappush(waiting, (-reach[row, node], node))
                if below:
                    continue
                new = self._scores(start, end, queries[row], lengths[row])
                good = np.flatnonzero((new >= kth) & (self._ids[start:end] != own))
                if len(good):
                    ids = np.concatenate([ids, self._ids[start:end][good]])
                    scores = np.concatenate([scores, new[good].astype(np.int64)])
                    best = np.lexsort((ids, -scores))[: self._k]
                    ids, scores = ids[best], scores[best]
                    if len(ids) == self._k:
                        kth = max(kth, float(scores[-1]))
            yield ids, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` highest integer inner products per query.

    Both tables have vec_id and embedding (all of one length). Each component x counts as
    floor(256 * x). Rows with the query's own id are left out, ties go to the
    smaller vec_id, and a query gets fewer rows only if there are fewer. Rows
    whose embedding is null, empty or holds null or non-finite numbers take no
    part. A repeated vec_id stands for one row per repetition.
    """

    def whole(table: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
        return table.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), numbers.alias("vector"))

    rows, asked = whole(vectors), whole(queries)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = rows.orderBy(F.desc(length), "vec_id").limit(FIRST_ROWS).collect()
    if not longest:
        return search_blocks(rows, asked.withColumn("bound", F.lit(None)), lambda i, v: BallTree(i, v, k), k, "int64")
    first = vectors.sparkSession.sparkContext.broadcast(
        (np.array([r.vec_id for r in longest]), np.array([r.vector for r in longest], np.float64))
    )

    def with_bound(batches: Iterator) -> Iterator:
        tree = BallTree(*first.value, k)
        for batch in batches:
            matrix = np.stack(batch["vector"].to_list()) if len(batch) else np.zeros((0, 1))
            nothing = np.full(len(batch), np.nan)
            found = tree.search(batch["vec_id"].to_numpy(), matrix, nothing)
            yield batch.assign(bound=[float(s[-1]) if len(s) == k else None for _, s in found])

    asked = asked.mapInPandas(with_bound, "vec_id long, vector array<double>, bound double")
    return search_blocks(rows, asked, lambda i, v: BallTree(i, v, k), k, "int64")


def closest_by_integer_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
