"""Approximate nearest neighbours by multiprobe hashing.

Vectors are projected on random normal directions and cut into steps, several
directions to a table. Near vectors mostly share a bucket or fall into one just
beside it. So a query visits, in every table, its own bucket and then the
buckets one step away, in the order in which they are likely to hold near rows:
by how close the query lies to the borders that must be crossed. The rows found
in all tables are put together and ranked by their true inner products.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.vector_blocks import search_blocks, usable

TABLES = 9
DIRECTIONS = 4
# Step width for vectors scaled to length 1.
WIDTH = 1.0
PROBES = 64
_SEED = 11


class HashTables:
    """Hash tables over a block of vectors; finds about the ``k`` nearest rows of a query.

    Nearness is the inner product. To make that a matter of distance, rows get
    one more component that brings all of them to one length.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._k, self._ids, self._vectors = k, ids, vectors
        squares = (vectors**2).sum(axis=1)
        longest = self._longest = squares.max()
        rest = np.sqrt(np.maximum(longest - squares, 0))
        scaled = np.column_stack([vectors, rest]) / np.sqrt(longest)
        random = np.random.RandomState(_SEED)
        self._directions = random.randn(TABLES, scaled.shape[1], DIRECTIONS) / WIDTH
        self._shifts = random.rand(TABLES, DIRECTIONS)
        self._steps = np.array(list(itertools.product((0, -1, 1), repeat=DIRECTIONS)))
        self._tables = []
        for directions, shift in zip(self._directions, self._shifts, strict=True):
            places = np.floor(scaled @ directions + shift).astype(np.int64)
            buckets, bucket_of = np.unique(places, axis=0, return_inverse=True)
            order = np.argsort(bucket_of.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(bucket_of.ravel())).tolist()
            rows = (order[s:e] for s, e in zip([0, *ends], ends))
            self._tables.append(dict(zip(map(tuple, buckets.tolist()), rows, strict=True)))

    def _visits(self, query: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Rows of the buckets to visit, the likeliest of each table first."""
        unit = np.append(query, 0.0) / np.sqrt((query**2).sum())
        places = np.einsum("i,tij->tj", unit, self._directions) + self._shifts
        homes = np.floor(places)
        past = places - homes
        # The squared distance to the borders crossed, by step of -1, 0 or 1 in each direction.
        costs = np.stack([past**2, np.zeros_like(past), (1 - past) ** 2], axis=-1)
        totals = sum(costs[:, i, self._steps[:, i] + 1] for i in range(DIRECTIONS))
        order = np.argsort(totals, axis=1, kind="stable")
        buckets = (homes[:, None] + self._steps[order]).astype(np.int64).tolist()
        for turn in range(len(self._steps)):
            visited = (table.get(tuple(buckets[i][turn])) for i, table in enumerate(self._tables))
            yield [rows for rows in visited if rows is not None]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the best rows found; ``k`` of them if the block has so many."""
        for own, query in zip(query_ids, queries, strict=True):
            found = np.zeros(len(self._ids), bool)
            for turn, buckets in enumerate(self._visits(query), 1):
                for rows in buckets:
                    found[rows] = True
                if turn >= PROBES and np.count_nonzero(found) > self._k:
                    break
            else:
                found[:] = True
            rows = np.flatnonzero(found & (self._ids != own))
            if len(rows) > self._k:
                # Products of many rows at once can differ in the last bits between equal rows.
                rough = self._vectors[rows] @ query
                kth = np.partition(rough, -self._k)[-self._k]
                rows = rows[rough >= kth - 1e-9 * np.sqrt(self._longest * (query**2).sum())]
            scores = (self._vectors[rows] * query).sum(axis=1)
            ids = self._ids[rows]
            best = np.lexsort((ids, -scores))[: self._k]
            yield ids[best], scores[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score (the inner product) of about the ``k`` nearest rows per query.

    Both tables have vec_id and embedding (all of one length). A query always gets ``k``
    rows if there are so many; the best ones are found with a recall of over
    0.9. Rows with the query's own id are left out and ties go to the smaller
    vec_id. Vectors that are null, empty, all zero or hold null or non-finite
    numbers take no part.
    """

    def whole(table: DataFrame) -> DataFrame:
        good = table.where(usable(F.col("embedding"), nonzero=True))
        return good.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))

    asked = whole(queries).withColumn("bound", F.lit(None))
    return search_blocks(whole(vectors), asked, lambda ids, rows: HashTables(ids, rows, k), k, "float64")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
