"""Search a table of vectors in blocks, each held by one task, for a stream of queries.

Rows are dealt to blocks of bounded size by a hash of their id, so no vector or
group of equal vectors is too common for a block. Every query visits every
block, and the best finds of the blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192


class BlockSearch(Protocol):
    """Made from a block's ids and vectors; finds the best rows for some queries."""

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) for each query, leaving out rows with the query's own id."""


def usable(vector: Column, nonzero: bool = False) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    good = vector.isNotNull() & (F.size(vector) > 0) & finite
    return good & F.exists(vector, lambda x: x != 0) if nonzero else good


def as_matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], BlockSearch],
    k: int,
    score_type: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` highest-scoring finds.

    ``vectors`` has vec_id and vector, ``queries`` also ``bound``, a score that
    the k-th best row is known to reach. Ties go to the smaller vec_id.
    """
    n_blocks = max(1, -(-vectors.count() // block_rows))
    rows = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"),
        F.lit(False).alias("is_query"),
        "vec_id",
        "vector",
        F.lit(None).cast("double").alias("bound"),
    )
    visits = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.lit(True).alias("is_query"),
        "vec_id",
        "vector",
        F.col("bound").cast("double"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, parts, index = None, [], [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            asks = batch.column("is_query").to_numpy(zero_copy_only=False)
            keys, matrix = batch.column("vec_id").to_numpy(), as_matrix(batch.column("vector"))
            bounds = batch.column("bound").to_numpy(zero_copy_only=False).astype(np.float64)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for part in np.split(np.arange(len(blocks)), cuts):
                if not len(part):
                    continue
                if blocks[part[0]] != current:
                    current, ids, parts, index = blocks[part[0]], [], [], None
                if not asks[part[0]]:
                    ids.append(keys[part])
                    parts.append(matrix[part])
                    continue
                if not ids:
                    continue
                if index is None:
                    index = build(np.concatenate(ids), np.concatenate(parts))
                    parts = []
                found = list(index.search(keys[part], matrix[part], bounds[part]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(keys[part], [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(score_type)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    kind = "long" if score_type == "int64" else "double"
    found = (
        rows.unionByName(visits)
        .repartition(n_blocks, "block")
        .sortWithinPartitions("block", "is_query", "vec_id")
        .mapInArrow(search, f"query_id long, vec_id long, score {kind}")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
