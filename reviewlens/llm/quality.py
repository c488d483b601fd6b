"""Score the quality of documents with random-indexing word vectors and a small network.

Every word has a fixed random sparse vector. A word's meaning vector is the sum
of the random vectors of its neighbours in the whole corpus, so words used
alike get similar vectors without any training. A document is the mean and
spread of its words' vectors, and a network of two layers tells good from bad.
Its outputs are divided by a temperature fitted on documents it hasn't seen, so
that scores are probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.labelled import fold, learners
from reviewlens.llm.words import WHITE_SPACE, WordHasher

# Labelled documents that the network learns from, about.
MOST_LABELLED = 20_000
# Words are hashed to this many rows of the table of word vectors.
WORD_ROWS = 1 << 13
DIMENSIONS = 64
NONZERO = 2
NEIGHBOURS = 2
GOOD_FROM = 0.3
HIDDEN = 32
_PARTS = 16
_FAN_IN = 64


class _RandomVectors:
    """Which two components of a word's random vector are not 0, and their signs."""

    def __init__(self):
        random = np.random.RandomState(7)
        self.places = random.randint(0, DIMENSIONS, (WORD_ROWS, NONZERO))
        self.signs = random.choice([-1.0, 1.0], (WORD_ROWS, NONZERO))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums of neighbours' random vectors, in parts of the word table."""
    random, hasher = _RandomVectors(), WordHasher(WHITE_SPACE, lower=False)
    table = np.zeros(WORD_ROWS * DIMENSIONS)
    for batch in batches:
        for _, hashes, first in hasher.slices(batch.column(0)):
            words = (hashes % np.uint64(WORD_ROWS)).astype(np.int64)
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            for distance in range(1, NEIGHBOURS + 1):
                together = text[distance:] == text[:-distance]
                left, right = words[:-distance][together], words[distance:][together]
                for word, neighbour in ((left, right), (right, left)):
                    for i in range(NONZERO):
                        at = word * DIMENSIONS + random.places[neighbour, i]
                        table += np.bincount(at, random.signs[neighbour, i], len(table))
    task = TaskContext.get().partitionId()
    parts = [part.tobytes() for part in np.split(table, _PARTS)]
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_PARTS), pa.int32()), pa.array([task % _FAN_IN] * _PARTS, pa.int32()), pa.array(parts)],
        names=["part", "branch", "sums"],
    )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sums of each part as they stream in; a task holds a few parts at most."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for part, branch, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            values = np.frombuffer(sums)
            totals[part, branch] = totals.get((part, branch), 0) + values
    keys = list(totals)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([k[0] for k in keys], pa.int32()),
            pa.array([k[1] for k in keys], pa.int32()),
            pa.array([totals[k].tobytes() for k in keys], pa.binary()),
        ],
        names=["part", "branch", "sums"],
    )


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors for all words of the corpus, as a table by word hash of fixed size (2 MB)."""
    schema = "part int, branch int, sums binary"
    branches = documents.select("text").mapInArrow(_neighbour_sums, schema)
    branches = branches.repartition("part", "branch").mapInArrow(_add_up, schema)
    whole = branches.withColumn("branch", F.lit(0)).repartition(_PARTS, "part").mapInArrow(_add_up, schema)
    parts = {row.part: np.frombuffer(row.sums) for row in whole.collect()}
    if not parts:
        return np.zeros((WORD_ROWS, DIMENSIONS), np.float32)
    table = np.concatenate([parts[i] for i in range(_PARTS)]).reshape(WORD_ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each text; zeros without words."""
    out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
    for row, hashes in enumerate(WordHasher(WHITE_SPACE, lower=False).documents(texts)):
        if len(hashes):
            words, times = np.unique(hashes % np.uint64(WORD_ROWS), return_counts=True)
            share = (times / len(hashes)).astype(np.float32)
            chosen = vectors[words.astype(np.int64)]
            mean = share @ chosen
            out[row, :DIMENSIONS] = mean
            out[row, DIMENSIONS:] = np.sqrt(np.maximum(share @ (chosen * chosen) - mean * mean, 0))
    return out


class QualityModel(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        into, bias, out, shift = self.layers
        return np.maximum((pooled - self.mean) / self.spread @ into + bias, 0) @ out + shift

    def score(self, texts: pa.Array) -> np.ndarray:
        logits = self.logits(_pool(texts, self.vectors)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def _train(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit the two layers by Adam on batches of 256; the same rows always give the same network."""
    random = np.random.RandomState(0)
    layers = [
        random.randn(x.shape[1], HIDDEN) * np.sqrt(2 / x.shape[1]),
        np.zeros(HIDDEN),
        random.randn(HIDDEN) / np.sqrt(HIDDEN),
        np.zeros(1),
    ]
    first, second = ([np.zeros_like(w) for w in layers] for _ in range(2))
    step = 0
    for _ in range(int(np.clip(200_000 // len(x), 8, 60))):
        order = random.permutation(len(x))
        for start in range(0, len(x), 256):
            rows = order[start : start + 256]
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            gradients = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
            step += 1
            for i, g in enumerate(gradients):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                pace = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                layers[i] = layers[i] - pace * first[i] / (np.sqrt(second[i]) + 1e-8)
    return tuple(layers)


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature, from 0.25 to 16, under which the labels are likeliest."""
    if not len(y):
        return 1.0
    choices = 2.0 ** np.linspace(-2, 4, 61)
    signed = np.where(y == 1, -logits, logits)
    return float(choices[np.argmin([np.logaddexp(0, signed / t).mean() for t in choices])])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all ``documents``, a network from the labelled ones (``labels``: doc_id, quality)."""
    vectors = word_vectors(documents)
    sent = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = [row.tobytes() for row in _pool(batch.column("text"), sent.value)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pooled, pa.binary()), batch.column("label"), batch.column("calibrates")],
                names=["pooled", "label", "calibrates"],
            )

    texts = learners(documents, labels, "quality", MOST_LABELLED)
    rows = texts.mapInArrow(pool, "pooled binary, label int, calibrates boolean").collect()
    rows = sorted(rows)  # the network must not depend on the order in which tasks end
    x = np.array([np.frombuffer(r.pooled, np.float32) for r in rows], float).reshape(-1, 2 * DIMENSIONS)
    y, calibrates = np.array([r.label for r in rows]), np.array([r.calibrates for r in rows], bool)
    x_learn, y_learn = x[~calibrates], y[~calibrates]
    if not len(x_learn):
        nothing = (np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros(1), np.zeros(1))
        return QualityModel(vectors, np.zeros(x.shape[1]), np.ones(x.shape[1]), nothing)
    mean, spread = x_learn.mean(axis=0), x_learn.std(axis=0) + 1e-3
    model = QualityModel(vectors, mean, spread, _train((x_learn - mean) / spread, y_learn))
    return model._replace(temperature=_temperature(model.logits(x[calibrates]), y[calibrates]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``quality_score``, from 0 to 1; null and empty texts score alike.

    Without any labelled document all scores are 0.5. An existing column of that name is replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tuple(model))
    own = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(QualityModel(*sent.value).score(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, scores], names=[*batch.schema.names, "quality_score"]
            )

    return own.mapInArrow(
        score, T.StructType([*own.schema.fields, T.StructField("quality_score", T.DoubleType())])
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure the model by."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_quality(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
