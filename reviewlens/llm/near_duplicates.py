"""Find near-duplicate documents with MinHash bands, odd sketches and exact checks.

1. Every text becomes its set of five-word shingles and 200 MinHash samples of
   that set. Documents with equal sets are one class from here on.
2. Samples are cut into bands; classes that agree on a band are candidates. All
   samples are also folded into an odd sketch, a small bitmap of parities. The
   number of bits in which two sketches differ tells their similarity well if
   it is high, so candidates that only met by chance are told apart without
   their texts. What remains falls into groups.
3. Within each group full shingle sets are compared, and the linked classes
   are joined into components.

Large buckets and groups are compared in blocks of bounded size, and no step
lists all pairs: once a text is linked to its component it needs no other link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bit_filter import BitFilter
from reviewlens.llm.components import connected_components
from reviewlens.llm.heavy_keys import join_by_key
from reviewlens.llm.words import SMALL_SLICE_BYTES, WordHasher, mix, shingles, small_batches
from reviewlens.session import new_folder

SIMILAR_PERCENT = 75
# Two texts of the least similarity to be linked miss each other in all bands once in 50,000 times.
BANDS, BAND_SAMPLES = 40, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
# Sampling errs by 0.03; candidates estimated this far below the threshold are no links.
LEAST_ESTIMATE = 0.55
BLOCK_ROWS = 4096

_MULTIPLIERS = (np.random.RandomState(41).randint(0, 2**31, SAMPLES) * 2 + 1).astype(np.uint32)
_SALTS = mix(np.arange(1, SAMPLES + 1).astype(np.uint64))
_MOST_DIFFERENT = SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - LEAST_ESTIMATE) / SKETCH_BITS))


def minhash(shingle_set: np.ndarray) -> np.ndarray:
    """The smallest value of each of the 200 hash functions over a set of shingles."""
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        block = _MULTIPLIERS[:, None] * values[start : start + 4096]
        np.minimum(lowest, block.min(axis=1), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """For each bit, whether an odd number of samples falls on it; packed into 64-bit words."""
    places = mix(samples + _SALTS) % np.uint64(SKETCH_BITS)
    odd = (np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def estimated_similarity(different_bits: np.ndarray) -> np.ndarray:
    """The Jaccard similarity at which two sketches are expected to differ in so many bits."""
    left = np.maximum(1 - 2 * np.asarray(different_bits) / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(slice_bytes=SMALL_SLICE_BYTES)
    for batch in small_batches(batches):
        n = len(batch)
        sizes, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        bands, sketches = np.zeros((n, BANDS), np.uint64), np.zeros((n, SKETCH_BITS // 64), np.int64)
        for row, words in enumerate(hasher.documents(batch.column("text"))):
            if not len(words):
                continue
            found = shingles(words)
            samples = minhash(found).astype(np.uint64)
            sizes[row] = len(found)
            keys[row] = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
            bands[row] = mix(mix(samples + _SALTS)).reshape(BANDS, BAND_SAMPLES).sum(axis=1, dtype=np.uint64)
            sketches[row] = odd_sketch(samples)

        def lists(values: np.ndarray) -> pa.Array:
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64).ravel()))

        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes),
                pa.array(keys[:, 0].view(np.int64) if n else np.zeros(0, np.int64)),
                pa.array(keys[:, 1].copy().view(np.int64)),
                lists(bands),
                lists(sketches),
            ],
            names=["doc_id", "n_shingles", "key_1", "key_2", "bands", "sketch"],
        )


def _in_blocks(rows: DataFrame, group: str, group_size: Column) -> DataFrame:
    """Rows with ``task``: all rows of a small group share one, and any two rows of a large one share some.

    Large groups are dealt into blocks, and there is a task for each two blocks.
    """
    blocks = F.ceil(group_size / BLOCK_ROWS).cast("int")
    dealt = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("doc_id"), "_blocks").cast("int"))
    paired = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return paired.withColumn("task", task).drop("_blocks", "_own", "_other")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``task``, given that rows come in that order."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        tasks = batch.column("task").to_numpy()
        if waiting and waiting[0].column("task")[0].as_py() != tasks[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        starts = [0, *(np.flatnonzero(np.diff(tasks)) + 1).tolist(), len(tasks)]
        for start, end in zip(starts, starts[1:]):
            waiting.append(batch.slice(start, end - start))
            if end < len(tasks):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _joined(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(row, other row) links that connect all rows which a chain of similar rows connects.

    ``similar(row, others)`` says which of the others are similar to the row.
    Each row is only compared with those that nothing has reached yet.
    """
    unreached = np.arange(n)
    while len(unreached) > 1:
        waiting, unreached = [int(unreached[0])], unreached[1:]
        while waiting and len(unreached):
            row = waiting.pop()
            hit = similar(row, unreached)
            for other in unreached[hit].tolist():
                yield row, other
                waiting.append(other)
            unreached = unreached[~hit]


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _sketch_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[tuple[int, int]] = []
    for group in _groups(batches):
        ids = group["doc_id"].to_numpy()
        sketches = group["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)

        def similar(row: int, others: np.ndarray, sketches: np.ndarray = sketches) -> np.ndarray:
            different = np.bitwise_count(sketches[others] ^ sketches[row]).sum(axis=1)
            return different <= _MOST_DIFFERENT

        found += [(int(ids[a]), int(ids[b])) for a, b in _joined(len(ids), similar)]
        if len(found) > 100_000:
            yield _edges(found)
            found = []
    yield _edges(found)


class _ShingleSets:
    """Shingle sets of a group of texts, compared by numbers of common shingles."""

    def __init__(self, sets: list[np.ndarray]):
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self._sizes = np.array([len(s) for s in sets])
        self._sets = np.split(numbers, np.cumsum(self._sizes)[:-1])
        self._present = np.zeros(numbers.max(initial=0) + 1, bool)
        self._others = self._numbers = self._starts = np.zeros(0, np.int64)

    def similar(self, row: int, others: np.ndarray) -> np.ndarray:
        """Whether each of the others has at least 75% of its union with the row in common."""
        if 2 * len(others) <= len(self._others) or not len(self._others):
            self._others = others
            self._numbers = np.concatenate([self._sets[i] for i in others])
            self._starts = np.cumsum(self._sizes[others]) - self._sizes[others]
        self._present[self._sets[row]] = True
        common = np.add.reduceat(self._present[self._numbers], self._starts, dtype=np.int64)
        self._present[self._sets[row]] = False
        common = common[np.searchsorted(self._others, others)]
        return 100 * common >= SIMILAR_PERCENT * (self._sizes[row] + self._sizes[others] - common)


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(slice_bytes=SMALL_SLICE_BYTES)
    for group in _groups(batches):
        ids = group["doc_id"].to_numpy()
        sets = _ShingleSets([shingles(words) for words in hasher.documents(group["text"])])
        yield _edges([(int(ids[a]), int(ids[b])) for a, b in _joined(len(ids), sets.similar)])


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``documents`` (doc_id, text).

    Texts are linked if they share at least 75% of their distinct five-word
    shingles; a text of fewer words is one shingle. component_id is the smallest doc_id that
    links lead to. Texts without words have no shingles and no links. Rows
    without a doc_id have no component. Rows that repeat a doc_id count as one
    document with the links of all of them.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    folder = new_folder(spark, "signatures")
    texts.mapInArrow(
        _signatures,
        "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>, sketch array<long>",
    ).write.parquet(folder)
    signatures = spark.read.parquet(folder)
    with_words = signatures.where("n_shingles > 0 and doc_id is not null")

    key = ["key_1", "key_2", "n_shingles"]
    classes = with_words.groupBy(*key).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("rows"))
    of_class = classes.select(F.col("class_id").alias("doc_id")).distinct()
    class_folder = new_folder(spark, "classes")
    with_words.join(of_class, "doc_id", "left_semi").select("doc_id", "bands", "sketch").write.parquet(class_folder)
    firsts = spark.read.parquet(class_folder)

    banded = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("doc_id", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    candidates = banded.join(shared, "bucket").join(firsts.select("doc_id", "sketch"), "doc_id")
    by_task = _in_blocks(candidates, "bucket", F.col("members")).select("task", "doc_id", "sketch")
    near = by_task.repartition("task").sortWithinPartitions("task", "doc_id").mapInArrow(_sketch_links, "a long, b long")
    groups = connected_components(near)

    sizes = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members")
    chosen = BitFilter.of(members.select("doc_id"), "doc_id")
    grouped = chosen.rows(texts, "doc_id").join(members, "doc_id")
    by_task = _in_blocks(grouped, "component", F.col("members")).select("task", "doc_id", "text")
    links = by_task.repartition("task").sortWithinPartitions("task", "doc_id").mapInArrow(_exact_links, "a long, b long")
    # Only classes are linked, so exact copies don't meet. An id with several texts links their classes.
    repeated = with_words.groupBy("doc_id").agg(F.count("*").alias("texts")).where("texts > 1")
    same_id = with_words.join(repeated, "doc_id").join(classes, key)
    linked = connected_components(links.unionByName(same_id.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))))
    named = classes.join(linked, F.col("class_id") == F.col("node"), "left").select(
        *key, "rows", F.coalesce("component", "class_id").alias("component")
    )
    found = join_by_key(with_words.select("doc_id", *key), named, key, "rows")
    of_document = found.groupBy("doc_id").agg(F.min("component").alias("component"))
    return (
        signatures.select("doc_id", "n_shingles")
        .join(of_document, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each component: that of its smallest doc_id.

    Rows that repeat a doc_id with different texts are documents of their own.
    Rows without a doc_id all stay, since there is no telling which documents they are.
    """
    # Rows are packed up, so that no column of theirs can clash.
    known = documents.where("doc_id is not null").select(
        "doc_id", F.struct(*documents.columns).alias("document"), F.xxhash64("doc_id", "text").alias("_row")
    )
    found = near_duplicates(known.select(F.col("_row").alias("doc_id"), "document.text"))
    components = found.select(F.col("doc_id").alias("_row"), "component_id")
    kept = (
        known.select("doc_id", "_row")
        .join(components, "_row")
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "_row")).alias("first"))
        .select("first._row")
    )
    one_each = known.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select("document.*")
    return one_each.unionByName(documents.where("doc_id is null"))
