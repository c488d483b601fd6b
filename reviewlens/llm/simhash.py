"""Find near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, one for each bit of the hashes of a text's
three-word shingles: it is set if it is set in over half of them. Similar texts
get fingerprints that differ in few bits.

To find all fingerprints within 3 bits of each other without comparing all of
them, their bits are cut into 4 blocks. Two close fingerprints can't differ in
every block, so they share one, and only fingerprints that agree on a block meet. Where
too many agree, the same is done with the bits outside that block, again and again. After five
cuts so few bits are left that a group can't be large. Exact copies have one
fingerprint, which takes part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.llm.heavy_keys import join_by_key
from reviewlens.llm.sorted_rows import starts, whole_groups
from reviewlens.llm.word_lists import text_slices
from reviewlens.session import new_folder

MOST_DIFFERENT_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints that agree on a block are compared with each other up to this number.
GROUP_ROWS = 4096

_BITS = 64
_BLOCKS = MOST_DIFFERENT_BITS + 1
_CUTS = 5
_SLICE_BYTES = 1 << 21


def shingle_hashes(text: bytes) -> np.ndarray:
    """The XXH64 of every three-word shingle of a UTF-8 text, repeats included, A-Z in lower case.

    Words stand in a shingle with one space between them. A text of fewer words is one shingle.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return np.zeros(0, np.uint64)
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(text)]])[SHINGLE_WORDS - 1 :]
    if not len(ends):
        ends = np.array([len(text)])
    shingles = map(text.__getitem__, map(slice, starts[: len(ends)].tolist(), ends.tolist()))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(ends))


def simhash(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of some 64-bit hashes; 0 if there are none."""
    ones = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint`` (a long with the 64 bits) of every row; texts without words have 0."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, _SLICE_BYTES):
            texts = rows["text"].cast(pa.large_binary()).to_pylist()
            found = np.fromiter((simhash(shingle_hashes(text)) for text in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"].combine_chunks(), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint long")


def _cut(fixed: int) -> list[int]:
    """The bits outside ``fixed`` in four blocks, each put together with ``fixed``."""
    free = [1 << bit for bit in range(_BITS) if not fixed >> bit & 1]
    return [fixed | sum(free[i * len(free) // _BLOCKS : (i + 1) * len(free) // _BLOCKS]) for i in range(_BLOCKS)]


def _connected(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect what chains of close fingerprints, unsigned numbers here, connect.

    Each fingerprint is only compared with those that nothing has reached yet.
    """
    while len(values) > 1:
        first, reached, values = int(values[0]), [values[0]], values[1:]
        while reached and len(values):
            close = np.bitwise_count(values ^ reached.pop()) <= MOST_DIFFERENT_BITS
            if close.any():
                reached.extend(values[close])
                yield from zip(repeat(first), values[close].tolist())
                values = values[~close]


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links within rows of equal mask and block, which come one after the other."""
    for rows in whole_groups(batches, ["mask", "block"]):
        groups = np.split(rows["fingerprint"].to_numpy().view(np.uint64), np.flatnonzero(starts(rows, ["mask", "block"])) + 1)
        links = [link for group in groups for link in _connected(group)]
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def close_fingerprints(values: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the distinct longs in ``fingerprint`` that connect all within 3 bits of each other."""
    spark = values.sparkSession
    masks, links = [0], None
    rows = values.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    for cut in range(_CUTS):
        finer = [(_signed(m), [_signed(n) for n in _cut(m)]) for m in masks]
        masks = [n for m in masks for n in _cut(m)]
        blocks = spark.createDataFrame(finer, "mask long, finer array<long>")
        rows = (
            rows.join(F.broadcast(blocks), "mask")  # at most 4 ** 4 rows
            .select("fingerprint", F.explode("finer").alias("mask"))
            .withColumn("block", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        sizes = rows.groupBy("mask", "block").agg(F.count("*").alias("members")).where("members > 1")
        folder = new_folder(spark, "fingerprint-blocks")
        rows.join(sizes, ["mask", "block"]).write.parquet(folder)
        met = spark.read.parquet(folder)
        small = F.lit(True) if cut == _CUTS - 1 else F.col("members") <= GROUP_ROWS
        found = (
            met.where(small)
            .select("mask", "block", "fingerprint")
            .repartition("mask", "block")
            .sortWithinPartitions("mask", "block", "fingerprint")
            .mapInArrow(_links_in_groups, "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
        rows = met.where(~small).select("fingerprint", "mask")
        if not rows.head(1):
            break
    return links


def _signed(bits: int) -> int:
    """The long with these 64 bits."""
    return bits - (1 << _BITS) if bits >> (_BITS - 1) else bits


def simhash_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, ``fingerprint`` and component_id for every row of ``documents`` (doc_id, text).

    Rows are linked if their fingerprints differ in at most 3 bits, and
    component_id is the smallest doc_id that links lead to. Null and empty texts
    have fingerprint 0 and are linked like others. Rows that repeat a doc_id
    each come back, with their own fingerprint. Rows without a doc_id are linked too, but
    never give a component its name; a component of such rows alone has none.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "fingerprints")
    fingerprints(documents).write.parquet(folder)
    stored = spark.read.parquet(folder)
    first = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    linked = connected_components(close_fingerprints(first.select("fingerprint")))
    groups = first.join(linked, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(names, "component").select("fingerprint", "component_id", "rows")
    return join_by_key(stored, named, ["fingerprint"], "rows").select("doc_id", "fingerprint", "component_id")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal, and the component it belongs to."""
    found = simhash_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
