"""Compare sources by the terms that their documents use.

Most texts repeat the same white-space chunks, punctuation included. So texts are
only cut at white space, and each distinct chunk of the whole corpus is taken
apart into terms once:

1. The chunks of some thousand documents at a time, a stretch, are counted per
   document. Each distinct chunk becomes one row with a list of the documents that
   hold it and how often, so that a common word costs one row a stretch.
2. Rows of one chunk come together. It is taken apart once, and its terms
   take over the list.
3. Rows of one term come together. A document can hold a term in several chunks,
   so its lists are merged by document before documents and occurrences are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.sorted_rows import starts, whole_groups
from reviewlens.llm.word_lists import split_words, text_slices
from reviewlens.session import new_folder

# A run of letters A to Z and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 10
MOST_TERMS = 10

_STRETCH_BYTES = 1 << 25
_BATCH_ROWS = 20_000
# Rows of one chunk or term come together from so many input partitions (some 30 GB of text), and
# their totals afterwards. So no task gets all rows of a common word, however large the corpus.
_PARTITIONS_TOGETHER = 256

_STRETCH_DOCUMENTS = 1 << 16

_HELD = "stretch long, held binary"
# What ``held`` says of a document besides its number in the stretch, which takes 16 bits.
_USE = np.dtype([("count", "<u4"), ("group", "<i8")])
_UNITS = 1 + _USE.itemsize // 2


def _places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``held`` lists of these lengths, end to end, each document's number and its use stand.

    A list has all numbers first, as equal uses in a row hardly take room in a shuffle. Counted in 16 bits.
    """
    before = np.cumsum(lengths) - lengths
    entry = np.arange(lengths.sum()) - np.repeat(before, lengths)
    start = np.repeat(before * _UNITS, lengths)
    return start + entry, start + np.repeat(lengths, lengths) + (_UNITS - 1) * entry


def pack(documents: np.ndarray, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lists of documents and their uses, end to end, as ``unpack`` takes them."""
    number, use = _places(lengths)
    held = np.empty(len(documents) * _UNITS, "<u2")
    held[number] = documents
    for i, part in enumerate(uses.view("<u2").reshape(-1, _UNITS - 1).T):
        held[use + i] = part
    return held


def unpack(held: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and uses of packed lists of these lengths."""
    number, use = _places(lengths)
    return held[number], np.stack([held[use + i] for i in range(_UNITS - 1)], axis=1).view(_USE).ravel()


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each distinct chunk of a stretch: its documents, their groups and how often they hold it."""
    partition, number = TaskContext.get().partitionId(), 0
    for texts in text_slices(batches, _STRETCH_BYTES):
        for start in range(0, len(texts), _STRETCH_DOCUMENTS):
            yield from _count_stretch(texts.slice(start, _STRETCH_DOCUMENTS), (partition << 32) + number)
            number += 1


def _count_stretch(rows: pa.Table, stretch: int) -> Iterator[pa.RecordBatch]:
    rows = rows.take(pc.sort_indices(rows["group"]))  # for uses that repeat, see _places
    words, bounds = split_words(rows["text"])
    coded = words.dictionary_encode()
    pairs = coded.indices.to_numpy() * np.int64(len(rows))
    pairs += np.repeat(np.arange(len(rows)), np.diff(bounds))
    del words
    pairs, counts = np.unique(pairs, return_counts=True)
    chunk, document = np.divmod(pairs, len(rows))
    uses = np.empty(len(pairs), _USE)
    uses["count"], uses["group"] = counts, rows["group"].to_numpy()[document]
    lengths = np.bincount(chunk, minlength=len(coded.dictionary))
    ends = np.concatenate([[0], np.cumsum(lengths)]) * _UNITS * 2
    lists = [None, pa.py_buffer(ends), pa.py_buffer(pack(document, uses, lengths))]
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), lists)
    table = pa.table([coded.dictionary, pa.array(np.full(len(held), stretch)), held], names=["chunk", "stretch", "held"])
    small = pa.schema([("chunk", pa.string()), ("stretch", pa.int64()), ("held", pa.binary())])
    for start in range(0, len(table), _BATCH_ROWS):
        yield from table.slice(start, _BATCH_ROWS).cast(small).to_batches()


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of chunks as rows of their terms, with repeats; each chunk's rows come one after the other."""
    find = re.compile(TERM).findall
    for rows in whole_groups(batches, ["chunk"]):
        first = np.concatenate([[0], np.flatnonzero(starts(rows, ["chunk"])) + 1])
        chunks = pc.ascii_lower(rows["chunk"].take(pa.array(first))).to_pylist()
        terms = [find(chunk) for chunk in chunks]
        repeats = np.repeat(np.fromiter(map(len, terms), np.int64, len(terms)), np.diff([*first, len(rows)]))
        row = np.repeat(np.arange(len(rows)), repeats)
        # Within a chunk the terms come row by row.
        of_chunk = np.repeat(np.arange(len(terms)), np.diff([*first, len(rows)]))
        places = np.cumsum([0, *map(len, terms)])[of_chunk[row]] + np.arange(len(row)) - (np.cumsum(repeats) - repeats)[row]
        flat = pa.array([term for found in terms for term in found], pa.string())
        table = rows.drop_columns("chunk").take(pa.array(row)).add_column(0, "term", flat.take(pa.array(places)))
        yield from table.to_batches(_BATCH_ROWS)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and occurrences by term and group; rows come sorted by term and stretch."""
    for rows in whole_groups(batches, ["term", "stretch"]):
        terms = rows["term"].combine_chunks().dictionary_encode()
        lists = rows["held"].to_pylist()
        lengths = np.fromiter(map(len, lists), np.int64, len(lists)) // (_UNITS * 2)
        document, uses = unpack(np.frombuffer(b"".join(lists), "<u2"), lengths)
        # A document that holds the term in two chunks comes twice.
        stretch = np.repeat(np.cumsum([0, *starts(rows, ["term", "stretch"])]), lengths)
        _, first = np.unique(stretch * _STRETCH_DOCUMENTS + document, return_index=True)
        names, group = np.unique(uses["group"], return_inverse=True)
        keys, place = np.unique(
            np.repeat(terms.indices.to_numpy(), lengths) * np.int64(len(names)) + group, return_inverse=True
        )
        documents = np.bincount(place[first], minlength=len(keys))
        occurrences = np.bincount(place, weights=uses["count"], minlength=len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                terms.dictionary.take(pa.array(keys // len(names))),
                pa.array(names[keys % len(names)]),
                pa.array(documents),
                pa.array(occurrences),
            ],
            names=["term", "group", "documents", "occurrences"],
        )


def term_counts(documents: DataFrame) -> DataFrame:
    """term, ``group``, ``documents`` that hold it and ``occurrences``, for a table of ``group`` (long) and ``text``.

    Terms are runs of letters, A-Z in lower case. Null and empty texts have none.
    """
    together = (F.shiftright("stretch", 32) / _PARTITIONS_TOGETHER).cast("int")
    apart = (
        documents.select("group", "text")
        .mapInArrow(_count_chunks, f"chunk string, {_HELD}")
        .repartition(together, "chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(_take_apart, f"term string, {_HELD}")
    )
    added = (
        apart.repartition(together, "term")
        .sortWithinPartitions("term", "stretch")
        .mapInArrow(_add_up, "term string, group long, documents long, occurrences long")
    )
    # Later groupings by term and more need no other shuffle.
    return (
        added.repartition("term")
        .groupBy("term", "group")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    )


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances between any two sources of a language, added up over the terms of a batch."""
    for batch in batches:
        languages = batch.column("lang")
        for lang in languages.unique():
            rows = batch.filter(pc.equal(languages, lang))
            counts, totals = (rows.column(c).flatten().to_numpy().reshape(len(rows), -1) for c in ("counts", "totals"))
            shares = share(counts, totals[0], rows.column("terms")[0].as_py())
            n = shares.shape[1]
            for i in range(n):
                own, others = shares[:, i : i + 1], np.delete(shares, i, axis=1)
                values = ((own - others) ** 2 // (own + others)).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(lang, n - 1),
                        pa.array(np.full(n - 1, i, np.int32)),
                        pa.array(np.delete(np.arange(n, dtype=np.int32), i)),
                        pa.array(values, pa.int64()),
                    ],
                    names=["lang", "i", "j", "value"],
                )


def share(count, total, terms, div=np.floor_divide):
    """One more than the billionths that ``count`` + 2 are of ``total`` + 2 * ``terms``, rounded down.

    Works on arrays and, with Spark's ``div``, on columns. It divides by
    thousandths, as a common word's count times a billion takes more than 64 bits.
    """
    rest, whole = count + 2, total + 2 * terms
    billionths = 0
    for _ in range(3):
        billionths = billionths * 1000 + div(rest * 1000, whole)
        rest = rest * 1000 % whole
    return billionths + 1


def _div(value: Column, by: Column) -> Column:
    return F.call_function("div", value, by)


def _distance(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def source_divergence(documents: DataFrame) -> DataFrame:
    """How far each source's use of terms is from that of the others, and which terms set it apart.

    ``documents`` has text, lang and source; null counts as empty in each.
    A language keeps the terms that at least 10 of its documents hold. Every source of a
    language gets rows of two parts, each ranked by value, ties by item:

    * ``pair``: for each other source of the language, the distance between their shares of all kept terms;
    * ``term``: the ten kept terms that it uses most above the language's own share.

    A language without kept terms has distances of 0. Repeated rows count as often as they come.
    """
    spark = documents.sparkSession
    empty = F.lit("")
    named = documents.select(*[F.coalesce(c, empty).alias(c) for c in ("lang", "source", "text")])
    named = named.withColumn("group", F.xxhash64("lang", "source"))
    folder = new_folder(spark, "source-terms")
    groups = named.select("group", "lang", "source").distinct()
    counts = term_counts(named).join(groups, "group")
    used = F.struct("source", "occurrences")
    (
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"), F.collect_list(used).alias("used"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents")
        .write.parquet(folder)
    )
    kept = spark.read.parquet(folder)

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("occurrences").alias("lang_total"))
    totals = kept.select("lang", F.inline("used")).groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    sources = (
        groups.select("lang", "source")
        .join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
        .join(languages, "lang", "left")
        .na.fill(0, ["terms", "lang_total"])
    )
    counts = kept.join(sources, "lang").withColumn("used_by", F.map_from_entries("used"))
    apart = (
        counts.select(
            "lang",
            "terms",
            F.col("sources.total").alias("totals"),
            F.transform("sources", lambda s: F.coalesce(F.try_element_at("used_by", s.source), F.lit(0))).alias("counts"),
        )
        .mapInArrow(_distances, "lang string, i int, j int, value long")
        .groupBy("lang", "i", "j")
        .agg(F.sum("value").alias("value"))
    )
    names = sources.select("lang", F.col("sources.source").alias("names"))
    pairs = (
        names.select("lang", "names", F.posexplode("names").alias("i", "source"))
        .select("lang", "i", "source", F.posexplode("names").alias("j", "item"))
        .where("i <> j")
        .join(apart, ["lang", "i", "j"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    own, whole = F.col("own"), F.col("whole")
    terms = (
        kept.join(languages, "lang")
        .withColumn("whole", share(F.col("occurrences"), F.col("lang_total"), F.col("terms"), _div))
        .select("lang", "term", "terms", "whole", F.inline("used").alias("source", "count"))
        .join(totals, ["lang", "source"])
        .withColumn("own", share(F.col("count"), F.col("total"), F.col("terms"), _div))
        .where(own > whole)
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(own, whole).alias("value"))
    )
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best_first).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= MOST_TERMS))


def source_term_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that set each apart."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
