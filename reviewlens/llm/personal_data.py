"""Find personal data and the words that give it away, and sanitise texts.

Email addresses, IP addresses, payment cards and phone numbers are found by
pattern. They are the protected entities. A word can still reveal who is meant
after the entity itself is gone, a name that goes with a mail address for
instance. How much it reveals is estimated from the texts of the whole corpus:

    disclosure = (log P(entity | word) - log P(entity)) / -log P(entity)

which is 0 for an unrelated word and 1 for a word found only in texts with that
entity. Words above the thresholds are generalised or removed wherever they stand.

Near copies of a text are no further proof. A word that shares a single text
with an entity proves little by itself, as every text has words of its own. If
it stands beside the entity, P(entity | word) is weighted by how often such
words turn out to go with entities of that kind, over all entities of the kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.bit_filter import BitFilter
from reviewlens.llm.near_duplicates import near_duplicates
from reviewlens.llm.words import ASCII_PUNCTUATION, SMALL_SLICE_BYTES, WHITE_SPACE, WordHasher, small_batches
from reviewlens.session import new_folder

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
GENERALISE_FROM, REMOVE_FROM = 0.9, 0.99
# A word and an entity are related by themselves if chance would put the entity
# into all their common texts less than once in this many times.
LEAST_ODDS = 10_000
# A word stands beside an entity if there are fewer than this many words between them.
BESIDE_WORDS = 6

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_SEPARATORS = WHITE_SPACE + ASCII_PUNCTUATION
_WORD = re.compile("[^" + re.escape(_SEPARATORS.decode()) + "]+")

SPAN = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
    ]
)
_ENTITY = T.StructType(
    [
        T.StructField("entity", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("beside", T.ArrayType(T.LongType())),
    ]
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            start = at
            while start > free and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", max(free, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as in ``KINDS``, then start."""
    spans = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _words(text: str, spans: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of each word of a text, and which words lie outside all spans."""
    words = np.array([m.span() for m in _WORD.finditer(text)], np.int64).reshape(-1, 2)
    taken = np.array(sorted(span[1:] for span in spans), np.int64).reshape(-1, 2)
    reached = np.append(0, np.maximum.accumulate(taken[:, 1]))
    return words, reached[np.searchsorted(taken[:, 0], words[:, 1])] <= words[:, 0]


def _entities(text: str, spans: list[tuple[str, int, int]], hashes: np.ndarray) -> tuple[list[dict], np.ndarray]:
    """The distinct entities of a text with the words beside them, and all its distinct words outside entities."""
    words, free = _words(text, spans)
    beside: dict[tuple[str, str], set[int]] = {}
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else _NOT_DIGITS.sub(".", text[start:end])
        first, last = np.searchsorted(words[:, 1], start, "right"), np.searchsorted(words[:, 0], end)
        near = np.r_[max(0, first - BESIDE_WORDS) : first, last : min(len(words), last + BESIDE_WORDS)].astype(np.int64)
        beside.setdefault((kind, value), set()).update(hashes[near[free[near]]].tolist())
    found = []
    for (kind, value), near in beside.items():
        key = int.from_bytes(blake2b(f"{kind} {value}".encode(), digest_size=8).digest(), "little", signed=True)
        found.append({"entity": key, "kind": kind, "beside": sorted(near)})
    return found, np.unique(hashes[free])


def _scan(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(_SEPARATORS, slice_bytes=SMALL_SLICE_BYTES)
    for batch in small_batches(batches):
        texts = [text or "" for text in batch.column("text").to_pylist()]
        spans = [personal_spans(text) for text in texts]
        some = [row for row, found in enumerate(spans) if found]
        entities: list[list[dict]] = [[] for _ in texts]
        words: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        for row, hashes in zip(some, hasher.documents(pa.array([texts[row] for row in some], pa.string())), strict=True):
            entities[row], words[row] = _entities(texts[row], spans[row], hashes.view(np.int64))
        named = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans]
        columns = [batch.column("doc_id"), batch.column("text_key"), named, entities, words]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type) for c, f in zip(columns, schema, strict=True)],
            schema=schema,
        )


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _documents_with(text: DataFrame, words: DataFrame) -> DataFrame:
    """``word`` and ``documents``, the number of texts that hold it, for each of ``words``.

    A bit filter keeps most other words from being shuffled.
    """
    wanted = BitFilter.of(words, "word")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS, slice_bytes=SMALL_SLICE_BYTES)
        for batch in batches:
            kept = []
            for _, hashes, first in hasher.slices(batch.column(0)):
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                hit = wanted.test(hashes)
                pairs = np.unique(np.stack([owner[hit], hashes[hit].view(np.int64)], 1), axis=0)
                kept.append(pairs[:, 1])
            found, n = np.unique(np.concatenate(kept or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["word", "documents"])

    counts = text.select("text").mapInArrow(count, "word long, documents long")
    return counts.groupBy("word").agg(F.sum("documents").alias("documents")).join(words, "word", "left_semi")


def _revealing_words(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``word`` and ``disclosure`` of each word that gives an entity away."""
    spark = documents.sparkSession
    total = float(max(found.count(), 2))
    row = F.xxhash64("doc_id", "text_key").alias("row")
    holders = found.where(F.size("entities") > 0).select(row, "entities", "words")
    known_folder = new_folder(spark, "entities")
    each = holders.select("row", F.inline("entities"))
    each.groupBy("entity").agg(F.count("*").alias("known")).write.parquet(known_folder)
    known = spark.read.parquet(known_folder)

    # Only texts that share an entity can be copies that matter.
    again = each.join(known.where("known > 1"), "entity").select("row").distinct()
    chosen = BitFilter.of(again, "row")
    own_key = F.xxhash64("doc_id", F.xxhash64("text")).alias("doc_id")
    # Stored, so that no task filters and compares texts at once, which takes twice the Python workers.
    text_folder = new_folder(spark, "texts-to-compare")
    chosen.rows(documents.select(own_key, "text"), "doc_id").write.parquet(text_folder)
    copies = near_duplicates(spark.read.parquet(text_folder)).groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("copy_of"))

    pair_folder = new_folder(spark, "revealing-words")
    (
        holders.select("row", "entities", F.explode("words").alias("word"))
        .select("row", "word", F.inline("entities"))
        .select("row", "word", "entity", "kind", F.array_contains("beside", F.col("word")).alias("near"))
        .join(known, "entity")
        .where("near or known > 1")
        .join(copies, "row", "left")
        .groupBy("entity", "kind", "known", "word")
        .agg(
            F.count("*").alias("together"),
            F.count_distinct(F.coalesce("copy_of", "row")).alias("texts"),
            F.max("near").alias("near"),
        )
        .where("near or texts > 1")
        .write.parquet(pair_folder)
    )
    pairs = spark.read.parquet(pair_folder)
    count_folder = new_folder(spark, "word-counts")
    _documents_with(documents, pairs.select("word").distinct()).write.parquet(count_folder)
    pairs = pairs.join(spark.read.parquet(count_folder), "word")
    # Of words in two texts, one of them with the entity beside the word: how often does the other hold it too?
    both, one = F.count_if(F.col("texts") == 2), F.count_if(F.col("together") == 1)
    kinds = pairs.where("near and documents = 2").groupBy("kind").agg((both / (both + one / 2 + 1)).alias("goes_with"))
    surprise = -F.log(F.col("known") / F.lit(total))
    proven = F.col("texts") * surprise >= float(np.log(LEAST_ODDS))
    weight = F.when(proven & (F.col("texts") > 1), 1.0).when(F.col("near"), F.col("goes_with"))
    disclosure = 1 + F.log(weight * F.col("together") / F.col("documents")) / surprise
    return (
        pairs.join(F.broadcast(kinds), "kind", "left")
        .where(F.col("known") < total)
        .groupBy("word")
        .agg(F.max(disclosure).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
    )


def _places(keyed: DataFrame, words: DataFrame) -> DataFrame:
    """doc_id, text_key, word, start, end wherever one of ``words`` stands outside an entity, and some other places."""
    wanted = BitFilter.of(words, "word")
    schema = T.StructType(
        [keyed.schema["doc_id"]] + [T.StructField(c, T.LongType()) for c in ("text_key", "word", "start", "end")]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS, slice_bytes=SMALL_SLICE_BYTES)
        for batch in small_batches(batches):
            rows, found = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
            for row, hashes in enumerate(hasher.documents(batch.column("text"))):
                hit = wanted.test(hashes)
                if hit.any():
                    text = batch.column("text")[row].as_py()
                    places, free = _words(text, personal_spans(text))
                    hit &= free
                    found.append(np.column_stack([hashes[hit].view(np.int64), places[hit]]))
                    rows.append(np.full(hit.sum(), row))
            owners = batch.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows)))
            columns = [pa.array(c) for c in np.concatenate(found).T.copy()]
            yield pa.RecordBatch.from_arrays([*owners.columns, *columns], names=schema.names)

    return keyed.mapInArrow(find, schema)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every text: doc_id, text_key, spans, terms; one row per input row.

    ``spans`` holds the patterns' finds as (kind, start, end) in code points,
    by kind and start. ``terms`` holds the revealing words as (start, end,
    removed), also those in texts without the entity. ``text_key`` is a hash of the text and tells rows of a
    repeated doc_id apart. Null and empty texts have no spans. Only doc_id and text are read.
    """
    spark = documents.sparkSession
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("text_key", T.LongType()),
            T.StructField("spans", T.ArrayType(SPAN)),
            T.StructField("entities", T.ArrayType(_ENTITY)),
            T.StructField("words", T.ArrayType(T.LongType())),
        ]
    )
    arrow = _arrow_schema(schema)
    folder = new_folder(spark, "personal-data")
    keyed.mapInArrow(lambda batches: _scan(batches, arrow), schema).write.parquet(folder)
    found = spark.read.parquet(folder)

    word_folder = new_folder(spark, "disclosures")
    _revealing_words(documents, found).write.parquet(word_folder)
    revealing = spark.read.parquet(word_folder)
    term = F.struct("start", "end", (F.col("disclosure") >= REMOVE_FROM).alias("removed"))
    terms = (
        _places(keyed, revealing)
        .join(revealing, "word")
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_set(term)).alias("terms"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "terms")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return found.join(terms, same, "left").select(
        "doc_id", "text_key", "spans", F.coalesce("terms", F.array()).alias("terms")
    )


def _sanitise(text: str, spans: list[dict], terms: list[dict]) -> str:
    """Replace each span by its kind; a revealing word by what kind of word it is, or nothing."""
    changes = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
    for t in terms:
        word = text[t["start"] : t["end"]]
        general = "[NUMBER]" if any(map(str.isdigit, word)) else "[NAME]" if word[:1].isupper() else "[WORD]"
        changes.append((t["start"], t["end"], "" if t["removed"] else general))
    out, done = [], 0
    for start, end, new in sorted(changes):
        if start >= done:
            out += [text[done:start], new]
        done = max(done, end)
    return "".join(out) + text[done:]


def sanitise_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data and revealing words taken out of ``text``.

    Rows and columns stay as they are; null stays null. Where finds overlap,
    the first one's replacement stands for all of them.
    """
    found = (
        find_personal_data(documents)
        .where((F.size("spans") > 0) | (F.size("terms") > 0))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.first("spans").alias("_spans"), F.first("terms").alias("_terms"))
    )
    # Rows are packed up, so that no column of theirs can clash.
    rows = documents.select(F.struct(*documents.columns).alias("_row"))
    same = F.col("_row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("_key"))

    @F.udf("string", useArrow=True)
    def cleaned(text, spans, terms):
        return text if spans is None else _sanitise(text, spans, terms)

    text = cleaned("_row.text", "_spans", "_terms")
    joined = rows.join(found, same, "left")
    return joined.select(*[(text if c == "text" else F.col("_row")[c]).alias(c) for c in documents.columns])


def _joined(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where it stands."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    terms = F.transform("terms", lambda t: F.struct(F.lit(TERM).alias("kind"), t["start"], t["end"]))
    terms = terms.cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return found.select(
        "doc_id",
        *[_count(kind) for kind in KINDS],
        F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
        _joined(F.concat("spans", terms)).alias("spans"),
    )
