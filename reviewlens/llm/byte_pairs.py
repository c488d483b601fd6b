"""Byte-pair encoding and decoding of documents.

Words are not encoded one by one. All distinct new words of a batch are laid
end to end, and an index maps every adjacent pair that has a merge rule to all
its positions. Rules are applied in ascending rank, each to all its positions
at once, and only the pairs beside a merge are looked up again.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.llm.pieces import PieceEncoder, can_cut, kept_encoder, looked_up, send_tokenizer
from reviewlens.llm.words import small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids are spelled out, and pairs looked up, in blocks of this many.
_BLOCK = 1 << 16
# Texts are encoded in batches of about this many bytes; their ids take more room than they do.
_BATCH_BYTES = 1 << 21


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _Spelling:
    """Byte strings by id, looked up for whole arrays of ids at once."""

    def __init__(self, strings: list[bytes]):
        self._letters = np.frombuffer(b"".join(strings), np.uint8)
        self._lengths = np.array([len(s) for s in strings], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths

    def spell(self, ids: np.ndarray) -> bytes:
        blocks = (ids[at : at + _BLOCK] for at in range(0, len(ids), _BLOCK))
        return b"".join(looked_up(self._letters, self._starts, self._lengths, block).tobytes() for block in blocks)


class BytePairTokenizer:
    """Encodes and decodes as the vocabulary in a tokeniser file's JSON text says."""

    def __init__(self, contents: str):
        file = json.loads(contents)
        if not can_cut(file) or file["model"]["type"] != "BPE":
            raise ValueError("a byte-level BPE tokeniser without normaliser is needed")
        vocabulary = file["model"]["vocab"]
        letters = _byte_letters()
        self._special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._of_byte = np.array([vocabulary[c] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        left, right = (np.array([vocabulary[m[side]] for m in merges], np.int64) for side in (0, 1))
        self._pairs = left << 32 | right
        self._product = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._rank = np.argsort(self._pairs)
        self._sorted = self._pairs[self._rank]

        byte_of = {c: b for b, c in enumerate(letters)}
        strings = [b""] * (1 + max([*vocabulary.values(), *self._special.values()]))
        for token, i in vocabulary.items():
            strings[i] = bytes(byte_of[c] for c in token)
        for token, i in self._special.items():
            strings[i] = token.encode()
        self._text = _Spelling(strings)
        self._split = regex.compile(_SPLIT)
        self._cut_out = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._pieces = PieceEncoder(self._encode_strings, self._encode_spaced, list(self._special))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule that merges each pair, or -1."""
        if len(left) > _BLOCK:
            blocks = (slice(at, at + _BLOCK) for at in range(0, len(left), _BLOCK))
            return np.concatenate([self._ranks(left[block], right[block]) for block in blocks])
        pairs = left << 32 | right
        at = np.searchsorted(self._sorted, pairs)
        at[at == len(self._sorted)] = 0
        return np.where(self._sorted[at] == pairs, self._rank[at], -1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, none of them empty, and how many each has."""
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data], np.int64)
        ends = np.cumsum(lengths)
        symbols = self._of_byte[np.frombuffer(b"".join(data), np.uint8)]
        n = len(symbols)
        # Place n is a border on either side of every word.
        after, before = np.arange(1, n + 1), np.arange(-1, n)
        after[ends - 1] = n
        before[ends - lengths] = n
        after, symbols = np.append(after, n), np.append(symbols, -1)
        before[n] = n

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(places: np.ndarray) -> None:
            ranks = self._ranks(symbols[places], symbols[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            firsts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, start, end in zip(ranks[firsts].tolist(), firsts, [*firsts[1:], len(ranks)], strict=True):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(places[start:end])

        index(np.flatnonzero(after[:n] < n))
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            places = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            following = after[places]
            left, right = self._pairs[rank] >> 32, self._pairs[rank] & 0xFFFFFFFF
            current = (symbols[places] == left) & (symbols[following] == right)
            places, following = places[current], following[current]
            if left == right and len(places) > 1:
                # In a run of one symbol every other pair is merged, from the left.
                number = np.arange(len(places))
                linked = np.append(False, following[:-1] == places[1:])
                keep = (number - np.maximum.accumulate(np.where(linked, 0, number))) % 2 == 0
                places, following = places[keep], following[keep]
            if not len(places):
                continue
            beyond = after[following]
            symbols[places], symbols[following] = self._product[rank], -1
            after[places], before[beyond] = beyond, places
            before[n] = n
            index(np.concatenate([before[places], places]))

        kept = symbols[:n] >= 0
        return symbols[:n][kept].astype("<i4"), np.diff(np.cumsum(kept)[ends - 1], prepend=0)

    def _encode_spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_strings([" " + word for word in words.to_pylist()])

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings and how many each has: special tokens are cut out, the rest is split into words."""
        split, counts = [], []
        for string in strings:
            parts = self._cut_out.split(string) if any(s in string for s in self._special) else [string]
            words = [w for p in parts for w in ([p] if p in self._special else self._split.findall(p))]
            split += words
            counts.append(len(words))
        new = list(set(split) - self._special.keys())
        ids, lengths = self._encode_words(new)
        ids = np.concatenate([ids, np.array([*self._special.values()], "<i4")])
        lengths = np.concatenate([lengths, np.ones(len(self._special), np.int64)])
        number = {word: i for i, word in enumerate([*new, *self._special])}
        words = np.fromiter(map(number.__getitem__, split), np.int64, len(split))
        ends = np.append(0, np.cumsum(lengths[words]))[np.cumsum(counts, dtype=np.int64)]
        return looked_up(ids, np.cumsum(lengths) - lengths, lengths, words), np.diff(ends, prepend=0)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        return self._pieces.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included; broken UTF-8 is replaced."""
        return self._text.spell(ids).decode(errors="replace")


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``documents`` with a column ``ids``, the token ids of ``text`` (null: no ids).

    ``tokenizer`` is the path of a tokeniser file that the session's own
    machine can read. An existing column ``ids`` is replaced.
    """
    sent = send_tokenizer(documents.sparkSession, tokenizer or default_tokenizer())
    own = documents.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept_encoder(sent, BytePairTokenizer)
        for batch in small_batches(batches, most_bytes=_BATCH_BYTES):
            ids = list(coder.encode(batch.column("text").to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "ids"])

    schema = T.StructType([*own.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return own.mapInArrow(encode, schema)


def token_round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the decimal ids joined by commas and of the decoded
    text in UTF-8, so two tokenisers or runs can be compared without keeping
    the ids. Null counts as empty text.
    """
    sent = send_tokenizer(documents.sparkSession, tokenizer or default_tokenizer())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept_encoder(sent, BytePairTokenizer)
        decimals = _Spelling([b"%d," % i for i in range(1 << 17)])
        for batch in small_batches(batches, most_bytes=_BATCH_BYTES):
            counts, ids_digests, text_digests = [], [], []
            for ids in coder.encode(batch.column("text").to_pylist()):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(decimals.spell(ids)[:-1]).hexdigest())
                text_digests.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"))
