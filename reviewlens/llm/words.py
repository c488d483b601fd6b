"""Words and word shingles of Arrow text columns as numpy hash arrays.

A word is a maximal run of bytes outside a separator set, with A-Z lower-cased
on request. Hashing works on the column's UTF-8 buffer as a whole, so the cost
is a few nanoseconds a byte and no Python string is made per word. Null and
empty texts have no words. Hashes are 64 bits wide and equal words have equal
hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SHINGLE_WORDS = 5
# Texts are hashed in slices of about this many bytes to bound memory, which takes some 40 times as much.
SLICE_BYTES = 1 << 21
# For jobs that hold much else.
SMALL_SLICE_BYTES = 1 << 18
BATCH_BYTES = 1 << 23

_RANDOM = np.random.RandomState(20240229)
_BYTE_VALUES = _RANDOM.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_PLACE_VALUES = (_RANDOM.randint(1, 2**62, SHINGLE_WORDS, dtype=np.int64) * 2 + 1).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def small_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 8 MB of text, as long documents can make Spark's batches very large."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits texts at ``separators`` and hashes the words between them."""

    def __init__(self, separators: bytes = WHITE_SPACE, lower: bool = True, slice_bytes: int = SLICE_BYTES):
        self._slice_bytes = slice_bytes
        self._separator = np.zeros(256, bool)
        self._separator[np.frombuffer(separators, np.uint8)] = True
        value_of = np.arange(256)
        if lower:
            value_of[ord("A") : ord("Z") + 1] += 32
        self._values = _BYTE_VALUES[value_of]
        self._up = self._down = np.zeros(0, np.uint64)

    def _hash(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of the texts that ``offsets`` cut out of ``data``, and each text's first word."""
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
        inside = ~self._separator[data]
        new_text = np.zeros(len(data) + 1, bool)
        new_text[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | new_text[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | new_text[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=sums[1:])
        hashes = (sums[ends + 1] - sums[starts]) * self._down[starts]
        return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, word hashes, first word of each row and the end) for consecutive rows."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string())
        if texts.null_count:
            texts = texts.fill_null("")
        n = len(texts)
        if not n:
            return
        _, where, data = texts.buffers()
        offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < n:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + self._slice_bytes, "right")) - 1)
            end = min(end, n)
            cut = offsets[row : end + 1]
            yield row, *self._hash(data[cut[0] : cut[-1]], cut - cut[0])
            row = end

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The word hashes of each text, in order."""
        for _, hashes, first in self.slices(texts):
            for i in range(len(first) - 1):
                yield hashes[first[i] : first[i + 1]]


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of five words; a shorter text is one shingle."""
    if not len(words):
        return words
    if len(words) < SHINGLE_WORDS:
        whole = (words * _PLACE_VALUES[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))
        return mix(np.array([whole], np.uint64))
    n = len(words) - SHINGLE_WORDS + 1
    sums = words[:n] * _PLACE_VALUES[0]
    for place in range(1, SHINGLE_WORDS):
        sums += words[place : place + n] * _PLACE_VALUES[place]
    return np.unique(mix(sums))
