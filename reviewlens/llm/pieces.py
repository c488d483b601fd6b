"""Tokenise texts piece by piece, so that each distinct piece is encoded once.

A byte-level tokeniser that splits texts by its usual pattern always starts a
new token at a space that stands before a non-space character. Texts can thus
be cut there, and the ids of the pieces put together are the ids of the text.
Most pieces are words that come up again and again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

T = TypeVar("T")

# Texts are taken together up to about this many characters.
SLICE_CHARS = 1 << 22

# Spaces at which a text can't be cut; while it is cut up, a private-use character stands for them.
_LOOSE_SPACE = re.compile(r" (?=\s|\Z)")
_STAND_IN = "\ue000"
# Pieces that are empty or hold white space, and those whose comma or full stop is always a token of its own.
_NOT_A_WORD = r"^$|[\s\x0b\x1c-\x1f\x{85}\p{Z}\x{e000}]"
_STOPPED = r"\p{L}[,.]$"


def send_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """A tokeniser file's contents, for ``kept_encoder`` in the tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"contents": file.read()})


def kept_encoder(sent: Broadcast, make: Callable[[str], T]) -> T:
    """What ``make`` builds from the contents, kept for later tasks of the same worker."""
    value = sent.value
    if "encoder" not in value:
        value["encoder"] = make(value["contents"])
    return value["encoder"]


def cut_up(values: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The stretches of ``values`` up to each of the ascending ``ends``."""
    ends = ends.tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def looked_up(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen ones of the stretches of ``values`` that have these starts and lengths, end to end."""
    taken = lengths[chosen]
    shift = np.repeat(starts[chosen] - np.cumsum(taken) + taken, taken)
    return values[shift + np.arange(len(shift))]


def can_cut(tokenizer: dict) -> bool:
    """Whether a tokeniser file's contents promise that texts can be cut into pieces."""
    first = tokenizer.get("pre_tokenizer") or {}
    plain = first.get("type") == "ByteLevel" and first.get("use_regex", True)
    return plain and not first.get("add_prefix_space") and not tokenizer.get("normalizer")


def end_to_end(stretches: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays of ids as one array, and their lengths."""
    return np.concatenate([np.zeros(0, "<i4"), *stretches]), np.fromiter(map(len, stretches), np.int64, len(stretches))


class PieceEncoder:
    """Encodes texts with two functions that return ids end to end and the number for each string.

    ``encode`` takes any strings. ``encode_words`` takes an Arrow array of words
    without white space and encodes each as if a space stood before it. Texts
    that contain one of the ``special`` strings are encoded whole, as are all
    texts if ``cut`` is false.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        encode_words: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        special: list[str],
        cut: bool = True,
    ):
        self._encode, self._encode_words, self._cut = encode, encode_words, cut
        self._special = [*special, _STAND_IN]

    def _cut_and_encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts that can be cut; each distinct piece is encoded once."""
        marked = pa.array([_LOOSE_SPACE.sub(_STAND_IN, text) for text in texts], pa.large_string())
        split = pc.split_pattern(marked, " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        pieces = coded.dictionary
        stopped = pc.match_substring_regex(pieces, _STOPPED)
        stems = pc.if_else(stopped, pc.utf8_slice_codeunits(pieces, 0, -1), pieces).dictionary_encode()
        odd = pc.match_substring_regex(stems.dictionary, _NOT_A_WORD)

        # A text's first piece has no space before it.
        firsts = pieces.take(pa.array(which[bounds[:-1]])).to_pylist()
        others = [" " + piece for piece in stems.dictionary.filter(odd).to_pylist()] + firsts
        word_ids, word_lengths = self._encode_words(stems.dictionary.filter(pc.invert(odd)))
        other_ids, other_lengths = self._encode([*(o.replace(_STAND_IN, " ") for o in others), ",", "."])
        ids, lengths = np.concatenate([word_ids, other_ids]), np.concatenate([word_lengths, other_lengths])

        # Where each stem's ids are in that list: words come first, then the others, comma and full stop.
        odd = odd.to_numpy(zero_copy_only=False)
        place = np.where(odd, len(word_lengths) + np.cumsum(odd), np.cumsum(~odd)) - 1
        units = place[stems.indices.to_numpy()][which]
        units[bounds[:-1]] = len(lengths) - 2 - len(texts) + np.arange(len(texts))
        stops = np.where(pc.ends_with(pieces, ",").to_numpy(zero_copy_only=False), len(lengths) - 2, len(lengths) - 1)
        has_stop = stopped.to_numpy(zero_copy_only=False)[which]
        has_stop[bounds[:-1]] = False
        after = np.flatnonzero(has_stop)
        units = np.insert(units, after + 1, stops[which[after]])
        ends = bounds[1:] + np.cumsum(has_stop)[bounds[1:] - 1]
        return cut_up(looked_up(ids, np.cumsum(lengths) - lengths, lengths, units), np.cumsum(lengths[units])[ends - 1])

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole = [not self._cut or any(s in text for s in self._special) for text in texts]
        parts = [text for text, w in zip(texts, whole, strict=True) if not w]
        cut = iter(self._cut_and_encode(parts) if parts else ())
        for text, w in zip(texts, whole, strict=True):
            yield self._encode([text])[0] if w else next(cut)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit integers; null counts as empty."""
        start, chars = 0, 0
        texts = [text or "" for text in texts]
        for i, text in enumerate(texts):
            chars += len(text)
            if chars >= SLICE_CHARS or i == len(texts) - 1:
                yield from self._slice(texts[start : i + 1])
                start, chars = i + 1, 0
