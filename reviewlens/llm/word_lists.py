"""Words of Arrow text columns as one flat array, cut at ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``most_bytes`` of text, whatever the sizes of Spark's batches.

    A longer text makes a table of its own. ``text`` comes without nulls, as a
    large string; null counts as empty.
    """
    waiting: list[pa.RecordBatch] = []
    room = most_bytes
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        start = done = 0
        while start < len(batch):
            end = int(np.searchsorted(sizes, done + room, "right"))
            if end == start and not waiting:
                end = start + 1
            if end > start:
                waiting.append(batch.slice(start, end - start))
                room -= int(sizes[end - 1]) - done
                start, done = end, int(sizes[end - 1])
            if start < len(batch):
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting, room = [], most_bytes
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, end to end, and where each text's words start and the last ones end.

    A word is a longest run of characters other than space, tab, line feed,
    vertical tab, form feed and carriage return.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(texts)
    words, bounds = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.binary_length(words).to_numpy() > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    return words.filter(pa.array(filled)), before[bounds - bounds[0]]
