"""Rows that Spark sorted by some keys, in tables that never part rows of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """For each row but the first, whether a key differs from the row before; keys have no nulls."""
    differs = np.zeros(max(0, len(rows) - 1), bool)
    for key in keys:
        column = rows[key]
        differs |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False) if len(differs) else differs
    return differs


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows in order, in tables that each hold all rows of their keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last = int(np.flatnonzero(starts(batch, keys))[-1]) + 1 if starts(batch, keys).any() else 0
        goes_on = waiting and all(waiting[-1][k][-1].equals(batch[k][0]) for k in keys)
        if last or not goes_on:
            done = [*waiting, batch.slice(0, last)] if last else waiting
            if done:
                yield pa.Table.from_batches(done).combine_chunks()
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()
