"""A filter of fixed size that keeps most rows a join would drop from being shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


class BitFilter:
    """Remembers 64-bit keys by one bit each, in 2 MB however many there are.

    A key that was put in always passes; another passes if it shares a bit.
    So a join must still follow.
    """

    def __init__(self, packed: bytes):
        self._packed = packed

    @classmethod
    def of(cls, keys: DataFrame, column: str) -> BitFilter:
        slot = F.pmod(column, F.lit(BITS)) + 1
        parts = (
            keys.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
            .collect()
        )
        packed = np.zeros(BITS // 8, np.uint8)
        for part, bits in parts:
            packed[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
        return cls(packed.tobytes())

    def test(self, keys: np.ndarray) -> np.ndarray:
        """Which of some 64-bit integers may have been put in."""
        slots = keys.view(np.int64) % BITS
        packed = np.frombuffer(self._packed, np.uint8)
        return (packed[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1

    def rows(self, table: DataFrame, column: str) -> DataFrame:
        """The rows whose long ``column`` passes; null doesn't."""
        sent = table.sparkSession.sparkContext.broadcast(self._packed)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                known = batch.filter(batch.column(column).is_valid())
                yield known.filter(pa.array(BitFilter(sent.value).test(known.column(column).to_numpy())))

        return table.mapInArrow(keep, table.schema)
