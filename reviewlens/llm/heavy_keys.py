"""Join a large table with one row per key, though a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import new_folder

# A key is heavy if it holds more than one row in this many. So there are fewer heavy keys than that.
HEAVY_SHARE = 1000


def join_by_key(rows: DataFrame, keys: DataFrame, key: list[str], count: str) -> DataFrame:
    """Every row of ``rows`` with the columns of its key's row in ``keys``, which has all keys of ``rows``.

    ``count`` in ``keys`` says how many rows have the key. Rows of heavy keys
    stay where they are: the few heavy keys are sent to them. All others are
    shuffled by key. ``rows`` is read three times, so it should be stored.
    """
    spark = keys.sparkSession
    folder = new_folder(spark, "keys")
    keys.write.parquet(folder)
    keys = spark.read.parquet(folder)
    heavy = F.col(count) > max(1, rows.count() // HEAVY_SHARE)
    few = F.broadcast(keys.where(heavy))
    others = rows.join(few.select(*key), key, "left_anti").join(keys.where(~heavy), key)
    return rows.join(few, key).unionByName(others).drop(count)
