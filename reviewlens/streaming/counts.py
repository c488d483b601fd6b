"""Running counts over a stream of raw review records.

The raw feed lands as Parquet files in a folder; each micro-batch takes the
next file(s) in arrival order. Rows are cleaned as in batch cleaning. A row
equal in every column to one seen before is ignored however late it comes,
which takes streaming de-duplication state holding every distinct valid row
(use the RocksDB state store provider for large feeds). The row-wise filters
run before the de-duplication, which gives the same result and keeps invalid
rows out of the state.

Counts are kept in streaming aggregation state and written in update mode:
each micro-batch stores only the groups it changed, in its own partition of
the result folder, overwriting that partition if the batch is replayed after
a failure. Reading the result takes each group's row from its latest batch,
so a restart neither loses nor double-counts anything. A compaction writes
the current counts as a snapshot (deleting nothing); reads then combine the
newest snapshot with only the batches after it.

The late-cutoff variant bounds both kinds of state with a watermark: rows
whose event time falls more than the allowed lateness behind the latest
event time seen are dropped, duplicates are only looked for within that
horizon, and finished days leave the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import (
    epoch_millis_to_timestamp,
    is_nonblank_text,
    is_valid_rating,
    utc_date,
)
from reviewlens.operators.cleaning import fill_helpful_votes, with_derived_columns
from reviewlens.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

BATCH_COLUMN = "batch_id"

# The file source skips files much older than the newest one it has seen; late
# deliveries must not be lost that way.
NO_FILE_TOO_OLD = "36500d"


def record_digest(columns: Sequence[str]) -> Column:
    """A 256-bit digest, in hex, that only rows equal in ``columns`` share."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def drop_seen(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows equal in ``columns`` to any earlier row of the stream.

    What the stream remembers of a row for ever is a 256-bit digest, not the row.
    """
    return rows.withColumn("__digest", record_digest(columns)).dropDuplicates(["__digest"]).drop("__digest")


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` for its stateful operators.

    The stream copies the session settings when it starts, so the setting is
    changed only around ``start``.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def review_feed(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw review records arriving as Parquet files in ``folder``."""
    return (
        spark.readStream.schema(REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .parquet(folder)
    )


def clean_review_stream(raw: DataFrame) -> DataFrame:
    """Batch cleaning rules on a stream; repeats of any earlier row dropped."""
    valid = raw.where(is_valid_rating("rating") & is_nonblank_text("text"))
    return drop_seen(valid, REVIEW_COLUMNS).transform(fill_helpful_votes).transform(
        with_derived_columns
    )


def _store_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_running_counts(
    counts: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation, storing changed groups per micro-batch."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_store_updates(result_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_partitions(counts.sparkSession, writer, state_partitions)


SNAPSHOT_COLUMN = "upto_batch"


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, result_path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{_snapshots(result_path)}/{SNAPSHOT_COLUMN}=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    marks = [int(st.getPath().getParent().getName().split("=", 1)[1]) for st in found]
    return max(marks) if marks else None


def read_running_counts(
    spark: SparkSession, result_path: str, keys: Sequence[str], value: str = "review_count"
) -> DataFrame:
    """Current counts: each group's value from the latest batch that changed it.

    When a compacted snapshot exists, only the batches after it are read
    (partition pruning on the batch column) and combined with it.
    """
    stored = spark.read.parquet(result_path)
    upto = _latest_snapshot(spark, result_path)
    if upto is not None:
        snapshot = spark.read.parquet(f"{_snapshots(result_path)}/{SNAPSHOT_COLUMN}={upto}")
        recent = stored.where(F.col(BATCH_COLUMN) > upto)
        stored = snapshot.unionByName(recent.select(*snapshot.columns))
    return stored.groupBy(*keys).agg(F.max_by(value, BATCH_COLUMN).alias(value))


def compact_running_counts(
    spark: SparkSession, result_path: str, keys: Sequence[str], value: str = "review_count"
) -> int | None:
    """Write the current counts as a snapshot covering every stored batch.

    Nothing is deleted; later reads start from the newest snapshot and skip
    the batches it covers. Returns the last batch covered, or None when no
    batch is stored yet.
    """
    stored = spark.read.parquet(result_path)
    upto = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None or upto == _latest_snapshot(spark, result_path):
        return upto
    current = read_running_counts(spark, result_path, keys, value).withColumn(
        BATCH_COLUMN, F.lit(upto).cast("bigint")
    )
    current.write.mode("errorifexists").parquet(f"{_snapshots(result_path)}/{SNAPSHOT_COLUMN}={upto}")
    return upto


def monthly_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        F.col("review_year").alias("year"), F.col("review_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("review_count"))


def product_counts(clean: DataFrame, key: str = "asin") -> DataFrame:
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("review_count"))


def daily_counts_with_cutoff(raw: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Valid, non-repeated reviews per UTC day, dropping rows that arrive
    more than ``lateness`` behind the latest review time seen.

    Rows without a review time have no day and are left out.
    """
    timed = raw.where(
        is_valid_rating("rating") & is_nonblank_text("text") & F.col("timestamp").isNotNull()
    ).withColumn("event_time", epoch_millis_to_timestamp("timestamp"))
    bounded = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(list(REVIEW_COLUMNS))
    return bounded.groupBy(F.window("event_time", "1 day").alias("day_window")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def read_daily_counts(spark: SparkSession, result_path: str) -> DataFrame:
    counts = read_running_counts(spark, result_path, ["day_window"])
    return counts.select(
        utc_date(F.col("day_window.start")).alias("day"), "review_count"
    ).orderBy("day")


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
