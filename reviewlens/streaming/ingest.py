"""Continuous ingest of delivered review files.

Review files arrive in an inbox folder; each micro-batch reads the next whole
files, in arrival order, through Spark's file stream source, whose checkpoint
remembers which files were processed, so a restarted job resumes where it
stopped. Lines are parsed like the batch ingest and cleaned with the same
rules, with one difference in how repeats are found: streaming
de-duplication state remembers every distinct record seen, so a record sent
again in a later file is dropped even months later.

Two queries share the inbox:

* the clean query de-duplicates, filters and appends the clean rows of each
  micro-batch to the clean set;
* the arrivals query notes every file with its arrival time, and a digest of
  each of its records with the cleaning steps that the record passes.

Both write each micro-batch into its own partition, overwriting it if the
batch is replayed after a failure, so no row is lost or stored twice. The
cleaning audit counts a record for the first file that brought it. That takes
only the notes, so it doesn't matter which files were read together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.columns import is_nonblank_text, is_valid_rating
from reviewlens.operators.cleaning import AUDIT_STEPS, fill_helpful_votes, with_derived_columns
from reviewlens.schema import CLEAN_COLUMNS
from reviewlens.sources.published import PublishedTables
from reviewlens.sources.review_files import parse_review_lines
from reviewlens.streaming.counts import (
    BATCH_COLUMN,
    NO_FILE_TOO_OLD,
    drop_seen,
    record_digest,
    run_to_completion,
    start_with_partitions,
)


FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class IngestPaths:
    """Where a continuous ingest keeps its output and progress."""

    root: str

    @property
    def clean(self) -> str:
        return os.path.join(self.root, "clean_reviews")

    @property
    def arrivals(self) -> str:
        return os.path.join(self.root, "arrivals")

    @property
    def records(self) -> str:
        return os.path.join(self.root, "records")

    @property
    def audit(self) -> str:
        return os.path.join(self.root, "audit")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)


def inbox_stream(
    spark: SparkSession, inbox: str, suffix: str = ".jsonl", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Lines of the review files arriving directly in ``inbox``,
    up to ``files_per_batch`` files per micro-batch in arrival order."""
    glob = "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)
    return (
        spark.readStream.format("text")
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", NO_FILE_TOO_OLD)
        .load(inbox)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_number"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
        )
    )


def _partitioned(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into its own partition folder.

    The folder belongs to this stream and this batch alone; when the batch
    is replayed after a failure (same input, same state) the stream replaces
    the folder it wrote for that batch, so the batch is stored once.
    """
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def start_ingest(
    spark: SparkSession,
    inbox: str,
    paths: IngestPaths,
    available_now: bool = True,
    state_partitions: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[StreamingQuery]:
    """Start the clean and arrivals queries over ``inbox``."""
    lines = inbox_stream(spark, inbox, files_per_batch=files_per_batch)
    parsed = parse_review_lines(lines)
    # Unparseable lines are told apart by their text; the file a record came
    # in is not part of what makes two records equal.
    record_columns = [c for c in parsed.columns if c not in ("file_name", "line_number")]
    rated = is_valid_rating("rating")
    texted = is_nonblank_text("text")

    def store_clean(batch: DataFrame, batch_id: int) -> None:
        clean = (
            batch.where(rated & texted)
            .transform(fill_helpful_votes)
            .transform(with_derived_columns)
            .select(*CLEAN_COLUMNS)
        )
        _partitioned(clean, batch_id, paths.clean)

    def store_arrivals(batch: DataFrame, batch_id: int) -> None:
        records = parse_review_lines(batch).select(
            "file_name",
            F.unhex(record_digest(record_columns)).alias("digest"),
            F.coalesce(rated, F.lit(False)).alias("rated"),
            F.coalesce(rated & texted, F.lit(False)).alias("clean"),
        )
        _partitioned(records, batch_id, paths.records)
        files = batch.groupBy("file_name").agg(
            F.min("arrived_at").alias("arrived_at"), F.count_if(F.col("line") != "").alias("rows_in")
        )
        _partitioned(files, batch_id, paths.arrivals)

    def start(df: DataFrame, sink, name: str) -> StreamingQuery:
        writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", paths.checkpoint(name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return start_with_partitions(spark, writer, state_partitions)

    return [start(drop_seen(parsed, record_columns), store_clean, "clean"), start(lines, store_arrivals, "arrivals")]


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Let each task look up and read many files, for as long as this lasts.

    By default Spark looks up every file of a micro-batch in a task of its own and
    counts opening one like reading 4 MB, so small files cost more than their lines.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": "256k",
    }
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_ingest(
    spark: SparkSession,
    inbox: str,
    paths: IngestPaths,
    state_partitions: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process every file now in the inbox, bring the stored audit up to date, then stop.

    ``state_partitions`` is fixed when a stream first starts; it defaults to
    the session's shuffle partitions.
    """
    with many_small_files(spark):
        queries = start_ingest(
            spark, inbox, paths, state_partitions=state_partitions, files_per_batch=files_per_batch
        )
        for query in queries:
            run_to_completion(query)
    store_arrival_audit(spark, paths)


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The stored clean set, as appended by every processed arrival."""
    return spark.read.parquet(paths.clean).select(*CLEAN_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored per-batch records, or none when no batch wrote any yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def store_arrival_audit(spark: SparkSession, paths: IngestPaths) -> None:
    """Count every processed file's rows before, after and removed at each cleaning step."""
    files = _read_or_empty(
        spark, paths.arrivals, f"file_name string, arrived_at timestamp, rows_in bigint, {BATCH_COLUMN} int"
    )
    records = _read_or_empty(
        spark, paths.records, f"file_name string, digest binary, rated boolean, clean boolean, {BATCH_COLUMN} int"
    )
    # A record counts for the first file that brought it. A file that turned up
    # later doesn't change earlier ones, whatever time it bears.
    place = F.struct(BATCH_COLUMN, "arrived_at", "file_name")
    survivors = (
        records.drop(BATCH_COLUMN)
        .join(files, "file_name")
        .groupBy("digest")
        .agg(F.min(place).alias("first"), F.max("rated").alias("rated"), F.max("clean").alias("clean"))
        .groupBy(F.col("first.file_name").alias("file_name"))
        .agg(
            F.count("*").alias("rows_distinct"),
            F.count_if("rated").alias("rows_rated"),
            F.count_if("clean").alias("rows_clean"),
        )
    )
    joined = files.join(survivors, "file_name", "left").na.fill(0, ["rows_distinct", "rows_rated", "rows_clean"])
    before = ["rows_in", "rows_distinct", "rows_rated"]
    after = ["rows_distinct", "rows_rated", "rows_clean"]
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(i).cast("int").alias("step_order"),
            F.col(b).alias("rows_before"),
            F.col(a).alias("rows_after"),
            (F.col(b) - F.col(a)).alias("rows_removed"),
        )
        for i, (step, b, a) in enumerate(zip(AUDIT_STEPS, before, after), start=1)
    ]
    audit = joined.select("file_name", F.inline(F.array(*steps)))
    PublishedTables(spark, paths.audit).replace("files", lambda folder: audit.write.parquet(folder))


def read_arrival_audit(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Rows before, after and removed at each cleaning step, per arrival, as last stored."""
    return PublishedTables(spark, paths.audit).read("files")
