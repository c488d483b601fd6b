"""Erasing reviewers from all stored review data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.deliveries import reviewer_digest
from reviewlens.sources import sinks
from reviewlens.sources.published import PublishedTables
from reviewlens.sources.review_files import with_line_reviewer

# The tables that hold reviews, and the report's column for each.
REMOVED = {
    "raw_reviews": "raw_rows_removed",
    "clean_reviews": "clean_rows_removed",
    "delivered_lines": "delivered_lines_removed",
}


def erase_reviewers(tables: PublishedTables, requests: DataFrame) -> DataFrame:
    """Take all rows and delivered lines of the requested ``user_id`` values out; returns what was removed for each.

    All tables change in one step. Other rows and lines stay as they are, those without a
    reviewer included. Lines that can't be read may name an erased reviewer; they stay and are
    listed in the table ``unreadable_lines``. A digest of every erased id is kept, by which later deliveries
    leave the reviewer out. The old folders are no longer read, but the data are only gone once
    whoever looks after the storage has removed ``tables.unused_folders()``.
    """
    before = tables.current()
    asked = tables.new_folder("erasure_requests")
    sinks.write_parquet(requests.select("user_id").where("user_id is not null").distinct(), asked)
    asked = requests.sparkSession.read.parquet(asked)

    removed, changed = None, {}
    for name, column in REMOVED.items():
        table = tables.read(name, before)
        rows = with_line_reviewer(table) if name == "delivered_lines" else table
        kept = tables.new_folder(name)
        sinks.write_parquet(rows.join(asked, "user_id", "left_anti").select(*table.columns), kept)
        changed[name] = [kept]
        counts = rows.join(asked, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias(column))
        removed = counts if removed is None else removed.unionByName(counts, allowMissingColumns=True)

    digests, unreadable = tables.new_folder("erased_reviewers"), tables.new_folder("unreadable_lines")
    sinks.write_parquet(asked.select(reviewer_digest().alias("reviewer_digest")), digests)
    lines = tables.read("delivered_lines", before)
    sinks.write_parquet(with_line_reviewer(lines).where("not readable").select(*lines.columns), unreadable)
    changed["erased_reviewers"] = [*tables.folders("erased_reviewers", before), digests]
    tables.publish(changed | {"unreadable_lines": [unreadable]}, before)

    totals = asked.unionByName(removed, allowMissingColumns=True).groupBy("user_id")
    return totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in REMOVED.values()])
