"""Keeping a clean review set up to date from newly delivered files alone.

The clean set is stored with a digest of every record as it was delivered, before
missing votes were filled in. A new record is compared with earlier ones by that digest.
So earlier reviews are neither cleaned nor shuffled again: of what is
stored only the digests are read, and of those only the ones that a delivery repeats
leave their task. Digests of rejected records are kept too, so that the audit
charges a repeated bad record to the duplicates.

All tables of the set change together (see :mod:`reviewlens.sources.published`):
``clean_reviews``, ``rejected_records``, ``arrival_audit`` and, once reviewers
have been erased, ``erased_reviewers``, whose reviews stay out if they are delivered again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import is_nonblank_text, is_valid_rating
from reviewlens.operators.cleaning import audit_rows, clean_reviews, fill_helpful_votes, with_derived_columns
from reviewlens.schema import CLEAN_COLUMNS
from reviewlens.sources import sinks
from reviewlens.sources.published import PublishedTables

DIGEST = "record_digest"
# What a delivered line has besides its record.
PLACE = ("arrived_at", "file_name", "line_number")


def digest(*columns: str) -> Column:
    """32 bytes that are equal for rows equal in all of these columns.

    Nulls are left out, so a column that a table lacks counts as null in it.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*sorted(columns))), 256))


def _valid() -> Column:
    return F.coalesce(is_valid_rating("rating") & is_nonblank_text("text"), F.lit(False))


def start_clean_set(tables: PublishedTables, raw: DataFrame) -> None:
    """Clean ``raw`` and publish it as the set that deliveries are added to."""
    before = tables.current()
    keyed = raw.withColumn(DIGEST, digest(*raw.columns))
    clean, rejected = tables.new_folder("clean_reviews"), tables.new_folder("rejected_records")
    no_file = F.lit(None).cast("string").alias("file_name")
    sinks.write_parquet(clean_reviews(keyed).select(no_file, *CLEAN_COLUMNS, DIGEST), clean)
    sinks.write_parquet(keyed.where(~_valid()).select(DIGEST).distinct(), rejected)
    tables.publish({"clean_reviews": [clean], "rejected_records": [rejected], "arrival_audit": []}, before)


def add_deliveries(tables: PublishedTables, parsed: DataFrame) -> DataFrame:
    """Add the new reviews of delivered files to the clean set; returns them with the file that brought each.

    ``parsed`` has the parsed records of the files and ``arrived_at``. A record is
    new unless it equals, in every field, one of the stored set, of an earlier file (ties by name)
    or of an earlier line. Adding files one by one, all at once or again gives the same set.
    """
    before = tables.current()
    fields = [c for c in parsed.columns if c not in PLACE]
    keyed = parsed.withColumn(DIGEST, digest(*fields))
    if before.tables.get("erased_reviewers"):
        erased = tables.read("erased_reviewers", before)
        keyed = keyed.join(erased, reviewer_digest() == F.col("reviewer_digest"), "left_anti")

    # The first copy of each record within the delivery. It is stored, as three steps below use it.
    firsts = keyed.groupBy(DIGEST).agg(F.min_by(F.struct("file_name", *fields), F.struct(*PLACE)).alias("first"))
    delivery = tables.new_folder("deliveries")
    sinks.write_parquet(firsts.select("first.*", DIGEST), delivery)
    delivered = parsed.sparkSession.read.parquet(delivery)
    stored = tables.read("clean_reviews", before).select(DIGEST).union(tables.read("rejected_records", before))
    repeated = stored.join(delivered.select(DIGEST), DIGEST, "left_semi")
    new = delivered.join(repeated, DIGEST, "left_anti")

    clean, rejected, audit = (tables.new_folder(t) for t in ("clean_reviews", "rejected_records", "arrival_audit"))
    added = new.where(_valid()).transform(fill_helpful_votes).transform(with_derived_columns)
    sinks.write_parquet(added.select("file_name", *CLEAN_COLUMNS, DIGEST), clean)
    sinks.write_parquet(new.where(~_valid()).select(DIGEST), rejected)
    sinks.write_parquet(_audit(keyed, new), audit)
    grown = {"clean_reviews": clean, "rejected_records": rejected, "arrival_audit": audit}
    tables.publish({name: [*tables.folders(name, before), folder] for name, folder in grown.items()}, before)
    return parsed.sparkSession.read.parquet(clean).select("file_name", *CLEAN_COLUMNS)


def _audit(keyed: DataFrame, new: DataFrame) -> DataFrame:
    """Rows before, after and removed at each cleaning step, for every delivered file."""
    left = new.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_distinct"),
        F.count_if(is_valid_rating("rating")).alias("rows_rated"),
        F.count_if(_valid()).alias("rows_clean"),
    )
    names = ("rows_in", "rows_distinct", "rows_rated", "rows_clean")
    counts = keyed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_in")).join(left, "file_name", "left").na.fill(0)
    return counts.select("file_name", F.inline(F.array(*audit_rows(*map(F.col, names)))))


def reviewer_digest() -> Column:
    """What is kept of an erased reviewer's ``user_id``."""
    return F.unhex(F.sha2("user_id", 256))
