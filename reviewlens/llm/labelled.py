"""Choose labelled documents to learn a classifier from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One labelled document in this many is kept back to calibrate scores.
CALIBRATE_EVERY = 8
# Up to so many labels go to every task, some 100 MB, so that texts need not be shuffled.
MOST_SENT = 2_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold from 0 to ``folds`` - 1, by the checksum of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)).cast("int")


def learners(documents: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``calibrates`` of every labelled document.

    With ``most``, a part of about that many is chosen by a hash of their ids if
    there are more. Labels other than 0 and 1 are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    count = known.count()
    if most is not None and count > most:
        hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
        known, count = known.where(hashed < int(most / count * (1 << 30))), most
    chosen = known.groupBy(F.col("doc_id").alias("_labelled")).agg(F.max(F.col(label).cast("int")).alias("label"))
    if count <= MOST_SENT:
        chosen = F.broadcast(chosen)
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CALIBRATE_EVERY)) == 0
    texts = documents.select("doc_id", "text")
    return texts.join(chosen, F.col("doc_id") == F.col("_labelled")).select(
        "text", "label", calibrates.alias("calibrates")
    )
