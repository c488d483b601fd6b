"""Mix document sources to target weights by systematic sampling.

Every source gets a target size in words. Within a source each document has
the same expected number of copies; documents are laid out by size, their
expected copies are summed up along that order from one random offset, and a
document is taken once for each whole number the running sum crosses. So the
words taken follow the target closely, whatever the mix of sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.session import new_folder

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words, one row per source.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, weigh 3, 1, 2 and so on; together they get 150% of all words. A
    target stops at twice its source's size and what it leaves is shared by
    weight among the others. That is ``min(2 * source_size, level * weight)``
    for one common level, found by ordering sources by how soon they fill up.
    """
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weights[(F.row_number().over(by_name) - 1) % len(WEIGHTS)])
        .withColumn("cap", F.lit(MOST_COPIES) * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * TOTAL_SHARE)
        .withColumn("full", F.sum("cap").over(fills) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(fills) + F.col("weight"))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
    )
    # Sources fill up in order; the first that its level can't fill sets the level for the rest.
    unfilled = F.when(F.col("level") < F.col("fills_at"), F.col("level"))
    return sources.withColumn("common", F.max(unfilled).over(everything)).select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.col("cap")))
        .cast("double")
        .alias("target"),
    )


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """``documents`` with size, source_size, target and ``copies`` (how often each is taken, 0 to 2).

    Every input row comes back once, with its own columns; a column of one of
    the four new names is replaced. Needs ``source``, ``text`` and ``doc_id``.
    Null text has size 0; sources may be null. Order within a source is size,
    then doc_id, so equal input gives equal copies however it is partitioned.
    """
    spark = documents.sparkSession
    own = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    sized = documents.select(*own, word_count(F.col("text")).alias("size"))
    return _take(spark, sized, own, seed)


def _take(spark: SparkSession, sized: DataFrame, own: list[str], seed: int) -> DataFrame:
    # Rows are laid out by range and stored, since positions must stay the same in both uses below.
    order = ["source", "size", "doc_id"]
    tie = F.xxhash64("source", "size", "doc_id")
    folder = new_folder(spark, "mixing")
    (
        sized.repartitionByRange(F.col("source").asc_nulls_last(), "size", tie, "doc_id")
        .sortWithinPartitions(F.col("source").asc_nulls_last(), "size", tie, "doc_id")
        .select(
            F.struct(*own).alias("row"),
            F.struct(*order).alias("key"),
            F.spark_partition_id().alias("stretch"),
            F.monotonically_increasing_id().alias("place"),
        )
        .write.parquet(folder)
    )
    laid_out = spark.read.parquet(folder).withColumns(
        {"source": F.col("key.source"), "size": F.col("key.size")}
    )
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        laid_out.groupBy("source", "stretch")
        .agg(F.count("*").alias("rows"), F.min("place").alias("first"), F.sum("size").alias("size"))
        .withColumn("rows_before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    )
    offset = F.pmod(F.xxhash64("s.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    plan = (
        stretches.alias("s")
        .join(source_targets(stretches).alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(
            F.col("s.source").alias("of_source"),
            F.col("s.stretch").alias("of_stretch"),
            (F.col("rows_before") - F.col("first")).alias("shift"),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"),
            offset.alias("offset"),
        )
    )
    rank = F.col("place") + F.col("shift")
    crossed = F.floor(F.col("expected") * (rank + 1) + F.col("offset")) - F.floor(
        F.col("expected") * rank + F.col("offset")
    )
    return laid_out.join(
        plan,
        (F.col("stretch") == F.col("of_stretch")) & F.col("source").eqNullSafe(F.col("of_source")),
    ).select("row.*", "size", "source_size", "target", crossed.cast("long").alias("copies"))


def mixed_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as it is taken, in the columns of ``documents``.

    Rows are spread by a hash, so that long documents and copies don't come in a row.
    """
    # Rows are packed up, so that no column of theirs can clash.
    packed = F.struct(*documents.columns).alias("document")
    sized = documents.select(packed, "doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = _take(documents.sparkSession, sized, ["document"], seed).where("copies > 0")
    copy = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    spread = F.xxhash64("document.doc_id", "document.text", "copy")
    return mixed.select("document", copy).repartition(spread).select("document.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return _take(spark, sized, ["doc_id"], 17).select("doc_id", "size", "source_size", "target", taken)
