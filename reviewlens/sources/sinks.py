"""Writing and reading back clean sets and result tables.

Spark's own writers commit output atomically per job and raise write errors.
Writers never remove existing data: each writes into a folder that must not
exist yet (jobs take a fresh one per run, see ``session.new_folder``), and
writing where output already lies is an error. To replace earlier output under a
name that stays, publish the new folder (see ``published.PublishedTables``).
Readers take the schema of what was written, so no inference pass is needed
and types survive the round trip.

CSV needs care to keep review text intact: quotes are escaped by doubling,
quoted fields may span lines, and the writer must not trim leading or
trailing spaces (Spark trims them by default). Nested columns cannot go to
CSV; they are written as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schema import CLEAN_SCHEMA

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Fail rather than replace when the target already holds output.
WRITE_MODE = "errorifexists"

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

_CSV_READ = {
    # A null is written as nothing and an empty text as "". With a null value
    # that no data holds, the reader keeps them apart.
    "nullValue": "\u0001",
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}

_NESTED = (T.ArrayType, T.StructType, T.MapType)
# Ends the names of columns that hold nested values as JSON text.
NESTED_SUFFIX = "_json"


def encode_nested_columns(df: DataFrame, suffix: str = NESTED_SUFFIX) -> DataFrame:
    """Replace each array, struct or map column with its compact JSON text.

    The new column, named ``<name><suffix>``, keeps the old column's place.
    Null stays null, an empty list is ``[]``, null fields are written as
    ``null``, non-ASCII characters are kept and '/' is not escaped.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NESTED):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name + suffix))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``.

    ``single_file`` gathers the rows into one file; use it only for results
    of bounded size (a top-k list or a capped extract).
    """
    out = encode_nested_columns(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(WRITE_MODE).options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV folder or file written by :func:`write_csv`."""
    reader = spark.read.options(**_CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines into the new folder ``path``.

    One UTF-8 text file per partition. Null fields are written (not left
    out), nested fields keep their names and timestamps are UTC text.
    """
    (
        df.write.mode(WRITE_MODE)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timeZone", "UTC")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read JSON Lines written by :func:`write_jsonl` with a known schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_TEXT)
        .option("timeZone", "UTC")
        .json(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode(WRITE_MODE).parquet(path)
