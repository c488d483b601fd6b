"""Product metadata from a file of unknown format and fields."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schema import PRODUCT_SCHEMA, require
from reviewlens.sources import sinks

# The file names that are looked for, in this order.
CANDIDATES = ("product_metadata.jsonl", "product_metadata.json", "product_metadata.csv")
KEY = "parent_asin"
_NESTED = (T.ArrayType, T.StructType, T.MapType)


def find_metadata_file(spark: SparkSession, folder: str) -> str | None:
    """The first candidate that exists in ``folder``, as a file or a folder of parts."""
    for name in CANDIDATES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name))
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return os.path.join(folder, name)
    return None


def _typed(column: Column, held: T.DataType, wanted: T.DataType) -> Column:
    """A value of a field in the type in which it is known."""
    if held == wanted:
        return column
    if isinstance(wanted, _NESTED):
        return F.from_json(column.cast("string"), wanted)
    return F.to_json(column) if isinstance(held, _NESTED) else column.try_cast(wanted)


def read_metadata_file(spark: SparkSession, path: str, known: T.StructType = PRODUCT_SCHEMA) -> DataFrame:
    """All fields of a metadata file; it must hold ``parent_asin``.

    Fields that are ``known`` come first, in their known types, and are null if the file has none. JSON can be one
    object a line or one list of objects; lists in a CSV file are JSON text.
    """
    if path.endswith(".csv"):
        held = sinks.read_csv(spark, path)
        encoded = {f"{f.name}{sinks.NESTED_SUFFIX}": f.name for f in known.fields if f.name not in held.columns}
        held = held.withColumnsRenamed(encoded)
    else:
        start = spark.read.text(path).where(F.trim("value") != "").head(1)
        listed = bool(start) and start[0].value.strip()[0] == "["
        held = spark.read.option("multiLine", listed).json(path)
    require(held, f"metadata file {path}", [KEY])
    types = {f.name: f.dataType for f in held.schema.fields}
    columns = [
        (_typed(F.col(f.name), types[f.name], f.dataType) if f.name in types else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in known.fields
    ]
    return held.select(*columns, *[F.col(f"`{name}`") for name in types if name not in known.fieldNames()])
