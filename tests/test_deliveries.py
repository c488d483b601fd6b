"""Adding delivered files to a stored clean set. All reviews are made up."""

import json
from datetime import datetime

import pytest
from fixtures import edge_reviews

from reviewlens.operators import cleaning
from reviewlens.plans import queries
from reviewlens.sources import sinks
from reviewlens.sources.published import ChangedMeanwhileError, PublishedTables


def counted(rows):
    """Rows as a multiset that can be compared."""
    return sorted(map(repr, rows))


def test_readers_see_the_old_or_the_new_tables(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.read("numbers")
    first, second, third = (tables.new_folder("numbers") for _ in range(3))
    sinks.write_parquet(spark.range(3), first)
    before = tables.publish({"numbers": [first], "other": []})
    sinks.write_parquet(spark.range(5, 7), second)
    # Written, but not published, as after a crash.
    assert tables.read("numbers").count() == 3
    assert tables.unused_folders() == [second]
    tables.publish({"numbers": [first, second]}, before)
    assert tables.read("numbers").count() == 5
    sinks.write_parquet(spark.range(1), third)
    with pytest.raises(ChangedMeanwhileError):
        tables.publish({"numbers": [third]}, before)
    assert tables.read("numbers").count() == 5
    assert tables.read("numbers", before).count() == 3
    tables.publish({"numbers": [third]})
    assert tables.unused_folders() == sorted([first, second])
    assert tables.current().tables["other"] == []


def test_audit_counted_while_writing(spark, tmp_path):
    raw = edge_reviews(spark)
    clean, counts = cleaning.clean_and_count(raw)
    sinks.write_parquet(clean, str(tmp_path / "clean"))
    assert counted(cleaning.observed_audit(spark, counts).collect()) == counted(cleaning.cleaning_audit(raw).collect())
    assert counted(spark.read.parquet(str(tmp_path / "clean")).collect()) == counted(cleaning.clean_reviews(raw).collect())
