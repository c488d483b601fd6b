"""Parsing delivered lines, reading inbox folders, and round trips through
CSV and JSON Lines. Lines and reviews here are made up for the tests."""

import datetime as dt
import os

import pytest
from fixtures import edge_reviews

from reviewlens.operators import cleaning, topk
from reviewlens.schema import CLEAN_SCHEMA, SUMMARY_COLUMNS
from reviewlens.sources import saved_results, sinks

LINES = [
    ("incoming/a.jsonl", 1, '{"rating": 5, "text": "caf\\u00e9", "timestamp": 1685210158240, "verified_purchase": true, "helpful_vote": 2}'),
    ("incoming/a.jsonl", 2, ""),
    ("incoming/a.jsonl", 3, '{"rating": 4.5, "timestamp": 1685210158240.9, "verified_purchase": "TRUE"}'),
    ("incoming/a.jsonl", 4, '{"rating": 3, "timestamp": "2023-05-01 10:00:00", "verified_purchase": "1"}'),
    ("incoming/a.jsonl", 5, '{"rating": 2, "timestamp": "unknown", "verified_purchase": null, "client": {"app": "web", "locale": "en"}}'),
    ("incoming/a.jsonl", 6, '{"rating": 1, "text": "cut off'),
    ("incoming/a.jsonl", 7, "<html>503 Service Unavailable</html>"),
    ("incoming/a.jsonl", 8, '"just a string"'),
    ("incoming/a.jsonl", 9, '{"rating": "5", "helpful_vote": 3.0, "images": [{"small_image_url": "s/1.jpg", "attachment_type": "IMAGE"}]}'),
    ("incoming/B.JSONL", 1, '{"rating": 5}'),
    ("incoming/c.json", 1, '{"rating": 5}'),
    ("incoming/d.jsonl.tmp", 1, '{"rating": 5}'),
    ("incoming/archive/e.jsonl", 1, '{"rating": 5}'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_number bigint, line string")


def test_csv_round_trip_keeps_review_text(spark, tmp_path):
    texts = ['say "hi", then', "two\nlines", "  padded  ", "tab\tin", None]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    path = str(tmp_path / "csv")
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_writers_never_replace_existing_output(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "n int")
    path = str(tmp_path / "taken")
    sinks.write_csv(df, path)
    with pytest.raises(Exception):
        sinks.write_csv(df.union(df), path)
    assert sinks.read_csv(spark, path, df.schema).count() == 1


def test_jsonl_round_trip_of_clean_rows(spark, tmp_path):
    clean = cleaning.clean_reviews(edge_reviews(spark))
    path = str(tmp_path / "jsonl")
    sinks.write_jsonl(clean, path)
    back = sinks.read_jsonl(spark, path, CLEAN_SCHEMA)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_encode_nested_writes_nulls_and_keeps_slashes(spark):
    df = spark.createDataFrame(
        [([("a/b", None, None, "IMAGE")],), ([],), (None,)],
        "images array<struct<small_image_url:string,medium_image_url:string,large_image_url:string,attachment_type:string>>",
    )
    got = [r.images_json for r in sinks.encode_nested_columns(df).collect()]
    assert got == [
        '[{"small_image_url":"a/b","medium_image_url":null,"large_image_url":null,"attachment_type":"IMAGE"}]',
        "[]",
        None,
    ]


def test_saved_result_first_readable_candidate(spark, tmp_path):
    top = spark.createDataFrame([("B1", 5), ("B2", 3)], "product_id string, review_count bigint")
    sinks.write_csv(top.limit(1), str(tmp_path / "top_products"))
    log = saved_results.LoadLog()
    first = saved_results.load_saved_result(spark, str(tmp_path), "top_products", log)
    assert first.count() == 1 and log.used[0][1].endswith("top_products")
    sinks.write_csv(top, str(tmp_path / "enriched_reviews" / "top_products"))
    log = saved_results.LoadLog()
    assert saved_results.load_saved_result(spark, str(tmp_path), "top_products", log).count() == 2
    assert "enriched_reviews" in log.used[0][1]
    log = saved_results.LoadLog()
    assert saved_results.load_saved_result(spark, str(tmp_path), "missing", log) is None
    assert log.skipped and log.skipped[0][0] == "missing"


def test_conform_columns_by_alias_case_and_spaces(spark):
    df = spark.createDataFrame([("B1", "12", "x"), ("B2", "n/a", "y")], "` Product ` string, `COUNT` string, other string")
    got = saved_results.conform_columns(df, ["product_id", "review_count"], numeric_columns=["review_count"])
    assert got.columns == ["product_id", "review_count"]
    assert [tuple(r) for r in got.collect()] == [("B1", 12.0), ("B2", None)]


def test_summary_fallback(spark, tmp_path):
    clean = cleaning.clean_reviews(edge_reviews(spark))
    summary = topk.processed_summary(clean)
    path = str(tmp_path / "summary")
    sinks.write_csv(summary, path, single_file=True)
    log = saved_results.LoadLog()
    back = saved_results.read_report_input(spark, str(tmp_path / "clean"), path, log)
    assert tuple(back.columns) == SUMMARY_COLUMNS
    assert back.exceptAll(summary).count() == 0 and summary.exceptAll(back).count() == 0
    assert log.used[0][0] == "processed_summary"
    with pytest.raises(saved_results.NoReportInputError):
        saved_results.read_report_input(spark, str(tmp_path / "no"), str(tmp_path / "none"), log)
