"""Patterns across reviews, product figures and erasure. All reviews built here are made up."""

import json
import os

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from reviewlens.functions.columns import mean
from reviewlens.operators import cleaning, enrich, erasure, figures, patterns
from reviewlens.plans import pattern_sql as sql
from reviewlens.plans import queries, suites
from reviewlens.schema import REVIEW_SCHEMA, MissingColumnsError
from reviewlens.sources import sinks
from reviewlens.sources.published import PublishedTables

DAY = 86_400_000
CASES = [
    ("review_cube", sql.REVIEW_CUBE_SQL),
    ("product_complaint_words", sql.PRODUCT_COMPLAINT_WORDS_SQL),
    ("reviewed_together", sql.REVIEWED_TOGETHER_SQL),
    ("copied_review_texts", sql.COPIED_REVIEW_TEXTS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, name, reference):
    base_dir = request.getfixturevalue(tables)
    assert_same_rows(getattr(queries, name)(spark, base_dir), reference, base_dir)


def reviews(spark, rows):
    """Clean reviews of (user, product, day, text, rating)."""
    full = [(p, p, r, "t", t, None if d is None else d * DAY, u, i, True, []) for i, (u, p, d, t, r) in enumerate(rows)]
    return cleaning.clean_reviews(spark.createDataFrame(full, REVIEW_SCHEMA))


@pytest.fixture
def busy(spark, tmp_path):
    """A folder with reviews in which reviewers, products, days and texts come up again and again."""
    texts = ["Good, good!", "good GOOD", "Bad strings", "bad... strings 5", "¡Olé! é", "123", "Strings snapped", "fine"]
    rows = [
        (f"U{i * i % 23}" if i % 19 else None, f"P{i * 7 % 11}" if i % 17 else None, i * 5 % 97 if i % 13 else None,
         texts[i * 3 % 8], float(i * i % 5 + 1))
        for i in range(400)
    ]
    full = [(p, p, r, "t", t, None if d is None else d * DAY // 3, u, i, i % 3 == 0, []) for i, (u, p, d, t, r) in enumerate(rows)]
    base_dir = str(tmp_path / "tables")
    spark.createDataFrame(full, REVIEW_SCHEMA).write.parquet(os.path.join(base_dir, "reviews.parquet"))
    products = [(f"P{i}", [" Drums", "drums ", None][i % 3]) for i in range(8)] * 2
    spark.createDataFrame(products, "parent_asin string, main_category string").write.parquet(
        os.path.join(base_dir, "products.parquet")
    )
    return base_dir


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_busy_reviewers(spark, busy, name, reference):
    reference = reference.replace("FROM reviews)", f"FROM '{busy}/reviews.parquet/*.parquet')")
    reference = reference.replace("FROM products)", f"FROM '{busy}/products.parquet/*.parquet')")
    found = getattr(queries, name)(spark, busy)
    assert found.count() > 3
    assert_same_rows(found, reference, "")


def test_companions_at_the_edge_of_seven_days(spark):
    rows = [("U", "A", 6, "x", 5.0), ("U", "B", 13, "x", 5.0), ("U", "C", 21, "x", 5.0), ("V", "B", 1, "x", 5.0)]
    found = patterns.reviewed_together(reviews(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [("A", 1, "B", 1), ("B", 1, "A", 1)]


def test_figures_from_new_reviews_equal_those_of_all(spark, tmp_path):
    rows = [("U", [None, "A", "B", "C"][i % 4], i, f"t{i}", float(i % 5 + 1)) for i in range(40)]
    parts = [reviews(spark, rows[:21]), reviews(spark, rows[21:22]), reviews(spark, rows[22:] + [("U", "D", 1, "x", 2.0)])]
    tables = PublishedTables(spark, str(tmp_path))
    figures.start_product_figures(tables, parts[0])
    changes = [figures.update_product_figures(tables, part).collect() for part in parts[1:]]
    assert len(changes[0]) == 1
    whole = parts[0].union(parts[1]).union(parts[2])
    expected = {
        r.asin: tuple(r)[1:]
        for r in whole.groupBy("asin").agg(F.count("*"), mean("rating"), mean("helpful_vote")).collect()
    }
    last = {r.asin: (r.review_count_after, r.average_rating_after, r.average_helpful_votes_after) for r in changes[1]}
    assert last == expected
    new = next(r for r in changes[1] if r.asin == "D")
    assert (new.review_count_before, new.average_rating_before, new.average_helpful_votes_before) == (0, None, None)
    assert tables.read(figures.TABLE).agg(F.sum("review_count")).first()[0] == 41


@pytest.mark.parametrize("form", ["jsonl", "list", "csv"])
def test_metadata_in_any_format(spark, tmp_path, form):
    products = [
        {"parent_asin": "A", "title": " Drum, \"big\" ", "features": ["x", "y"], "price": 12.5, "rating": "clash", "colour": "red"},
        {"parent_asin": "B", "title": None, "features": [], "price": None, "rating": None, "colour": None},
    ]
    data = tmp_path / "data"
    data.mkdir()
    if form == "csv":
        table = spark.createDataFrame(products, "parent_asin string, title string, features array<string>, price double, rating string, colour string")
        sinks.write_csv(table, str(data / "product_metadata.csv"))
    elif form == "list":
        (data / "product_metadata.json").write_text(json.dumps(products, indent=1))
    else:
        (data / "product_metadata.jsonl").write_text("\n".join(map(json.dumps, products)))
        (data / "product_metadata.json").write_text("not looked at")
    clean = reviews(spark, [("U", p, 1, p or "none", 5.0) for p in ("A", "B", "C", None)])
    manifest = suites.Manifest()
    found = suites.run_enrichment(spark, clean, str(data), str(tmp_path / "out"), manifest)
    assert [r[2] for r in manifest.rows] == ["used", "stored"]
    rows = {r.parent_asin: (r.product_title, r.features, r.price, r.product_rating, r.colour, r.store, r.rating) for r in found.collect()}
    assert rows == {
        "A": (' Drum, "big" ', ["x", "y"], 12.5, "clash", "red", None, 5.0),
        "B": (None, [], None, None, None, None, 5.0),
        "C": (None,) * 6 + (5.0,),
        None: (None,) * 6 + (5.0,),
    }


def test_without_metadata_or_its_key(spark, tmp_path):
    clean, manifest = reviews(spark, [("U", "A", 1, "x", 5.0)]), suites.Manifest()
    found = suites.run_enrichment(spark, clean, str(tmp_path), str(tmp_path / "out"), manifest)
    assert found.first().main_category is None and manifest.rows[0][2] == "skipped"
    (tmp_path / "product_metadata.jsonl").write_text('{"asin": "A"}')
    with pytest.raises(MissingColumnsError):
        suites.run_enrichment(spark, clean, str(tmp_path), str(tmp_path / "other"), manifest)


def test_conflicting_metadata_fails(spark):
    products = spark.createDataFrame([("A", "x"), ("A", "y")], "parent_asin string, main_category string")
    with pytest.raises(Exception, match="conflicting metadata rows"):
        enrich.enrich_with_metadata(reviews(spark, [("U", "A", 1, "x", 5.0)]), products).collect()
