"""Physical plans stay on the JVM, prune columns and use top-k operators;
results do not depend on the number of shuffle partitions."""

import pytest
from fixtures import edge_reviews

from reviewlens.operators import cleaning, reports, topk
from reviewlens.plans import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_clean(spark, tmp_path_factory, sf001):
    path = str(tmp_path_factory.mktemp("clean") / "clean")
    queries.clean_review_set(spark, sf001).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "name",
    ["rating_distribution", "product_analysis", "helpfulness_by_review_length", "review_trends_year_month",
     "verified_vs_nonverified", "review_length_analysis", "parent_variant_rollup"],
)
def test_reports_have_no_python_evaluation(spark, name):
    text = plan_text(getattr(reports, name)(cleaning.clean_reviews(edge_reviews(spark))))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("name", ["enrich_with_metadata", "category_performance"])
def test_jobs_have_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(queries, name)(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_is_take_ordered(stored_clean):
    assert "TakeOrderedAndProject" in plan_text(topk.top_products(stored_clean))
    assert "TakeOrderedAndProject" in plan_text(topk.most_helpful_reviews(stored_clean))


def test_rating_report_on_stored_clean_set_does_not_read_text(stored_clean):
    text = plan_text(reports.rating_distribution(stored_clean))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "rating" in read_schema and "text" not in read_schema


def test_filters_reach_the_scan(stored_clean):
    text = plan_text(reports.high_ratings(stored_clean))
    assert "PushedFilters" in text and "GreaterThanOrEqual(rating,4.0)" in text


def test_results_do_not_depend_on_partition_count(spark):
    raw = edge_reviews(spark)

    def run():
        clean = cleaning.clean_reviews(raw)
        return (
            sorted(map(tuple, reports.product_analysis(clean).collect()), key=repr),
            [tuple(r) for r in topk.most_helpful_rows(clean, k=5).collect()],
            sorted(map(tuple, cleaning.cleaning_audit(raw).collect())),
        )

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = run()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run() == one
