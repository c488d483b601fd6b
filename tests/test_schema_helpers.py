"""Column helpers: keep available columns, choose the product key."""

import pytest

from reviewlens.schema import MissingColumnsError, product_key, require, select_available


def test_select_available_keeps_wanted_order_or_everything(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "rating int, asin string, extra double")
    assert select_available(df, ["asin", "title", "rating"]).columns == ["asin", "rating"]
    assert select_available(df, ["title"]).columns == df.columns


def test_product_key_prefers_then_falls_back(spark):
    both = spark.createDataFrame([("a", "p")], "asin string, parent_asin string")
    assert product_key(both, prefer="asin") == "asin"
    assert product_key(both, prefer="parent_asin") == "parent_asin"
    assert product_key(both.drop("asin"), prefer="asin") == "parent_asin"
    with pytest.raises(MissingColumnsError):
        product_key(both.drop("asin", "parent_asin"))


def test_require_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "rating int")
    with pytest.raises(MissingColumnsError) as err:
        require(df, "some report", ["rating", "text", "asin"])
    assert err.value.missing == ("text", "asin")
