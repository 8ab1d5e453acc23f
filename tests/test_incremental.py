"""Refreshing only what new captures affect gives the products of a whole run."""

import pytest
from pyspark.sql import functions as F

from vitrine.plans.incremental import affected_categories, category_keys, new_captures, refresh_affected
from vitrine.plans.runs import Run
from vitrine.schemas import PRODUCT_COLUMNS
from vitrine.sources.product_tables import replace_categories, write_products

CAPTURED = ("page_captures", "search_responses", "detail_responses", "translation_captures")


def rows(df) -> list:
    return sorted((tuple(row) for row in df.select(*PRODUCT_COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("since", ["2026-03-20 00:00:00 UTC", "2026-03-29 12:00:00 UTC"])
def test_refreshed_products_equal_a_whole_run(spark, small_tables, tmp_path, since):
    old, whole = Run(spark, small_tables, "old"), Run(spark, small_tables, "whole")
    for name in CAPTURED:
        old._tables[name] = old.table(name).where(F.col("fetched_at") < F.lit(since).cast("timestamp"))
    products, keys = str(tmp_path / "products"), str(tmp_path / "keys")
    write_products(old.products, products)
    replace_categories(category_keys(old), keys)
    expected = rows(whole.products)
    assert rows(refresh_affected(spark, small_tables, since, keys, products)) == expected
    known = sorted(map(tuple, spark.read.parquet(keys).select("category", "kind", "key").collect()), key=repr)
    assert known == sorted(map(tuple, category_keys(whole).select("category", "kind", "key").collect()), key=repr)


def test_captures_count_once_for_each_key(spark):
    keys = [("html", "a", "listing", "u"), ("html", "a", "page", "u"), ("html", None, "page", "u"), ("html", "a", "text", "u"), ("json", "x", "search", "x"), ("json", "x", "detail", "y")]
    fresh = spark.createDataFrame([("page", "u", 3), ("search", "x", 1), ("search", "y", 5)], "captures string, key string, n long")
    found = affected_categories(spark.createDataFrame(keys, "source string, category string, kind string, key string"), fresh).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [("html", "a", "listing", 1, 3), ("html", "a", "page", 1, 3), ("html", None, "page", 1, 3), ("json", "x", "search", 1, 1)], key=repr
    )


def test_new_captures_are_those_from_the_date_on(spark, small_tables):
    run = Run(spark, small_tables, "new")
    every = new_captures(run, "2000-01-01").groupBy("captures").agg(F.sum("n").alias("n")).collect()
    assert {r.captures: r.n for r in every}["page"] == run.table("page_captures").count()
    assert new_captures(run, "2100-01-01").count() == 0
