"""Whole jobs over the smallest captured tables."""

import base64

import pytest
from pyspark.sql import functions as F

from vitrine.plans import runs


@pytest.fixture(scope="module")
def run(spark, small_tables):
    return runs.Run(spark, small_tables, "tests")


def test_listed_equals_products_plus_rejects(run):
    for shop in (run.html_run, run.json_run):
        listed = shop.outcomes.groupBy("category").count().collect()
        products = {r.category: r["count"] for r in shop.products.groupBy("category").count().collect()}
        rejects = {r.category: r["count"] for r in shop.rejects.groupBy("category").count().collect()}
        for row in listed:
            assert row["count"] == products.get(row.category, 0) + rejects.get(row.category, 0)


def test_product_keys_are_unique(run):
    assert run.products.groupBy("source", "category", "pos").count().where("count > 1").count() == 0


def test_html_products_carry_defaults_and_no_colour(run):
    rows = run.html_run.products.collect()
    assert rows and all(r.colours == "-" and r.size_and_fit is None for r in rows)
    assert all(r.title is not None and r.more_details is not None for r in rows)


def test_json_products_have_photos(run):
    rows = run.json_run.products.collect()
    assert rows and all(len(r.photos) > 0 and r.more_details is None for r in rows)


def test_pages_match_the_page_index(spark, run):
    from vitrine.operators.chunks import catalog_page_index
    from vitrine.plans.catalog import build_catalog

    pages = build_catalog(run.catalogued, run.table("seeds"), run.table("image_captures")).cache()
    index = catalog_page_index(run.catalogued, run.table("seeds"))
    assert pages.count() == index.count()
    assert pages.agg(F.sum("n_products")).first()[0] == run.catalogued.count()
    html = pages.where("n_products > 0").first().html
    assert html.startswith("<!DOCTYPE html>") and "400mm 720mm" in html
    assert "\r" not in "".join(r.html for r in pages.select("html").collect() if "base64," in r.html).split("base64,")[1][:2000]


def test_embedded_images_are_exact_base64(run):
    from vitrine.operators.embed import embed_photos, latest_images

    embedded = embed_photos(run.catalogued, run.table("image_captures"))
    row = embedded.where(F.size("photo_uris") > 0).first()
    uri = row.photo_uris[0]
    header, payload = uri.split(",", 1)
    assert header.startswith("data:") and header.endswith(";base64")
    images = {r.content for r in latest_images(run.table("image_captures")).collect()}
    assert bytes(base64.b64decode(payload)) in {bytes(c) for c in images}


def test_select_sources_rejects_unknown_site(run):
    from vitrine.plans.catalog import select_sources

    assert select_sources(run.products, "html").where(F.col("source") != "html").count() == 0
    with pytest.raises(ValueError):
        select_sources(run.products, "HTML")


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from vitrine.operators.extract import current_page_facts, page_fields
    from vitrine.sources.captures import read_captures

    pages = read_captures(spark, small_tables, "page_captures")
    a = sorted(map(tuple, page_fields(current_page_facts(pages)).select("url", "title", "article").collect()))
    b = sorted(map(tuple, page_fields(current_page_facts(pages.repartition(7))).select("url", "title", "article").collect()))
    assert a == b
