"""Reports and stored tables against rows written out by hand. All rows are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from vitrine.functions.html_tree import iter_elements, parse_html
from vitrine.operators import render, reports, search, translate
from vitrine.plans import runs
from vitrine.schemas import PRODUCTS
from vitrine.sources.product_tables import read_product_table, write_products
from vitrine.streaming import latest_tables

T0 = datetime.datetime(2026, 3, 1)
DAY = datetime.timedelta(days=1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def product(source, category, pos, **fields):
    return tuple(({"source": source, "category": category, "pos": pos} | fields).get(f.name) for f in PRODUCTS.fields)


def outcomes(spark):
    return spark.createDataFrame(
        [("html", "a", None, T0), ("html", "a", "no_page", None), ("html", "a", None, T0 + DAY), ("html", None, "no_href", None), ("json", "b", "no_page", None)],
        "source string, category string, reason string, page_fetched_at timestamp",
    )


def test_run_summary(spark):
    categories = spark.createDataFrame([("html", "a"), ("html", "c"), ("json", "b")], "source string, category string")
    seeds = spark.createDataFrame([("html",), ("html",), ("json",), ("other",)], "source string")
    assert rows(reports.run_summary(outcomes(spark), categories, seeds)) == [("html", 4, 2, 2, 2), ("json", 1, 0, 1, 1)]
    assert rows(reports.run_summary(outcomes(spark).limit(0), categories, seeds)) == [("html", 0, 0, 0, 2), ("json", 0, 0, 0, 1)]


def test_reject_reasons_and_freshness(spark):
    rejects = outcomes(spark).where("reason IS NOT NULL")
    assert rows(reports.reject_reason_counts(rejects)) == [("html", "a", "no_page", 1), ("html", None, "no_href", 1), ("json", "b", "no_page", 1)]
    assert rows(reports.capture_freshness(outcomes(spark))) == [("html", "a", 2, T0, T0 + DAY)]


def test_top_requested_texts(spark):
    answer = '<div class="result-container">ответ</div>'
    captures = [("en", "ru", "b", answer), ("en", "ru", "b", "<p>blocked</p>"), ("en", "ru", "a", None), ("en", "de", "a", answer), ("en", "ru", None, answer)]
    df = spark.createDataFrame(captures, "src_lang string, dst_lang string, text string, html string")
    top = reports.top_requested_texts(df, k=3)
    assert rows(top) == [(1, "en", "ru", "b", 2, 1), (2, "en", "de", "a", 1, 1), (3, "en", "ru", None, 1, 1)]


def test_untranslated_texts_and_duplicate_listings(spark):
    fields = spark.createDataFrame([("T", None, ["x", "y"], None), ("T", "S", None, None)], "title string, subtitle string, details array<string>, materials array<string>")
    known = spark.createDataFrame([("en", "ru", "S"), ("en", "de", "T")], "src_lang string, dst_lang string, text string")
    assert rows(reports.untranslated_texts(fields, known)) == [("T", 2), ("x,,,y", 1)]
    links = spark.createDataFrame([("s", "a", 0, "p"), ("s", "a", 3, "p"), ("t", "a", 0, "p"), ("s", "a", 1, None), ("s", "a", 2, None)], "seed_url string, category string, pos int, href string")
    assert rows(reports.duplicate_listings(links)) == [("s", "a", "p", 2, 0, 3)]


def test_two_newest_captures(spark):
    captures = spark.createDataFrame([("u", 1, T0), ("u", 5, T0 + DAY), ("u", 3, T0 + DAY), ("v", 9, T0)], "url string, capture_id long, fetched_at timestamp")
    assert rows(reports.two_newest(captures)) == [(3,), (5,), (9,)]


def test_cards_escape_each_item(spark):
    item = product("html", "a", 0, article="R&1", title="<T>", more_details=["a<b", "c"], materials=['"silk"'], photos=["u"])
    embedded = spark.createDataFrame([("html", "a", 0, ["data:image/png;base64,AQ=="])], "source string, category string, pos int, photo_uris array<string>")
    card = render.render_cards(spark.createDataFrame([item], PRODUCTS), embedded).first()
    assert card.n_photos == 1 and 'src="data:image/png;base64,AQ=="' in card.card_html
    for text in ("R&amp;1", "&lt;T&gt;", "a&lt;b<br>c", "&quot;silk&quot;"):
        assert text in card.card_html
    assert "None" not in card.card_html and "null" not in card.card_html


def test_list_columns_packed_and_for_display(spark):
    df = spark.createDataFrame([(["a<", "b"],), ([],), (None,)], "items array<string>")
    got = df.select(translate.pack_col(F.col("items")), render.lines_col(F.col("items"))).collect()
    assert [tuple(r) for r in got] == [("a<,,,b", "a&lt;<br>b"), ("", ""), (None, None)]


def search_responses(spark, *bodies):
    return spark.createDataFrame([(i, f"c{i}", T0, body) for i, body in enumerate(bodies)], "response_id long, category string, fetched_at timestamp, body string")


def test_json_values_keep_their_text(spark):
    body = '{"results": [{"hits": [{"title": 1.0, "subtitle": {"b": 1e2, "a": 2}, "style_ref": "S", "color": "red"}, {"title": null}]}]}'
    first, second = search.explode_search_hits(search_responses(spark, body)).orderBy("pos").collect()
    assert (first.title, first.subtitle, first.style_ref, first.color_code) == ("1.0", '{"b": 1e2, "a": 2}', "S", None)
    assert (second.title, second.title_absent, second.subtitle_absent) == (None, False, True)


def test_bad_responses_and_facets(spark):
    hit = '{"type": "PRODUCT", "namespaces": ["n"], "color": {"group": "%s"}}'
    good = '{"results": [{"hits": [%s, %s, %s]}]}' % (hit % "Red", hit % "Red", hit % "Blue")
    responses = search_responses(spark, good, good + " x", '{"results": []}', None)
    details = spark.createDataFrame([(7, "A", T0, '{"data": {"product": null}}'), (8, "B", T0, '{"data": {"product": {}}}')], "response_id long, article string, fetched_at timestamp, body string")
    bad = [(r.source_table, r.response_id, r.reason) for r in reports.quarantine_bad_responses(responses, details).collect()]
    assert sorted(bad) == [("detail_responses", 7, "no_product"), ("search_responses", 1, "invalid_json"), ("search_responses", 2, "no_hits"), ("search_responses", 3, "invalid_json")]
    seeds = spark.createDataFrame([("json", "c0", ["n"])], "source string, category string, namespaces array<string>")
    assert rows(search.facet_counts(responses, seeds)) == [("c0", "Blue", 1), ("c0", "Red", 2)]


def test_categories_stay_apart_in_stored_tables(spark, tmp_path):
    table, names = str(tmp_path / "products"), ["007", "7", "", None, "a/b=c"]
    write_products(spark.createDataFrame([product("html", c, 0, title="old") for c in names], PRODUCTS), table)
    write_products(spark.createDataFrame([product("html", "", 0, title="new")], PRODUCTS), table)
    got = {r.category: r.title for r in read_product_table(spark, table).collect()}
    assert got == dict.fromkeys(names, "old") | {"": "new"}


def test_template_content_is_no_part_of_a_page():
    root = parse_html("<div>a<template><p>x</p>y</template><b>c</b></div>")
    assert [e.tag for e in iter_elements(root)] == ["div", "template", "b"] and root.text() == "ac"


def test_an_unknown_site_fails_before_any_work(spark):
    with pytest.raises(ValueError):
        runs.select_sources(spark, "/nowhere", "HTML")


def test_streamed_pages_keep_the_newest_capture(spark, tmp_path):
    incoming, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    waves = [[(1, "u", T0 + DAY, 200, "new"), (2, "v", T0, 200, "v")], [(3, "u", T0, 200, "late"), (4, "v", T0, 503, "tie")]]
    for wave in waves:
        df = spark.createDataFrame(wave, "capture_id long, url string, fetched_at timestamp, status int, html string")
        df.withColumn("content_type", F.lit(None).cast("string")).write.mode("append").parquet(incoming)
        latest_tables.maintain_current_pages(spark, incoming, table, checkpoint, compact_every=1).awaitTermination()
    assert {r.url: r.html for r in latest_tables.read_current_pages(spark, table).collect()} == {"u": "new", "v": "tie"}
