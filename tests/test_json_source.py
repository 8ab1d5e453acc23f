import json
import tracemalloc

from pyspark.sql import functions as F

from vitrine.functions import json_text
from vitrine.operators.details import clean_size_col, parse_detail_responses
from vitrine.operators.search import explode_search_hits, facet_counts, listed_hits, listed_skus
from vitrine.plans.json_shop import article_keys

SEED_SCHEMA = "seed_id bigint, source string, category string, url string, namespaces array<string>, added_at timestamp"
SEARCH_SCHEMA = "response_id bigint, category string, fetched_at timestamp, body string"
DETAIL_SCHEMA = "response_id bigint, article string, fetched_at timestamp, body string"


def search_table(spark, responses):
    rows = [(i, cat, f"2026-03-0{day} 00:00:00", body) for i, (cat, day, body) in enumerate(responses)]
    return spark.createDataFrame(rows, "response_id bigint, category string, fetched_at string, body string").select(
        "response_id", "category", F.to_timestamp("fetched_at").alias("fetched_at"), "body"
    )


def seeds_table(spark, rows):
    return spark.createDataFrame(
        [(i, "json", cat, "https://search.example/q", ns, None) for i, (cat, ns) in enumerate(rows)], SEED_SCHEMA
    )


def hits_body(hits):
    return json.dumps({"results": [{"hits": hits}, {"hits": [{"style_ref": "later"}]}]})


def test_absent_and_null_stay_apart(spark):
    hits = [
        {"style_ref": "S1", "title": "T", "color": {"code": "C1", "group": "Blue"}},
        {"style_ref": "S2", "title": None, "color": None},
        {"style_ref": "S3", "color": {"code": None}},
        {"style_ref": "S4", "subtitle": 7, "color": {"group": None}},
    ]
    search = search_table(spark, [("bags", 1, hits_body(hits))])
    rows = explode_search_hits(search).orderBy("pos").collect()
    assert [r.style_ref for r in rows] == ["S1", "S2", "S3", "S4"]
    assert [(r.title, r.title_absent) for r in rows] == [("T", False), (None, False), (None, True), (None, True)]
    assert [r.color_absent for r in rows] == [False, True, False, False]
    assert [(r.color_group, r.group_absent) for r in rows] == [("Blue", False), (None, True), (None, True), (None, False)]
    assert rows[3].subtitle == "7"


def test_latest_response_wins_even_when_broken(spark):
    search = search_table(spark, [("bags", 1, hits_body([{"style_ref": "old"}])), ("bags", 2, '{"results": [{"hits": [')])
    assert explode_search_hits(search).count() == 0


def test_filter_rank_and_cap(spark):
    hits = [
        {"style_ref": f"S{i}", "type": "LOOK" if i % 5 == 0 else "PRODUCT", "namespaces": ["other"] if i % 7 == 0 else ["ns-a"]}
        for i in range(40)
    ]
    search = search_table(spark, [("bags", 1, hits_body(hits)), ("shoes", 1, hits_body(hits))])
    seeds = seeds_table(spark, [("bags", ["ns-b"]), ("bags", ["ns-a"])])
    kept = listed_hits(search, seeds, limit=None).orderBy("pos").collect()
    expected = [i for i in range(40) if i % 5 and i % 7]
    assert [r.orig_pos for r in kept] == expected
    assert [r.pos for r in kept] == list(range(len(expected)))
    assert {r.category for r in kept} == {"bags"}
    capped = listed_hits(search, seeds, limit=10).collect()
    assert sorted(r.orig_pos for r in capped) == expected[:10]


def test_article_key_is_null_when_a_part_is_missing(spark):
    hits = [
        {"style_ref": "S1", "type": "PRODUCT", "namespaces": ["n"], "color": {"code": "C9", "group": "Blue"}},
        {"style_ref": "S2", "type": "PRODUCT", "namespaces": ["n"]},
        {"style_ref": "S3", "type": "PRODUCT", "namespaces": ["n"], "color": {"code": None}},
        {"style_ref": "S4", "type": "PRODUCT", "namespaces": ["n"], "title": None, "color": {"code": "C1"}},
    ]
    search = search_table(spark, [("bags", 1, hits_body(hits))])
    rows = article_keys(search, seeds_table(spark, [("bags", ["n"])])).orderBy("pos").collect()
    assert [r.article for r in rows] == ["S1_C9", None, None, "S4_C1"]
    assert [(r.title, r.subtitle) for r in rows][3] == (None, "--")
    assert [r.colours for r in rows] == ["Blue", "--", "--", "--"]


def test_detail_parse_and_size_cleaning(spark):
    sentence = "Подробную информацию см. в размерной сетке."
    bodies = [
        ("A", json.dumps({"data": {"product": {"code": "K", "url": "/p", "sizeAndFit": f"W 30<br />\nH 20 {sentence}"}}})),
        ("B", json.dumps({"data": {"product": None}})),
        ("C", '{"data": {"product": {"code": "K"'),
        ("D", json.dumps({"data": {"product": {"code": "K2", "sizeAndFit": None}}})),
        ("E", json.dumps({"data": {"product": {"code": "K3"}}})),
    ]
    rows = [(i, a, "2026-03-01 00:00:00", b) for i, (a, b) in enumerate(bodies)]
    details = spark.createDataFrame(rows, "response_id bigint, article string, fetched_at string, body string").select(
        "response_id", "article", F.to_timestamp("fetched_at").alias("fetched_at"), "body"
    )
    parsed = parse_detail_responses(details).select("article", "size_absent", clean_size_col(F.col("size_and_fit")).alias("s"))
    got = {r.article: (r.s, r.size_absent) for r in parsed.collect()}
    assert got == {"A": ("W 30 H 20 ", False), "D": ("--", False), "E": ("--", True)}


def test_values_stay_as_written(spark):
    # Made up for the test: numbers, lists and objects where the shop writes strings.
    hits = (
        '{"style_ref": 1.0, "title": 1e2, "subtitle": {"b":1, "a":2}, "type": "PRODUCT", "namespaces": ["n"], '
        '"color": {"code": 0.10, "group": [ 1,2 ]}, "products": [{"sku": 12.50, "size": "\\u0058L "}, {"sku": null}, 7, {"size": true}]},'
        '{"style_ref": "S", "style_ref": "T", "type": "PRODUCT", "namespaces": ["n"], "color": "red", "products": {}},'
        '{"type": "PRODUCT", "namespaces": ["n", 1], "color": {"code": "C"}, "products": null}'
    )
    search = search_table(spark, [("bags", 1, f' {{"results" : [ {{"hits": [{hits}] }}]}} '), ("shoes", 1, '{"results": [{"hits": [NaN]}]}')])
    seeds = seeds_table(spark, [("bags", ["n"]), ("shoes", ["n"])])
    first, second, third = explode_search_hits(search).orderBy("pos").collect()
    assert (first.style_ref, first.title, first.subtitle, first.color_code, first.color_group) == ("1.0", "1e2", '{"b":1, "a":2}', "0.10", "[ 1,2 ]")
    assert (second.style_ref, second.color_absent, second.group_absent, third.namespaces) == ("T", True, True, ["n", "1"])
    rows = article_keys(search, seeds).orderBy("pos").collect()
    assert [(r.article, r.title, r.colours) for r in rows] == [("1.0_0.10", "1e2", "[ 1,2 ]"), (None, "--", "--"), (None, "--", "--")]
    assert [tuple(r) for r in facet_counts(search, seeds).collect()] == [("bags", "[ 1,2 ]", 1)]
    skus = listed_skus(listed_hits(search, seeds)).orderBy("pos", "sku_pos").collect()
    assert [tuple(r)[1:] for r in skus] == [(0, 0, "1.0_0.10", "12.50", "XL "), (0, 1, "1.0_0.10", None, None), (0, 2, "1.0_0.10", None, None), (0, 3, "1.0_0.10", None, "true")]


def test_a_long_response_is_decoded_once_and_packed_while_it_is_read(monkeypatch):
    monkeypatch.setattr(json_text, "HELD_HITS", 1000)
    hit = '{"style_ref": "S", "title": "Сумка", "color": {"code": "C", "group": "G"}, "namespaces": ["n"], "type": "PRODUCT"}'
    body = '{"results": [{"hits": [' + ", ".join([hit] * 20000) + '], "page": 0}]}'
    pieces = [body[i : i + 50_000] for i in range(0, len(body), 50_000)]
    json_text.read_hits(pieces[:1])  # what is loaded on first use does not count
    tracemalloc.start()
    try:
        assert len(json_text.read_hits(pieces)) == 20000
        assert tracemalloc.get_traced_memory()[1] < len(body)
    finally:
        tracemalloc.stop()


def test_pieces_and_broken_bodies():
    body = '{"results": [{"hits": [{"style_ref": 10.50, "title": "é\\u0041"}, {}], "hits": [{"style_ref": 12.50}]}, 7], "page": 12} '
    for size in (1, 3, 1000):
        hits = json_text.read_hits(body[i : i + size] for i in range(0, len(body), size))
        assert [hit["style_ref"] for hit in hits.to_pylist()] == ["12.50"]
        for broken in (body + "1", body[:-3], body.replace("7]", "7,]"), body.replace("{}", "{1}")):
            assert json_text.read_hits(broken[i : i + size] for i in range(0, len(broken), size)) is None
