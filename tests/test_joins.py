"""The lookups the shop jobs make, on rows built here (odd ones included)."""

from pyspark.sql import functions as F

from vitrine.functions.page_udfs import FACTS_TYPE
from vitrine.operators.details import resolve_gallery
from vitrine.operators.translate import translate_texts, unpack_col
from vitrine.plans.html_shop import concatenate_listings

BASE = "https://shop.example"


def test_listings_of_one_category_run_on_in_seed_url_order(spark):
    links = spark.createDataFrame(
        [("u/b", "cat", 0, "b0"), ("u/a", "cat", 0, "a0"), ("u/a", "cat", 1, "a1"), ("u/b", "cat", 1, None),
         ("u/c", None, 0, "c0"), ("u/d", None, 0, "d0")],
        "seed_url string, category string, pos int, href string",
    )
    got = sorted((r.category or "", r.pos, r.href) for r in concatenate_listings(links).collect())
    assert got == [("", 0, "c0"), ("", 1, "d0"), ("cat", 0, "a0"), ("cat", 1, "a1"), ("cat", 2, "b0"), ("cat", 3, None)]


def test_translation_keeps_text_without_answer_and_nulls(spark):
    pages = spark.createDataFrame(
        [("p1", "Coat", ["a", "b"]), ("p2", None, []), ("p3", "Tie", None)], "url string, title string, details array<string>"
    )
    translations = spark.createDataFrame(
        [("en", "ru", "Coat", "Пальто"), ("en", "de", "Tie", "Krawatte"), ("en", "ru", "a,,,b", "а,,б")],
        "src_lang string, dst_lang string, text string, translated string",
    )
    out = translate_texts(
        pages, translations, ["url"], {"title_ru": F.col("title"), "details_ru": F.array_join("details", ",,,")}
    ).select("url", "title_ru", unpack_col(F.col("details_ru")).alias("details_ru"))
    got = {r.url: (r.title_ru, r.details_ru) for r in out.collect()}
    # an altered separator gives one item back, as the packed text was answered
    assert got == {"p1": ("Пальто", ["а,,б"]), "p2": (None, []), "p3": ("Tie", None)}


def facts(gallery, missing=False):
    return (None, None, None, None, None, None, [], [], False, gallery, missing, len(gallery) + int(missing), [], None)


def test_gallery_primary_fallback_and_missing_pages(spark):
    pages = spark.createDataFrame(
        [
            (f"{BASE}/p/1", 1, None, 200, facts(["g1", "g1"])),
            (f"{BASE}/p/2", 2, None, 200, facts([])),
            (f"{BASE}/K2", 3, None, 200, facts(["f2"])),
            (f"{BASE}/p/4", 4, None, 200, facts([])),
            (f"{BASE}/p/5", 5, None, 200, facts([], missing=True)),
        ],
        spark.createDataFrame([], f"url string, capture_id bigint, fetched_at timestamp, status int, facts {FACTS_TYPE.simpleString()}").schema,
    )
    rows = spark.createDataFrame(
        [(0, "/p/1", "K1"), (1, "/p/2", "K2"), (2, "/p/3", "K3"), (3, "/p/4", "K4"), (4, None, "K5"), (5, "/p/4", None), (6, "/p/5", "K6")],
        "pos int, url string, code string",
    )
    got = {r.pos: (r.outcome, r.photos, r.missing_src) for r in resolve_gallery(rows, pages, BASE).collect()}
    assert got == {
        0: ("primary", ["g1", "g1"], False),
        1: ("fallback", ["f2"], False),
        2: ("no_page", None, None),
        3: ("no_page", None, None),
        4: ("no_page", None, None),
        5: ("no_page", None, None),
        6: ("primary", [], True),
    }
