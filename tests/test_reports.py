import datetime

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vitrine.operators import reports
from vitrine.operators.embed import embed_photos, missing_images
from vitrine.schemas import PRODUCTS

T0 = datetime.datetime(2026, 3, 1)


def products(spark, rows):
    full = [(s, c, p, a, "t", None, None, None, None, None, ph) for s, c, p, a, ph in rows]
    return spark.createDataFrame(full, PRODUCTS)


def test_count_listed_levels(spark):
    links = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "category string")
    hits = spark.createDataFrame([("bags",), ("bags",)], "category string")
    got = {(r.level, r.source, r.category): r.n_listed for r in reports.count_listed(links, hits).collect()}
    assert got == {
        ("category", "html", "a"): 2,
        ("category", "html", None): 1,
        ("category", "html", "b"): 1,
        ("category", "json", "bags"): 2,
        ("source", "html", None): 4,
        ("source", "json", None): 2,
        ("all", None, None): 6,
    }


def test_duplicate_articles_sorted_categories(spark):
    df = products(
        spark,
        [("html", "b", 0, "A", []), ("html", "a", 1, "A", []), ("html", None, 2, "A", []), ("html", "a", 3, "--", []),
         ("html", "a", 4, "--", []), ("json", "a", 0, "A", []), ("html", "c", 5, "a", [])],
    )
    got = [tuple(r) for r in reports.duplicate_articles(df).collect()]
    assert got == [("html", "A", 3, ["a", "b"])]


def test_missing_images_and_embedding_keep_order(spark):
    df = products(spark, [("html", "a", 0, "A", ["u1", "u2", "u3", "u2"])])
    images = spark.createDataFrame(
        [(1, "u1", T0, "image/png", b"\x01"), (2, "u3", T0, None, b""), (3, "u3", T0 - datetime.timedelta(days=1), "image/png", b"x")],
        "capture_id bigint, url string, fetched_at timestamp, mime string, content binary",
    )
    missing = missing_images(df, images).orderBy("photo_pos").collect()
    assert [(r.photo_pos, r.url) for r in missing] == [(1, "u2"), (3, "u2")]
    row = embed_photos(df, images).first()
    assert row.photo_uris == ["data:image/png;base64,AQ==", "data:application/octet-stream;base64,"]
    assert row.n_missing_photos == 2


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 200), min_size=0, max_size=300))
def test_approx_distinct_within_five_percent(spark, ids):
    rows = [("json", "bags", 0, "A", [f"https://img.example/{i}.jpg" for i in ids])]
    got = reports.approx_distinct_photos(products(spark, rows)).first()
    exact = len(set(ids))
    assert got.n_photo_refs == len(ids)
    assert abs(got.est_distinct_photos - exact) <= 0.05 * exact


def test_page_changes_compare_the_two_newest_captures(spark):
    rows = [
        ("u", 1, T0, "old", ["x"]),
        ("u", 5, T0 + datetime.timedelta(days=2), "new", ["x"]),
        ("u", 3, T0 + datetime.timedelta(days=2), "mid", ["y"]),
        ("v", 7, T0, "same", None),
        ("v", 8, T0 + datetime.timedelta(days=1), "same", None),
        ("w", 9, T0, "only", None),
    ]
    df = spark.createDataFrame(rows, "url string, capture_id bigint, fetched_at timestamp, title string, photos array<string>")
    got = [tuple(r) for r in reports.product_page_changes(df, ["title", "photos"]).collect()]
    assert got == [("u", 5, 3, ["photos", "title"])]


def test_refetch_reasons(spark):
    needed = spark.createDataFrame(
        [("p1", "product_page"), ("p1", "product_page"), ("p2", "product_page"), ("p3", "listing"), ("i1", "image"), ("i2", "image")],
        "url string, kind string",
    )
    pages = spark.createDataFrame([("p1", 503), ("p3", 200)], "url string, status int")
    images = spark.createDataFrame([("i1",)], "url string")
    got = sorted(tuple(r) for r in reports.refetch_queue(needed, pages, images).collect())
    assert got == [("i2", "image", "missing", 1), ("p1", "product_page", "error_status", 2), ("p2", "product_page", "missing", 1)]


def test_bad_rows_are_flagged(spark):
    # Made-up seed rows breaking each rule once.
    rows = [(1, "html", "u1"), (2, "html", None), (3, "xml", "u3"), (4, "json", "u4"), (4, "json", "u5"), (None, "html", "u6"), (5, "json", "u7")]
    seeds = spark.createDataFrame(rows, "seed_id bigint, source string, url string")
    flagged = reports.flag_bad_rows(seeds, "seed_id", ("url", "source"), F.col("source").isin("html", "json"))
    bad = sorted(r.url or "-" for r in flagged.where("_bad").collect())
    assert bad == ["-", "u3", "u4", "u5", "u6"]


def test_shared_photos_counts_products_and_categories(spark):
    df = products(
        spark,
        [("html", "a", 0, "A", ["p", "x"]), ("html", "b", 1, "B", ["p"]), ("html", "a", 2, "C", ["p", "y"]),
         ("json", "a", 0, "D", ["p"]), ("html", None, 3, "E", ["y"])],
    )
    got = sorted(tuple(r) for r in reports.shared_photos(df).collect())
    assert got == [("html", "p", 3, 2), ("html", "y", 2, 1)]


def test_translation_coverage_counts_answered_texts(spark):
    fields = spark.createDataFrame(
        [("a", 0, "T1", None, ["d1", "d2"], []), ("a", 1, "T2", "S", None, None), (None, 2, "T1", None, None, None)],
        "category string, pos int, title string, subtitle string, details array<string>, materials array<string>",
    )
    translations = spark.createDataFrame(
        [("en", "ru", "T1", "т1"), ("en", "de", "T2", "x"), ("en", "ru", "d1,,,d2", "д")],
        "src_lang string, dst_lang string, text string, translated string",
    )
    got = {r.category: (r.n_products, r.n_texts, r.n_translated) for r in reports.translation_coverage(fields, translations).collect()}
    # category a: T1, d1,,,d2, '' (empty materials) | T2, S  -> 5 texts, 2 answered
    assert got == {"a": (2, 5, 2), None: (1, 1, 1)}
