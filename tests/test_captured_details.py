"""Rules that hold on inputs which captured shops rarely show: odd JSON, raw ``&``, categories of digits."""

from pyspark.sql import functions as F

from vitrine.functions.html_tree import attribute_text, parse_html
from vitrine.operators.details import resolve_gallery
from vitrine.operators.reports import shared_photos
from vitrine.operators.search import parsed_body
from vitrine.plans.runs import materialize


def test_references_in_attribute_values():
    assert attribute_text("/p?a=1&section=2&copy=3") == "/p?a=1&section=2&copy=3"
    assert attribute_text("a&amp;b&lt;c&#65;&copy &copyx &nosuch;") == "a&b<cA© &copyx &nosuch;"


def test_anchor_keeps_its_query_string():
    tree = parse_html('<a class="x y z" title=\'\' href="/p?a=1&section=2&amp;b=3">t</a>\r\nend')
    anchor = next(node for node in tree.children if getattr(node, "tag", "") == "a") if tree.tag != "a" else tree
    assert anchor.attrs["href"] == "/p?a=1&section=2&b=3"
    assert anchor.classes() == ["x y", "z"]
    assert tree.text() == "t\nend"


def test_body_must_hold_one_json_value(spark):
    bodies = ['{"a":1}', '{"a":1} x', '{"a":1}}', '{"a":1},{"a":2}', "", "{", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    good = rows.where(parsed_body(F.col("body")).isNotNull()).select("i").collect()
    assert [r.i for r in good] == [0]


def test_photo_listed_twice_in_one_product_is_not_shared(spark):
    products = spark.createDataFrame(
        [("html", "c", 0, ["u", "u", "v"]), ("html", "c", 1, ["v"])], "source string, category string, pos int, photos array<string>"
    )
    assert [tuple(r) for r in shared_photos(products).collect()] == [("html", "v", 2, 1)]


def test_categories_stay_text(spark, tmp_path):
    rows = spark.createDataFrame([("007", 1), ("12", 2), (None, 3)], "category string, n int")
    back = materialize(spark, rows, str(tmp_path / "t"), ("category",))
    assert sorted((r.n, r.category) for r in back.collect()) == [(1, "007"), (2, "12"), (3, None)]


def test_rows_without_a_fallback_page_stay(spark):
    details = spark.createDataFrame([(f"a{i}", f"c{i}", f"/p{i}") for i in range(4)] + [("b", None, None)], "article string, code string, url string")
    facts = "struct<gallery: array<string>, gallery_missing_src: boolean, gallery_n: int>"
    pages = spark.createDataFrame(
        [("s/p0", None, (["x"], False, 1)), ("s/p1", None, ([], False, 0)), ("s/c1", None, (["y"], False, 1))], f"url string, fetched_at timestamp, facts {facts}"
    )
    out = {r.article: (r.outcome, r.photos) for r in resolve_gallery(details, pages, "s").collect()}
    assert out["a0"] == ("primary", ["x"]) and out["a1"] == ("fallback", ["y"])
    assert len(out) == 5 and out["a2"][0] == out["b"][0] == "no_page"
