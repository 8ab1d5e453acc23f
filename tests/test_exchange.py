import os
import tempfile

from pyspark.sql import functions as F

from vitrine.functions.exchange import decode_photo_list_col, encode_photo_list_col
from vitrine.schemas import PRODUCTS
from vitrine.sources.catalog_csv import catalog_csv_lines, read_catalog_csv, write_catalog_csv


def test_photo_list_round_trip(spark):
    lists = [["a"], [], ["it's", "x, y", "back\\slash"], None, ['q"uote', "two"]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, photos array<string>")
    out = df.select("i", encode_photo_list_col(F.col("photos")).alias("t")).select(
        "i", "t", decode_photo_list_col(F.col("t")).alias("back")
    ).orderBy("i").collect()
    assert [r.back for r in out] == lists
    assert out[0].t == "['a']" and out[1].t == "[]" and out[3].t is None
    assert out[2].t == "['it\\'s', 'x, y', 'back\\\\slash']"


def odd_products(spark):
    # Made-up product rows with the awkward values the exchange format must survive.
    rows = [
        ("html", "coats/", 4, "Ref. 1", "semi;colon", ' "quoted" ', ["a,b", "c"], [], None, "-", ["u1"]),
        ("html", "coats/", 1, "Ref. 2", "line\nbreak\r\nx", "", None, ["NA"], None, "-", []),
        ("json", "bags%", 0, "S_C", "NA", None, None, None, "W 30 ", None, ["p'1", "p, 2"]),
    ]
    return spark.createDataFrame(rows, PRODUCTS)


def test_csv_lines_follow_the_exchange_format(spark):
    lines = catalog_csv_lines(odd_products(spark)).orderBy("source", "category", "line_no").collect()
    html = [r.line for r in lines if r.source == "html"]
    assert html[0] == "article;title;subtitle;more_details;materials;colours;photos"
    assert html[1] == 'Ref. 2;"line\nbreak\r\nx";"";;NA;-;[]'
    assert html[2] == "Ref. 1;\"semi;colon\";\" \"\"quoted\"\" \";a,b,,,c;\"\";-;['u1']"
    json_lines = [r.line for r in lines if r.source == "json"]
    assert json_lines == ["article;title;subtitle;size_and_fit;colours;photos", "S_C;NA;;W 30 ;;['p\\'1', 'p, 2']"]


def test_csv_files_round_trip(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="vitrine-csv-"), "exchange")
    products = odd_products(spark)
    written = write_catalog_csv(catalog_csv_lines(products), root).collect()
    assert sorted((r.folder, r.file_name, r.n_lines) for r in written) == [
        ("html", "coats%2F.csv", 3),
        ("json", "bags%25.csv", 2),
    ]
    back = read_catalog_csv(spark, root).orderBy("source", "pos").collect()
    original = sorted(products.collect(), key=lambda r: (r.source, r.pos))
    # positions come back as record order; every value survives exactly
    assert [r.pos for r in back] == [0, 1, 0]
    strip = lambda r: tuple(v for k, v in r.asDict().items() if k != "pos")
    assert [strip(r) for r in back] == [strip(r) for r in original]


def test_html_pages_are_written_as_exact_files(spark):
    from vitrine.sources.html_files import write_catalog_html

    root = os.path.join(tempfile.mkdtemp(prefix="vitrine-html-"), "pages")
    schema = "source string, page_name string, html string"
    first = spark.createDataFrame([("html", "HTML-a/b--0.html", "<p>é</p>"), ("json", "JSON-c--0.html", "x")], schema)
    got = sorted(tuple(r) for r in write_catalog_html(first, root).collect())
    assert got == [("html", "HTML-a%2Fb--0.html", len("<p>é</p>".encode())), ("json", "JSON-c--0.html", 1)]
    again = spark.createDataFrame([("json", "JSON-c--0.html", "yy")], schema)
    write_catalog_html(again, root).collect()
    with open(os.path.join(root, "JSON", "JSON-c--0.html"), "rb") as f:
        assert f.read() == b"yy"
    with open(os.path.join(root, "HTML", "HTML-a%2Fb--0.html"), "rb") as f:
        assert f.read() == "<p>é</p>".encode()
    assert sorted(os.listdir(os.path.join(root, "JSON"))) == ["JSON-c--0.html"]
