import gc
import tracemalloc

import pyarrow as pa

from vitrine.functions import html_tree, page_udfs
from vitrine.functions.page_rules import PageRules, Step, page_facts

# Made-up product page in the shop's layout, indented.
PAGE = """<h1 class="main-title">Wool coat</h1>
<h2 class="main-title">decoy</h2>
<div id="product-description-short"> <p>Navy &amp; grey</p><p>Ignored</p></div>
<ul class="product_infos_tabs">
  <li><a>Details</a><div><ul>
    <li>Two pockets</li>
    <li>Horn buttons</li>
    <li>Ref. ABC-123-XYZ/0001 M</li>
  </ul></div></li>
  <li><a>Materials</a><div><ul><li>Wool</li><li>Silk</li></ul></div></li>
</ul>
<img itemprop="image" src="https://img.example/1-0.jpg"><img class="logo" src="logo.svg">
"""


def test_fields_of_the_example_page():
    f = page_facts(PAGE)
    assert f["title"] == "Wool coat"
    assert f["subtitle"] == "Navy & grey"
    texts = [t for t, e in zip(f["details_text"], f["details_is_element"]) if e]
    assert texts == ["Two pockets", "Horn buttons", "Ref. ABC-123-XYZ/0001 M"]
    assert f["materials_list"] == ["Wool", "Silk"]
    assert f["photos"] == ["https://img.example/1-0.jpg"]
    assert f["photos_missing_src"] is False


def test_subtitle_needs_an_element_child():
    f = page_facts('<div id="product-description-short">bare text</div>')
    assert f["subtitle"] is None


def test_materials_paragraph_and_missing_list():
    page = '<ul class="product_infos_tabs"><li><a>D</a><div><ul><li>x</li></ul></div></li><li><a>M</a><div><p>Leather</p></div></li></ul>'
    f = page_facts(page)
    assert f["materials_list"] is None
    assert f["materials_para"] == "Leather"


def test_product_thumbnail_token_matches_whole_class_tokens():
    page = '<a class="thumb product-thumbnail" href="/1">a</a><a class="product-thumbnail-lg" href="/2">b</a><a class="product-thumbnail">c</a>'
    assert page_facts(page)["links"] == ["/1", None]


def test_gallery_images_and_missing_src():
    page = '<img alt="aria_openGallery 1" src="a.jpg"><img alt="x aria_openGallery"><img alt="logo" src="l.svg">'
    f = page_facts(page)
    assert (f["gallery"], f["gallery_missing_src"], f["gallery_n"]) == (["a.jpg"], True, 2)


def test_translator_result():
    f = page_facts('<div class="frame"><div class="result-container">Шерстяное пальто</div></div>')
    assert f["answer"] == "Шерстяное пальто"


def test_rules_are_parameters():
    rules = PageRules(title=Step("h2", cls="main-title"))
    assert page_facts(PAGE, rules)["title"] == "decoy"


def test_long_pages_are_read_in_parts_with_the_same_answers(monkeypatch):
    thumbnails = "".join(f'<div><a class="product-thumbnail" href="/{k}"><b>Item<p>{k}</b></a><img itemprop="image" src="{k}.jpg"></div>' for k in range(50))
    page = f"<body><template><div><i>x</div></template>{thumbnails}{PAGE}<ul><li>{thumbnails}</ul><div>{thumbnails}<div class='result-container'>a<b>b"
    whole = page_facts(page)
    assert len(whole["links"]) == 150 and whole["answer"] == "ab"
    for held in (1, 2, 7, 40):
        monkeypatch.setattr(html_tree, "HELD_ELEMENTS", held)
        assert page_facts(page) == whole


def test_a_long_listing_is_not_held_as_a_tree():
    page = "<body>" + '<div class="item"><a class="product-thumbnail" href="/p"><span>Item</span><em>new</em></a></div>\n' * 40000
    tracemalloc.start()
    try:
        assert len(page_facts(page)["links"]) == 40000
        assert tracemalloc.get_traced_memory()[1] < 5 * len(page)
    finally:
        tracemalloc.stop()


def test_pages_read_in_pieces_give_the_same_answers(monkeypatch):
    links = "".join(f'<a class="product-thumbnail" href="/é{k}?a=1&amp;b=2">{k} &amp; ж</a>\r\n' for k in range(30)) + '<a class="product-thumbnail">'
    pages = [PAGE, None, "", links, PAGE + links, "no markup ж"]
    whole = [page_facts(page) for page in pages]
    for size in (1, 7, 100):
        monkeypatch.setattr(page_udfs, "PIECE_BYTES", size)
        monkeypatch.setattr(page_udfs, "HELD_LINKS", size)
        assert page_udfs.pages_facts(pa.array(pages)).to_pylist() == whole
        assert page_udfs.pages_facts(pa.array(pages)[3:5]).to_pylist() == whole[3:5]


def test_a_long_listing_takes_little_memory_beside_its_markup(monkeypatch):
    monkeypatch.setattr(page_udfs, "PIECE_BYTES", 1 << 16)
    monkeypatch.setattr(page_udfs, "HELD_LINKS", 1000)
    monkeypatch.setattr(html_tree, "HELD_ELEMENTS", 500)
    page_udfs.pages_facts(pa.array(["<p>"]))  # what is loaded on first use does not count
    pages = pa.array(["<body>" + '<div class="item"><a class="product-thumbnail" href="/p"><span>Item</span><em>new</em></a></div>\n' * 20000])
    gc.disable()
    tracemalloc.start()
    try:
        assert len(page_udfs.pages_facts(pages)[0]["links"]) == 20000
        assert tracemalloc.get_traced_memory()[1] < pages.nbytes
    finally:
        tracemalloc.stop()
        gc.enable()


def test_pages_that_reach_python_in_parts_give_the_same_answers(spark, monkeypatch):
    links = "".join(f'<a class="product-thumbnail" href="/é{k}">ж{k}</a>' for k in range(30))
    pages = [PAGE, None, "", links, links, PAGE + links, "no markup ж", links]
    expected = [page_facts(page) for page in pages]
    table = spark.createDataFrame(list(enumerate(pages)), "id long, html string").coalesce(1)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    try:
        for size, rows in ((100, 3), (1001, 1), (1 << 20, 5)):
            monkeypatch.setattr(page_udfs, "PART_BYTES", size)
            spark.conf.set(batch_rows, rows)
            found = page_udfs.with_page_facts(table).orderBy("id").collect()
            assert [row.facts.asDict(recursive=True) for row in found] == expected
    finally:
        spark.conf.set(batch_rows, before)


def test_parts_of_a_long_page_are_let_go_once_they_are_read():
    part = b'<a class="product-thumbnail" href="/p">Item</a>' + b"<p>" + b"x" * (1 << 20)
    alive = []

    def batches():
        for k in range(20):
            alive.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pydict({"id": [1], "part": pa.array([part], pa.binary()), "more": [k < 19]})

    (answers,) = page_udfs.parts_facts(batches())
    assert len(answers["facts"][0]["links"]) == 20
    assert max(alive) - alive[0] < 5 * len(part)
