"""Main text of web pages: accuracy on invented pages that were not learned from, and odd pages."""

import pytest

from vitrine.llm.page_text import PageBlocks, extract_main_text, train_trees
from vitrine.llm.sample_pages import ANSWER, sample_page


@pytest.fixture(scope="module")
def trees(spark, tmp_path_factory):
    return train_trees(spark, str(tmp_path_factory.mktemp("trees") / "run"), pages=700, trees=10)


# Made up for the test.
PAGE = (
    "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a> <a href=/a>News</a></nav><div class=ad>Buy it.</div>"
    "<article><h1>A &amp; B</h1><p>One\n  <b>two</b><br>three &eacute;.<script>var p='</p>'</script><p>Short.</p><ul><li>Item one.<li>Item two.</ul></article>"
    "<section id=comments><h3>Comments</h3><div class=comment><p>I liked this very much, thank you for writing all of it.</p></div></section>"
    "<footer>&copy; Us</footer>"
)


def test_whole_pages_that_were_not_learned_from(trees):
    right = 0
    for number in range(50_000, 50_200):
        page = PageBlocks(sample_page(number))
        expected = [line for block, line in page.lines if ANSWER in page.elements[block].attrs]
        right += page.main_text(trees.judge(page.features())) == "\n".join(expected)
    assert right >= 170


def test_blocks_references_and_odd_pages(spark, trees):
    rows = [(1, "u", PAGE, "old"), (2, None, None, None), (3, "u", "", "x"), (3, "u", "<nav><a href=/>Home</a></nav>", "x"), (None, "v", "<div>" * 3000 + "deep", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_main_text(pages, trees).collect()
    assert got[0].__fields__ == ["page_id", "url", "html", "text"] and len(got) == 5
    texts = {(row.page_id, row.html): row.text for row in got}
    assert texts[1, PAGE] == "A & B\nOne two three é.\nShort.\nItem one.\nItem two."
    assert texts[2, None] == texts[3, ""] == texts[3, "<nav><a href=/>Home</a></nav>"] == ""
    assert extract_main_text(pages.limit(0), trees).count() == 0
