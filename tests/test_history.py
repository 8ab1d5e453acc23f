"""Neighbours across slices, listing changes and product versions, against plain loops and rows written by hand."""

import datetime
import itertools
import random

from vitrine.operators.history import PRODUCT_FIELDS, listed_items, listing_changes, product_captures, product_history
from vitrine.operators.sequences import number_stretches, sort_into_slices, with_previous

DAY = datetime.datetime(2026, 3, 1)


def at(hour: int) -> datetime.datetime:
    return DAY + datetime.timedelta(hours=hour)


def test_neighbours_of_groups_that_lie_in_many_slices(spark):
    rng = random.Random(5)
    rows = [(None if g == 7 else f"g{g}", t, rng.choice(["a", "a", "a", "b", None])) for g in range(9) for t in range(rng.choice([1, 2, 3, 150]))]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, t int, v string")
    expected = {}
    for g, own in itertools.groupby(sorted(rows, key=lambda r: (r[0] or "", r[1])), key=lambda r: r[0]):
        previous, stretch = None, 0
        for _, t, v in own:
            stretch += previous is None or previous[0] != v
            expected[g, t] = previous, stretch
            previous = (v,)
    for slices in (1, 13, 200):
        sliced = sort_into_slices(table, ["g"], ["t"], slices)
        found = {(r.g, r.t): r.previous and tuple(r.previous) for r in with_previous(sliced, ["g"], ["t"], ["v"]).collect()}
        assert found == {key: value[0] for key, value in expected.items()}
        numbered = {(r.g, r.t): r.stretch for r in number_stretches(sliced, ["g"], ["t"], ["v"]).collect()}
        assert numbered == {key: value[1] for key, value in expected.items()}


def listing_page(*hrefs) -> str:
    anchors = "".join(f'<a class="product-thumbnail" href="{href}">x</a>' for href in hrefs)
    return f"<html><body>{anchors}<a class='product-thumbnail'>no link</a></body></html>"


def test_listing_changes(spark):
    seeds = spark.createDataFrame(
        [("html", None, "s/en/a", None), ("html", None, "s/en/a", None), ("json", "bags", "q", ["n"])], "source string, category string, url string, namespaces array<string>"
    )
    pages = spark.createDataFrame(
        [
            (5, "s/en/a", at(1), 200, listing_page("p1", "p2", "p2")),
            (4, "s/en/a", at(2), 200, listing_page("p2", "p3")),
            (3, "s/en/a", at(2), 503, listing_page("p9")),
            (2, "s/en/a", at(3), 200, listing_page()),
            (6, "s/en/a", at(4), 200, listing_page("p1")),
            (7, "other", at(1), 200, listing_page("p1")),
            (8, "other", at(2), 200, listing_page()),
        ],
        "capture_id long, url string, fetched_at timestamp, status int, html string",
    )
    hit = lambda ref, kind="PRODUCT": f'{{"style_ref": "{ref}", "type": "{kind}", "namespaces": ["n"], "color": {{"code": 1.0}}}}'
    body = lambda *hits: '{"results": [{"hits": [' + ", ".join(hits) + "]}]}"
    responses = spark.createDataFrame(
        [(1, "bags", at(1), body(hit("A"), hit("B", "LOOK"))), (2, "bags", at(2), "{"), (3, "bags", at(3), body(hit("A"), hit("B"), hit("B"))), (4, "hats", at(1), body(hit("A")))],
        "response_id long, category string, fetched_at timestamp, body string",
    )
    items = listed_items(seeds, pages, responses)
    expected = [
        ("html", "s/en/a", "p1", 4, "removed"), ("html", "s/en/a", "p3", 4, "added"), ("html", "s/en/a", "p2", 2, "removed"),
        ("html", "s/en/a", "p3", 2, "removed"), ("html", "s/en/a", "p1", 6, "added"), ("json", "bags", "B_1.0", 3, "added"),
    ]
    for slices in (1, 5):
        found = listing_changes(items, slices).collect()
        assert sorted((r.source, r.listing, r.item, r.capture_id, r.change) for r in found) == sorted(expected)
        assert {r.capture_id: r.changed_at for r in found} == {4: at(2), 2: at(3), 6: at(4), 3: at(3)}


def test_versions_of_a_page(spark):
    page = lambda title, article="Ref. 1": f'<h1 class="main-title">{title}</h1><ul><li>{article}</li></ul>'
    rows = [
        (9, "u", at(1), page("A")), (1, "u", at(2), page("A")), (2, "u", at(3), "<p>busy</p>"), (3, "u", at(4), page("A")),
        (4, "u", at(5), page("B")), (5, "u", at(5), page("A")), (6, "v", at(1), "<p>no product</p>"), (7, "w", at(1), page("A")),
    ]
    captures = product_captures(spark.createDataFrame([(*row[:3], 200, row[3]) for row in rows], "capture_id long, url string, fetched_at timestamp, status int, html string"))
    for slices in (1, 6):
        found = product_history(captures, lambda versions: versions, slices).orderBy("url", "version").collect()
        assert [(r.url, r.version, r.title, r.n_captures, r.valid_from, r.valid_to) for r in found] == [
            ("u", 1, "A", 3, at(1), at(5)), ("u", 2, "B", 1, at(5), at(5)), ("u", 3, "A", 1, at(5), None), ("w", 1, "A", 1, at(1), None),
        ]
        assert set(PRODUCT_FIELDS) <= set(found[0].asDict())
