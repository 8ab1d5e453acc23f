"""List repairs, the product master, extraction gaps and stored reports, on rows written by hand and against plain loops."""

import datetime
import random
from collections import Counter, defaultdict

from vitrine.operators.list_translations import damaged_translations, list_texts, repair_translations
from vitrine.operators.reports import extraction_gaps, unique_products
from vitrine.operators.run_reports import add_up_reports, category_reports, refresh_reports

TRANSLATIONS = "src_lang string, dst_lang string, text string, translated string"
OUTCOMES = (
    "source string, category string, pos int, key string, reason string, article string, title string, subtitle string, "
    "more_details array<string>, materials array<string>, size_and_fit string, colours string, photos array<string>"
)


def outcome(source, category, pos, key, title="t", photos=("p",), reason=None):
    return (source, category, pos, key, reason, "A", title, None, None, None, None, "-", list(photos))


def items(packed: str) -> list:
    return packed.split(",,,") if packed else []


def plain_repairs(uses: Counter, lookup: dict) -> dict:
    answers = defaultdict(Counter)
    for text, translated in lookup.items():
        if len(items(text)) == len(items(translated)):
            for item, answer in zip(items(text), items(translated)):
                answers[item][answer] += 1
    best = {item: min(found, key=lambda answer: (-found[answer], answer)) for item, found in answers.items()}
    return {
        text: ("damaged" if text in lookup else "untranslated", [best.get(item, item) for item in items(text)], sum(item not in best for item in items(text)), n)
        for text, n in uses.items()
        if text and (text not in lookup or len(items(lookup[text])) != len(items(text)))
    }


def test_lists_are_repaired_item_by_item(spark):
    rng = random.Random(2)
    pool = ["wool", "silk", "zip", "a,", ",b", ""]
    lists = [rng.choices(pool, k=rng.randint(0, 4)) for _ in range(300)]
    products = [(own if rng.random() < 0.9 else None, rng.choice(lists)) for own in lists]
    uses = Counter(",,,".join(own) for pair in products for own in pair if own is not None)
    lookup = {}
    for text in rng.sample(sorted(uses), len(uses) // 2) + ["wool,,,cotton"]:
        answer = [item.upper() + rng.choice(["", "", "!"]) for item in items(text)]
        lookup[text] = rng.choice([",,,", ",,,", ", ,,"]).join(answer)
    texts = list_texts(spark.createDataFrame(products, "details array<string>, materials array<string>"))
    table = spark.createDataFrame([("en", "ru", *pair) for pair in lookup.items()] + [("en", "de", text, "x") for text in uses], TRANSLATIONS)
    damaged = {r.text: (r.translated, r.n_items, r.n_items_translated, r.n_uses) for r in damaged_translations(texts, table).collect()}
    assert damaged == {
        text: (lookup[text], len(items(text)), len(items(lookup[text])), n) for text, n in uses.items() if text in lookup and len(items(text)) != len(items(lookup[text]))
    }
    repaired = {r.text: (r.problem, r.repaired, r.n_unknown, r.n_uses) for r in repair_translations(texts, table).collect()}
    assert repaired == plain_repairs(uses, lookup) and {problem for problem, *_ in repaired.values()} == {"damaged", "untranslated"}


def test_one_record_per_product(spark):
    rows = [
        outcome("html", None, 0, "u", "none"), outcome("html", "b", 4, "u", "later"), outcome("html", "a", 9, "u", "first"), outcome("html", "a", 10, "u"),
        outcome("json", "a", 0, "u", "other shop"), outcome("html", None, 1, "v", "alone"), outcome("html", "a", 3, "w", reason="no_page"),
    ]
    got = {(r.source, r.product_key): (r.n_listed, r.categories, r.title) for r in unique_products(spark.createDataFrame(rows, OUTCOMES)).collect()}
    assert got == {("html", "u"): (4, ["a", "b"], "first"), ("json", "u"): (1, ["a"], "other shop"), ("html", "v"): (1, [], "alone")}


def test_gaps_count_good_pages_only(spark):
    day = datetime.datetime(2026, 3, 1, 23, 30)
    fields = "title string, subtitle string, details array<string>, materials array<string>, article string, photos array<string>, missing_src boolean"
    rows = [
        ("https://s.example/a", day, 200, "t", None, [], None, "A", ["p"], False), ("https://s.example", day, 503, None, None, None, None, None, [], False),
        ("https://s.example/b", day, 200, None, "s", ["d"], ["m"], None, [], True), ("no site", day, 404, None, None, None, None, None, [], False),
        ("https://s.example/b", day + datetime.timedelta(hours=1), 200, "t", "s", ["d"], ["m"], "A", [], False),
    ]
    got = sorted((tuple(r) for r in extraction_gaps(spark.createDataFrame(rows, f"url string, fetched_at timestamp, status int, {fields}")).collect()), key=str)
    first, second = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)
    assert got == [("s.example", first, 3, 1, 1, 1, 0, 1, 1, 0, 1), ("s.example", second, 1, 0, 0, 0, 0, 0, 0, 1, 0), (None, first, 1, 1, 0, 0, 0, 0, 0, 0, 0)]


def test_refreshed_reports_add_up(spark, tmp_path):
    table = str(tmp_path / "reports")
    photos = lambda *numbers: [f"p{k}" for k in numbers]
    old = [
        outcome("html", "a", 0, "u", photos=photos(*range(500))), outcome("html", None, 0, "v", photos=photos(1, 2)), outcome("html", None, 1, "w", reason="no_page"),
        outcome("json", "x", 0, "u", photos=photos(*range(400, 900))), outcome("json", "gone", 0, "u"), outcome("json", None, 0, "u"),
    ]
    new = [outcome("json", "x", 0, "u", photos=photos(1, 1, 2)), outcome("json", "x", 1, "u", photos=()), outcome("json", "new", 0, None, reason="no_key")]
    refresh_reports(spark, category_reports(spark.createDataFrame(old, OUTCOMES)), table)
    stored = refresh_reports(spark, category_reports(spark.createDataFrame(new, OUTCOMES)), table, source="json")
    got = {(r.level, r.source, r.category): (r.n_products, r.n_rejects, r.est_distinct_photos) for r in add_up_reports(stored).collect()}
    exact = {
        ("category", "html", "a"): (1, 0, 500), ("category", "html", None): (1, 1, 2), ("category", "json", "x"): (2, 0, 2), ("category", "json", "new"): (0, 1, 0),
        ("source", "html", None): (2, 1, 500), ("source", "json", None): (2, 1, 2), ("all", None, None): (4, 2, 500),
    }
    assert got.keys() == exact.keys()
    for key, (n_products, n_rejects, n_photos) in exact.items():
        assert got[key][:2] == (n_products, n_rejects) and abs(got[key][2] - n_photos) <= 0.05 * n_photos
    assert [tuple(r) for r in add_up_reports(stored.limit(0)).collect()] == [("all", None, None, 0, 0, 0.0)]
