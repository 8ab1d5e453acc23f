"""Both shop jobs against a plain-Python version of the same rules, row by row.

The Python version shares only the page tree builder; joins, ordering,
translation, defaults and reject reasons are worked out independently.
"""

import json
import os
import re

import pandas as pd
import pytest

from vitrine.functions.page_rules import answer_text, page_facts
from vitrine.plans import runs

ARTICLE = re.compile(r"(Ref|Réf)[^\n]|[A-Z0-9]{3,}-[A-Z0-9]{3,}-[A-Z0-9]{3,}/[A-Z0-9]{3,} ")
GALLERY_BASE = "https://www.orla-couture.example"
SIZE_SENTENCE = "Подробную информацию см. в размерной сетке."


def latest(df, keys, order):
    return df.sort_values(order).groupby(keys, dropna=False).tail(1)


def tables(folder):
    names = ["seeds", "page_captures", "search_responses", "detail_responses", "translation_captures"]
    return {n: pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in names}


def current_pages(t):
    pages = latest(t["page_captures"], ["url"], ["fetched_at", "capture_id"])
    return {r.url: (r, page_facts(r.html)) for r in pages.itertuples()}


def details_of(facts):
    if facts["details_text"] is None:
        return None
    nodes = list(zip(facts["details_is_element"], facts["details_text"]))
    return [text for is_el, text in nodes[: max(len(nodes) - 2, 0)] if is_el]


def materials_of(facts):
    if facts["materials_list"] is not None:
        return facts["materials_list"]
    return None if facts["materials_para"] is None else [facts["materials_para"]]


def expected_html(t):
    pages = current_pages(t)
    tr = t["translation_captures"].copy()
    tr["translated"] = [answer_text(h) for h in tr.html]
    tr = latest(tr[tr.translated.notna()], ["src_lang", "dst_lang", "text"], ["fetched_at", "capture_id"])
    lookup = {r.text: r.translated for r in tr.itertuples() if r.src_lang == "en" and r.dst_lang == "ru"}

    def translate(text):
        return None if text is None else lookup.get(text, text)

    def translate_list(items):
        if items is None:
            return None
        packed = translate(",,,".join(items))
        return [] if packed == "" else packed.split(",,,")

    seeds = sorted(set(t["seeds"][t["seeds"].source == "html"].url))
    by_category = {}
    for url in seeds:
        if url not in pages:
            continue
        parts = url.split("en/")
        category = parts[1] if len(parts) > 1 else None
        by_category.setdefault(category, []).extend(pages[url][1]["links"])
    products, rejects = {}, {}
    for category, hrefs in by_category.items():
        for pos, href in enumerate(hrefs):
            key = (category, pos)
            if href is None:
                rejects[key] = "no_href"
                continue
            if href not in pages:
                rejects[key] = "no_page"
                continue
            f = pages[href][1]
            article = next((s for s in f["li_sole"] if ARTICLE.search(s)), None)
            if article is None:
                rejects[key] = "no_article"
                continue
            if f["photos_missing_src"]:
                rejects[key] = "photo_without_src"
                continue
            details, materials = translate_list(details_of(f)), translate_list(materials_of(f))
            products[key] = (
                article,
                "--" if f["title"] is None else translate(f["title"]),
                "--" if f["subtitle"] is None else translate(f["subtitle"]),
                ["--"] if details is None else details,
                ["--"] if materials is None else materials,
                f["photos"],
            )
    return products, rejects


MISSING = object()


def expected_json(t):
    pages = current_pages(t)
    seeds = t["seeds"][(t["seeds"].source == "json") & t["seeds"].category.notna()]
    wanted = {}
    for r in seeds.itertuples():
        wanted.setdefault(r.category, set()).update(list(r.namespaces) if r.namespaces is not None else [])
    details = {}
    for r in latest(t["detail_responses"], ["article"], ["fetched_at", "response_id"]).itertuples():
        try:
            product = json.loads(r.body)["data"]["product"]
        except (ValueError, KeyError, TypeError):
            continue
        if isinstance(product, dict):
            details[r.article] = product
    products, rejects = {}, {}
    for r in latest(t["search_responses"], ["category"], ["fetched_at", "response_id"]).itertuples():
        if r.category not in wanted:
            continue
        try:
            hits = json.loads(r.body)["results"][0]["hits"]
        except (ValueError, KeyError, TypeError, IndexError):
            continue
        if not isinstance(hits, list):
            continue
        kept = [
            h for h in hits
            if isinstance(h, dict) and h.get("type") == "PRODUCT" and wanted[r.category] & set(h.get("namespaces") or [])
        ][:1000]
        for pos, h in enumerate(kept):
            key = (r.category, pos)
            color = h.get("color", MISSING)
            code = color.get("code") if isinstance(color, dict) else None
            article = f"{h['style_ref']}_{code}" if isinstance(h.get("style_ref"), str) and isinstance(code, str) else None
            if article is None:
                rejects[key] = "no_key"
                continue
            if article not in details:
                rejects[key] = "no_detail"
                continue
            d = details[article]
            primary = pages.get(GALLERY_BASE + d["url"]) if isinstance(d.get("url"), str) else None
            if primary is None:
                rejects[key] = "no_page"
                continue
            used = primary
            if primary[1]["gallery_n"] == 0:
                used = pages.get(f"{GALLERY_BASE}/{d['code']}") if isinstance(d.get("code"), str) else None
                if used is None:
                    rejects[key] = "no_page"
                    continue
            if used[1]["gallery_missing_src"]:
                rejects[key] = "photo_without_src"
                continue
            if not used[1]["gallery"]:
                rejects[key] = "no_photos"
                continue
            size = d.get("sizeAndFit")
            size = "--" if size is None else size.replace("<br />", "").replace(SIZE_SENTENCE, "").replace("\n", " ")
            group = color.get("group") if isinstance(color, dict) and "group" in color else "--"
            products[key] = (
                article,
                h.get("title") if "title" in h else "--",
                h.get("subtitle") if "subtitle" in h else "--",
                size,
                group,
                used[1]["gallery"],
            )
    return products, rejects


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_html_shop_matches_plain_python(spark, folder):
    products, rejects = expected_html(tables(folder))
    run = runs.Run(spark, folder, "brute_force_html")
    got_products = {
        (r.category, r.pos): (r.article, r.title, r.subtitle, r.more_details, r.materials, r.photos)
        for r in run.html_run.products.collect()
    }
    got_rejects = {(r.category, r.pos): r.reason for r in run.html_run.rejects.collect()}
    assert got_rejects == rejects
    assert got_products == products


def test_json_shop_matches_plain_python(spark, folder):
    products, rejects = expected_json(tables(folder))
    run = runs.Run(spark, folder, "brute_force_json")
    got_products = {
        (r.category, r.pos): (r.article, r.title, r.subtitle, r.size_and_fit, r.colours, r.photos)
        for r in run.json_run.products.collect()
    }
    got_rejects = {(r.category, r.pos): r.reason for r in run.json_run.rejects.collect()}
    assert got_rejects == rejects
    assert got_products == products
