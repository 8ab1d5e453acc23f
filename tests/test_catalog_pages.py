"""Catalogue pages against the chunk rule and image captures, worked out in Python."""

import html
import os

import pandas as pd

from vitrine.plans import runs
from vitrine.plans.catalog import build_catalog


def chunk_sizes(n):
    k = 7 if n <= 150 else 20
    q, r = divmod(n, k)
    return [q + 1 if i < r else q for i in range(k)]


def test_pages_follow_the_chunk_rule_and_captured_images(spark, small_tables):
    run = runs.Run(spark, small_tables, "catalog_check")
    products = sorted(run.catalogued.collect(), key=lambda r: (r.source, r.category, r.pos))
    images = pd.read_parquet(os.path.join(small_tables, "image_captures.parquet"))
    captured = set(images.url)
    expected = {}
    by_category = {}
    for p in products:
        by_category.setdefault((p.source, p.category), []).append(p)
    for (source, category), rows in by_category.items():
        start = 0
        for chunk, size in enumerate(chunk_sizes(len(rows))):
            part = rows[start : start + size]
            start += size
            n_photos = sum(1 for p in part for u in p.photos if u in captured)
            n_missing = sum(1 for p in part for u in p.photos if u not in captured)
            expected[(source, category, chunk)] = (size, n_photos, n_missing, [p.article for p in part])
    pages = build_catalog(run.catalogued, run.table("seeds"), run.table("image_captures")).collect()
    got = {(r.source, r.category, r.chunk): r for r in pages}
    for key, (size, n_photos, n_missing, articles) in expected.items():
        page = got[key]
        assert (page.n_products, page.n_photos, page.n_missing_photos) == (size, n_photos, n_missing)
        positions = [page.html.find(f"{html.escape(a, quote=True).replace('&#x27;', '&#39;')}</p>") for a in articles]
        assert all(p > 0 for p in positions) and positions == sorted(positions)
        assert page.html.count("<img ") == n_photos
