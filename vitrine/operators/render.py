"""Catalogue markup: product cards and one self-contained HTML document per page.

All markup is built with column expressions. Text is escaped before it is
inserted (ampersand first), list items one by one, and NULL renders as
nothing; ``colours`` is never shown.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Labels:
    """Captions printed in the cards (Russian, as the catalogues are printed for Russian readers)."""

    article: str = "Артикул"
    details: str = "Больше деталей"
    materials: str = "Материалы"
    size_and_fit: str = "Размеры и посадка"


# Print size of a catalogue page, in millimetres, with no margins.
PAGE_WIDTH_MM = 400
PAGE_HEIGHT_MM = 720

PAGE_STYLE = (
    f"@page {{ size: {PAGE_WIDTH_MM}mm {PAGE_HEIGHT_MM}mm; margin: 0 }}"
    " body { margin: 0; font-family: sans-serif }"
    " .card { display: flex; gap: 12mm; padding: 10mm; break-inside: avoid; border-bottom: 1px solid #ccc }"
    " .photos { display: flex; flex-wrap: wrap; gap: 4mm; width: 60% }"
    " .photos img { width: 48%; object-fit: contain }"
    " .text { width: 40% } .title { font-weight: bold } .subtitle { color: #555 }"
)


def escape_col(text: Column) -> Column:
    """HTML-escape ``& < > " '`` (ampersand first); NULL gives ''."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return F.coalesce(out, F.lit(""))


def lines_col(items: Column) -> Column:
    """Each item escaped, joined with ``<br>``; NULL stays NULL."""
    return F.array_join(F.transform(items, lambda x: escape_col(x)), "<br>")


def card_open() -> Column:
    return F.lit('<article class="card"><div class="photos">')


def img_col(uri: Column) -> Column:
    return F.concat(F.lit('<img src="'), escape_col(uri), F.lit('" alt="">'))


def card_text_col(labels: Labels = Labels()) -> Column:
    """Closing of the photo block, then title, subtitle, article and the shop's own fields."""
    html_fields = F.concat(
        F.lit(f'<p class="details">{labels.details}:<br>'),
        F.coalesce(lines_col(F.col("more_details")), F.lit("")),
        F.lit(f'</p><p class="materials">{labels.materials}:<br>'),
        F.coalesce(lines_col(F.col("materials")), F.lit("")),
        F.lit("</p>"),
    )
    json_fields = F.concat(
        F.lit(f'<p class="size">{labels.size_and_fit}:<br>'), escape_col(F.col("size_and_fit")), F.lit("</p>")
    )
    return F.concat(
        F.lit('</div><div class="text"><h2><span class="title">'),
        escape_col(F.col("title")),
        F.lit('</span> <span class="subtitle">'),
        escape_col(F.col("subtitle")),
        F.lit(f'</span></h2><p class="ref">{labels.article}: '),
        escape_col(F.col("article")),
        F.lit("</p>"),
        F.when(F.col("source") == "html", html_fields).otherwise(json_fields),
        F.lit("</div></article>"),
    )


def render_cards(products: DataFrame, embedded: DataFrame, labels: Labels = Labels()) -> DataFrame:
    """One card per product: its embedded photos in order, then its texts."""
    keys = ["source", "category", "pos"]
    joined = products.join(embedded, keys)
    imgs = F.array_join(F.transform("photo_uris", img_col), "")
    return joined.select(
        *keys,
        F.concat(card_open(), imgs, card_text_col(labels)).alias("card_html"),
        F.size("photo_uris").cast("int").alias("n_photos"),
    )


def page_open_col(heading: Column) -> Column:
    h = escape_col(heading)
    return F.concat(
        F.lit('<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>'),
        h,
        F.lit(f"</title><style>{PAGE_STYLE}</style></head><body><h1>"),
        h,
        F.lit('</h1><div class="content">'),
    )


PAGE_CLOSE = "</div></body></html>\n"
