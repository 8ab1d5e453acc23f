"""Extraction jobs over captured pages: one parse per capture, rules as column expressions.

Pages are parsed before they are reduced to one current capture per URL, so
the shuffle that picks the current capture moves the small extracted struct
instead of the page markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.page_rules import PageRules
from vitrine.functions.page_udfs import with_page_facts
from vitrine.operators.latest import latest_by_key
from vitrine.session import spread

# An article line: "Ref" or "Réf" (é as one code point) and any character but a
# newline, or a SKU of four parts of 3+ capitals or digits followed by a space.
ARTICLE_PATTERN = r"(Ref|Réf)[^\n]|[A-Z0-9]{3,}-[A-Z0-9]{3,}-[A-Z0-9]{3,}/[A-Z0-9]{3,} "
# The SKU with its size suffix, as it sits inside a details item.
SKU_WITH_SIZE = r"[A-Z0-9]{3,}-[A-Z0-9]{3,}-[A-Z0-9]{3,}/[A-Z0-9]{3,} [A-Z0-9]*"
# The shop's details list ends with layout nodes that are not details.
DETAILS_DROPPED_NODES = 2


def capture_facts(page_captures: DataFrame, rules: PageRules = PageRules(), only: DataFrame | None = None) -> DataFrame:
    """Every capture with its page answers (``facts``) in place of its markup.

    ``only``: a table of ``url``; pages of other URLs are neither parsed nor returned.
    """
    pages = spread(page_captures)
    if only is not None:
        pages = pages.join(only, "url", "left_semi")
    return with_page_facts(pages.select("url", "capture_id", "fetched_at", "status", "html"), rules)


def current_page_facts(page_captures: DataFrame, rules: PageRules = PageRules(), only: DataFrame | None = None) -> DataFrame:
    """One row per URL with the answers of its current capture.

    The current capture has the greatest ``fetched_at``, ties by greatest
    ``capture_id``, whatever its status. ``only`` is that of ``capture_facts``.
    """
    return latest_by_key(
        capture_facts(page_captures, rules, only),
        ["url"],
        order=("fetched_at", "capture_id"),
        values=["capture_id", "fetched_at", "status", "facts"],
    )


def details_col(facts: Column, dropped: int = DETAILS_DROPPED_NODES) -> Column:
    """Element texts of the details list after dropping its last ``dropped`` nodes."""
    nodes = F.arrays_zip(facts["details_is_element"].alias("is_element"), facts["details_text"].alias("text"))
    kept = F.slice(nodes, 1, F.greatest(F.size(nodes) - dropped, F.lit(0)))
    texts = F.transform(F.filter(kept, lambda n: n["is_element"]), lambda n: n["text"])
    return F.when(facts["details_text"].isNotNull(), texts)


def materials_col(facts: Column) -> Column:
    """Items of the materials list, else the materials paragraph as one item."""
    para = facts["materials_para"]
    return F.coalesce(facts["materials_list"], F.when(para.isNotNull(), F.array(para)))


def article_col(facts: Column, pattern: str = ARTICLE_PATTERN) -> Column:
    """Text of the first list item whose sole string matches ``pattern``."""
    return F.get(F.filter(facts["li_sole"], lambda s: s.rlike(pattern)), 0)


def recovered_article_col(facts: Column, sku: str = SKU_WITH_SIZE) -> Column:
    """The article the details list's layout implies, from its node positions."""
    is_element, text = facts["details_is_element"], facts["details_text"]
    n = F.size(text)
    prev_is_element = F.try_element_at(is_element, F.lit(-2))
    prev_text = F.try_element_at(text, F.lit(-2))
    return (
        F.when(text.isNull() | (n < 2), F.lit(None).cast("string"))
        .when(prev_is_element & (n > 2), prev_text)
        .when(prev_is_element, F.regexp_substr(prev_text, F.lit(sku)))
        .otherwise(F.try_element_at(text, F.lit(-1)))
    )


def page_fields(current: DataFrame) -> DataFrame:
    """Product fields of each current page, before defaults and translation."""
    f = F.col("facts")
    return current.select(
        "url",
        "capture_id",
        "fetched_at",
        "status",
        f["title"].alias("title"),
        f["subtitle"].alias("subtitle"),
        details_col(f).alias("details"),
        materials_col(f).alias("materials"),
        article_col(f).alias("article"),
        f["photos"].alias("photos"),
        f["photos_missing_src"].alias("missing_src"),
    )


def category_from_url_col(url: Column) -> Column:
    """Text after the first ``en/`` of a listing URL up to the next ``en/`` or the end."""
    return F.get(F.split(url, "en/"), 1)


def listing_links(seeds: DataFrame, current: DataFrame) -> DataFrame:
    """One row per product anchor of each HTML seed's current listing page, in page order."""
    listing_urls = seeds.where(F.col("source") == "html").select(F.col("url").alias("seed_url")).distinct()
    pages = current.select(F.col("url").alias("seed_url"), F.col("facts")["links"].alias("links"))
    return listing_urls.join(pages, "seed_url").select(
        "seed_url",
        category_from_url_col(F.col("seed_url")).alias("category"),
        F.posexplode("links").alias("pos", "href"),
    )
