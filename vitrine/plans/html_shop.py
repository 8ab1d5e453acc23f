"""The HTML shop's job: seeds and captured pages to translated products and rejects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.extract import listing_links, page_fields
from vitrine.operators.ranking import running_offsets
from vitrine.operators.search import MISSING
from vitrine.operators.translate import pack_col, translate_texts, unpack_col
from vitrine.schemas import PRODUCT_COLUMNS, REJECT_COLUMNS

# The HTML shop shows no colour; its tables carry this placeholder.
NO_COLOUR = "-"


@dataclass
class ShopRun:
    """Outcome of one shop's job: every listed row with its product fields or reject reason."""

    outcomes: DataFrame

    @property
    def products(self) -> DataFrame:
        return self.outcomes.where(F.col("reason").isNull()).select(*PRODUCT_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return self.outcomes.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def concatenate_listings(links: DataFrame) -> DataFrame:
    """Listings of one category in ascending seed-URL order, ``pos`` running on across them.

    Only per-seed counts are ranked (``running_offsets``, bounded per task even
    for a category with very many seeds); the links get their offset by a join.
    """
    counts = links.groupBy("seed_url", "category").agg(F.count(F.lit(1)).alias("n"))
    offsets = running_offsets(counts, ["category"], "seed_url", "n").select("seed_url", "offset")
    return links.join(offsets, "seed_url").select(
        "seed_url", "category", (F.col("pos") + F.col("offset")).cast("int").alias("pos"), "href"
    )


def translated_page_fields(pages: DataFrame, translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """Page fields with title, subtitle and packed lists translated (``*_ru`` columns)."""
    texts = {
        "title_ru": F.col("title"),
        "subtitle_ru": F.col("subtitle"),
        "details_ru_packed": pack_col(F.col("details")),
        "materials_ru_packed": pack_col(F.col("materials")),
    }
    out = translate_texts(pages, translations, ["url"], texts, src, dst)
    return out.withColumn("details_ru", unpack_col(F.col("details_ru_packed"))).withColumn(
        "materials_ru", unpack_col(F.col("materials_ru_packed"))
    ).drop("details_ru_packed", "materials_ru_packed")


def collect_html_source(seeds: DataFrame, current_pages: DataFrame, translations: DataFrame) -> ShopRun:
    """Every listed link of the HTML seeds as a translated product or a reject.

    ``current_pages`` is one row per URL with the page facts of its current
    capture; ``translations`` is the translation lookup. Listed = products +
    rejects, category by category.
    """
    listed = concatenate_listings(listing_links(seeds, current_pages))
    needed = listed.select(F.col("href").alias("url")).where(F.col("url").isNotNull()).distinct()
    pages = page_fields(current_pages.join(needed, "url", "left_semi"))
    pages = translated_page_fields(pages, translations)
    joined = listed.join(pages, listed["href"] == pages["url"], "left")
    reason = (
        F.when(F.col("href").isNull(), "no_href")
        .when(F.col("url").isNull(), "no_page")
        .when(F.col("article").isNull(), "no_article")
        .when(F.col("missing_src"), "photo_without_src")
    )
    outcomes = joined.select(
        F.lit("html").alias("source"),
        "category",
        "pos",
        "article",
        F.coalesce("title_ru", F.lit(MISSING)).alias("title"),
        F.coalesce("subtitle_ru", F.lit(MISSING)).alias("subtitle"),
        F.coalesce("details_ru", F.array(F.lit(MISSING))).alias("more_details"),
        F.coalesce("materials_ru", F.array(F.lit(MISSING))).alias("materials"),
        F.lit(None).cast("string").alias("size_and_fit"),
        F.lit(NO_COLOUR).alias("colours"),
        "photos",
        F.col("href").alias("key"),
        reason.alias("reason"),
        F.col("fetched_at").alias("page_fetched_at"),
        F.col("href"),
    )
    return ShopRun(outcomes)
