"""The JSON shop's job: search and detail responses plus gallery pages to products and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.details import clean_size_col, join_details, parse_detail_responses, resolve_gallery
from vitrine.operators.search import HITS_PER_PAGE, article_key_col, json_defaults, listed_hits
from vitrine.plans.html_shop import ShopRun

# Origin of the JSON shop's product and gallery pages; detail answers give paths below it.
GALLERY_BASE_URL = "https://www.orla-couture.example"


def article_keys(search_responses: DataFrame, seeds: DataFrame, limit: int | None = HITS_PER_PAGE) -> DataFrame:
    """Listed hits with style_ref, colour code, article key and the filled defaults."""
    article = article_key_col(F.col("style_ref"), F.col("color_code")).alias("article")
    return listed_hits(search_responses, seeds, limit).select("category", "pos", "orig_pos", "style_ref", "color_code", article, *json_defaults())


def collect_json_source(
    keyed: DataFrame,
    detail_responses: DataFrame,
    current_pages: DataFrame,
    base_url: str = GALLERY_BASE_URL,
) -> ShopRun:
    """Every listed hit (``keyed``, as ``article_keys`` gives them) as a product or a reject (first reason wins)."""
    with_details = join_details(keyed, parse_detail_responses(detail_responses))
    resolved = resolve_gallery(with_details, current_pages, base_url)
    reason = (
        F.when(F.col("article").isNull(), "no_key")
        .when(~F.col("has_detail"), "no_detail")
        .when(F.col("outcome") == "no_page", "no_page")
        .when(F.col("missing_src"), "photo_without_src")
        .when(F.size("photos") == 0, "no_photos")
    )
    outcomes = resolved.select(
        F.lit("json").alias("source"),
        "category",
        "pos",
        "article",
        "title",
        "subtitle",
        F.lit(None).cast("array<string>").alias("more_details"),
        F.lit(None).cast("array<string>").alias("materials"),
        clean_size_col(F.col("size_and_fit")).alias("size_and_fit"),
        "colours",
        "photos",
        F.coalesce("article", "style_ref").alias("key"),
        reason.alias("reason"),
        "page_fetched_at",
        "outcome",
    )
    return ShopRun(outcomes)
