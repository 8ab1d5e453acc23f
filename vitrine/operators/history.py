"""What changed from capture to capture: listings and product pages over time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators import extract
from vitrine.operators.search import article_key_col, wanted_hits
from vitrine.operators.sequences import number_stretches, sort_into_slices, with_previous

LISTING = ["source", "listing"]
PRODUCT_FIELDS = ["article", "title", "subtitle", "more_details", "materials", "photos"]


def _listed(source: str, listing: str, capture_id: str, items: Column) -> list[Column]:
    distinct = F.array_distinct(F.filter(items, lambda item: item.isNotNull()))
    return [F.lit(source).alias("source"), F.col(listing).alias("listing"), F.col(capture_id).alias("capture_id"), F.col("fetched_at").alias("changed_at"), distinct.alias("items")]


def listed_items(seeds: DataFrame, page_captures: DataFrame, search_responses: DataFrame) -> DataFrame:
    """The distinct items that every usable capture of a listing shows: product links, or article keys of wanted hits."""
    urls = seeds.where(F.col("source") == "html").select("url").distinct()
    pages = extract.capture_facts(page_captures.where("status < 400"), only=urls)
    responses = wanted_hits(search_responses, seeds).where(F.col("hits").isNotNull())
    keys = F.transform("hits", lambda x: article_key_col(x["hit"]["style_ref"], x["hit"]["color_code"]))
    links = F.coalesce(F.col("facts")["links"], F.array().cast("array<string>"))
    return pages.select(*_listed("html", "url", "capture_id", links)).unionByName(responses.select(*_listed("json", "category", "response_id", keys)))


def listing_changes(items: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per item that a listing's capture shows and the one before does not, or the other way round.

    ``items`` are stored ``listed_items``. Only the differences of neighbouring
    captures are expanded into rows.
    """
    order = ["changed_at", "capture_id"]
    pairs = with_previous(sort_into_slices(items, LISTING, order, slices), LISTING, order, ["items"]).where(F.col("previous").isNotNull())
    older = F.col("previous")["items"]

    def named(items: Column, change: str) -> Column:
        return F.transform(items, lambda item: F.struct(item.alias("item"), F.lit(change).alias("change")))

    changes = F.concat(named(F.array_except("items", older), "added"), named(F.array_except(older, F.col("items")), "removed"))
    found = pairs.select(*LISTING, "capture_id", "changed_at", F.explode(changes).alias("x"))
    return found.select("source", "listing", "x.item", "capture_id", "changed_at", "x.change")


def product_captures(page_captures: DataFrame) -> DataFrame:
    """The product fields that every capture gives, as written there; captures without an article are no product."""
    f = F.col("facts")
    fields = [extract.article_col(f), f["title"], f["subtitle"], extract.details_col(f), extract.materials_col(f), f["photos"]]
    read = extract.capture_facts(page_captures).select("url", "capture_id", "fetched_at", *[field.alias(name) for field, name in zip(fields, PRODUCT_FIELDS)])
    return read.where(F.col("article").isNotNull())


def product_history(captures: DataFrame, keep: Callable[[DataFrame], DataFrame], slices: int | None = None) -> DataFrame:
    """Every version of each product page, with how many captures show it and from when to when it held.

    Neighbouring captures with equal fields are one version; a return to earlier
    values is a new one. ``captures`` are stored ``product_captures``; ``keep``
    stores the versions, which are read twice.
    """
    order = ["fetched_at", "capture_id"]
    numbered = number_stretches(sort_into_slices(captures, ["url"], order, slices), ["url"], order, PRODUCT_FIELDS)
    values = [F.first(name).alias(name) for name in PRODUCT_FIELDS]  # equal within a version
    versions = keep(numbered.groupBy("url", F.col("stretch").alias("version")).agg(*values, F.count(F.lit(1)).alias("n_captures"), F.min("fetched_at").alias("valid_from")))
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["url", "version"], "left")
