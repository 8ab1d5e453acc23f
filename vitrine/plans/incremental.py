"""Runs that rebuild only the categories that new captures can affect.

An index lists, for every category, the keys it was read by: the URLs of its
listings, product and gallery pages, its texts, its search and its articles.
New captures meet the index by key. The categories found are then collected
anew, reading no page, text or response but theirs, and replace their part of
the stored products and of the index.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import details, extract, reports, translate
from vitrine.plans.json_shop import GALLERY_BASE_URL
from vitrine.plans.runs import Run, html_product_fields
from vitrine.sources.product_tables import read_product_table, replace_categories, write_products

# The captures that each kind of key names.
CAPTURES_OF = {"listing": "page", "page": "page", "gallery": "page", "text": "text", "search": "search", "detail": "detail"}
KEYS = "source string, category string, kind string, key string"


def seed_category_col() -> Column:
    return F.when(F.col("source") == "html", extract.category_from_url_col(F.col("url"))).otherwise(F.col("category"))


def gallery_urls(run: Run) -> DataFrame:
    """Gallery pages that each JSON category's details name: ``category``, ``url``."""
    found = details.join_details(run.keyed_hits, details.parse_detail_responses(run.table("detail_responses"))).where("url IS NOT NULL")
    urls = F.array(F.concat(F.lit(GALLERY_BASE_URL), "url"), F.concat(F.lit(GALLERY_BASE_URL + "/"), "code"))
    return found.select("category", F.explode(urls).alias("url")).where("url IS NOT NULL").distinct()


def category_keys(run: Run) -> DataFrame:
    """Every key that each category of the run depends on: ``source``, ``category``, ``kind``, ``key``."""
    seeds = run.table("seeds")
    texts = F.explode(reports.texts_col())
    parts = [
        seeds.where("source = 'html'").select(F.lit("html"), seed_category_col(), F.lit("listing"), "url"),
        run.links.select(F.lit("html"), "category", F.lit("page"), "href"),
        html_product_fields(run).select(F.lit("html"), "category", F.lit("text"), texts),
        seeds.where("source = 'json'").select(F.lit("json"), "category", F.lit("search"), F.col("category").alias("key")),
        run.keyed_hits.select(F.lit("json"), "category", F.lit("detail"), "article"),
        gallery_urls(run).select(F.lit("json"), "category", F.lit("gallery"), "url"),
    ]
    keys = parts[0].toDF("source", "category", "kind", "key")
    for part in parts[1:]:
        keys = keys.union(part)
    return keys.where("key IS NOT NULL").distinct()


def new_captures(run: Run, since: str) -> DataFrame:
    """How many captures from ``since`` on each key has: ``captures``, ``key``, ``n``."""
    english = run.table("translation_captures").where("src_lang = 'en' AND dst_lang = 'ru'")
    tables = [("page", "url", run.table("page_captures")), ("text", "text", english), ("search", "category", run.table("search_responses")), ("detail", "article", run.table("detail_responses"))]
    counts = [
        table.where(F.col("fetched_at") >= F.lit(since).cast("timestamp")).groupBy(F.lit(name).alias("captures"), F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        for name, key, table in tables
    ]
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3])


def affected_categories(keys: DataFrame, fresh: DataFrame) -> DataFrame:
    """Categories that ``new_captures`` can change, by kind of key, with how many keys and captures are new."""
    named = F.create_map(*[F.lit(name) for pair in CAPTURES_OF.items() for name in pair])
    found = keys.withColumn("captures", named[F.col("kind")]).join(fresh, ["captures", "key"])
    return found.groupBy("source", "category", "kind").agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_captures"))


@dataclass
class PartRun(Run):
    """A run over ``categories`` (``source``, ``category``) alone; other pages, texts and responses are not parsed."""

    categories: DataFrame | None = None

    def __post_init__(self):
        super().__post_init__()
        seeds, wanted = self.table("seeds"), self.categories.select(F.col("source").alias("of"), F.col("category").alias("wanted"))
        named = seeds.withColumn("named", seed_category_col())
        own = named.join(wanted, (F.col("source") == F.col("of")) & F.col("named").eqNullSafe(F.col("wanted")), "left_semi")
        self._tables["seeds"] = self.keep(own.select(seeds.columns), "seeds")

    def _facts(self, urls: DataFrame, name: str) -> DataFrame:
        return self.keep(extract.current_page_facts(self.table("page_captures"), only=urls), name)

    @cached_property
    def current_pages(self) -> DataFrame:
        seeds = self.table("seeds")
        urls = seeds.where("source = 'html'").select("url").distinct()
        listings = self._facts(urls, "listing_pages")
        listed = extract.listing_links(seeds, listings).select(F.col("href").alias("url")).distinct()
        return listings.unionByName(self._facts(listed.join(urls, "url", "left_anti"), "product_pages"))

    @cached_property
    def gallery_pages(self) -> DataFrame:
        return self._facts(gallery_urls(self).select("url").distinct(), "gallery_pages")

    @cached_property
    def translations(self) -> DataFrame:
        texts = reports.source_texts(extract.page_fields(self.current_pages)).distinct()
        return self.keep(translate.build_translations(self.table("translation_captures"), only=texts), "translations")


def refresh_affected(spark: SparkSession, root: str, since: str, keys_table: str, products_table: str) -> DataFrame:
    """Bring the stored products and keys up to date with the captures from ``since`` on; returns all products."""
    fresh = new_captures(Run(spark, root, "new_captures"), since)
    keys = spark.read.schema(KEYS).parquet(keys_table)
    run = Run(spark, root, "affected")
    touched = run.keep(affected_categories(keys, fresh).select("source", "category").distinct(), "categories")
    part = PartRun(spark, root, "refresh", categories=touched)
    write_products(part.products, products_table, touched)
    replace_categories(part.keep(category_keys(part), "keys"), keys_table)
    return read_product_table(spark, products_table)


def categories_to_rerun(spark: SparkSession, root: str, since: str = "2026-03-28 00:00:00 UTC") -> DataFrame:
    """The categories that captures from ``since`` on can affect, and through what; the index is stored."""
    run = Run(spark, root, "categories_to_rerun")
    table = run.path("category_keys")
    replace_categories(category_keys(run), table)
    return affected_categories(spark.read.schema(KEYS).parquet(table), new_captures(run, since))
