"""The JSON shop's search responses: hits, filtering, the page cap and defaults.

Every job reads hits through one function, which keeps absent keys and JSON
nulls apart, because they mean different things to the shop, and values that
are no strings as they are written. Filtering and ranking happen inside each
response's array of hits, so keeping response order needs no window or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.json_text import hits_col
from vitrine.operators.latest import latest_by_key

# Hits one search page returns; the shop asks for one page only.
HITS_PER_PAGE = 1000
# Text the shop writes for a field it could not read.
MISSING = "--"


def current_search_responses(search_responses: DataFrame) -> DataFrame:
    """The newest response per category (ties by greatest ``response_id``)."""
    return latest_by_key(
        search_responses, ["category"], order=("fetched_at", "response_id"), values=["response_id", "fetched_at", "body"]
    )


def parsed_body(body: Column) -> Column:
    """The one JSON value that ``body`` holds as a VARIANT; NULL if it holds none, or anything after it.

    The parser stops at the end of the first value, so the body is parsed as
    the only element of a list.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


HIT_COLUMNS = (
    "style_ref title title_absent subtitle subtitle_absent color_code color_absent color_group group_absent namespaces type".split()
)


def explode_search_hits(search_responses: DataFrame) -> DataFrame:
    """One row per hit of each category's current response, in response order."""
    hits = current_search_responses(search_responses).select("category", hits_col("body").alias("hits"))
    return hits.select("category", F.posexplode("hits").alias("pos", "hit")).select("category", "pos", *[f"hit.{name}" for name in HIT_COLUMNS])


def seed_namespaces(seeds: DataFrame) -> DataFrame:
    """The union of search namespaces of each JSON category's seeds.

    Namespaces are exploded before the grouping, so each map task sends only
    its distinct (category, namespace) pairs: the set grows with the distinct
    namespaces, not with the number of seeds.
    """
    pairs = seeds.where((F.col("source") == "json") & F.col("category").isNotNull()).select(
        "category", F.explode_outer("namespaces").alias("ns")
    )
    return pairs.groupBy("category").agg(F.collect_set("ns").alias("wanted"))


def wanted_hits(responses: DataFrame, seeds: DataFrame) -> DataFrame:
    """``responses`` with ``hits``, those of type PRODUCT in one of their category's namespaces, in place of ``body``.

    Each has its ``orig_pos`` in the response. Responses of categories without
    a seed are left out; unusable ones have NULL hits.
    """
    read = responses.join(seed_namespaces(seeds), "category").withColumn("hits", hits_col("body")).drop("body")
    indexed = F.transform("hits", lambda hit, i: F.struct(i.alias("orig_pos"), hit.alias("hit")))

    def keep(x: Column) -> Column:
        return (x["hit"]["type"] == "PRODUCT") & F.coalesce(F.arrays_overlap(x["hit"]["namespaces"], F.col("wanted")), F.lit(False))

    return read.withColumn("hits", F.filter(indexed, keep)).drop("wanted")


def listed_hits(search_responses: DataFrame, seeds: DataFrame, limit: int | None = HITS_PER_PAGE) -> DataFrame:
    """The wanted hits of each category's current response, ranked, first ``limit`` kept.

    Output: category, pos (rank among kept hits), orig_pos (index in the
    response) and the fields of the hit.
    """
    kept = wanted_hits(current_search_responses(search_responses), seeds)
    hits = F.col("hits") if limit is None else F.slice("hits", 1, limit)
    return kept.select("category", F.posexplode(hits).alias("pos", "x")).select("category", "pos", "x.orig_pos", "x.hit.*")


def article_key_col(style_ref: Column, color_code: Column) -> Column:
    """``style_ref_colorcode``; NULL when a part is missing (never the text 'None')."""
    return F.concat(style_ref, F.lit("_"), color_code)


def json_defaults() -> list[Column]:
    """Title, subtitle and colours with the shop's defaults: absent gives '--', null stays null."""
    fields = (("title", "title_absent", "title"), ("subtitle", "subtitle_absent", "subtitle"), ("color_group", "group_absent", "colours"))
    return [F.when(F.col(absent), MISSING).otherwise(F.col(name)).alias(alias) for name, absent, alias in fields]


def facet_counts(search_responses: DataFrame, seeds: DataFrame) -> DataFrame:
    """Matching hits per colour group and category (before the page cap); no group left out."""
    hits = listed_hits(search_responses, seeds, limit=None).where(F.col("color_group").isNotNull())
    return hits.groupBy("category", F.col("color_group").alias("colour_group")).agg(F.count(F.lit(1)).alias("n_hits"))


def listed_skus(hits: DataFrame) -> DataFrame:
    """One row per SKU of each listed hit, in the order the response gives them."""
    skus = hits.select("category", "pos", article_key_col(F.col("style_ref"), F.col("color_code")).alias("article"), F.posexplode("products").alias("sku_pos", "p"))
    return skus.select("category", "pos", "sku_pos", "article", "p.sku", "p.size")
