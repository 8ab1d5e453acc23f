"""Splitting categories into balanced, contiguous chunks, one catalogue page each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.extract import category_from_url_col
from vitrine.operators.ranking import rank_within

# A category of up to SMALL_CATEGORY rows gets SMALL_CHUNKS pages, a larger one LARGE_CHUNKS.
SMALL_CATEGORY = 150
SMALL_CHUNKS = 7
LARGE_CHUNKS = 20


def n_chunks_col(
    n: Column,
    threshold: int = SMALL_CATEGORY,
    small: int = SMALL_CHUNKS,
    large: int = LARGE_CHUNKS,
    max_rows_per_page: int | None = None,
) -> Column:
    """Number of chunks for a category of ``n`` rows.

    With ``max_rows_per_page`` there are as few as hold that many rows each, and
    none for no rows; without it the shop's fixed 7 or 20 apply.
    """
    if max_rows_per_page:
        return F.ceil(n / F.lit(max_rows_per_page)).cast("int")
    return F.when(n <= threshold, F.lit(small)).otherwise(F.lit(large)).cast("int")


def chunk_of_col(i: Column, n: Column, k: Column) -> Column:
    """Chunk of 0-based rank ``i`` of ``n`` rows in ``k`` chunks, the first ``n % k`` one row larger."""
    q = F.floor(n / k)
    r = n - q * k
    head = r * (q + 1)
    return F.when(i < head, F.floor(i / (q + 1))).otherwise(r + F.floor((i - head) / F.greatest(q, F.lit(1)))).cast("int")


def chunk_size_col(chunk: Column, n: Column, k: Column) -> Column:
    """Rows in ``chunk`` when ``n`` rows are split into ``k`` chunks."""
    q = F.floor(n / k)
    r = n - q * k
    return (q + F.when(chunk < r, 1).otherwise(0)).cast("int")


def assign_chunks(products: DataFrame, max_rows_per_page: int | None = None) -> DataFrame:
    """Per product (source, category, pos): n_rows, n_chunks and its 0-based chunk.

    Works on the narrow key columns only; the rank comes from ``rank_within``,
    so a very large category is ranked by many tasks.
    """
    keys = products.select("source", "category", "pos")
    ranked = rank_within(keys, ["source", "category"], "pos", rank_as="_i", size_as="n_rows")
    k = n_chunks_col(F.col("n_rows"), max_rows_per_page=max_rows_per_page)
    return ranked.select(
        "source",
        "category",
        "pos",
        "n_rows",
        k.alias("n_chunks"),
        chunk_of_col(F.col("_i"), F.col("n_rows"), k).alias("chunk"),
    )


def seed_categories(seeds: DataFrame) -> DataFrame:
    """(source, category) of every seed: from the URL for the HTML shop, as stored for JSON."""
    category = F.when(F.col("source") == "html", category_from_url_col(F.col("url"))).otherwise(F.col("category"))
    return seeds.select("source", category.alias("category")).where(F.col("category").isNotNull()).distinct()


def page_name_col(source: Column, category: Column, chunk: Column) -> Column:
    """``SOURCE-category--chunk.html``."""
    return F.concat(F.upper(source), F.lit("-"), category, F.lit("--"), chunk.cast("string"), F.lit(".html"))


def heading_col(source: Column, category: Column) -> Column:
    """``SOURCE - category``."""
    return F.concat(F.upper(source), F.lit(" - "), category)


def catalog_page_index(products: DataFrame, seeds: DataFrame, max_rows_per_page: int | None = None) -> DataFrame:
    """Every page of the run, empty ones included: a category with fewer rows than chunks still has them all.

    Sizes follow from the per-category counts alone, so no product row is
    joined here.
    """
    counts = products.where(F.col("category").isNotNull()).groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    categories = counts.join(seed_categories(seeds), ["source", "category"], "full").select(
        "source", "category", F.coalesce("n", F.lit(0)).alias("n")
    )
    k = n_chunks_col(F.col("n"), max_rows_per_page=max_rows_per_page)
    pages = categories.select("source", "category", "n", k.alias("n_chunks")).where("n_chunks > 0").select(
        "source", "category", "n", "n_chunks", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk")
    )
    return pages.select(
        "source",
        "category",
        F.col("chunk").cast("int").alias("chunk"),
        "n_chunks",
        chunk_size_col(F.col("chunk"), F.col("n"), F.col("n_chunks")).alias("n_products"),
        page_name_col(F.col("source"), F.col("category"), F.col("chunk")).alias("page_name"),
        heading_col(F.col("source"), F.col("category")).alias("heading"),
    )
