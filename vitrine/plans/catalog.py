"""The catalogue job: products and captured images to one HTML document per page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.chunks import assign_chunks, catalog_page_index
from vitrine.operators.embed import with_uris
from vitrine.operators.render import PAGE_CLOSE, Labels, card_open, card_text_col, img_col, page_open_col
from vitrine.sources.html_files import write_page_fragments

SOURCES = ("html", "json")
# Sort position of a card's closing fragment, after any photo of the card.
_CARD_END = 1 << 30


def shops_of(site: str) -> tuple[str, ...]:
    """The shops that a ``site`` setting names: one, or both for ``'all'``; any other name is an error."""
    if site != "all" and site not in SOURCES:
        raise ValueError(f"unknown site {site!r}: expected 'html', 'json' or 'all'")
    return SOURCES if site == "all" else (site,)


def select_sources(products: DataFrame, site: str = "all") -> DataFrame:
    """Rows of one shop (``'html'`` or ``'json'``) or of both (``'all'``); any other name is an error."""
    return products if site == "all" else products.where(F.col("source").isin(*shops_of(site)))


def union_catalogs(*tables: DataFrame) -> DataFrame:
    """One product table from several, duplicates kept, missing columns NULL."""
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out


PAGE_KEYS = ["source", "category", "chunk"]


def page_fragments(products: DataFrame, image_captures: DataFrame, labels: Labels = Labels(), max_rows_per_page: int | None = None) -> DataFrame:
    """The cards of all pages in small pieces: card start, one ``img`` for each captured photo, card end with its texts.

    ``PAGE_KEYS`` name the page; ``pos`` and ``sub`` give the order. ``is_photo``
    and ``is_missing`` count embedded and missing photos.
    """
    chunks = assign_chunks(products, max_rows_per_page).select("source", "category", "pos", "chunk")
    placed = products.join(chunks, ["source", "category", "pos"])
    ends = F.array(
        F.struct(F.lit(-1).alias("sub"), card_open().alias("frag")), F.struct(F.lit(_CARD_END).alias("sub"), card_text_col(labels).alias("frag"))
    )
    texts = placed.select(*PAGE_KEYS, "pos", F.inline(ends)).withColumns({"is_photo": F.lit(0), "is_missing": F.lit(0)})
    refs = placed.select(*PAGE_KEYS, "pos", F.posexplode("photos").alias("sub", "photo_url"))
    has_image = F.col("uri").isNotNull()
    photos = with_uris(refs, image_captures).select(
        *PAGE_KEYS,
        "pos",
        "sub",
        F.when(has_image, img_col(F.col("uri"))).otherwise(F.lit("")).alias("frag"),
        has_image.cast("int").alias("is_photo"),
        (~has_image).cast("int").alias("is_missing"),
    )
    return texts.unionByName(photos)


def build_catalog(
    products: DataFrame,
    seeds: DataFrame,
    image_captures: DataFrame,
    site: str = "all",
    labels: Labels = Labels(),
    max_rows_per_page: int | None = None,
) -> DataFrame:
    """One complete HTML document per catalogue page, empty pages included.

    A document is one value here, so pages must stay below Spark's 2 GB limit:
    set ``max_rows_per_page``, or use ``write_catalog`` for files of any size.
    """
    products = select_sources(products, site).where(F.col("category").isNotNull())
    bodies = page_fragments(products, image_captures, labels, max_rows_per_page).groupBy(*PAGE_KEYS).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sub", "frag"))), lambda x: x["frag"]), "").alias("body"),
        F.min("pos").alias("first_pos"),
        F.max("pos").alias("last_pos"),
        F.sum("is_photo").cast("int").alias("n_photos"),
        F.sum("is_missing").cast("int").alias("n_missing_photos"),
    )
    index = catalog_page_index(products, seeds.where(F.col("source").isin(*shops_of(site))), max_rows_per_page)
    pages = index.join(bodies, PAGE_KEYS, "left")
    return pages.select(
        *PAGE_KEYS,
        "page_name",
        "heading",
        "n_products",
        "first_pos",
        "last_pos",
        F.coalesce("n_photos", F.lit(0)).alias("n_photos"),
        F.coalesce("n_missing_photos", F.lit(0)).alias("n_missing_photos"),
        F.concat(page_open_col(F.col("heading")), F.coalesce("body", F.lit("")), F.lit(PAGE_CLOSE)).alias("html"),
    )


def write_catalog(products: DataFrame, seeds: DataFrame, image_captures: DataFrame, root: str, labels: Labels = Labels(), max_rows_per_page: int | None = None) -> DataFrame:
    """Write every catalogue page, however large, as its own file below ``root``; one row per file written.

    Cards go to their file piece by piece, in order, so no task holds a page.
    """
    products = products.where(F.col("category").isNotNull())
    index = catalog_page_index(products, seeds, max_rows_per_page)
    ends = F.array(
        F.struct(F.lit(-1).alias("pos"), page_open_col(F.col("heading")).alias("frag")), F.struct(F.lit(_CARD_END).alias("pos"), F.lit(PAGE_CLOSE).alias("frag"))
    )
    frames = index.select(*PAGE_KEYS, F.inline(ends)).withColumn("sub", F.lit(0))
    cards = page_fragments(products, image_captures, labels, max_rows_per_page).select(*frames.columns)
    return write_page_fragments(frames.unionByName(cards), root)
