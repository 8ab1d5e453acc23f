"""Inlining captured images into products as data URIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.heavy_keys import join_heavy
from vitrine.operators.latest import latest_by_key, latest_with_payload, with_row_id

# MIME type of an image whose capture names none.
UNKNOWN_MIME = "application/octet-stream"


def latest_images(image_captures: DataFrame) -> DataFrame:
    """One current image per URL (greatest fetched_at, then capture_id) with its size and fetch count."""
    latest = latest_with_payload(image_captures, ["url"], ["mime", "content"], values=["capture_id"], count_as="n_fetches")
    return latest.select(
        "url", "capture_id", "mime", "content", F.length("content").cast("int").alias("n_bytes"), "n_fetches"
    )


def data_uri_col(mime: Column, content: Column) -> Column:
    """``data:<mime>;base64,<payload>``: standard base64, padding kept, no line breaks."""
    payload = F.regexp_replace(F.base64(content), "[\\r\\n]", "")
    return F.concat(F.lit("data:"), F.coalesce(mime, F.lit(UNKNOWN_MIME)), F.lit(";base64,"), payload)


def photo_refs(products: DataFrame, keys=("source", "category", "pos")) -> DataFrame:
    """One row per photo of each product: keys, photo_pos, photo_url (products without photos drop out)."""
    return products.select(*keys, F.posexplode("photos").alias("photo_pos", "photo_url"))


def with_uris(refs: DataFrame, image_captures: DataFrame) -> DataFrame:
    """Photo references (``photo_url`` and narrow columns) with the ``uri`` of their current image, NULL without one.

    References meet the places of the images first and their bytes last, straight
    from the scan. A URL that very many products show, such as a shared placeholder, is
    dealt out over several tasks.
    """
    images = with_row_id(image_captures)
    current = latest_by_key(images, ["url"], values=["row_id"]).withColumnRenamed("url", "photo_url")
    chosen = join_heavy(refs, current, "photo_url")
    found = join_heavy(chosen, images.select("row_id", "mime", "content"), "row_id")
    uri = F.when(F.col("row_id").isNotNull(), data_uri_col(F.col("mime"), F.col("content")))
    return found.withColumn("uri", uri).drop("row_id", "mime", "content")


def embed_photos(products: DataFrame, image_captures: DataFrame) -> DataFrame:
    """Per product: photo URIs in photo order (missing images left out) and the count of misses."""
    keys = ["source", "category", "pos"]
    refs = with_uris(photo_refs(products), image_captures)
    per_product = refs.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("uri").isNotNull(), F.struct("photo_pos", "uri")))).alias("_uris"),
        F.count_if(F.col("uri").isNull()).cast("int").alias("n_missing_photos"),
    )
    base = products.select(*keys)
    out = base.join(per_product, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.transform("_uris", lambda x: x["uri"]), F.array().cast("array<string>")).alias("photo_uris"),
        F.coalesce("n_missing_photos", F.lit(0)).alias("n_missing_photos"),
    )


def missing_images(products: DataFrame, image_captures: DataFrame) -> DataFrame:
    """Every photo reference whose URL has no image capture at all."""
    captured = image_captures.select(F.col("url").alias("photo_url")).distinct()
    refs = products.select("source", "category", "pos", "article", F.posexplode("photos").alias("photo_pos", "photo_url"))
    return refs.join(captured, "photo_url", "left_anti").select(
        "source", "category", "pos", "article", "photo_pos", F.col("photo_url").alias("url")
    )
