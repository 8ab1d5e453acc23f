"""Stored run reports that add up: one per category, with a sketch of its distinct photos.

Sketches of several categories merge into one, in which a photo counts once.
So totals come from the stored reports alone, and refreshing some categories
reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.product_tables import replace_categories

# Base-2 logarithm of the sketch's size: 16,384 cells, a standard error of 0.8 percent.
SKETCH_SIZE = 14
REPORT = "source string, category string, n_products long, n_rejects long, photos binary"


def category_reports(outcomes: DataFrame) -> DataFrame:
    """Products, rejects and the photo sketch of every category with listed rows."""
    written = F.col("reason").isNull()
    # Each photo of a product on a row of its own; rows with photo_pos 0, or none, count the product.
    photos = outcomes.select("source", "category", "reason", F.posexplode_outer(F.when(written, F.col("photos"))).alias("photo_pos", "photo"))
    first = F.coalesce("photo_pos", F.lit(0)) == 0
    return photos.groupBy("source", "category").agg(
        F.count_if(first & written).alias("n_products"),
        F.count_if(first & ~written).alias("n_rejects"),
        F.hll_sketch_agg("photo", SKETCH_SIZE).alias("photos"),
    )


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(table).where(F.col("n_products").isNotNull())


def refresh_reports(spark: SparkSession, reports: DataFrame, table: str, source: str | None = None) -> DataFrame:
    """Store ``reports`` in place of those of the same categories, and return all stored ones.

    ``source``: the shop that ``reports`` cover whole; its stored categories that
    they lack are emptied.
    """
    if source is not None:
        gone = read_reports(spark, table).where(F.col("source") == source).select("source", "category")
        same = gone["category"].eqNullSafe(reports["category"]) & (gone["source"] == reports["source"])
        emptied = gone.join(reports, same, "left_anti").select("source", "category")
        reports = reports.unionByName(emptied, allowMissingColumns=True)
    replace_categories(reports, table)
    return read_reports(spark, table)


def add_up_reports(stored: DataFrame) -> DataFrame:
    """One row per report, per source and overall, each with the estimated number of distinct photos."""
    total = [F.sum("n_products").alias("n_products"), F.sum("n_rejects").alias("n_rejects"), F.hll_union_agg("photos").alias("photos")]
    rows = stored.select(F.lit("category").alias("level"), *stored.columns)
    rows = rows.unionByName(stored.groupBy("source").agg(*total).select(F.lit("source").alias("level"), "*"), allowMissingColumns=True)
    rows = rows.unionByName(stored.agg(*total).select(F.lit("all").alias("level"), "*"), allowMissingColumns=True)
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_products", "n_rejects")]
    estimate = F.coalesce(F.hll_sketch_estimate("photos").cast("double"), F.lit(0.0))
    return rows.select("level", "source", "category", *counts, estimate.alias("est_distinct_photos"))
