"""The stored product table: Parquet partitioned by source and category.

Folders are named after ``category_key``, so that an empty category, none and
one that looks like a number stay apart. A run replaces exactly the categories it collected. Categories it collected
but found empty are replaced by one marker row with a NULL ``pos``, so the
overwrite still reaches them; readers drop markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.schemas import PRODUCT_COLUMNS, PRODUCTS

CATEGORY = ("source", "category")
PARTITIONS = ("source", "category_key")
# Rows of one category written by one task into one file, at most.
ROWS_PER_FILE = 1 << 17


def cluster_for_partitioned_write(df: DataFrame, keys=PARTITIONS, order: str = "pos", rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Group rows so each task writes whole runs of ``rows_per_file`` positions of one partition.

    Without it every task writes a small file into every partition it holds;
    hashing on the partition keys alone would put a huge category into one
    task. Hashing on the keys plus ``order`` cut into runs bounds both the
    file count and the rows per task.
    """
    run = F.floor(F.col(order) / rows_per_file) if order in df.columns else F.lit(0)
    return df.repartition(*[F.col(k) for k in keys], run)


def with_category_key(df: DataFrame) -> DataFrame:
    """Add the name of each category's folder; no category gives NULL."""
    return df.withColumn("category_key", F.concat(F.lit("="), "category"))


def replace_categories(rows: DataFrame, table: str) -> None:
    """Write ``rows`` in place of what ``table`` holds of their categories; others stay (dynamic partition overwrite)."""
    (
        cluster_for_partitioned_write(with_category_key(rows))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(table)
    )


def read_product_table(spark: SparkSession, table: str) -> DataFrame:
    """Products of the stored table, markers of emptied categories left out."""
    return spark.read.schema(PRODUCTS).parquet(table).where(F.col("pos").isNotNull()).select(*PRODUCT_COLUMNS)


def write_products(products: DataFrame, table: str, collected: DataFrame | None = None) -> None:
    """Replace the partitions of ``products`` (and of every ``collected`` category) in ``table``.

    ``collected`` holds (source, category) of every category the run read;
    those without a product get a marker row. Other partitions stay untouched.
    """
    rows = products.select(*PRODUCT_COLUMNS)
    if collected is not None:
        present = rows.select(*CATEGORY).distinct()
        empty = collected.select(*CATEGORY).distinct().join(present, list(CATEGORY), "left_anti")
        markers = empty.select(*[F.col(c) if c in CATEGORY else F.lit(None).cast(PRODUCTS[c].dataType).alias(c) for c in PRODUCT_COLUMNS])
        rows = rows.unionByName(markers)
    replace_categories(rows, table)


def refresh_categories(spark: SparkSession, new_products: DataFrame, collected: DataFrame, table: str) -> DataFrame:
    """Merge a run into the stored ``table``: its categories replaced, all others kept."""
    write_products(new_products, table, collected)
    return read_product_table(spark, table)
