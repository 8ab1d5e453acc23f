"""Connected components of links between documents, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (``a``, ``b``).

    Links are turned, round after round, towards the smallest neighbour of one
    of their ends: first those to larger nodes, then those to smaller ones,
    until each component is a star around its smallest node. Each round is
    written to ``folder``, so lost machines cost one round at most. A node with
    many links is a count per task, not a list.
    """
    spark = links.sparkSession
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links.where("a != b").select(high, low).distinct().write.parquet(f"{folder}/round-0")
    number, before = 0, None
    while True:
        stars = spark.read.parquet(f"{folder}/round-{number}")
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        # Larger neighbours of a node are linked to its smallest neighbour.
        turned = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        turned.write.parquet(f"{folder}/turned-{number}")
        turned = spark.read.parquet(f"{folder}/turned-{number}")
        # Smaller neighbours of a node, and the node, are linked to the smallest of them.
        lowest = turned.groupBy("a").agg(F.min("b").alias("m"))
        small = turned.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.select("a", F.col("m").alias("b")))
        number += 1
        small.where("a != b").distinct().write.parquet(f"{folder}/round-{number}")
