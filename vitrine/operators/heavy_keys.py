"""Joins on keys of which a few hold a large share of all rows.

A sketch finds those keys in one pass. Only their rows are dealt out over
several tasks, as many as the key's share of the rows asks for, and only their
partner rows are repeated for each of those tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that the sketch may name at most, and counters that it keeps.
MOST_KEYS = 1000
COUNTERS = 10_000


def frequent_keys(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Hashes of keys with more rows than one of ``tasks`` tasks should get, and the ``parts`` to deal them to.

    At most ``MOST_KEYS`` rows; counts may be too high by one in ``COUNTERS`` of all rows.
    """
    hashed = df.where(F.col(key).isNotNull()).select(F.xxhash64(key).alias("hash"))
    top = hashed.agg(F.expr(f"approx_top_k(hash, {MOST_KEYS}, {COUNTERS})").alias("top"), F.count(F.lit(1)).alias("n"))
    parts = F.ceil(F.col("x.count") * tasks / F.col("n")).cast("int")
    return top.select(F.explode("top").alias("x"), "n").select(F.col("x.item").alias("hash"), parts.alias("parts")).where("parts > 1")


def join_heavy(df: DataFrame, partners: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``df.join(partners, key, "left")`` with rows of frequent keys, and of none, in several tasks.

    ``partners`` has at most one row for each key and may be wide: its rows are
    moved once and not sorted, while a task holds its rows of ``df``, which is
    read twice.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.broadcast(frequent_keys(df, key, tasks))
    dealt_to = F.when(F.col(key).isNull(), tasks).otherwise(F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64(*df.columns), dealt_to).cast("int")
    dealt = df.join(heavy, F.xxhash64(key) == heavy["hash"], "left").withColumn("part", part).drop("parts", "hash")
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    repeated = partners.join(heavy, F.xxhash64(key) == heavy["hash"], "left").withColumn("part", F.explode(parts)).drop("parts", "hash")
    return dealt.hint("shuffle_hash").join(repeated, [key, "part"], "left").drop("part")
