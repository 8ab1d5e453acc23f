"""Neighbours in a sorted table, for groups of any size.

Rows are cut into slices of the sort order, so a group with very many rows
lies in several slices. Only the first group of a slice can continue an earlier
one; what it needs to know is carried over in a table of one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import run_dir


def sort_into_slices(df: DataFrame, groups: Sequence[str], order: Sequence[str], slices: int | None = None) -> DataFrame:
    """``df`` with the number of its ``slice`` in the order of ``groups`` and ``order``, stored so that the cut stays.

    The cut is found by a first pass over ``df``; store what is costly to compute before.
    """
    spark = df.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_dir(spark, "slices")
    cut = df.repartitionByRange(slices, *groups, *order).withColumn("slice", F.spark_partition_id())
    cut.write.parquet(folder)
    return spark.read.schema(cut.schema).parquet(folder)


def _carried(sliced: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, add_up: bool = False) -> DataFrame:
    """For each slice whose first group began before it: that group, and ``value`` in the last row before the slice.

    With ``add_up`` the last rows of all slices that the group ended count together.
    """
    group = F.struct(*groups)
    ends = sliced.groupBy("slice").agg(
        F.min(group).alias("first"), F.max(group).alias("last"), F.max_by(value, F.struct(*groups, *order)).alias("value")
    )
    if add_up:
        ends = ends.withColumn("value", F.sum("value").over(Window.partitionBy("last").orderBy("slice")))
    before = Window.orderBy("slice")  # one row per slice
    ends = ends.select("slice", "first", F.lag("last").over(before).alias("before"), F.lag("value").over(before).alias("carried"))
    return F.broadcast(ends.where(F.col("first").eqNullSafe(F.col("before"))).select("slice", F.col("first").alias("continued"), "carried"))


def _add_carried(sliced: DataFrame, groups: Sequence[str], carried: DataFrame) -> DataFrame:
    """Column ``carried``, NULL in rows of groups that begin in their slice."""
    joined = sliced.join(carried, "slice", "left")
    return joined.withColumn("carried", F.when(F.col("continued").eqNullSafe(F.struct(*groups)), F.col("carried"))).drop("continued")


def with_previous(sliced: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``values`` of the row before in the same group, NULL in a group's first row.

    ``order`` must be unique within a group. ``sliced`` comes from ``sort_into_slices``.
    """
    value = F.struct(*values)
    in_slice = Window.partitionBy("slice", *groups).orderBy(*order)
    known = _add_carried(sliced, groups, _carried(sliced, groups, order, value))
    return known.withColumn("previous", F.coalesce(F.lag(value).over(in_slice), F.when(F.row_number().over(in_slice) == 1, F.col("carried")))).drop("carried")


def number_stretches(sliced: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``stretch``: the number, from 1, of the stretch of equal ``values`` that the row lies in within its group."""
    begins = F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.struct(*values))
    marked = with_previous(sliced, groups, order, values).withColumn("begins", begins.cast("int")).drop("previous")
    so_far = Window.partitionBy("slice", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = marked.withColumn("stretch", F.sum("begins").over(so_far)).drop("begins")
    known = _add_carried(counted, groups, _carried(counted, groups, order, F.col("stretch"), add_up=True))
    return known.withColumn("stretch", (F.col("stretch") + F.coalesce("carried", F.lit(0))).cast("int")).drop("carried")
