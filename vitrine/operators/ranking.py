"""Ranking rows within groups without putting a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import run_dir

# Rows of one group ranked together by one task, at most.
RANK_BUCKET = 1 << 16


def _same(left: DataFrame, right: DataFrame, cols: Sequence[str], prefix: str):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[prefix + c]) for c in cols])


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    rank_as: str = "rank",
    size_as: str | None = None,
    bucket: int = RANK_BUCKET,
) -> DataFrame:
    """Add the 0-based rank of each row within ``groups`` by the integer column ``order``.

    ``order`` must be unique within a group. Rows are cut into buckets of
    ``bucket`` consecutive order values; each bucket is ranked by its own
    window (so one task never holds more than ``bucket`` rows of a group) and
    shifted by the row count of the group's earlier buckets, which comes from a
    small table of per-bucket counts. NULL group values form their own group.
    ``size_as`` adds the group's row count.
    """
    groups = list(groups)
    with_bucket = df.withColumn("_bucket", F.floor(F.col(order) / bucket))
    counts = with_bucket.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_size"),
    )
    local = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(order)) - 1
    ranked = with_bucket.withColumn("_local", local)
    o = offsets.select(*[F.col(c).alias("_o_" + c) for c in groups], F.col("_bucket").alias("_o_bucket"), "_offset", "_size")
    cond = _same(ranked, o, groups, "_o_") if groups else F.lit(True)
    cond = cond & (ranked["_bucket"] == o["_o_bucket"])
    out = ranked.join(o, cond).withColumn(rank_as, (F.col("_offset") + F.col("_local")).cast("int"))
    if size_as:
        out = out.withColumn(size_as, F.col("_size").cast("int"))
    return out.drop("_bucket", "_local", "_offset", "_size", "_o_bucket", *["_o_" + c for c in groups])


def running_offsets(
    df: DataFrame, groups: Sequence[str], order: str, amount: str, offset_as: str = "offset", slices: int | None = None
) -> DataFrame:
    """Add, per row, the sum of ``amount`` over the rows before it in its group by ``order``.

    ``order`` may be any sortable column, unique within a group. The rows are
    range-partitioned on (groups, order), so each slice holds a contiguous run
    of the sort order and sums its own rows locally; slice totals per group
    form a small table whose running sum shifts every slice. No task holds
    more than one slice, however large a group is. NULL group values form
    their own group.
    """
    groups = list(groups)
    slices = slices or df.sparkSession.sparkContext.defaultParallelism
    sliced = df.repartitionByRange(slices, *groups, order).withColumn("_slice", F.spark_partition_id())
    # Stored, because a second run of the partitioning may cut the rows in other places.
    folder = run_dir(df.sparkSession, "slices")
    sliced.write.parquet(folder)
    sliced = df.sparkSession.read.schema(sliced.schema).parquet(folder)
    before_in_slice = Window.partitionBy("_slice", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_local", F.coalesce(F.sum(amount).over(before_in_slice), F.lit(0)))
    totals = sliced.groupBy(*groups, "_slice").agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select(
        *[F.col(c).alias("_s_" + c) for c in groups],
        F.col("_slice").alias("_s_slice"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_shift"),
    )
    cond = _same(local, shifts, groups, "_s_") if groups else F.lit(True)
    cond = cond & (local["_slice"] == shifts["_s_slice"])
    out = local.join(shifts, cond).withColumn(offset_as, F.col("_shift") + F.col("_local"))
    return out.drop("_slice", "_local", "_shift", "_s_slice", *["_s_" + c for c in groups])
