"""Reducing repeated captures to one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("fetched_at", "capture_id"),
    values: Sequence[str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order``.

    Ties on the first order column fall to the next one. Written as ``max_by``
    over a grouping, so each map task keeps one candidate per key before the
    shuffle: a key that holds a large share of all rows costs one row per task,
    not a hot reducer.
    """
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    aggs = [F.max_by(F.struct(*values), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values], *([count_as] if count_as else []))


def with_row_id(df: DataFrame) -> DataFrame:
    """``df`` with ``row_id``: the file and place of each row, or its ``capture_id`` where ``df`` is not read from files."""
    try:
        return df.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row_id"))
    except AnalysisException:
        return df.withColumn("row_id", F.col("capture_id"))


def latest_with_payload(df: DataFrame, keys: Sequence[str], payload: Sequence[str], values: Sequence[str] = (), count_as: str | None = None) -> DataFrame:
    """``latest_by_key`` for captures with wide columns, the ``payload``.

    The current capture of each key is chosen on narrow columns; its payload is
    then fetched by file and row number, and never sorted.
    """
    rows = with_row_id(df)
    current = latest_by_key(rows, keys, values=["row_id", *values], count_as=count_as)
    return current.hint("shuffle_hash").join(rows.select("row_id", *payload), "row_id").drop("row_id")
