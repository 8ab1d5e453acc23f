"""Joins whose small side is sent to all tasks only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables up to this size are sent to all tasks; larger ones are joined by a shuffle.
SENT_BYTES = 32 << 20


def small_side(table: DataFrame, row_bytes: int | Column = 64) -> DataFrame:
    """``table``, marked to be sent to all tasks if its rows, ``row_bytes`` each, fit; reads it once to add them up."""
    size = table.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(table) if size < SENT_BYTES else table
