"""Reading the captured tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vitrine.schemas import CAPTURE_TABLES
from vitrine.session import ship_package


class SchemaMismatch(ValueError):
    """A stored table's column types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Fail when a declared column is stored with another type (reads footers only)."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in CAPTURE_TABLES[name].fields:
        kind = stored.get(field.name)
        if kind is not None and kind.simpleString() != field.dataType.simpleString():
            if {kind.simpleString(), field.dataType.simpleString()} <= {"timestamp", "timestamp_ntz"}:
                continue
            raise SchemaMismatch(f"{name}.{field.name} is {kind.simpleString()}, declared {field.dataType.simpleString()}")


def read_captures(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """One captured table from ``root`` with its declared schema.

    Also makes sure the session's Python workers can import this package,
    since the page jobs run Python functions on them.
    """
    ship_package(spark)
    path = table_path(root, name)
    if check:
        check_schema(spark, path, name)
    return spark.read.schema(CAPTURE_TABLES[name]).parquet(path)
