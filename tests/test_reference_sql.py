"""Each job that has reference SQL gives the same rows as DuckDB running that SQL."""

import datetime
import os

import duckdb
import pytest

from vitrine.plans import runs
from vitrine.plans.reference_sql import reference_sql, reference_sql_names
from vitrine.schemas import CAPTURE_TABLES


def normal(value):
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def table_rows(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CAPTURE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, tables, duck, name):
    df = getattr(runs, name)(spark, tables)
    expected = duck.execute(reference_sql(name))
    assert [d[0] for d in expected.description] == df.columns
    assert table_rows(df.collect()) == table_rows(expected.fetchall())
