"""Shared fixtures: a local Spark session, table folders, and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import Row, SparkSession

from shopflow.session import build_session

TABLES = (
    "purchases",
    "submissions",
    "topic_messages",
    "sentiment_labels",
    "product_catalog",
    "product_dim",
    "state_dim",
    "city_dim",
    "branch_dim",
    "shopping_dim",
    "payment_method_dim",
    "dimension_changes",
    "sales_fact",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="shopflow-tests-")
    session = build_session(
        "shopflow-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables beside the scale folders")
    return path


def canon(value):
    """A comparable, hashable form of one result value."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01"))) if value == value else None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(v) for v in row) for row in df.collect()]


def duck_rows(sql: str, tables_dir: str, tables=TABLES) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(canon(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
