"""Shared fixtures: a local Spark session, the dataset folders and a DuckDB oracle."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("click_messages", "click_lines", "click_log", "ban_entries", "access_log", "log_export")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("clickguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


def oracle(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType, T.BinaryType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name) if not isinstance(f.dataType, T.BinaryType)
                        else F.hex(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        exprs.append(f"epoch_us({q}) AS {q}" if t.startswith("TIMESTAMP") else q)
    rel = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})")
    return names, [tuple(r) for r in rel.fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Both sides hold the same multiset of rows, columns matched by name."""
    names, expected = _duck_rows(con, sql)
    assert sorted(df.columns) == sorted(names), (df.columns, names)
    got = _spark_rows(df.select(*names))
    diff_missing = Counter(expected) - Counter(got)
    diff_extra = Counter(got) - Counter(expected)
    assert not diff_missing and not diff_extra, (
        f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
    )
    return len(got)
