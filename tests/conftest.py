"""Shared fixtures: one local session and helpers to compare with DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["txn_history", "txn_messages", "txn_predictions", "model_scores", "documents"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").appName("riskloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, duck_sql: str, scale: str, ordered: bool = False):
    got = normalise(spark_df.collect())
    want = normalise(duck(scale).execute(duck_sql).fetchall())
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (len(got), len(want),
                                               list((Counter(got) - Counter(want)).items())[:5],
                                               list((Counter(want) - Counter(got)).items())[:5])
