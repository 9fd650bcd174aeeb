"""Predictions table layout, deduplication and audits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.expected_sql import sql_for
from tests.conftest import assert_same_rows, data_dir

NAMES = ["write_predictions_by_month", "dedupe_prediction_appends", "restart_duplicate_audit",
         "flag_consistency_audit"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, scale):
    assert_same_rows(getattr(jobs, name)(spark, data_dir(scale)), sql_for(name), scale)


def test_rerun_replaces(spark):
    first = jobs.write_predictions_by_month(spark, data_dir("sf0.01")).count()
    assert jobs.write_predictions_by_month(spark, data_dir("sf0.01")).count() == first


def test_history_csv_keeps_line_breaks(spark, tmp_path):
    from riskloom.schema import HISTORY_SCHEMA
    from riskloom.sources import history
    # Made up: a merchant written over two lines, with a comma and a quote.
    row = tuple('Two\nlines, "Ltd"' if f.name == "merchant" else {"string": "x"}.get(f.dataType.simpleString(), 1)
                if f.dataType.simpleString() != "double" else 1.5 for f in HISTORY_SCHEMA)
    given = spark.createDataFrame([row, row], HISTORY_SCHEMA)
    given.write.option("header", True).option("quote", '"').option("escape", '"').csv(str(tmp_path / "h"))
    assert [tuple(r) for r in history.read_history_csv(spark, str(tmp_path / "h")).collect()] == [row, row]


def test_history_csv_round_trip(spark, tmp_path):
    from riskloom.sources import history
    raw = jobs._raw_history(spark, data_dir("odd"))
    path = str(tmp_path / "csv")
    raw.write.option("header", True).option("quote", '"').option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False) \
        .option("emptyValue", "").csv(path)
    back = history.read_history_csv(spark, path)
    from collections import Counter
    from tests.conftest import normalise

    def rows(df):
        # An empty text and a missing one are the same field in a CSV file.
        return Counter(tuple(None if v == "" else v for v in r) for r in normalise(df.collect()))

    assert rows(back) == rows(raw)


def _stored(spark, rows):
    cols = "trans_num string, idx long, trans_date_trans_time string, inserted_at string, v int"
    return spark.createDataFrame(rows, cols).withColumns({
        "trans_date_trans_time": F.col("trans_date_trans_time").cast("timestamp_ntz"),
        "inserted_at": F.col("inserted_at").cast("timestamp_ntz")})
