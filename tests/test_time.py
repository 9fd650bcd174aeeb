"""Zone-less time arithmetic does not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions import (
    bucket_start_ms, epoch_micros, epoch_seconds, from_epoch_seconds, hour_start,
    parse_event_time,
)

# Times inside and around a daylight-saving gap of some zones.
TIMES = ["2025-03-09 02:30:00", "2025-03-09 01:59:59", "2025-11-02 01:30:00.25",
         "1969-12-31 23:59:59", "2025-07-01 00:00:30"]


def _compute(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("ts"))
    return [tuple(r) for r in df.select(
        epoch_seconds("ts"), epoch_micros("ts"), bucket_start_ms("ts", 30), hour_start("ts"),
        from_epoch_seconds(epoch_seconds("ts"))).collect()]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_same_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = _compute(spark)
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert _compute(spark) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_values(spark):
    rows = _compute(spark)
    assert rows[0][0] == 1741487400 and rows[3][0] == -1
    assert rows[2][1] == 1762047000250000
    assert rows[4][2] == 1751328030000
    assert str(rows[0][3]) == "2025-03-09 02:00:00"
    assert [str(r[4])[:19] for r in rows] == [t[:19] for t in TIMES]


def test_parse_rejects_impossible_and_other_forms(spark):
    df = spark.createDataFrame([(" 2025-02-28 10:00:00\t",), ("2025-02-30 10:00:00",),
                                ("07/14/2025 10:00",), ("2025-02-03 24:00:00",), (None,)],
                               "s string")
    out = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert str(out[0]) == "2025-02-28 10:00:00" and out[1:] == [None, None, None, None]
