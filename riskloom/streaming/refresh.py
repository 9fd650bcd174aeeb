"""All eight live dashboard panels, refreshed together.

One refresh filters the stored table once to the last hours of inserts (a
pushed-down range filter on ``inserted_at``), persists that slice and
computes every panel from it, so the table is scanned once per refresh
instead of once per panel.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.time import epoch_seconds
from riskloom.plans import dashboard

PANEL_SCHEMA = ("panel string, label string, t bigint, value double, lat double, long double, "
                "name string, state string")
PANELS = ["amount_histogram", "transactions_over_time", "total_transactions", "flagged_amount_histogram",
          "flagged_over_time", "flagged_count", "flagged_locations", "flagged_details"]
REFRESH_SECONDS = 10
WINDOW_HOURS = 3


def _ms(c: str) -> F.Column:
    return (epoch_seconds(c) * 1000).cast("bigint")


def refresh_panels(table: DataFrame, now: datetime, hours: int = WINDOW_HOURS,
                   cached: list | None = None) -> DataFrame:
    """The eight live panels over ``[now - hours, now]`` as rows of ``PANEL_SCHEMA``.

    Map rows carry the cardholder's position, listing rows name and state.

    The persisted slice is appended to ``cached`` so a caller can release it.
    """
    start = now - timedelta(hours=hours)
    recent = dashboard.in_time_range(table, start, now).persist()
    if cached is not None:
        cached.append(recent)
    nul_s, nul_t = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    panels = [
        dashboard.amount_histogram(recent, start, now).select(
            F.lit("amount_histogram").alias("panel"), F.col("log_range").alias("label"),
            nul_t.alias("t"), F.col("transactions").cast("double").alias("value")),
        dashboard.transactions_over_time(recent, start, now).select(
            F.lit("transactions_over_time"), nul_s, "t", F.col("count").cast("double")),
        dashboard.total_transactions(recent, start, now, now).select(
            F.lit("total_transactions"), nul_s, _ms("t"), F.col("count").cast("double")),
        dashboard.flagged_amount_histogram(recent, start, now).select(
            F.lit("flagged_amount_histogram"), "log_range", nul_t,
            F.col("transactions").cast("double")),
        dashboard.flagged_over_time(recent, start, now).select(
            F.lit("flagged_over_time"), nul_s, "t", F.col("count").cast("double")),
        dashboard.flagged_count(recent, start, now).select(
            F.lit("flagged_count"), nul_s, nul_t, F.col("count").cast("double")),
        dashboard.flagged_locations(recent, start, now).select(
            F.lit("flagged_locations"), "trans_num", _ms("inserted_at"),
            F.col("fraud_probability"), "lat", "long"),
        dashboard.flagged_details(recent, start, now).select(
            F.lit("flagged_details"), "trans_num", _ms("inserted_at"), F.col("amount"),
            F.concat_ws(" ", "first", "last").alias("name"), "state"),
    ]
    # What only some panels have.
    extra = {"flagged_locations": ["lat", "long"], "flagged_details": ["name", "state"]}
    kinds = {"lat": "double", "long": "double", "name": "string", "state": "string"}
    out = None
    for name, panel in zip(PANELS, panels):
        own = panel.select("*", *[F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()
                                  if c not in extra.get(name, [])])
        own = own.toDF(*["panel", "label", "t", "value", *own.columns[4:]]).select(
            "panel", "label", "t", "value", *kinds)
        out = own if out is None else out.unionByName(own)
    return out


def run_refresh_loop(load: Callable[[], DataFrame], clock: Callable[[], datetime],
                     publish: Callable[[DataFrame], None], every: int = REFRESH_SECONDS,
                     times: int | None = None) -> None:
    """Refresh the panels every ``every`` seconds and hand each result to ``publish``."""
    done = 0
    while times is None or done < times:
        started = time.monotonic()
        cached: list = []
        publish(refresh_panels(load(), clock(), cached=cached))
        for frame in cached:
            frame.unpersist()
        done += 1
        time.sleep(max(0.0, every - (time.monotonic() - started)))
