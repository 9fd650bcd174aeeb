"""Streaming jobs: results equal the batch plans, whatever the micro-batch cuts."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.plans import dashboard
from riskloom.session import settings
from riskloom.streaming import card_state
from tests.conftest import data_dir


class _Entries(dict):
    """A map or value state in memory."""

    def get(self, key=0):
        return dict.get(self, key)

    getValue = get

    def update(self, value):
        self[0] = value

    updateValue = dict.__setitem__


def test_an_idle_card_keeps_its_total():
    # Made up: one card's messages, then its timer, then another message.
    timers, states = set(), {}
    handle = SimpleNamespace(getValueState=lambda name, *_: states.setdefault(name, _Entries()),
                             getMapState=lambda name, *_: states.setdefault(name, _Entries()),
                             registerTimer=timers.add, deleteTimer=timers.remove)
    card = card_state.CardState()
    card.init(handle)

    def send(times, now):
        rows = [Row(topic="t", partition=0, offset=t, idx=t, event_micros=t, amt=None if t == 2 else float(t)) for t in times]
        clock = SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now)
        return [(r.known_count, r.known_mean) for r in card.handleInputRows(("c",), iter(rows), clock)]

    assert send([3, 1, 2], 0) == [(0, 1.0), (1, 1.0), (2, 2.0)]
    assert timers == {card_state.IDLE_MS}
    list(card.handleExpiredTimer(("c",), None, None))
    assert not states["minutes"] and not states["days"]
    assert send([10 * card_state.DAY], card_state.IDLE_MS + 1)[0][0] == 3
    assert send([0], card_state.IDLE_MS + 2) == [(0, 0.0)]


def test_only_busy_cards_need_counters():
    # Made up: one message a minute, the last but one 990 minutes late.
    states = {}
    handle = SimpleNamespace(getValueState=lambda name, *_: states.setdefault(name, _Entries()),
                             getMapState=lambda name, *_: states.setdefault(name, _Entries()),
                             registerTimer=lambda _: None, deleteTimer=lambda _: None)
    card = card_state.CardState()
    card.init(handle)

    def send(minutes):
        rows = [Row(topic="t", partition=0, offset=m, idx=m, event_micros=m * card_state.MINUTE, amt=1.0) for m in minutes]
        return [r.known_count for r in card.handleInputRows(
            ("c",), iter(rows), SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 0))]

    assert send(range(0, 100, 2)) == list(range(50))
    assert send([41]) == [21]
    assert not states["minutes"] and not states["days"]
    assert send(range(1000, 2000)) == list(range(51, 1051))
    assert states["minutes"] and states["days"]
    # What counters hold of the same minute counts as earlier.
    assert send([1009]) == [61] and send([2000]) == [1052]


def test_live_panels_equal_batch_panels(spark):
    d = data_dir("sf0.01")
    table = jobs._predictions(spark, d)
    far = ("1900-01-01 00:00:00", "2100-01-01 00:00:00")
    got = {(r.t, r["count"]) for r in jobs.live_transactions_over_time(spark, d).collect()}
    assert got == {(r.t, r["count"]) for r in
                   dashboard.transactions_over_time(table, *far).collect()}
    got = {(r.t, r["count"]) for r in jobs.live_flagged_over_time(spark, d).collect()}
    assert got == {(r.t, r["count"]) for r in dashboard.flagged_over_time(table, *far).collect()}
    hist = {(r.band_set, r.log_range, r.transactions)
            for r in jobs.live_amount_histogram(spark, d).collect()}
    want = {("all", r.log_range, r.transactions)
            for r in dashboard.amount_histogram(table, *far).collect()}
    want |= {("flagged", r.log_range, r.transactions)
             for r in dashboard.flagged_amount_histogram(table, *far).collect()}
    assert hist == want


def test_event_time_windows_drop_only_late_rows(spark):
    d = data_dir("sf0.01")
    got = jobs.event_time_window_counts(spark, d).collect()
    good = jobs.parse_transaction_messages(spark, d)
    per_hour = Counter(r.h for r in good.select(
        F.date_trunc("hour", F.col("trans_date_trans_time").cast("timestamp")).alias("h"))
        .collect())
    assert got and all(r.messages <= per_hour[r.window_start] for r in got)
    assert sum(r.messages for r in got) <= good.count()


def test_dashboard_refresh_has_all_panels(spark):
    out = jobs.dashboard_refresh(spark, data_dir("sf0.01")).collect()
    assert {r.panel for r in out} >= {"amount_histogram", "transactions_over_time",
                                     "total_transactions", "flagged_count"}


def test_dashboard_refresh_equals_panels(spark):
    from datetime import timedelta
    d = data_dir("sf0.01")
    table = jobs._predictions(spark, d)
    latest = table.agg(F.max("inserted_at")).first()[0]
    start = latest - timedelta(hours=3)
    out = jobs.dashboard_refresh(spark, d).collect()
    hist = {(r.label, r.value) for r in out if r.panel == "amount_histogram"}
    assert hist == {(r.log_range, float(r.transactions))
                    for r in dashboard.amount_histogram(table, start, latest).collect()}
    buckets = {(r.t, r.value) for r in out if r.panel == "transactions_over_time"}
    assert buckets == {(r.t, float(r["count"])) for r in
                       dashboard.transactions_over_time(table, start, latest).collect()}
    total = [r.value for r in out if r.panel == "total_transactions"]
    assert total == [float(dashboard.total_transactions(table, start, latest, latest)
                           .first()["count"])]
    listed = sorted(r.label for r in out if r.panel == "flagged_details")
    assert listed == sorted(r.trans_num for r in
                            dashboard.flagged_details(table, start, latest).collect())
