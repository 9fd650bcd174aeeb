"""Message parsing, quarantine, lateness and publishing against a plain-Python reading."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskloom import jobs
from riskloom.schema import HISTORY_COLUMNS
from tests.conftest import data_dir, normalise

TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}")
DEC_RE = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")
INT_RE = re.compile(r"[+-]?\d+")


def _time(s):
    s = s.strip(" \t")
    if not TIME_RE.fullmatch(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _date(s):
    if not DATE_RE.fullmatch(s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%d").date()
    except ValueError:
        return None


def brute_force(rows):
    """(good, bad) computed row by row with the csv module."""
    good, bad = [], []
    for r in rows:
        value = None if r.value is None else bytes(r.value).decode("utf-8")
        head = (r.topic, r.partition, r.offset, None if r.key is None else bytes(r.key).decode())
        if not value:
            bad.append((*head, value, "empty"))
            continue
        f = next(csv.reader([value]))
        if len(f) != 23:
            bad.append((*head, value, "field_count"))
            continue
        idx = f[0].strip(" \t")
        if not re.fullmatch(r"-?\d+", idx):
            bad.append((*head, value, "idx"))
            continue
        ts = _time(f[1])
        if ts is None:
            bad.append((*head, value, "event_time"))
            continue
        ok = (f[17] == "" or _date(f[17]) is not None) and all(
            f[i] == "" or DEC_RE.fullmatch(f[i]) for i in (5, 13, 14, 20, 21)) and all(
            f[i] == "" or INT_RE.fullmatch(f[i]) for i in (15, 19, 22))
        if not ok:
            bad.append((*head, value, "other"))
            continue
        typed = []
        for i, name in enumerate(HISTORY_COLUMNS[:-1]):
            v = f[i] or None
            if name == "idx":
                v = int(idx)
            elif name == "trans_date_trans_time":
                v = ts
            elif name == "dob":
                v = _date(v) if v else None
            elif v is not None and i in (5, 13, 14, 20, 21):
                v = float(v)
            elif v is not None and i in (15, 19):
                v = int(v)
            typed.append(v)
        good.append((*head, r.timestamp, *typed))
    return good, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_and_quarantine_match_brute_force(spark, scale):
    raw = jobs._messages(spark, data_dir(scale))
    want_good, want_bad = brute_force(raw.collect())
    assert Counter(normalise(jobs.parse_transaction_messages(spark, data_dir(scale)).collect())) \
        == Counter(normalise(want_good))
    assert Counter(normalise(jobs.quarantine_bad_messages(spark, data_dir(scale)).collect())) \
        == Counter(normalise(want_bad))


def test_lateness_bands(spark):
    good = jobs.parse_transaction_messages(spark, data_dir("sf0.01")).collect()
    want = Counter()
    worst = {}
    for r in good:
        late = (r.timestamp - r.trans_date_trans_time).total_seconds()
        band = ("early" if late < 0 else "0-1s" if late < 1 else "1s-1m" if late < 60
                else "1m-1h" if late < 3600 else "1h-1d" if late < 86400 else "1d+")
        want[band] += 1
        worst[band] = max(worst.get(band, -math.inf), late)
    got = {r.band: r for r in jobs.late_message_counts(spark, data_dir("sf0.01")).collect()}
    assert {b: r.messages for b, r in got.items()} == dict(want)
    assert all(abs(got[b].max_lateness_s - worst[b]) < 1e-6 for b in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_summary(spark, scale):
    raw = jobs._messages(spark, data_dir(scale)).collect()
    good, bad = brute_force(raw)
    order = sorted(good, key=lambda g: (g[4], g[1], g[2]))
    seen, redelivered = set(), Counter()
    for g in order:
        tn = g[4 + 1 + 18]
        if tn is not None and tn in seen:
            redelivered[g[1]] += 1
        seen.add(tn)
    got = {r.partition: r for r in jobs.stream_intake_summary(spark, data_dir(scale)).collect()}
    for p, r in got.items():
        assert r.messages == sum(1 for m in raw if m.partition == p)
        assert r.good == sum(1 for g in good if g[1] == p)
        assert r.good + r.bad == r.messages
        assert r.redelivered == redelivered[p]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_round_trip(spark, scale):
    rows = jobs._raw_history(spark, data_dir(scale)).collect()
    out = jobs.publish_history_to_topic(spark, data_dir(scale)).collect()
    assert len(out) == len(rows)
    want = Counter()
    for r in rows:
        want[(f"key-{r.idx}", tuple(normalise([tuple(r)])[0]))] += 1
    got = Counter()
    for m in out:
        fields = next(csv.reader([m.value]))
        assert len(fields) == 23
        typed = []
        for name, v in zip(HISTORY_COLUMNS, fields):
            if v == "":
                typed.append(None)
            elif name in ("amt", "lat", "long", "merch_lat", "merch_long"):
                typed.append(float(v))
            elif name in ("idx", "city_pop", "unix_time", "is_fraud"):
                typed.append(int(v))
            else:
                typed.append(v)
        got[(m.key, tuple(normalise([tuple(typed)])[0]))] += 1
    # An empty string reads back as null, so compare with empties nulled.
    want = Counter({(k, tuple(None if x == "" else x for x in v)): n for (k, v), n in want.items()})
    assert got == want


def _one(spark, **changes):
    """A well-formed line, made up, with some fields changed."""
    fields = dict(zip(HISTORY_COLUMNS, [
        "1", "2025-07-01 10:00:00", "4000000000000000", "Shop", "misc_net", "5.5", "A", "B", "F", "1 St", "X",
        "NY", "00001", "1.0", "2.0", "100", "job", "1990-01-01", "t1", "1", "1.5", "2.5", "0"]))
    line = ",".join({**fields, **changes}[c] for c in HISTORY_COLUMNS)
    return spark.createDataFrame([(b"k", line.encode(), "t", 0, 1, datetime(2025, 7, 1))],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
