"""Mending quarantined messages, against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import io
import re
from collections import namedtuple
from datetime import datetime, timedelta

import pytest
from riskloom.sources import repair
from tests.test_messages import _time, brute_force

Message = namedtuple("Message", "topic partition offset key value timestamp")


def mended(rows):
    """(topic, partition, offset, repair, fields...) of every bad message with one sure correction."""
    out = []
    for topic, partition, offset, _, value, _ in brute_force(rows)[1]:
        fields = next(csv.reader([value])) if value else []
        done = []
        if len(fields) == 24 and re.fullmatch(r"-?[0-9]+", fields[5]) and re.fullmatch(r"[0-9]{2}", fields[6]):
            fields[5:7] = [f"{fields[5]}.{fields[6]}"]
            done.append("amount")
        if len(fields) == 23 and _time(fields[1]) is None and re.fullmatch(r"[+-]?[0-9]+", fields[19]):
            try:
                fields[1] = str(datetime(1970, 1, 1) + timedelta(seconds=int(fields[19])))
                done.append("time")
            except OverflowError:
                pass
        if done:
            line = io.StringIO()
            csv.writer(line, lineterminator="").writerow(fields)
            good = brute_force([Message(topic, partition, offset, None, line.getvalue().encode(), None)])[0]
            out += [(topic, partition, offset, "both" if len(done) == 2 else done[0], *g[-22:]) for g in good]
    return out


# Lines made up for this test: one transaction, written with one fault or more each.
LINE = '7,{time},c1,"Shop, ""A""",misc,{amt},A,B,F,1 Road,Town,NY,1,40.5,-70.5,9,job,1980-01-01,t7,{unix},40.1,-70.1,0'


@pytest.mark.parametrize("time,amt,unix,want", [
    ("2025-01-01 00:00:00", "12,50", "5", ("amount", "2025-01-01T00:00:00", 12.5)),
    ("2025-02-30 00:00:00", "-3,05", "0", ("both", "1970-01-01T00:00:00", -3.05)),
    ("", "1.5", "-1", ("time", "1969-12-31T23:59:59", 1.5)),
    ("soon", "1.5", "99999999999999999999", None),
    ("soon", "1.5", "999999999999999", None),
    ("soon", "1.5", "", None),
    ("soon", "x", "5", None),
    ("2025-01-01 00:00:00", "12,5", "5", None),
    ("2025-01-01 00:00:00", "1,234,50", "5", None),
    ("2025-01-01 00:00:00", "x", "5", None)])
def test_each_fault(spark, time, amt, unix, want):
    bad = spark.createDataFrame([("t", 0, 1, "k", LINE.format(time=time, amt=amt, unix=unix), "other"),
                                 ("t", 0, 2, None, None, "empty")],
                                "topic string, partition int, offset long, key string, value string, reason string")
    rows = {r.offset: r for r in repair.with_repairs(bad).collect()}
    assert len(rows) == 2 and rows[2].repair is None and rows[1].reason == "other"
    if want is None:
        assert rows[1].repair is None
    else:
        r = rows[1]
        assert (r.repair, r._t_trans_date_trans_time.isoformat(), r._t_amt) == want
        assert r._t_merchant == 'Shop, "A"' and r._t_idx == 7
