"""Time parsing and calendar features.

All times are wall-clock values without a zone (``timestamp_ntz``).  Every
function here works on them without consulting the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.trim(_col(c), F.lit(" \t"))


def parse_event_time(text, trim: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null unless it is a real time."""
    s = trim_blanks(text) if trim else _col(text)
    return F.when(s.rlike(TIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date(text, trim: bool = True) -> Column:
    """``yyyy-MM-dd`` text to ``date``; null unless it is a real date."""
    s = trim_blanks(text) if trim else _col(text)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less time.

    Built from the calendar fields, which never consult the session zone
    (a zone-aware difference would shift times inside a daylight-saving gap).
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less time."""
    t = _col(ts)
    fraction = (F.extract(F.lit("SECOND"), t) * 1000000).cast("bigint") % 1000000
    return epoch_seconds(t) * 1000000 + fraction


def from_epoch_seconds(seconds) -> Column:
    """The zone-less time a number of seconds after 1970-01-01 00:00:00."""
    s = _col(seconds).cast("bigint")
    days = F.floor(s / 86400).cast("int")
    rest = (s - days.cast("bigint") * 86400).cast("decimal(18,6)")
    return F.expr(EPOCH) + F.make_dt_interval(days, F.lit(0), F.lit(0), rest)


def bucket_start_ms(ts, seconds: int = 30) -> Column:
    """Start of the epoch-aligned ``seconds``-wide bucket, in epoch milliseconds."""
    s = epoch_seconds(ts)
    return (F.floor(s / F.lit(seconds)) * F.lit(seconds * 1000)).cast("bigint")


def hour_start(ts) -> Column:
    """The zone-less time truncated to the start of its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def event_month(ts) -> Column:
    """Year and month as one integer, e.g. 202401."""
    return (F.year(_col(ts)) * 100 + F.month(_col(ts))).cast("int")


def age_years(ts, dob) -> Column:
    """Whole days from birth date to the event's date, floor-divided by 365."""
    days = F.datediff(F.to_date(_col(ts)), _col(dob))
    return F.floor(days / F.lit(365)).cast("bigint")


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts)).cast("bigint")


def day_of_week(ts) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(F.to_date(_col(ts))).cast("int")


def is_night(ts) -> Column:
    """1 from 22:00:00 to 05:59:59, otherwise 0."""
    h = F.hour(_col(ts))
    return F.when(h.isNull(), None).when((h < 6) | (h >= 22), 1).otherwise(0).cast("int")


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, otherwise 0."""
    d = F.weekday(F.to_date(_col(ts)))
    return F.when(d.isNull(), None).when(d >= 5, 1).otherwise(0).cast("int")
