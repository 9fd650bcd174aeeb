"""Column expressions shared by training, serving and reporting."""

from riskloom.functions.bands import ALL_BANDS, FLAGGED_BANDS, amount_band, band_order
from riskloom.functions.geo import haversine_km, safe_log1p
from riskloom.functions.time import (
    age_years, bucket_start_ms, day_of_week, epoch_micros, epoch_seconds, event_month,
    from_epoch_seconds, hour_of_day,
    hour_start, is_night, is_weekend, parse_date, parse_event_time, trim_blanks,
)
from riskloom.functions.flags import DEFAULT_THRESHOLD, flag_at_threshold

__all__ = [
    "ALL_BANDS", "FLAGGED_BANDS", "amount_band", "band_order", "haversine_km", "safe_log1p",
    "age_years", "bucket_start_ms", "day_of_week", "epoch_micros", "epoch_seconds",
    "event_month", "from_epoch_seconds",
    "hour_of_day", "hour_start", "is_night", "is_weekend", "parse_date", "parse_event_time",
    "trim_blanks", "DEFAULT_THRESHOLD", "flag_at_threshold",
]
