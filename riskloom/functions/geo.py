"""Distance and logarithm features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The inner haversine term is capped at 1 so rounding never pushes ``asin``
    out of its domain; a null coordinate gives null and a NaN one NaN.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    capped = F.when((a > 1) & ~F.isnan(a), F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))


def safe_log1p(x) -> Column:
    """ln(1 + x); null when x is null, NaN or not above -1."""
    c = _col(x).cast("double")
    return F.when(c.isNull() | F.isnan(c) | (c <= -1), F.lit(None).cast("double")).otherwise(F.log1p(c))
