"""Amount bands used by the dashboard histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds and labels of the all-transactions histogram, as the dashboard
# shows them.  The fifth label reads '250-1k' although the band stops at 500,
# and '1k+' starts at 500; the labels are kept so the panel reads the same.
ALL_BANDS = ([10, 50, 100, 250, 500], ["0-10", "10-50", "50-100", "100-250", "250-1k", "1k+"])

# Upper bounds and labels of the flagged-transactions histogram.
FLAGGED_BANDS = ([100, 250, 500, 750, 1000], ["0-100", "100-250", "250-500", "500-750", "750-1k", "1k+"])


def _chain(amt: Column, bounds, values) -> Column:
    expr = None
    for bound, value in zip(bounds, values[:-1]):
        cond = amt < F.lit(float(bound))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    # NaN compares above every bound, so it lands in the last band with the rest.
    return expr.otherwise(values[-1])


def amount_band(amt, bands=ALL_BANDS) -> Column:
    """Label of the first band whose bound is above ``amt``; otherwise the last label."""
    bounds, labels = bands
    c = F.col(amt) if isinstance(amt, str) else amt
    return _chain(c, bounds, [F.lit(x) for x in labels])


def band_order(amt, bands=ALL_BANDS) -> Column:
    """Position of the band, 0 for the lowest amounts."""
    bounds, labels = bands
    c = F.col(amt) if isinstance(amt, str) else amt
    return _chain(c, bounds, [F.lit(i) for i in range(len(labels))])
