"""Market-cap classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class limits in rupees: 5,000 crore and 20,000 crore (1 crore = 1e7).
SMALL_CAP_LIMIT = 5e10
MID_CAP_LIMIT = 2e11


def classify_market_cap(
    cap: Column | str, small_limit: float = SMALL_CAP_LIMIT, mid_limit: float = MID_CAP_LIMIT
) -> Column:
    """``Unknown`` for a null or NaN cap, else Small / Mid / Large Cap by the limits.

    A cap equal to a limit falls in the larger class.
    """
    c = F.col(cap) if isinstance(cap, str) else cap
    return (
        F.when(c.isNull() | F.isnan(c), F.lit("Unknown"))
        .when(c < small_limit, F.lit("Small Cap"))
        .when(c < mid_limit, F.lit("Mid Cap"))
        .otherwise(F.lit("Large Cap"))
    )
