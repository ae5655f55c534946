"""Decimal rounding with halves away from zero, in double arithmetic.

``round_half_away(x, n)`` scales ``x`` by ``10**n``, rounds to the nearest
integer with halves away from zero, and scales back.  Because the scaling is a
double multiplication, 0.145 becomes 14.499999999999998 and rounds to 0.14 at
two places.  Spark's ``round(x, n)`` rounds the decimal text of ``x`` instead
and gives 0.15, so it is not used for stored measures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round ``x`` to ``places`` decimals; NULL stays NULL."""
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)
