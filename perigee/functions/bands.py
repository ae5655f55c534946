"""Size and proximity classes.

A band list holds (strict upper bound, label) pairs in ascending order; a value
takes the label of the first bound it is below, so a value on a bound goes to
the higher class.  Anything else, NULL included, takes the catch-all label.
The labels are output data and must stay exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size classes of the rounded midpoint diameter, in km: bounds and labels.
SIZE_BANDS: tuple[tuple[float, str], ...] = (
    (0.01, "Small (< 10m)"),
    (0.1, "Medium (10m - 100m)"),
    (1.0, "Large (100m - 1km)"),
)
SIZE_OTHERWISE = "Very Large (1km+)"

# Proximity classes of the miss distance, in km: bounds and labels.
PROXIMITY_BANDS: tuple[tuple[float, str], ...] = (
    (1_000_000.0, "Very Close (< 1M km)"),
    (10_000_000.0, "Close (1M - 10M km)"),
    (50_000_000.0, "Moderate (10M - 50M km)"),
)
PROXIMITY_OTHERWISE = "Distant (50M+ km)"


def band(value: Column, bands: Sequence[tuple[float, str]], otherwise: str) -> Column:
    """A searched CASE over ascending strict upper bounds."""
    expr = None
    for bound, label in bands:
        cond = value < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def size_category(avg_diameter_km: Column) -> Column:
    """Size class of an already rounded midpoint diameter."""
    return band(avg_diameter_km, SIZE_BANDS, SIZE_OTHERWISE)


def proximity_category(miss_distance_km: Column) -> Column:
    """Proximity class of an unrounded miss distance."""
    return band(miss_distance_km, PROXIMITY_BANDS, PROXIMITY_OTHERWISE)
