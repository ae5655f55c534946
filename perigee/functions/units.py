"""Unit conversions of the fact table, each rounded as it is stored."""

from __future__ import annotations

from pyspark.sql import Column

from perigee.functions.rounding import round_half_away

# Kilometres in one international mile.
KM_PER_MILE = 1.609344
# Kilometres in one lunar distance (mean Earth-Moon distance).
KM_PER_LUNAR_DISTANCE = 384400.0

DIAMETER_PLACES = 6
SPEED_PLACES = 2
LUNAR_PLACES = 4


def midpoint_diameter(min_km: Column, max_km: Column) -> Column:
    """Midpoint of the estimated diameter range in km, 6 places."""
    return round_half_away((min_km + max_km) / 2, DIAMETER_PLACES)


def miles_per_hour(kmh: Column) -> Column:
    """Speed in miles per hour, 2 places."""
    return round_half_away(kmh / KM_PER_MILE, SPEED_PLACES)


def lunar_distances(km: Column) -> Column:
    """Miss distance in lunar distances, 4 places."""
    return round_half_away(km / KM_PER_LUNAR_DISTANCE, LUNAR_PLACES)
