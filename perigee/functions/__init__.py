"""Column expressions shared by the jobs."""

from perigee.functions.bands import PROXIMITY_BANDS, SIZE_BANDS, proximity_category, size_category
from perigee.functions.rounding import round_half_away
from perigee.functions.stamps import format_stamp
from perigee.functions.units import lunar_distances, miles_per_hour, midpoint_diameter

__all__ = [
    "PROXIMITY_BANDS",
    "SIZE_BANDS",
    "format_stamp",
    "lunar_distances",
    "miles_per_hour",
    "midpoint_diameter",
    "proximity_category",
    "round_half_away",
    "size_category",
]
