"""Table schemas and column orders.

Column names are what every job promises its readers, so they are kept in one
place.  Types are Spark SQL DDL strings.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The stored raw table: one row per object load.
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("neo_id", "string"),
    ("neo_name", "string"),
    ("nasa_jpl_url", "string"),
    ("is_potentially_hazardous", "boolean"),
    ("is_sentry_object", "boolean"),
    ("abs_magnitude", "double"),
    ("min_diameter_km", "double"),
    ("max_diameter_km", "double"),
    ("close_approach_date", "string"),
    ("relative_velocity_kmh", "double"),
    ("miss_distance_km", "double"),
    ("orbiting_body", "string"),
    ("ingested_at", "string"),
)
RAW_NAMES: tuple[str, ...] = tuple(name for name, _ in RAW_COLUMNS)

# Flattened feed rows: the raw columns plus the response and date key they came from.
FLAT_NAMES: tuple[str, ...] = ("response_id", "feed_date") + RAW_NAMES

# The classified fact table, in stored order.
FACT_NAMES: tuple[str, ...] = (
    "neo_id",
    "neo_name",
    "is_potentially_hazardous",
    "is_sentry_object",
    "abs_magnitude",
    "min_diameter_km",
    "max_diameter_km",
    "avg_diameter_km",
    "close_approach_date",
    "relative_velocity_kmh",
    "relative_velocity_mph",
    "miss_distance_km",
    "miss_distance_lunar",
    "orbiting_body",
    "ingested_at",
    "size_category",
    "proximity_category",
)

# The hazard summary, in stored order.
SUMMARY_NAMES: tuple[str, ...] = (
    "is_potentially_hazardous",
    "size_category",
    "total_objects",
    "avg_miss_distance_km",
    "closest_approach_km",
    "avg_velocity_kmh",
    "max_velocity_kmh",
    "avg_diameter_km",
)

# A feed document.  Objects stay VARIANT here so that the load checks can tell
# an absent key from a JSON null; FEED_OBJECT_DDL then types each object.
FEED_DOCUMENT_DDL = "element_count bigint, near_earth_objects map<string, array<variant>>"

# The fields of a listed object that the raw table keeps.  Numbers are
# declared as text and cast afterwards, so JSON numbers (kept exactly) and
# decimal text both become the nearest double.
FEED_OBJECT_DDL = (
    "id string, name string, nasa_jpl_url string, "
    "is_potentially_hazardous_asteroid boolean, is_sentry_object boolean, "
    "absolute_magnitude_h string, "
    "estimated_diameter struct<kilometers: struct<estimated_diameter_min: string, estimated_diameter_max: string>>"
)
# Only an object's first approach is typed: later ones may hold anything.
FEED_APPROACH_DDL = (
    "close_approach_date string, relative_velocity struct<kilometers_per_hour: string>, "
    "miss_distance struct<kilometers: string>, orbiting_body string"
)

# Saved feed responses, one row per HTTP response.
FEED_RESPONSES_DDL = (
    "response_id bigint, run_id bigint, window_start date, window_end date, "
    "fetched_at timestamp_ntz, status_code int, payload string"
)

# Requested runs.
FEED_RUNS_DDL = (
    "run_id bigint, as_of timestamp_ntz, start_date string, end_date string, trigger_kind string"
)


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


RAW_DDL = ddl(RAW_COLUMNS)


def raw_schema() -> StructType:
    return StructType.fromDDL(RAW_DDL)
