"""The classified fact table and its aggregates.

All functions here are narrow projections or a single two-phase aggregate, so
on a large raw table they run as one scan with whole-stage codegen; the only
shuffle is the partial-then-final hash aggregate of the summary, whose output
has at most 12 rows (3 hazard states x 4 size classes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions.bands import proximity_category, size_category
from perigee.functions.rounding import round_half_away
from perigee.functions.units import (
    DIAMETER_PLACES,
    lunar_distances,
    miles_per_hour,
    midpoint_diameter,
)
from perigee.schemas import FACT_NAMES, SUMMARY_NAMES

SUMMARY_PLACES = 2


def derived_measures(raw: DataFrame) -> DataFrame:
    """Key plus midpoint diameter (km, 6 places), speed (mph, 2) and miss distance (lunar distances, 4)."""
    return raw.select(
        "neo_id",
        midpoint_diameter(F.col("min_diameter_km"), F.col("max_diameter_km")).alias("avg_diameter_km"),
        miles_per_hour(F.col("relative_velocity_kmh")).alias("relative_velocity_mph"),
        lunar_distances(F.col("miss_distance_km")).alias("miss_distance_lunar"),
    )


def size_classes(raw: DataFrame) -> DataFrame:
    """Key, rounded midpoint diameter and its size class."""
    return raw.select(
        "neo_id",
        midpoint_diameter(F.col("min_diameter_km"), F.col("max_diameter_km")).alias("avg_diameter_km"),
    ).withColumn("size_category", size_category(F.col("avg_diameter_km")))


def proximity_classes(raw: DataFrame) -> DataFrame:
    """Key, miss distance and its proximity class."""
    return raw.select(
        "neo_id",
        "miss_distance_km",
        proximity_category(F.col("miss_distance_km")).alias("proximity_category"),
    )


def fact_table(raw: DataFrame) -> DataFrame:
    """Every raw row with derived measures and classes; the URL is dropped.

    The size class is taken from the *rounded* midpoint, the proximity class
    from the unrounded distance.  Row count is unchanged: repeated rows, NULL
    keys and rows without an approach (0.0 measures) all stay.
    """
    with_measures = raw.withColumns(
        {
            "avg_diameter_km": midpoint_diameter(F.col("min_diameter_km"), F.col("max_diameter_km")),
            "relative_velocity_mph": miles_per_hour(F.col("relative_velocity_kmh")),
            "miss_distance_lunar": lunar_distances(F.col("miss_distance_km")),
            "proximity_category": proximity_category(F.col("miss_distance_km")),
        }
    )
    return with_measures.withColumn(
        "size_category", size_category(F.col("avg_diameter_km"))
    ).select(*FACT_NAMES)


def hazardous_objects(facts: DataFrame) -> DataFrame:
    """Fact rows whose hazard flag is true; false and NULL are left out."""
    return facts.filter(F.col("is_potentially_hazardous"))


def summary_order() -> list[Column]:
    """Hazardous first (true, false, NULL), then the largest count, then size class."""
    return [
        F.col("is_potentially_hazardous").desc_nulls_last(),
        F.col("total_objects").desc(),
        F.col("size_category").asc(),
    ]


def hazard_summary(facts: DataFrame) -> DataFrame:
    """Count, mean and closest distance, mean and top speed, mean diameter per hazard flag and size class.

    The mean diameter averages the already rounded midpoints.  NULL measures
    are skipped; rows without an approach count with their 0.0 measures.
    """
    return (
        facts.groupBy("is_potentially_hazardous", "size_category")
        .agg(
            F.count(F.lit(1)).alias("total_objects"),
            round_half_away(F.avg("miss_distance_km"), SUMMARY_PLACES).alias("avg_miss_distance_km"),
            round_half_away(F.min("miss_distance_km"), SUMMARY_PLACES).alias("closest_approach_km"),
            round_half_away(F.avg("relative_velocity_kmh"), SUMMARY_PLACES).alias("avg_velocity_kmh"),
            round_half_away(F.max("relative_velocity_kmh"), SUMMARY_PLACES).alias("max_velocity_kmh"),
            round_half_away(F.avg("avg_diameter_km"), DIAMETER_PLACES).alias("avg_diameter_km"),
        )
        .select(*SUMMARY_NAMES)
    )


def ordered_summary(summary: DataFrame) -> DataFrame:
    """The summary sorted in publication order."""
    return summary.orderBy(*summary_order())


def summary_positions(summary: DataFrame) -> DataFrame:
    """Position (from 1) of each summary group in publication order.

    The unpartitioned window is safe: the summary has at most 12 rows.
    """
    position = F.row_number().over(Window.orderBy(*summary_order()))
    return summary.select(
        position.cast("int").alias("position"),
        "is_potentially_hazardous",
        "size_category",
        "total_objects",
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Objects and closest approach of each group of the summary ``after``, beside those of ``before``."""
    group = ["is_potentially_hazardous", "size_category"]
    old, new = before.alias("old"), after.alias("new")
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in group]
    return new.join(old, same, "left").select(
        *[F.col(f"new.{c}").alias(c) for c in group],
        F.coalesce("old.total_objects", F.lit(0)).alias("objects_before"),
        F.col("new.total_objects").alias("objects_after"),
        F.col("old.closest_approach_km").alias("closest_before_km"),
        F.col("new.closest_approach_km").alias("closest_after_km"),
    )


def object_counts(raw: DataFrame) -> DataFrame:
    """Total rows and rows flagged hazardous, in one pass; both 0 on an empty table."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_objects"),
        F.count_if(F.col("is_potentially_hazardous")).alias("hazardous_objects"),
    )


# Reference SQL (DuckDB dialect) over a table or view named ``neo_raw``, stating
# what the functions above return.  Tests run it next to the Spark plans.
_ROUND = "round(({x}) * 1e{n}) / 1e{n}"
_AVG_DIAMETER = _ROUND.format(x="(min_diameter_km + max_diameter_km) / 2", n=6)
_SIZE_CASE = (
    "CASE WHEN avg_diameter_km < 0.01 THEN 'Small (< 10m)' "
    "WHEN avg_diameter_km < 0.1 THEN 'Medium (10m - 100m)' "
    "WHEN avg_diameter_km < 1.0 THEN 'Large (100m - 1km)' "
    "ELSE 'Very Large (1km+)' END"
)
_PROXIMITY_CASE = (
    "CASE WHEN miss_distance_km < 1e6 THEN 'Very Close (< 1M km)' "
    "WHEN miss_distance_km < 1e7 THEN 'Close (1M - 10M km)' "
    "WHEN miss_distance_km < 5e7 THEN 'Moderate (10M - 50M km)' "
    "ELSE 'Distant (50M+ km)' END"
)

DERIVED_MEASURES_SQL = f"""
SELECT neo_id,
       {_AVG_DIAMETER} AS avg_diameter_km,
       {_ROUND.format(x="relative_velocity_kmh / 1.609344", n=2)} AS relative_velocity_mph,
       {_ROUND.format(x="miss_distance_km / 384400", n=4)} AS miss_distance_lunar
FROM neo_raw
"""

SIZE_CATEGORY_SQL = f"""
SELECT neo_id, avg_diameter_km, {_SIZE_CASE} AS size_category
FROM (SELECT neo_id, {_AVG_DIAMETER} AS avg_diameter_km FROM neo_raw)
"""

PROXIMITY_CATEGORY_SQL = f"""
SELECT neo_id, miss_distance_km, {_PROXIMITY_CASE} AS proximity_category FROM neo_raw
"""

FACT_TABLE_SQL = f"""
SELECT neo_id, neo_name, is_potentially_hazardous, is_sentry_object, abs_magnitude,
       min_diameter_km, max_diameter_km, avg_diameter_km, close_approach_date,
       relative_velocity_kmh, relative_velocity_mph, miss_distance_km, miss_distance_lunar,
       orbiting_body, ingested_at, {_SIZE_CASE} AS size_category, proximity_category
FROM (
  SELECT *,
         {_AVG_DIAMETER} AS avg_diameter_km,
         {_ROUND.format(x="relative_velocity_kmh / 1.609344", n=2)} AS relative_velocity_mph,
         {_ROUND.format(x="miss_distance_km / 384400", n=4)} AS miss_distance_lunar,
         {_PROXIMITY_CASE} AS proximity_category
  FROM neo_raw
)
"""

HAZARDOUS_OBJECTS_SQL = f"SELECT * FROM ({FACT_TABLE_SQL}) WHERE is_potentially_hazardous"

HAZARD_SUMMARY_SQL = f"""
SELECT is_potentially_hazardous, size_category,
       count(*) AS total_objects,
       {_ROUND.format(x="avg(miss_distance_km)", n=2)} AS avg_miss_distance_km,
       {_ROUND.format(x="min(miss_distance_km)", n=2)} AS closest_approach_km,
       {_ROUND.format(x="avg(relative_velocity_kmh)", n=2)} AS avg_velocity_kmh,
       {_ROUND.format(x="max(relative_velocity_kmh)", n=2)} AS max_velocity_kmh,
       {_ROUND.format(x="avg(avg_diameter_km)", n=6)} AS avg_diameter_km
FROM ({FACT_TABLE_SQL})
GROUP BY is_potentially_hazardous, size_category
"""

HAZARD_SUMMARY_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (
         ORDER BY is_potentially_hazardous DESC NULLS LAST, total_objects DESC,
                  size_category COLLATE C ASC) AS INTEGER) AS position,
       is_potentially_hazardous, size_category, total_objects
FROM ({HAZARD_SUMMARY_SQL})
"""

OBJECT_COUNTS_SQL = """
SELECT count(*) AS total_objects, count_if(is_potentially_hazardous) AS hazardous_objects FROM neo_raw
"""


# ---------------------------------------------------------------- summary from partial aggregates

PARTIAL_NAMES: tuple[str, ...] = (
    "is_potentially_hazardous",
    "size_category",
    "total_objects",
    "miss_sum",
    "miss_count",
    "miss_min",
    "velocity_sum",
    "velocity_count",
    "velocity_max",
    "diameter_sum",
    "diameter_count",
)


def summary_partials(facts: DataFrame) -> DataFrame:
    """Mergeable per-group sums, counts and extremes from which :func:`hazard_summary` follows."""
    return facts.groupBy("is_potentially_hazardous", "size_category").agg(
        F.count(F.lit(1)).alias("total_objects"),
        F.sum("miss_distance_km").alias("miss_sum"),
        F.count("miss_distance_km").alias("miss_count"),
        F.min("miss_distance_km").alias("miss_min"),
        F.sum("relative_velocity_kmh").alias("velocity_sum"),
        F.count("relative_velocity_kmh").alias("velocity_count"),
        F.max("relative_velocity_kmh").alias("velocity_max"),
        F.sum("avg_diameter_km").alias("diameter_sum"),
        F.count("avg_diameter_km").alias("diameter_count"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows of the same group (for example the stored state and a new batch)."""
    return partials.groupBy("is_potentially_hazardous", "size_category").agg(
        F.sum("total_objects").cast("bigint").alias("total_objects"),
        F.sum("miss_sum").alias("miss_sum"),
        F.sum("miss_count").cast("bigint").alias("miss_count"),
        F.min("miss_min").alias("miss_min"),
        F.sum("velocity_sum").alias("velocity_sum"),
        F.sum("velocity_count").cast("bigint").alias("velocity_count"),
        F.max("velocity_max").alias("velocity_max"),
        F.sum("diameter_sum").alias("diameter_sum"),
        F.sum("diameter_count").cast("bigint").alias("diameter_count"),
    )


def summary_from_partials(partials: DataFrame) -> DataFrame:
    """The hazard summary from merged partials; means differ from a rebuild only by summation order."""

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    return partials.select(
        "is_potentially_hazardous",
        "size_category",
        F.col("total_objects").cast("bigint").alias("total_objects"),
        round_half_away(mean("miss_sum", "miss_count"), SUMMARY_PLACES).alias("avg_miss_distance_km"),
        round_half_away(F.col("miss_min"), SUMMARY_PLACES).alias("closest_approach_km"),
        round_half_away(mean("velocity_sum", "velocity_count"), SUMMARY_PLACES).alias("avg_velocity_kmh"),
        round_half_away(F.col("velocity_max"), SUMMARY_PLACES).alias("max_velocity_kmh"),
        round_half_away(mean("diameter_sum", "diameter_count"), DIAMETER_PLACES).alias("avg_diameter_km"),
    )
