"""What the saved responses tell beyond the stored table: versions, approaches, alerts and coverage.

The stored table keeps each object's first load only.  These operators read all
listings instead.  A key that every response lists is reduced to one row per
response on the map side before its rows meet.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.functions.bands import PROXIMITY_BANDS, proximity_category
from perigee.functions.units import lunar_distances, midpoint_diameter
from perigee.operators import facts as fx
from perigee.operators import loads
from perigee.operators import quality as qc
from perigee.schemas import FEED_APPROACH_DDL, RAW_NAMES
from perigee.sources import feed, windows

# Columns whose change starts a new version: all that the feed states of an object.
VERSIONED = tuple(n for n in RAW_NAMES if n not in ("neo_id", "ingested_at"))

# The stamp column is not part of these results.
_NO_STAMP = datetime(1970, 1, 1)

VERY_CLOSE_KM = PROXIMITY_BANDS[0][0]


def object_versions(responses: DataFrame) -> DataFrame:
    """One row per object and version, with the time it held and how many responses showed it.

    Within a response the last entry of an object counts.  A listing that differs
    from the one before, in fetch order, starts a version.  An object has at most
    one row per response when its listings are put in order.
    """
    flat = feed.object_columns(feed.placed_objects(responses), _NO_STAMP, "place").where("neo_id is not null")
    listings = flat.groupBy("neo_id", "fetched_at", "response_id").agg(
        F.max_by(F.struct(*VERSIONED), "place").alias("shown")
    )
    order = Window.partitionBy("neo_id").orderBy("fetched_at", "response_id")
    changed = ~F.col("shown").eqNullSafe(F.lag("shown").over(order))
    numbered = listings.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order))
    listing = F.struct("fetched_at", "response_id")
    versions = numbered.groupBy("neo_id", "version").agg(
        F.min(listing).alias("first"), F.count("*").alias("listings"), F.min_by("shown", listing).alias("shown")
    )
    following = F.lead("first.fetched_at").over(Window.partitionBy("neo_id").orderBy("version"))
    return versions.select(
        "neo_id",
        F.col("version").cast("int").alias("version"),
        F.col("first.fetched_at").alias("valid_from"),
        following.alias("valid_to"),
        F.col("first.response_id").alias("response_id"),
        "listings",
        "shown.*",
    )


def listed_approaches(responses: DataFrame) -> DataFrame:
    """Every element of every object's approach list, with ``reason`` set where it cannot be used."""
    objects = feed.placed_objects(responses)
    elements = objects.select(
        "response_id",
        "fetched_at",
        "place",
        F.variant_get("obj", "$.id", "string").alias("neo_id"),
        F.variant_get("obj", "$.name", "string").alias("neo_name"),
        F.variant_get("obj", "$.is_potentially_hazardous_asteroid", "boolean").alias("is_potentially_hazardous"),
        F.posexplode(F.try_variant_get("obj", "$.close_approach_data", "array<variant>")).alias("approach_pos", "element"),
    )
    element = F.col("element")
    day = F.try_variant_get(element, "$.close_approach_date", "string")
    reason = (
        F.when(~feed.is_object(element), "no_object")
        .when(F.col("neo_id").isNull(), "no_id")
        .when(day.isNull(), "no_date")
        .when(~feed.numbers_readable(element), "bad_number")
        .when(~feed.approach_texts_readable(element), "bad_value")
    )
    typed = F.when(F.col("reason").isNull(), F.try_variant_get(element, "$", f"struct<{FEED_APPROACH_DDL}>"))
    return elements.withColumn("reason", reason).withColumn("approach", typed)


def unusable_approaches(approaches: DataFrame) -> DataFrame:
    """The elements set aside, as JSON text with their place and reason."""
    return approaches.where("reason is not null").select(
        "response_id", "fetched_at", "neo_id", "place", "approach_pos", F.to_json("element").alias("element"), "reason"
    )


def approach_facts(approaches: DataFrame) -> DataFrame:
    """One row per object, date and body approached, with the measures listed last."""
    key = ["neo_id", "close_approach_date", "orbiting_body"]
    measure = {"relative_velocity_kmh": "relative_velocity.kilometers_per_hour", "miss_distance_km": "miss_distance.kilometers"}
    values = approaches.where("reason is null").select(
        "neo_id", "approach.close_approach_date", "approach.orbiting_body", "response_id",
        F.struct("fetched_at", "response_id", "place", "approach_pos").alias("listing"),
        F.struct(
            "neo_name", "is_potentially_hazardous",
            *[F.coalesce(F.col(f"approach.{path}").cast("double"), F.lit(0.0)).alias(name) for name, path in measure.items()],
        ).alias("stated"),
    )
    # First one row per response, so that responses are counted once.
    per_response = values.groupBy(*key, "response_id").agg(F.max("listing").alias("listing"), F.max_by("stated", "listing").alias("stated"))
    latest = per_response.groupBy(*key).agg(F.max_by("stated", "listing").alias("stated"), F.count("*").alias("responses"))
    return latest.select(*key, "stated.*", "responses").select(
        *key, "neo_name", "is_potentially_hazardous", "relative_velocity_kmh", "miss_distance_km",
        lunar_distances(F.col("miss_distance_km")).alias("miss_distance_lunar"),
        proximity_category(F.col("miss_distance_km")).alias("proximity_category"),
        "responses",
    )


def close_approaches(responses: DataFrame) -> DataFrame:
    """Very close approaches of hazardous objects, each as the earliest listing states it.

    A distance that the document does not state raises no alert.
    """
    stated = F.variant_get("obj", "$.close_approach_data[0].miss_distance.kilometers", "variant").isNotNull()
    objects = feed.placed_objects(responses).withColumn("stated", stated)
    close = feed.object_columns(objects, _NO_STAMP, "place", "stated").where(
        F.col("stated") & F.col("is_potentially_hazardous") & F.col("neo_id").isNotNull()
        & F.col("close_approach_date").isNotNull() & (F.col("miss_distance_km") >= 0) & (F.col("miss_distance_km") < VERY_CLOSE_KM)
    )
    values = F.struct("response_id", "fetched_at", "neo_name", "miss_distance_km", "relative_velocity_kmh")
    return (
        close.groupBy("neo_id", "close_approach_date")
        .agg(F.min_by(values, F.struct("fetched_at", "response_id", "place")).alias("first"))
        .select("neo_id", "close_approach_date", "first.*")
    )


def validation_history(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Object totals and check violations of the stored table after each load; load 0 is the table before.

    A load appends only keys not stored before, so the numbers of its own rows add
    to those before it.  The unpartitioned window sees one narrow row per load.
    """
    names = ["total_objects", "hazardous_objects", "null_keys", "duplicate_keys", "negative_distances", "nonpositive_diameters"]
    appended = loads.appended_rows(feed.flatten_loadable(decoded, _NO_STAMP), stored)
    appended = appended.withColumn("avg_diameter_km", midpoint_diameter(F.col("min_diameter_km"), F.col("max_diameter_km")))
    added = feed.loads_of(decoded).select("response_id", "fetched_at").join(
        qc.violation_counts(appended, "response_id"), "response_id", "left"
    )
    before = qc.violation_counts(fx.fact_table(stored))
    steps = added.unionByName(before, allowMissingColumns=True)
    order = Window.orderBy(F.col("fetched_at").asc_nulls_first(), F.col("response_id").asc_nulls_first())
    totals = [F.sum(F.coalesce(n, F.lit(0))).over(order).alias(n) for n in names]
    return steps.select((F.row_number().over(order) - 1).alias("load_no"), "response_id", *totals).withColumnRenamed(
        "nonpositive_diameters", "bad_diameters"
    )


def feed_coverage(requested: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per date from the first to the last requested: runs, covering responses, newest fetch, objects.

    ``requested`` holds request windows.  ``objects`` counts the entries that the
    last covering response lists under the date.
    """
    runs = requested.select(F.explode(F.sequence("window_start", "window_end")).alias("feed_date")).groupBy("feed_date").agg(
        F.count("*").alias("runs")
    )
    span = requested.agg(F.min("window_start").alias("first"), F.max("window_end").alias("last"))
    dates = span.select(F.explode(F.sequence("first", "last")).alias("feed_date"))

    def listed(day):
        entries = F.try_element_at("days", day.cast("string"))
        return F.struct(day.alias("feed_date"), F.when(entries.isNull(), 0).otherwise(F.size(entries)).cast("bigint").alias("objects"))

    covers = F.col("loadable") & (F.col("window_start") <= F.col("window_end"))
    per_day = F.when(covers, F.transform(F.sequence("window_start", "window_end"), listed))
    covered = feed.decode_responses(responses).select("response_id", "fetched_at", F.inline(per_day)).groupBy("feed_date").agg(
        F.count("*").alias("responses"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("objects", F.struct("fetched_at", "response_id")).alias("objects"),
    )
    return dates.join(runs, "feed_date", "left").join(covered, "feed_date", "left").select(
        "feed_date",
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("responses", F.lit(0)).alias("responses"),
        "last_fetched_at",
        "objects",
    )


def approach_calendar(raw: DataFrame) -> DataFrame:
    """One row per month: approaches, objects, hazardous objects and the closest approach.

    Rows without a key or a valid date are left out.  A distance of zero or less
    states none.
    """
    day = windows.parse_iso_date(F.col("close_approach_date"))
    kept = raw.where(F.col("neo_id").isNotNull()).select(
        F.trunc(day, "month").alias("month"), "neo_id", "close_approach_date",
        F.coalesce("is_potentially_hazardous", F.lit(False)).alias("hazardous"),
        F.when(F.col("miss_distance_km") > 0, F.col("miss_distance_km")).alias("km"),
    ).where("month is not null")
    pairs = kept.groupBy("month", "neo_id", "close_approach_date").agg(F.max("hazardous").alias("hazardous"), F.min("km").alias("km"))
    objects = pairs.groupBy("month", "neo_id").agg(
        F.count("*").alias("approaches"), F.max("hazardous").alias("hazardous"), F.min("km").alias("km")
    )
    months = objects.groupBy("month").agg(
        F.sum("approaches").alias("approaches"), F.count("*").alias("objects"), F.count_if("hazardous").alias("hazardous_objects"),
        F.min(F.when(F.col("km").isNotNull(), F.struct("km", "neo_id"))).alias("closest"),
    )
    span = kept.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    counts = [F.coalesce(n, F.lit(0)).alias(n) for n in ("approaches", "objects", "hazardous_objects")]
    return calendar.join(months, "month", "left").select(
        "month", *counts, F.col("closest.km").alias("closest_approach_km"), F.col("closest.neo_id").alias("closest_neo_id")
    )


# Reference SQL (DuckDB dialect) over a view named ``neo_raw``: the monthly calendar.
APPROACH_CALENDAR_SQL = """
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(close_approach_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(close_approach_date, '%Y-%m-%d') AS DATE) END AS day
  FROM neo_raw WHERE neo_id IS NOT NULL
),
kept AS (
  SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
         CASE WHEN miss_distance_km > 0 THEN miss_distance_km END AS km
  FROM dated WHERE day IS NOT NULL
),
months AS (
  SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM kept
)
SELECT month, count(DISTINCT neo_id || ' ' || close_approach_date) AS approaches, count(DISTINCT neo_id) AS objects,
       count(DISTINCT neo_id) FILTER (WHERE is_potentially_hazardous) AS hazardous_objects,
       min(km) AS closest_approach_km,
       first(neo_id ORDER BY km, neo_id) FILTER (WHERE km IS NOT NULL) AS closest_neo_id
FROM months LEFT JOIN kept USING (month)
GROUP BY month
"""


def _unsound() -> Column:
    """Why a raw row would fail a check by itself, or NULL."""
    return (
        F.when(F.col("neo_id").isNull(), "null_key")
        .when(F.col("miss_distance_km") < 0, "negative_distance")
        .when(midpoint_diameter(F.col("min_diameter_km"), F.col("max_diameter_km")) <= 0, "nonpositive_diameter")
    )


def sound_rows(raw: DataFrame) -> DataFrame:
    """The earliest sound row of each object; ties go to the smallest values, column by column."""
    first = F.min(F.struct("ingested_at", F.struct(*RAW_NAMES).alias("row"))).alias("first")
    return raw.where(_unsound().isNull()).groupBy("neo_id").agg(first).select("first.row.*")


def quarantined_rows(raw: DataFrame, kept: DataFrame) -> DataFrame:
    """All other rows, as often as they are stored, with the reason."""
    return raw.select(*RAW_NAMES).exceptAll(kept).withColumn("reason", F.coalesce(_unsound(), F.lit("repeated_key")))
