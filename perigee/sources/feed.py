"""Decoding and flattening saved feed responses.

A feed response body is a JSON document::

    {"element_count": n,
     "near_earth_objects": {"YYYY-MM-DD": [object, ...], ...}, ...}

Each payload is parsed once, into a VARIANT, and everything else reads that
value: whether the response can be loaded (and if not, why), its declared
count, and one row per listed object.  The document and each object are cast
to declared schemas (``FEED_DOCUMENT_DDL``, ``FEED_OBJECT_DDL``).  VARIANT keeps the difference between an
absent key (SQL NULL) and a JSON null, which decides whether a response is
loadable.  The checks run per response with higher-order functions, so
decoding needs no shuffle; flattening is two generators in the same stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from perigee.functions.stamps import format_stamp, stamp_text
from perigee.schemas import FEED_DOCUMENT_DDL, FEED_APPROACH_DDL, FEED_OBJECT_DDL, FLAT_NAMES
from perigee.sources.windows import parse_iso_date

# Keys every listed object must carry (their values may be null).
REQUIRED_OBJECT_KEYS: tuple[str, ...] = (
    "id",
    "name",
    "nasa_jpl_url",
    "is_potentially_hazardous_asteroid",
    "is_sentry_object",
    "absolute_magnitude_h",
    "close_approach_data",
    "estimated_diameter",
)

# Measures of the first approach that must be numbers or decimal text when
# present: (parent object, leaf).
APPROACH_MEASURES: tuple[tuple[str, str], ...] = (
    ("relative_velocity", "kilometers_per_hour"),
    ("miss_distance", "kilometers"),
)

# Values of an object, and of its first approach, that must be text, or true or false, unless null.
TEXTS: tuple[str, ...] = ("id", "name", "nasa_jpl_url")
FLAGS: tuple[str, ...] = ("is_potentially_hazardous_asteroid", "is_sentry_object")
NUMBERS: tuple[str, ...] = (
    "absolute_magnitude_h",
    "estimated_diameter.kilometers.estimated_diameter_min",
    "estimated_diameter.kilometers.estimated_diameter_max",
)
APPROACH_TEXTS: tuple[str, ...] = ("close_approach_date", "orbiting_body")

# Plain decimal text, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Reasons a response cannot be loaded, in the order they are tested.
HTTP_STATUS = "http_status"
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_VALUE = "bad_value"

SCAN_NAMES: tuple[str, ...] = (
    "response_id",
    "run_id",
    "window_start",
    "window_end",
    "fetched_at",
    "status_code",
    "loadable",
    "failure_reason",
    "element_count",
)

# Columns of a response that cannot be loaded: the scan columns that still
# say something once ``loadable`` is false and no count was declared.
FAILURE_NAMES: tuple[str, ...] = tuple(n for n in SCAN_NAMES if n not in ("loadable", "element_count"))

OK_STATUS = 200


def _present(v: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if it holds JSON null."""
    return F.variant_get(v, path, "variant").isNotNull()


def is_object(v: Column) -> Column:
    """True when ``v`` is a JSON object (not null, not a scalar or array)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _object_complete(o: Column) -> Column:
    """Every required key present, and a non-null diameter object with km bounds."""
    cond = F.lit(True)
    for key in REQUIRED_OBJECT_KEYS:
        cond = cond & _present(o, f"$.{key}")
    km = F.variant_get(o, "$.estimated_diameter.kilometers", "variant")
    cond = (
        cond
        & is_object(F.variant_get(o, "$.estimated_diameter", "variant"))
        & is_object(km)
        & _present(km, "$.estimated_diameter_min")
        & _present(km, "$.estimated_diameter_max")
    )
    return F.coalesce(cond, F.lit(False))


def _first_approach(o: Column) -> Column:
    return F.variant_get(o, "$.close_approach_data[0]", "variant")


def numbers_readable(approach: Column) -> Column:
    """An approach's velocity and distance, where present, are objects holding numbers or decimal text."""
    cond = F.lit(True)
    for parent, leaf in APPROACH_MEASURES:
        p = F.variant_get(approach, f"$.{parent}", "variant")
        value = F.variant_get(p, f"$.{leaf}", "variant")
        text = F.try_variant_get(value, "$", "string")
        leaf_ok = value.isNull() | F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
        cond = cond & (p.isNull() | (is_object(p) & leaf_ok))
    return F.coalesce(cond, F.lit(False))


def _has_kind(v: Column, *kinds: str) -> Column:
    """True when ``v`` is absent, JSON null or of one of the ``kinds``."""
    return v.isNull() | F.schema_of_variant(v).isin("VOID", *kinds)


def approach_texts_readable(approach: Column) -> Column:
    cond = F.lit(True)
    for name in APPROACH_TEXTS:
        cond = cond & _has_kind(F.variant_get(approach, f"$.{name}", "variant"), "STRING")
    return cond


def _values_readable(o: Column) -> Column:
    """Every value that the raw table keeps suits its column, and approaches are a list that starts with an object."""
    cond = approach_texts_readable(_first_approach(o))
    for names, kind in ((TEXTS, "STRING"), (FLAGS, "BOOLEAN")):
        for name in names:
            cond = cond & _has_kind(F.variant_get(o, f"$.{name}", "variant"), kind)
    for name in NUMBERS:
        value = F.variant_get(o, f"$.{name}", "variant")
        cond = cond & (_has_kind(value) | F.coalesce(F.try_variant_get(value, "$", "string").rlike(DECIMAL_TEXT), F.lit(False)))
    approaches = F.variant_get(o, "$.close_approach_data", "variant")
    listed = F.try_variant_get(approaches, "$", "array<variant>")
    first = F.get(listed, 0)
    return cond & (_has_kind(approaches) | (listed.isNotNull() & ((F.size(listed) == 0) | is_object(first))))


def _plainly_readable(o: Column) -> Column:
    """True when each value the raw table keeps is there and can be cast, as in nearly all objects.

    Two reads tell; only the others are searched for what is wrong with them.
    """
    def filled(found: Column) -> Column:
        stated, approach = found["object"], found["approach"]
        cond = F.lit(True)
        for value in [stated[name] for name in TEXTS] + [approach[name] for name in APPROACH_TEXTS]:
            # Objects and lists are cast to their JSON.
            cond = cond & ~F.substring(value, 1, 1).isin("{", "[")
        for name in FLAGS:
            cond = cond & stated[name].isNotNull()
        numbers = [(stated, name) for name in NUMBERS] + [(approach, ".".join(measure)) for measure in APPROACH_MEASURES]
        for value, name in numbers:
            for key in name.split("."):
                value = value[key]
            cond = cond & F.coalesce(value.rlike(DECIMAL_TEXT), F.lit(False))
        return cond

    found = F.struct(
        F.try_variant_get(o, "$", f"struct<{FEED_OBJECT_DDL}>").alias("object"),
        F.try_variant_get(o, "$.close_approach_data[0]", f"struct<{FEED_APPROACH_DDL}>").alias("approach"),
    )
    # As an element the struct is computed once for all that is read from it.
    return F.exists(F.array(found), filled)


def _of_plain_kinds(o: Column) -> Column:
    """True when each text is JSON text and each flag true or false; a cast alone would also take numbers for text."""
    approach_texts = [f"close_approach_data[0].{name}" for name in APPROACH_TEXTS]
    cond = F.lit(True)
    for paths, kind in ((TEXTS, "STRING"), (FLAGS, "BOOLEAN"), (approach_texts, "STRING")):
        for path in paths:
            cond = cond & (F.schema_of_variant(F.variant_get(o, f"$.{path}", "variant")) == kind)
    return cond


def entry_fault(o: Column) -> Column:
    """Why an entry cannot be loaded, or NULL.

    Only entries that are not plainly readable are searched for what is wrong with them.
    """
    found = (
        F.when(~is_object(o), F.lit(BAD_VALUE))
        .when(~_object_complete(o), F.lit(MISSING_FIELD))
        .when(~numbers_readable(_first_approach(o)), F.lit(BAD_NUMBER))
        .when(~_values_readable(o), F.lit(BAD_VALUE))
    )
    return F.when(~F.coalesce(_plainly_readable(o) & _of_plain_kinds(o), F.lit(False)), found)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload and classify the response.

    Adds ``doc`` (the parsed VARIANT, NULL unless status is 200 and the JSON is
    complete), ``days`` (date key -> object list), ``loadable``,
    ``failure_reason`` and ``element_count`` (declared count of a loadable
    response).  Non-200 bodies are never parsed.
    """
    parsed = responses.withColumn(
        "doc",
        F.when(F.col("status_code") == OK_STATUS, F.try_parse_json(F.col("payload"))),
    )
    with_days = parsed.withColumn(
        "envelope", F.try_variant_get(F.col("doc"), "$", f"struct<{FEED_DOCUMENT_DDL}>")
    ).withColumn("days", F.col("envelope.near_earth_objects"))
    day_lists = F.map_values(F.col("days"))
    objects = F.flatten(F.transform(day_lists, lambda a: F.coalesce(a, F.array().cast("array<variant>"))))
    with_days = with_days.withColumn("unusual", F.filter(objects, lambda o: ~F.coalesce(_plainly_readable(o), F.lit(False))))
    objects = F.col("unusual")
    missing = (
        ~_present(F.col("doc"), "$.element_count")
        | F.col("days").isNull()
        | F.exists(day_lists, lambda a: a.isNull())
        | F.exists(objects, lambda o: ~_object_complete(o))
    )
    bad = F.exists(objects, lambda o: ~numbers_readable(_first_approach(o)))
    unsuited = F.exists(objects, lambda o: ~_values_readable(o))
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != OK_STATUS), F.lit(HTTP_STATUS))
        .when(F.col("doc").isNull(), F.lit(MALFORMED_JSON))
        .when(F.coalesce(missing, F.lit(True)), F.lit(MISSING_FIELD))
        .when(F.coalesce(bad, F.lit(True)), F.lit(BAD_NUMBER))
        .when(F.coalesce(unsuited, F.lit(True)), F.lit(BAD_VALUE))
    )
    classified = with_days.withColumn("failure_reason", reason).withColumn(
        "loadable", F.col("failure_reason").isNull()
    )
    return classified.withColumn(
        "element_count", F.when(F.col("loadable"), F.col("envelope.element_count"))
    ).drop("envelope", "unusual")


def _where(decoded: DataFrame, condition: Column, names) -> DataFrame:
    """Rows of ``decoded`` meeting ``condition``, projected to ``names``.

    Written as a generator rather than a filter: the conditions read the
    parsed payload, and a filter would be pushed below the projection that
    parses it, evaluating the parse once per reference instead of once.
    """
    rows = F.when(condition, F.array(F.struct(*[F.col(n) for n in names])))
    return decoded.select(F.inline(rows))


def loads_of(decoded: DataFrame) -> DataFrame:
    """One row per loadable response: ``response_id``, ``run_id``, ``fetched_at``, ``window_end``, ``element_count``."""
    return _where(
        decoded, F.col("loadable"), ("response_id", "run_id", "fetched_at", "window_end", "element_count")
    )


def failures_of(decoded: DataFrame) -> DataFrame:
    """One row per response that cannot be loaded, with its ``failure_reason``."""
    return _where(decoded, ~F.col("loadable"), FAILURE_NAMES)


def decoded_batch(responses: DataFrame) -> DataFrame:
    """The decoded responses without their text, fixed by a checkpoint.

    For jobs that read the decoded batch more than once: every later plan
    reads the checkpoint instead of parsing the payloads again.
    """
    return decode_responses(responses).drop("payload", "doc").checkpoint(eager=True)


def newest_loadable(responses: DataFrame) -> Row | None:
    """The loadable response fetched last, without its payload; None if there is none.

    Responses are decoded from the newest backwards, in portions that grow, so only as
    many payloads are read as it takes.
    """
    order = ("fetched_at", "response_id")
    answered = responses.where(F.col("status_code") == OK_STATUS)
    before, portion = F.lit(True), 4
    while True:
        keys = answered.where(before).select(*order).orderBy(*[F.desc(c) for c in order]).limit(portion)
        oldest = keys.agg(F.min(F.struct(*order)).alias("key")).first()["key"]
        if oldest is None:
            return None
        # Whole times, which the scan can skip by; ties with the oldest are decided now.
        some = answered.where(before & (F.col("fetched_at") >= F.lit(oldest["fetched_at"])))
        found = loads_of(decode_responses(some)).orderBy(*[F.desc(c) for c in order]).first()
        if found is not None:
            return found
        before, portion = F.col("fetched_at") < F.lit(oldest["fetched_at"]), 8 * portion


def feed_scan(responses: DataFrame) -> DataFrame:
    """One row per response: whether it can be loaded, why not, and its declared count."""
    return decode_responses(responses).select(*SCAN_NAMES)


def listed_objects(decoded: DataFrame, *also: str) -> DataFrame:
    """One row per object entry of each date key of each loadable response.

    Keeps ``response_id``, ``run_id``, ``fetched_at``, the date key as
    ``feed_date``, the entry's position in its date list as ``entry_pos`` and
    the object itself as ``obj``, and the columns ``also``.  An empty day gives
    no rows; an object listed twice gives two.
    """
    days = decoded.select(
        "response_id",
        "run_id",
        "fetched_at",
        *also,
        F.explode(F.when(F.col("loadable"), F.col("days"))).alias("feed_date", "objects"),
    )
    return days.select(
        "response_id",
        "run_id",
        "fetched_at",
        "feed_date",
        *also,
        F.posexplode(F.col("objects")).alias("entry_pos", "obj"),
    )


def listed_entries(responses: DataFrame) -> DataFrame:
    """Every entry of every date's list of each readable response, with ``fault`` where it cannot be loaded.

    A response is read if its status is 200 and its JSON complete, with an object of
    dates; its count and its other entries play no part.  A date whose value is no list
    gives that value as its one entry.  A response that cannot be read gives one row without
    a date, with the reason as its ``fault``, so that one pass over the payloads tells both.
    """
    about = [name for name in FAILURE_NAMES if name != "failure_reason"]
    doc = F.when(F.col("status_code") == OK_STATUS, F.try_parse_json("payload"))
    read = responses.withColumn("doc", doc).withColumn("days", F.try_variant_get("doc", "$.near_earth_objects", "map<string,variant>"))
    unread = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != OK_STATUS), HTTP_STATUS)
        .when(F.col("doc").isNull(), MALFORMED_JSON)
        .when(F.col("days").isNull(), MISSING_FIELD)
    )
    days = read.select(*about, unread.alias("unread"), F.explode_outer("days").alias("feed_date", "listed"))
    # An object without dates gives neither entries nor a reason.
    days = days.where("feed_date is not null or unread is not null")
    entries = F.coalesce(F.try_variant_get("listed", "$", "array<variant>"), F.array("listed"))
    objects = days.select(*about, "unread", "feed_date", F.posexplode(entries).alias("entry_pos", "obj"))
    return objects.withColumn("fault", F.coalesce("unread", entry_fault(F.col("obj")))).drop("unread")


def unread_responses(entries: DataFrame) -> DataFrame:
    """The responses among :func:`listed_entries` that could not be read at all, with the reason."""
    return entries.where("feed_date is null").withColumnRenamed("fault", "failure_reason").select(*FAILURE_NAMES)


def placed_objects(responses: DataFrame) -> DataFrame:
    """The listed objects with ``place``, which sorts those of one response as its text lists them."""
    decoded = decode_responses(responses).withColumn("day_order", _day_order())
    place = F.struct(F.array_position("day_order", F.col("feed_date")).alias("day"), F.col("entry_pos").alias("entry"))
    return listed_objects(decoded, "day_order").withColumn("place", place).drop("day_order")


def object_columns(objects: DataFrame, stamp: datetime | None, *also: str) -> DataFrame:
    """Raw columns of each listed object, keeping the provenance columns and those in ``also``.

    Without a ``stamp`` each row is stamped with the time its response was fetched.

    Each object and its first approach are cast to their declared schemas.  The approach is
    element 0 of ``close_approach_data``; later approaches are ignored, and a
    null or empty list means none.  Velocity and distance are 0.0 when the
    approach, its parent object or the field is absent.
    """
    typed = objects.withColumn("o", F.try_variant_get(F.col("obj"), "$", f"struct<{FEED_OBJECT_DDL}>"))
    typed = typed.withColumn("approach", F.try_variant_get(_first_approach(F.col("obj")), "$", f"struct<{FEED_APPROACH_DDL}>"))
    o, approach = F.col("o"), F.col("approach")
    km = o["estimated_diameter"]["kilometers"]
    return typed.select(
        "response_id",
        "run_id",
        "fetched_at",
        "feed_date",
        "entry_pos",
        o["id"].alias("neo_id"),
        o["name"].alias("neo_name"),
        o["nasa_jpl_url"].alias("nasa_jpl_url"),
        o["is_potentially_hazardous_asteroid"].alias("is_potentially_hazardous"),
        o["is_sentry_object"].alias("is_sentry_object"),
        o["absolute_magnitude_h"].try_cast("double").alias("abs_magnitude"),
        km["estimated_diameter_min"].try_cast("double").alias("min_diameter_km"),
        km["estimated_diameter_max"].try_cast("double").alias("max_diameter_km"),
        approach["close_approach_date"].alias("close_approach_date"),
        F.coalesce(approach["relative_velocity"]["kilometers_per_hour"].try_cast("double"), F.lit(0.0)).alias(
            "relative_velocity_kmh"
        ),
        F.coalesce(approach["miss_distance"]["kilometers"].try_cast("double"), F.lit(0.0)).alias("miss_distance_km"),
        approach["orbiting_body"].alias("orbiting_body"),
        (stamp_text(F.col("fetched_at")) if stamp is None else F.lit(format_stamp(stamp))).alias("ingested_at"),
        *also,
    )


def flatten_loadable(decoded: DataFrame, stamp: datetime | None) -> DataFrame:
    """Flattened rows with provenance (``run_id``, ``fetched_at``, ``entry_pos``) for load ordering."""
    return object_columns(listed_objects(decoded), stamp)


def feed_flatten(responses: DataFrame, stamp: datetime) -> DataFrame:
    """Raw object rows of every loadable response, stamped with ``stamp``."""
    return flatten_loadable(decode_responses(responses), stamp).select(*FLAT_NAMES)


def in_trailing_window(flat: DataFrame, as_of) -> DataFrame:
    """Flattened rows whose feed date lies from ``as_of`` minus 7 days to ``as_of``, both included."""
    day = parse_iso_date(F.col("feed_date"))
    end = F.lit(as_of).cast("date")
    return flat.filter(day.between(F.date_sub(end, 7), end))


def _day_order() -> Column:
    """Date keys of a response in the order the payload text lists them.

    VARIANT objects keep their keys sorted, so the order is read from the text
    with a map-typed JSON decode, which keeps insertion order.
    """
    return F.map_keys(
        F.from_json(F.col("payload"), "near_earth_objects map<string,string>").getField("near_earth_objects")
    )


def document_order(responses: DataFrame) -> DataFrame:
    """``response_id`` and its date keys in text order, as ``day_order``."""
    return responses.select("response_id", _day_order().alias("day_order"))


def batch_preview(responses: DataFrame, response_id: int, stamp: datetime, rows: int = 10) -> DataFrame:
    """The first ``rows`` parsed objects of one loadable response, in document order.

    Raises ValueError if the response is missing or cannot be loaded.
    """
    one = responses.filter(F.col("response_id") == F.lit(response_id))
    decoded = decode_responses(one)
    found = decoded.select("loadable").limit(1).collect()
    if not found or not found[0]["loadable"]:
        raise ValueError(f"response {response_id} is not a loadable feed response")
    flat = flatten_loadable(decoded, stamp)
    ordered = flat.join(document_order(one), "response_id").withColumn(
        "day_pos", F.array_position(F.col("day_order"), F.col("feed_date"))
    )
    top = ordered.orderBy("day_pos", "entry_pos").limit(rows)
    # At most ``rows`` rows reach this window.
    position = F.row_number().over(Window.orderBy("day_pos", "entry_pos")).cast("int")
    return top.select(
        position.alias("position"),
        "neo_name",
        "is_potentially_hazardous",
        "miss_distance_km",
        "relative_velocity_kmh",
    )
