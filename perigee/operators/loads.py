"""Appending feed batches to the raw table: which rows each load keeps.

The raw table is append-only and keyed on ``neo_id`` alone; the first load
that lists a key wins and later revisions are dropped.  A NULL key is a key
like any other: it matches a stored NULL key.

Loads happen in order of ``(fetched_at, response_id)``.  Replaying them one by
one would serialise the job, so the effect of all loads is computed in one
pass:

1. each key's first load is the minimum ``(fetched_at, response_id)`` over the
   rows that list it -- a hash aggregate whose partial phase collapses a hot
   key on the map side;
2. keys already stored are removed from these first loads, one narrow row per
   key, with an anti-join against the distinct stored keys (again
   pre-aggregated, so a key stored many times is shipped once);
3. the rows of the first loads that are left are kept with a semi-join on key
   *and* load, so the join is spread over (key, response) pairs rather than
   over keys, and a key listed by every response never lands in a single task.
   Whole rows are moved for this join alone.

No step collects keys on the driver, and no side is broadcast by hint: the
stored key set grows with the table, so the join strategy is left to the
optimizer and AQE, which broadcast it only when runtime statistics show it is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOAD_ORDER: tuple[str, ...] = ("fetched_at", "response_id")


def _load_key() -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def stored_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct keys of ``batch`` that the stored raw table holds (NULL included once).

    The stored keys are first reduced to those of the batch, whose few keys
    Spark can broadcast, so a small load does not shuffle the stored table.
    """
    s, k = stored.select("neo_id").alias("s"), batch.select("neo_id").distinct().alias("k")
    return s.join(k, F.col("s.neo_id").eqNullSafe(F.col("k.neo_id")), "left_semi").distinct()


def first_loads(rows: DataFrame) -> DataFrame:
    """Each key's first load: ``neo_id``, ``fetched_at``, ``response_id``."""
    return (
        rows.groupBy("neo_id")
        .agg(F.min(_load_key()).alias("first"))
        .select("neo_id", *[F.col(f"first.{c}").alias(c) for c in LOAD_ORDER])
    )


def first_load_wins(rows: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Keep, for each key, only the rows of the first load that lists it.

    ``rows`` are flattened feed rows with ``fetched_at`` and ``response_id``.
    All rows of the key in that load stay, repeats and second dates included.
    ``firsts`` are the :func:`first_loads` of the keys to keep, by default of all.
    """
    firsts = (first_loads(rows) if firsts is None else firsts).alias("f")
    r = rows.alias("r")
    cond = [F.col("r.neo_id").eqNullSafe(F.col("f.neo_id"))] + [
        F.col(f"r.{c}") == F.col(f"f.{c}") for c in LOAD_ORDER
    ]
    return r.join(firsts, cond, "left_semi")


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is not stored yet; NULL matches a stored NULL.

    Repeats within the batch all survive; values are not compared.
    """
    keys = stored_keys(stored, batch).alias("s")
    b = batch.alias("b")
    return b.join(keys, F.col("b.neo_id").eqNullSafe(F.col("s.neo_id")), "left_anti")


def known_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose key is already stored; with :func:`new_rows` they make the whole batch."""
    keys = stored_keys(stored, batch).alias("s")
    b = batch.alias("b")
    return b.join(keys, F.col("b.neo_id").eqNullSafe(F.col("s.neo_id")), "left_semi")


def appended_rows(flat: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that loading every response of ``flat`` in load order appends to ``stored``.

    Equal to loading the responses one at a time: a key's rows are appended
    by its first load unless the key was stored before any load.
    """
    return first_load_wins(flat, new_rows(first_loads(flat), stored))


def load_counts(loads: DataFrame, flat: DataFrame, appended: DataFrame) -> DataFrame:
    """Declared, parsed and inserted object counts per load.

    ``loads`` has one row per loadable response with ``response_id`` and
    ``element_count``; ``flat`` its flattened rows; ``appended`` the rows the
    loads inserted.  The three numbers are reported, never compared.
    """
    parsed = flat.groupBy("response_id").agg(F.count(F.lit(1)).alias("parsed"))
    inserted = appended.groupBy("response_id").agg(F.count(F.lit(1)).alias("inserted"))
    return (
        loads.select("response_id", F.col("element_count").alias("declared"))
        .join(parsed, "response_id", "left")
        .join(inserted, "response_id", "left")
        .select(
            "response_id",
            F.col("declared").cast("bigint").alias("declared"),
            F.coalesce(F.col("parsed"), F.lit(0)).cast("bigint").alias("parsed"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
        )
    )


def run_history(runs: DataFrame, responses_scanned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per requested run: whether it loaded, and the objects it parsed and inserted.

    ``responses_scanned`` has ``response_id``, ``run_id`` and ``loadable``;
    ``counts`` is :func:`load_counts`.  Runs with no loadable response have
    ``loaded`` false and both counts 0.
    """
    per_run = (
        responses_scanned.filter(F.col("loadable"))
        .select("response_id", "run_id")
        .join(counts, "response_id")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("parsed").alias("parsed"),
            F.sum("inserted").alias("inserted"),
        )
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("loads") > 0, F.lit(False)).alias("loaded"),
        F.coalesce(F.col("parsed"), F.lit(0)).cast("bigint").alias("parsed"),
        F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"),
    )


# Measures compared between a key's first load and its later listings.
REVISED_MEASURES: tuple[str, ...] = (
    "is_potentially_hazardous",
    "abs_magnitude",
    "min_diameter_km",
    "max_diameter_km",
    "close_approach_date",
    "relative_velocity_kmh",
    "miss_distance_km",
)


def revised_objects(rows: DataFrame) -> DataFrame:
    """Keys whose later listings carry measures their first load did not.

    ``rows`` are flattened feed rows with ``fetched_at`` and ``response_id``.
    A later listing is a revision when its measures (compared NULL-safely)
    match none of the key's rows in its first load.  One row per key with at
    least one revision: the first load, how many later listings there were,
    how many of them were revisions, and the last revising response.  These
    are the corrections an append-only, first-load-wins table never stores.

    The first-load measure sets are small per key (one load's listings), and
    the join to later listings is on the key, so a key listed by every
    response contributes one row per response, never a pairing of listings.
    """
    measures = F.struct(*[F.col(c) for c in REVISED_MEASURES])
    firsts = first_loads(rows)
    r = rows.alias("r")
    f = firsts.alias("f")
    key = F.col("r.neo_id").eqNullSafe(F.col("f.neo_id"))
    first_rows = r.join(f, [key] + [F.col(f"r.{c}") == F.col(f"f.{c}") for c in LOAD_ORDER], "left_semi")
    first_sets = first_rows.groupBy("neo_id").agg(F.collect_set(measures).alias("first_measures"))
    later = r.join(f, key & ~((F.col("r.fetched_at") == F.col("f.fetched_at"))
                              & (F.col("r.response_id") == F.col("f.response_id"))), "inner").select(
        F.col("r.neo_id").alias("neo_id"),
        F.col("f.response_id").alias("first_response_id"),
        F.col("r.response_id").alias("response_id"),
        F.col("r.fetched_at").alias("fetched_at"),
        *[F.col(f"r.{c}").alias(c) for c in REVISED_MEASURES],
    )
    compared = later.alias("l").join(
        first_sets.alias("s"), F.col("l.neo_id").eqNullSafe(F.col("s.neo_id")), "inner"
    ).select(
        "l.neo_id",
        "l.first_response_id",
        "l.response_id",
        "l.fetched_at",
        (~F.exists(F.col("s.first_measures"), lambda m: _same_measures(m, measures))).alias("revised"),
    )
    return (
        compared.groupBy("neo_id", "first_response_id")
        .agg(
            F.count(F.lit(1)).alias("later_listings"),
            F.count_if("revised").alias("revisions"),
            F.max_by(F.when(F.col("revised"), F.col("response_id")),
                     F.when(F.col("revised"), F.struct("fetched_at", "response_id"))).alias("last_revision_response_id"),
        )
        .filter(F.col("revisions") > 0)
        .select(
            "neo_id",
            "first_response_id",
            F.col("later_listings").cast("bigint").alias("later_listings"),
            F.col("revisions").cast("bigint").alias("revisions"),
            "last_revision_response_id",
        )
    )


def _same_measures(a: Column, b: Column) -> Column:
    same = F.lit(True)
    for c in REVISED_MEASURES:
        same = same & a[c].eqNullSafe(b[c])
    return same
