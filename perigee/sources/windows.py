"""Request windows: each run's requested date range, resolved and split.

The feed serves at most eight dates (start and start + 7 days) per request.
A run names a start and an end date, either of which may be missing: the end
defaults to the date the run started, the start to seven days before that
date (even when the end is given).  Dates must be exact ``YYYY-MM-DD`` text;
anything else, or a start after the end, makes the run invalid and it gives
no windows.  A valid range is cut into consecutive windows of eight dates from
the start, the last one ending at the end.

Everything is a per-row expression plus one generator, so the plan is a
single narrow stage over the runs table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dates per request window, both bounds included.
WINDOW_DATES = 8
# Days the default start lies before the run's date.
DEFAULT_LOOKBACK_DAYS = 7

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

WINDOW_NAMES: tuple[str, ...] = ("run_id", "window_no", "window_start", "window_end")


def parse_iso_date(text: Column) -> Column:
    """Exact ``YYYY-MM-DD`` text as a date; NULL for anything else (blanks included)."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def resolve_range(runs: DataFrame) -> DataFrame:
    """Adds ``range_start``, ``range_end`` and ``valid`` to each run."""
    today = F.to_date(F.col("as_of"))
    start = F.when(F.col("start_date").isNull(), F.date_sub(today, DEFAULT_LOOKBACK_DAYS)).otherwise(
        parse_iso_date(F.col("start_date"))
    )
    end = F.when(F.col("end_date").isNull(), today).otherwise(parse_iso_date(F.col("end_date")))
    resolved = runs.withColumns({"range_start": start, "range_end": end})
    valid = (
        F.col("range_start").isNotNull()
        & F.col("range_end").isNotNull()
        & (F.col("range_start") <= F.col("range_end"))
    )
    return resolved.withColumn("valid", F.coalesce(valid, F.lit(False)))


def request_windows(runs: DataFrame) -> DataFrame:
    """One row per request window of each valid run: run_id, window_no, window_start, window_end."""
    resolved = resolve_range(runs).filter(F.col("valid"))
    count = F.floor(F.datediff(F.col("range_end"), F.col("range_start")) / WINDOW_DATES).cast("int") + 1
    numbered = resolved.select(
        "run_id",
        "range_start",
        "range_end",
        F.explode(F.sequence(F.lit(1), count)).alias("window_no"),
    )
    window_start = F.date_add(F.col("range_start"), (F.col("window_no") - 1) * WINDOW_DATES)
    window_end = F.least(F.date_add(window_start, WINDOW_DATES - 1), F.col("range_end"))
    return numbered.select(
        "run_id",
        F.col("window_no").cast("int").alias("window_no"),
        window_start.alias("window_start"),
        window_end.alias("window_end"),
    )


def windows_over(dates: DataFrame) -> DataFrame:
    """Request windows that cover exactly the distinct ``feed_date`` values: window_start, window_end.

    The unpartitioned window sees one narrow row per calendar date.
    """
    island = F.date_sub("feed_date", F.row_number().over(Window.orderBy("feed_date")))
    islands = dates.select("feed_date", island.alias("island")).groupBy("island").agg(
        F.min("feed_date").alias("first"), F.max("feed_date").alias("last")
    )
    starts = F.sequence("first", "last", F.expr(f"interval {WINDOW_DATES} days"))
    return islands.select("last", F.explode(starts).alias("window_start")).select(
        "window_start", F.least(F.date_add("window_start", WINDOW_DATES - 1), F.col("last")).alias("window_end")
    )


# Reference SQL (DuckDB dialect) over a view named ``feed_runs``: the request
# windows of every valid run.
REQUEST_WINDOWS_SQL = """
WITH resolved AS (
  SELECT run_id,
         CASE WHEN start_date IS NULL THEN CAST(as_of AS DATE) - 7
              WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS range_start,
         CASE WHEN end_date IS NULL THEN CAST(as_of AS DATE)
              WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS range_end
  FROM feed_runs
),
valid AS (
  SELECT * FROM resolved
  WHERE range_start IS NOT NULL AND range_end IS NOT NULL AND range_start <= range_end
),
numbered AS (
  SELECT run_id, range_start, range_end, unnest(range(0, (range_end - range_start) // 8 + 1)) AS k
  FROM valid
)
SELECT run_id, CAST(k + 1 AS INTEGER) AS window_no,
       range_start + CAST(8 * k AS INTEGER) AS window_start,
       least(range_start + CAST(8 * k + 7 AS INTEGER), range_end) AS window_end
FROM numbered
"""
