"""Jobs over one folder of tables, each a function of ``(spark, folder)``.

A folder holds the three inputs as Parquet: ``feed_runs``, ``feed_responses``
(saved feed responses) and ``neo_raw`` (the stored raw table as earlier loads
left it).  Every function here reads those tables and returns a DataFrame.

Jobs that write (ingest, transform, publish) never touch the input folder:
they work in a fresh folder under the session's checkpoint directory
(``spark.checkpoint.dir``, which on a cluster names shared storage), where the
raw table is layered over ``neo_raw`` so the given rows are read in place and
only new rows are written.

Parameters a caller does not give are chosen from the data, the way a
scheduled run would see it: the latest run with a loadable response, that
run's latest loadable response, and the last date that response covers.
Choosing them decodes the newest responses only, as many as it takes to find a loadable one.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.operators import facts as fx
from perigee.operators import history, loads
from perigee.operators import quality as qc
from perigee.plans import jobs
from perigee.schemas import FEED_RESPONSES_DDL, FEED_RUNS_DDL, FLAT_NAMES, RAW_NAMES, raw_schema
from perigee.sources import feed, windows
from perigee.sources.raw_table import RawTable

# Load stamp used when a caller gives none, so that repeated runs agree.
DEFAULT_STAMP = datetime(2026, 1, 1, 0, 0, 0)


# ---------------------------------------------------------------- inputs


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_RUNS_DDL).parquet(table_path(folder, "feed_runs"))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FEED_RESPONSES_DDL).parquet(table_path(folder, "feed_responses"))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(raw_schema()).parquet(table_path(folder, "neo_raw"))


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``) to shared storage.
    Only a local-mode session without one gets a fresh temporary folder, since
    there every task runs on this machine.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs that write keep their tables there"
        )
    base = tempfile.mkdtemp(prefix="perigee-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder for one job's tables under the session's checkpoint directory."""
    return f"{checkpoint_base(spark).rstrip('/')}/perigee-{label}-{uuid.uuid4().hex}"


def raw_over(spark: SparkSession, folder: str, root: str) -> RawTable:
    """A raw table in ``root`` that starts as the folder's ``neo_raw``."""
    return RawTable(spark, f"{root}/raw_neo", snapshots=(table_path(folder, "neo_raw"),))


# ---------------------------------------------------------------- parameters


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's responses decoded once and checkpointed, for jobs that read them twice."""
    checkpoint_base(spark)
    return feed.decoded_batch(read_responses(spark, folder))


def _newest(responses: DataFrame, column: str):
    newest = feed.newest_loadable(responses)
    if newest is None or newest[column] is None:
        raise jobs.NothingToLoad("no loadable feed response")
    return newest[column]


def latest_loaded_run(spark: SparkSession, folder: str) -> int:
    """The run whose loadable response was fetched last."""
    return int(_newest(read_responses(spark, folder), "run_id"))


def latest_loadable_response(spark: SparkSession, folder: str) -> int:
    """The loadable response fetched last."""
    return int(_newest(read_responses(spark, folder), "response_id"))


def latest_window_end(spark: SparkSession, folder: str) -> date:
    """The last date the latest loadable response covers."""
    return _newest(read_responses(spark, folder), "window_end")


# ---------------------------------------------------------------- facts over neo_raw


def derived_measures(spark: SparkSession, folder: str) -> DataFrame:
    return fx.derived_measures(read_raw(spark, folder))


def size_category(spark: SparkSession, folder: str) -> DataFrame:
    return fx.size_classes(read_raw(spark, folder))


def proximity_category(spark: SparkSession, folder: str) -> DataFrame:
    return fx.proximity_classes(read_raw(spark, folder))


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return fx.fact_table(read_raw(spark, folder))


def hazardous_objects(spark: SparkSession, folder: str) -> DataFrame:
    return fx.hazardous_objects(fx.fact_table(read_raw(spark, folder)))


def hazard_summary(spark: SparkSession, folder: str) -> DataFrame:
    return fx.ordered_summary(fx.hazard_summary(fx.fact_table(read_raw(spark, folder))))


def hazard_summary_order(spark: SparkSession, folder: str) -> DataFrame:
    return fx.summary_positions(fx.hazard_summary(fx.fact_table(read_raw(spark, folder))))


def object_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fx.object_counts(read_raw(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four checks as a DataFrame; use :func:`validated_quality_report` to also enforce them."""
    return qc.quality_report(fx.fact_table(read_raw(spark, folder)))


def validated_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four checks; raises DataValidationError if any fails."""
    report = quality_report(spark, folder)
    qc.enforce([r.asDict() for r in report.collect()])
    return report


def gated_publish(
    spark: SparkSession, folder: str, root: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Check the facts of ``neo_raw``; publish facts and summary only if all checks pass.

    Returns the four-row report the decision was taken on.  When a check
    fails nothing is written, and with ``raise_on_failure=True``
    DataValidationError is raised.
    """
    ws = jobs.Workspace(root or work_folder(spark, "publish"))
    report = jobs.gated_publish(spark, read_raw(spark, folder), ws, raise_on_failure)
    return spark.createDataFrame(report, qc.REPORT_DDL)


# ---------------------------------------------------------------- feed


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_scan(read_responses(spark, folder))


def failed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved response that no load can take, with the reason, as ingest logs them."""
    return feed.failures_of(feed.decode_responses(read_responses(spark, folder)))


def feed_flatten(spark: SparkSession, folder: str, stamp: datetime = DEFAULT_STAMP) -> DataFrame:
    return feed.feed_flatten(read_responses(spark, folder), stamp)


def request_windows(spark: SparkSession, folder: str) -> DataFrame:
    return windows.request_windows(read_runs(spark, folder))


def trailing_window(
    spark: SparkSession, folder: str, as_of: date | None = None, stamp: datetime = DEFAULT_STAMP
) -> DataFrame:
    if as_of is None:
        as_of = latest_window_end(spark, folder)
    return feed.in_trailing_window(feed.feed_flatten(read_responses(spark, folder), stamp), as_of)


def batch_preview(
    spark: SparkSession, folder: str, response_id: int | None = None, stamp: datetime = DEFAULT_STAMP
) -> DataFrame:
    if response_id is None:
        response_id = latest_loadable_response(spark, folder)
    return feed.batch_preview(read_responses(spark, folder), response_id, stamp)


def first_load_wins(spark: SparkSession, folder: str, stamp: datetime = DEFAULT_STAMP) -> DataFrame:
    flat = feed.flatten_loadable(decoded(spark, folder), stamp)
    return loads.first_load_wins(flat).select(*FLAT_NAMES)


def revised_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose later responses revised the measures of their first load (dropped on load)."""
    flat = feed.flatten_loadable(decoded(spark, folder), DEFAULT_STAMP)
    return loads.revised_objects(flat)


def _all_loads(spark: SparkSession, folder: str, stamp: datetime):
    batch = decoded(spark, folder)
    flat = feed.flatten_loadable(batch, stamp)
    appended = loads.appended_rows(flat, read_raw(spark, folder))
    return batch, flat, appended, feed.loads_of(batch)


def load_counts(spark: SparkSession, folder: str, stamp: datetime = DEFAULT_STAMP) -> DataFrame:
    """Declared, parsed and inserted counts of every load, computed without writing."""
    _, flat, appended, loadable = _all_loads(spark, folder, stamp)
    return loads.load_counts(loadable, flat, appended)


def run_history(spark: SparkSession, folder: str, stamp: datetime = DEFAULT_STAMP) -> DataFrame:
    _, flat, appended, loadable = _all_loads(spark, folder, stamp)
    counts = loads.load_counts(loadable, flat, appended)
    scanned = loadable.select("response_id", "run_id", F.lit(True).alias("loadable"))
    return loads.run_history(read_runs(spark, folder), scanned, counts)


def run_batch(
    spark: SparkSession, folder: str, run_id: int | None, stamp: datetime
) -> DataFrame:
    """Flattened rows of one run's loadable responses, taken together; by default the latest run's."""
    if run_id is None:
        run_id = latest_loaded_run(spark, folder)
    mine = jobs.run_responses(read_responses(spark, folder), run_id)
    return feed.feed_flatten(mine, stamp)


def new_objects(
    spark: SparkSession, folder: str, run_id: int | None = None, stamp: datetime = DEFAULT_STAMP
) -> DataFrame:
    batch = run_batch(spark, folder, run_id, stamp)
    return loads.new_rows(batch, read_raw(spark, folder)).select(*FLAT_NAMES)


def known_objects(
    spark: SparkSession, folder: str, run_id: int | None = None, stamp: datetime = DEFAULT_STAMP
) -> DataFrame:
    batch = run_batch(spark, folder, run_id, stamp)
    return loads.known_rows(batch, read_raw(spark, folder)).select(*FLAT_NAMES)


def object_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every object over all saved responses."""
    return history.object_versions(read_responses(spark, folder))


def validation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Object totals and check violations of the stored table after every load."""
    return history.validation_history(decoded(spark, folder), read_raw(spark, folder))


def approach_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches, objects and the closest approach of every month in the stored table."""
    return history.approach_calendar(read_raw(spark, folder))


# ---------------------------------------------------------------- jobs that write


def approach_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every listed approach once, with its newest measures; unusable ones are written with their reason."""
    root = root or work_folder(spark, "approaches")
    approaches = history.listed_approaches(read_responses(spark, folder))
    history.unusable_approaches(approaches).write.mode("overwrite").parquet(f"{root}/unusable_approaches")
    return history.approach_facts(approaches)


def feed_coverage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """How often each date was requested and loaded; windows over the missing dates are written beside it."""
    root = root or work_folder(spark, "coverage")
    requested = windows.request_windows(read_runs(spark, folder))
    history.feed_coverage(requested, read_responses(spark, folder)).write.mode("overwrite").parquet(f"{root}/feed_coverage")
    coverage = spark.read.parquet(f"{root}/feed_coverage")
    windows.windows_over(coverage.where("responses = 0")).write.mode("overwrite").parquet(f"{root}/missing_windows")
    return coverage


def store_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The stored raw table with one sound row per object; all other rows go to quarantine."""
    return jobs.repair(spark, read_raw(spark, folder), jobs.Workspace(root or work_folder(spark, "repair")))


def saved_answers(responses: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each request window, the newest loadable saved response with exactly its bounds."""
    mine = responses.join(wanted.select("window_start", "window_end"), ["window_start", "window_end"], "left_semi")
    newest = feed.loads_of(feed.decode_responses(mine)).groupBy("window_end").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id")
    )
    return mine.join(newest, "response_id", "left_semi").select(*responses.columns)


def date_range_run(
    spark: SparkSession,
    folder: str,
    start_date: str | None = None,
    end_date: str | None = None,
    as_of: datetime | None = None,
    stamp: datetime = DEFAULT_STAMP,
    root: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """From optional dates to finished tables, answered from the saved responses; returns the facts.

    Without ``as_of``, the job runs as on the last day of the newest loaded window of
    full length.
    """
    responses = read_responses(spark, folder)
    if as_of is None:
        full = responses.where(F.datediff("window_end", "window_start") == windows.WINDOW_DATES - 1)
        last = _newest(full, "window_end")
        as_of = datetime(last.year, last.month, last.day)
    root = root or work_folder(spark, "range")
    ws = jobs.Workspace(root)
    jobs.date_range_run(
        spark, lambda wanted: saved_answers(responses, wanted), raw_over(spark, folder, root), ws, stamp, as_of,
        start_date, end_date, raise_on_failure,
    )
    return spark.read.parquet(ws.facts)


def ingest_job(
    spark: SparkSession, folder: str, stamp: datetime | None = DEFAULT_STAMP, root: str | None = None
) -> DataFrame:
    """Load every saved response into a raw table that starts as ``neo_raw``; returns the appended rows."""
    root = root or work_folder(spark, "ingest")
    result = jobs.ingest(spark, read_responses(spark, folder), raw_over(spark, folder, root), stamp, jobs.Workspace(root))
    return result.appended


def salvage_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every readable object of all saved responses over ``neo_raw``; returns the appended rows."""
    root = root or work_folder(spark, "salvage")
    return jobs.salvage(spark, read_responses(spark, folder), raw_over(spark, folder, root), jobs.Workspace(root))


def single_window_ingest(
    spark: SparkSession,
    folder: str,
    response_id: int | None = None,
    stamp: datetime = DEFAULT_STAMP,
    root: str | None = None,
) -> DataFrame:
    if response_id is None:
        response_id = latest_loadable_response(spark, folder)
    root = root or work_folder(spark, "single")
    raw = raw_over(spark, folder, root)
    return jobs.single_window_ingest(spark, read_responses(spark, folder), response_id, raw, stamp).appended


def transform_job(
    spark: SparkSession, folder: str, root: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """Rebuild facts and summary from ``neo_raw``; returns the summary as written.

    The given tables fail the checks (they hold repeated keys), so by default
    the failure is logged and the written summary still returned; pass
    ``raise_on_failure=True`` to get the validation error.
    """
    ws = jobs.Workspace(root or work_folder(spark, "transform"))
    return jobs.transform(spark, read_raw(spark, folder), ws, raise_on_failure).summary


def full_run(
    spark: SparkSession,
    folder: str,
    run_id: int | None = None,
    stamp: datetime = DEFAULT_STAMP,
    root: str | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """One run's responses loaded over ``neo_raw``, then rebuilt; returns the summary as written."""
    if run_id is None:
        run_id = latest_loaded_run(spark, folder)
    root = root or work_folder(spark, "run")
    raw = raw_over(spark, folder, root)
    result = jobs.full_run(
        spark, read_responses(spark, folder), run_id, raw, jobs.Workspace(root), stamp, raise_on_failure
    )
    return result.summary


def idempotent_append(
    spark: SparkSession,
    folder: str,
    run_id: int | None = None,
    stamp: datetime = DEFAULT_STAMP,
    root: str | None = None,
) -> DataFrame:
    """Load one run's batch twice into a raw table that starts as ``neo_raw``; returns the stored table."""
    if run_id is None:
        run_id = latest_loaded_run(spark, folder)
    root = root or work_folder(spark, "twice")
    raw = raw_over(spark, folder, root)
    raw.create_if_absent()
    for _ in range(2):
        batch = run_batch(spark, folder, run_id, stamp)
        raw.append(loads.new_rows(batch, raw.read()).select(*RAW_NAMES))
    return raw.read()


def work_database() -> str:
    """A new name for the database of one job's tables."""
    return f"perigee_{uuid.uuid4().hex}"


def release_refresh(
    spark: SparkSession, folder: str, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Publish ``neo_raw`` by name, then again with all saved responses loaded; returns what changed per group."""
    ws = jobs.NamedWorkspace(root or work_folder(spark, "release"), database or work_database())
    raw = ws.raw_table(spark, snapshots=(table_path(folder, "neo_raw"),))
    return jobs.release(spark, read_responses(spark, folder), raw, ws)


def undo_run(
    spark: SparkSession, folder: str, run_id: int | None = None, root: str | None = None, database: str | None = None
) -> DataFrame:
    """Load every saved response over ``neo_raw``, then take one run back; returns the whole raw table."""
    responses = read_responses(spark, folder)
    if run_id is None:
        run_id = latest_loaded_run(spark, folder)
    ws = jobs.NamedWorkspace(root or work_folder(spark, "undo"), database or work_database())
    raw = ws.raw_table(spark, snapshots=(table_path(folder, "neo_raw"),))
    jobs.ingest(spark, responses, raw, None, ws)
    return jobs.undo_run(spark, responses, raw, run_id, ws)


def refreshed_facts(
    spark: SparkSession, folder: str, stamp: datetime = DEFAULT_STAMP, root: str | None = None
) -> DataFrame:
    """Facts rebuilt (and written) after loading every saved response over ``neo_raw``."""
    root = root or work_folder(spark, "refresh")
    ws = jobs.Workspace(root)
    raw = raw_over(spark, folder, root)
    jobs.ingest(spark, read_responses(spark, folder), raw, stamp, ws)
    fx.fact_table(raw.read()).write.mode("overwrite").parquet(ws.facts)
    return spark.read.parquet(ws.facts)
