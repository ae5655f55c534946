"""End-to-end jobs: ingest saved responses, rebuild the derived tables, validate.

Each job is a handful of Spark plans glued by a few scalar results (row
counts, the four check totals).  Paths and the load stamp are arguments; a
``Workspace`` names where a job's tables live.

* ``ingest``: decode, flatten, keep each key's first load, drop stored keys,
  append.  Per-load counts and the failed responses are written as tables
  beside the raw table, and their totals logged.
* ``salvage``: load readable objects one by one, whatever else their response holds.
* ``transform``: overwrite the fact table, overwrite the ordered summary,
  then one shared aggregate gives the logged counts and the four checks;
  a failed check raises after both tables are published.
* ``gated_publish``: the checks first; the tables are written only if all pass.
* ``full_run``: one run's responses through ``ingest``, then ``transform``.
* ``date_range_run``: from optional dates to finished tables, fetch included.
* ``release``: load, publish anew and report what changed.
* ``undo_run``: take back one run and let others supply its objects.
* ``repair``: one sound row per object, everything else in quarantine.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perigee.operators import facts as fx
from perigee.operators import history, loads
from perigee.operators import quality as qc
from perigee.schemas import FEED_RUNS_DDL, FLAT_NAMES, RAW_NAMES, raw_schema
from perigee.sources import feed, live_feed, windows
from perigee.sources.key_table import KeyTable
from perigee.sources.named_tables import NamedTable, exists
from perigee.sources.raw_table import RawTable

log = logging.getLogger("perigee")


@dataclass(frozen=True)
class Workspace:
    """Folders of one deployment's tables."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_neo"

    @property
    def facts(self) -> str:
        return f"{self.root}/fct_neo"

    @property
    def summary(self) -> str:
        return f"{self.root}/dim_hazard_summary"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_counts"

    @property
    def failed_loads(self) -> str:
        return f"{self.root}/failed_loads"

    @property
    def appended(self) -> str:
        return f"{self.root}/appended_rows"

    @property
    def undone_runs(self) -> str:
        return f"{self.root}/undone_runs"

    @property
    def removed(self) -> str:
        return f"{self.root}/removed_rows"

    @property
    def set_aside(self) -> str:
        return f"{self.root}/set_aside"

    @property
    def repaired(self) -> str:
        return f"{self.root}/raw_neo_repaired"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality_report"

    def publish(self, folder: str, rows: DataFrame) -> DataFrame:
        """Replace the table in ``folder``; returns it as written."""
        rows.write.mode("overwrite").parquet(folder)
        return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@dataclass(frozen=True)
class NamedWorkspace(Workspace):
    """Tables that readers query by name, such as ``database.fct_neo``.

    Each is replaced in one step and stays readable if a job dies.
    """

    database: str

    def table(self, spark: SparkSession, folder: str) -> NamedTable:
        return NamedTable(spark, f"{self.database}.{folder.rsplit('/', 1)[-1]}", folder)

    def _create_database(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/database'")

    def raw_table(self, spark: SparkSession, snapshots: tuple[str, ...] = ()) -> RawTable:
        """The raw table by its name, created if absent; ``snapshots`` are read beneath it."""
        self._create_database(spark)
        named = self.table(spark, self.raw)
        named.create_if_absent(raw_schema())
        return RawTable(spark, named.location(), snapshots, named)

    def publish(self, folder: str, rows: DataFrame) -> DataFrame:
        self._create_database(rows.sparkSession)
        return self.table(rows.sparkSession, folder).replace(rows)


@dataclass
class IngestResult:
    appended: DataFrame  # the appended rows, raw columns, fixed by a checkpoint
    inserted: int
    load_counts: DataFrame  # response_id, declared, parsed, inserted
    listed: DataFrame  # the appended rows with the response and date that listed them


@dataclass
class TransformResult:
    summary: DataFrame  # the summary as written
    total_objects: int
    hazardous_objects: int
    report: list[dict]


class NothingToLoad(RuntimeError):
    """Raised when a job is given no loadable response."""


def keep(rows: DataFrame, folder: str, load: int | None) -> None:
    """Keep what one load reports in a folder of its own, which a repetition of the load replaces."""
    name = uuid.uuid4().hex if load is None else f"batch-{load}"
    rows.write.mode("overwrite").parquet(f"{folder}/load={name}")


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    raw: RawTable,
    stamp: datetime | None,
    ws: Workspace | None = None,
    load: int | None = None,
    by_date: bool = False,
) -> IngestResult:
    """Load saved responses into the raw table, appending only keys not seen before.

    Loads run in ``(fetched_at, response_id)`` order; a response that cannot
    be loaded appends nothing and does not stop the others.  Without a ``stamp``
    each row gets the time its response was fetched.

    A job that may be repeated after a stop gives its ``load`` id.  It then ends with the
    same rows and the same logs, wherever it stopped, and reads only the stored keys
    that share a bucket with its own.

    With ``by_date`` every feed date is a load, in the order of dates, whichever response
    lists it.
    """
    raw.create_if_absent()
    if ws is not None:
        responses = without_undone(spark, responses, ws)
    # Parse every payload once: rows, counts and failures all come from this checkpoint.
    decoded = feed.decoded_batch(responses)
    flat = feed.flatten_loadable(decoded, stamp)
    if by_date:
        flat = flat.withColumn("fetched_at", windows.parse_iso_date(F.col("feed_date")).cast("timestamp_ntz"))
    # Choosing and counting rows reads them several times, so their columns are taken from the JSON values once.
    flat = flat.checkpoint(eager=True)
    stored = raw.read() if load is None else KeyTable(raw).stored(flat, load)
    fixed, n = raw.append(loads.appended_rows(flat, stored), load)
    # One row per load: fixed once, then written and returned.  The totals are taken on the way.
    totals = Observation()
    counts = loads.load_counts(feed.loads_of(decoded), flat, fixed).observe(
        totals, F.count(F.lit(1)).alias("loads"), F.sum("declared").alias("declared"), F.sum("parsed").alias("parsed")
    ).checkpoint(eager=True)
    if ws is not None:
        keep(counts, ws.load_log, load)
        keep(feed.failures_of(decoded), ws.failed_loads, load)
    found = totals.get
    log.info(
        "Loaded %s responses: %s declared, %s parsed, %s inserted", found.get("loads"), found.get("declared"), found.get("parsed"), n
    )
    return IngestResult(fixed.select(*RAW_NAMES), n, counts, fixed.select(*FLAT_NAMES))


def salvage(spark: SparkSession, responses: DataFrame, raw: RawTable, ws: Workspace) -> DataFrame:
    """Load every readable object of every readable response; returns the appended rows.

    One bad value costs one object.  Entries set aside and responses that could not be
    read at all are written with their reason.  An object whose first listing is
    unreadable comes from its next readable one.
    """
    # The later steps read the typed columns; only entries set aside keep their JSON.
    listed = feed.listed_entries(responses).withColumn("entry", F.when(F.col("fault").isNotNull(), F.to_json("obj")))
    also = ("fault", "entry", "window_start", "window_end", "status_code")
    entries = feed.object_columns(listed, None, *also).checkpoint(eager=True)
    readable = entries.where("fault is null").drop(*also)
    fixed, n = raw.append(loads.appended_rows(readable, raw.read()))
    aside = entries.where("fault is not null and feed_date is not null").select(
        "response_id", "run_id", "fetched_at", "feed_date", "entry_pos", F.col("fault").alias("reason"), "entry"
    )
    keep(aside, ws.set_aside, None)
    keep(feed.unread_responses(entries), ws.failed_loads, None)
    log.info("Salvaged %d rows", n)
    return fixed.select(*RAW_NAMES)


def single_window_ingest(
    spark: SparkSession, responses: DataFrame, response_id: int, raw: RawTable, stamp: datetime
) -> IngestResult:
    """Load one saved response, as one scheduled fetch does; fails if it cannot be loaded."""
    one = responses.filter(F.col("response_id") == F.lit(response_id))
    state = feed.feed_scan(one).select("loadable", "failure_reason").first()
    if state is None or not state["loadable"]:
        reason = "not found" if state is None else state["failure_reason"]
        raise NothingToLoad(f"response {response_id} cannot be loaded ({reason})")
    return ingest(spark, one, raw, stamp)


def transform(
    spark: SparkSession, raw_rows: DataFrame, ws: Workspace, raise_on_failure: bool = True
) -> TransformResult:
    """Rebuild facts and summary from all raw rows, log counts, then validate.

    Both tables are replaced before the checks run, so a failure leaves them
    published; rerunning the job repairs them.
    """
    facts = ws.publish(ws.facts, fx.fact_table(raw_rows))
    # At most 12 groups: one ordered file.
    summary = ws.publish(ws.summary, fx.ordered_summary(fx.hazard_summary(facts)).coalesce(1))
    counts = qc.violation_counts(facts).first()
    log.info("Total objects: %d", counts["total_objects"])
    log.info("Hazardous objects: %d", counts["hazardous_objects"])
    report = qc.report_rows(counts)
    ws.publish(ws.quality, spark.createDataFrame(report, qc.REPORT_DDL).coalesce(1))
    for row in report:
        log.log(logging.INFO if row["passed"] else logging.WARNING, "Check %d: %s", row["check_no"], row["message"])
    if raise_on_failure:
        qc.enforce(report)
    return TransformResult(
        summary,
        int(counts["total_objects"]),
        int(counts["hazardous_objects"]),
        report,
    )


def gated_publish(
    spark: SparkSession, raw_rows: DataFrame, ws: Workspace, raise_on_failure: bool = True
) -> list[dict]:
    """Check the facts first; write fact and summary tables only if every check passes.

    On failure both tables are left untouched and DataValidationError is
    raised (or, with ``raise_on_failure=False``, the failed report returned).
    """
    facts = fx.fact_table(raw_rows)
    report = qc.report_rows(qc.violation_counts(facts).first())
    for row in report:
        log.log(logging.INFO if row["passed"] else logging.WARNING, "Check %d: %s", row["check_no"], row["message"])
    if qc.failed_messages(report):
        if raise_on_failure:
            qc.enforce(report)
        log.warning("Checks failed; fact and summary tables left as they were")
        return report
    written = ws.publish(ws.facts, facts)
    ws.publish(ws.summary, fx.ordered_summary(fx.hazard_summary(written)).coalesce(1))
    return report


def run_responses(responses: DataFrame, run_id: int) -> DataFrame:
    return responses.filter(F.col("run_id") == F.lit(run_id))


def full_run(
    spark: SparkSession,
    responses: DataFrame,
    run_id: int,
    raw: RawTable,
    ws: Workspace,
    stamp: datetime,
    raise_on_failure: bool = True,
) -> TransformResult:
    """One pipeline run: load the run's responses, then rebuild, summarize and validate.

    Fails before writing anything if none of the run's responses can be
    loaded; otherwise the transform runs even when nothing was appended.
    """
    mine = run_responses(responses, run_id)
    if feed.loads_of(feed.decode_responses(mine)).isEmpty():
        raise NothingToLoad(f"run {run_id} has no loadable response")
    ingest(spark, mine, raw, stamp, ws)
    return transform(spark, raw.read(), ws, raise_on_failure)


def date_range_run(
    spark: SparkSession,
    fetch: Callable[[DataFrame], DataFrame],
    raw: RawTable,
    ws: Workspace,
    stamp: datetime,
    as_of: datetime,
    start_date: str | None = None,
    end_date: str | None = None,
    raise_on_failure: bool = True,
) -> TransformResult:
    """Fetch a date range, load it and rebuild the derived tables.

    ``fetch`` answers request windows with responses, for example
    ``live_feed.fetch_windows``.  An invalid range, or a window without a loadable
    answer, fails the job before any table changes.
    """
    run = spark.createDataFrame([(0, as_of, start_date, end_date, "manual")], FEED_RUNS_DDL)
    wanted = windows.request_windows(run)
    if wanted.isEmpty():
        raise ValueError(f"invalid date range: {start_date} to {end_date}")
    answers = live_feed.land(fetch(wanted), f"{ws.root}/landing/{uuid.uuid4().hex}")
    # The windows of one range do not overlap, so the end names the window.
    missing = wanted.join(feed.loads_of(feed.decode_responses(answers)), "window_end", "left_anti")
    first = missing.orderBy("window_start").first()
    if first is not None:
        raise NothingToLoad(f"no loadable response for {first['window_start']} to {first['window_end']}")
    # Answers load in the order of their windows, whichever came first.
    ordered = answers.withColumn("fetched_at", F.col("window_start").cast("timestamp_ntz"))
    ingest(spark, ordered, raw, stamp, ws)
    return transform(spark, raw.read(), ws, raise_on_failure)


def repair(spark: SparkSession, raw_rows: DataFrame, ws: Workspace) -> DataFrame:
    """Write a raw table that passes every check, and the rows left out with their reasons."""
    kept = ws.publish(ws.repaired, history.sound_rows(raw_rows))
    ws.publish(ws.quarantine, history.quarantined_rows(raw_rows, kept))
    qc.enforce(qc.report_rows(qc.violation_counts(fx.fact_table(kept)).first()))
    return kept


def release(spark: SparkSession, responses: DataFrame, raw: RawTable, ws: Workspace, stamp: datetime | None = None) -> DataFrame:
    """Load saved responses and publish the tables anew; returns what changed in each summary group.

    A group of the new release comes with its objects and closest approach in the old one.
    A failed check is logged once both tables are published.
    """
    before = transform(spark, raw.read(), ws, raise_on_failure=False).summary
    ingest(spark, responses, raw, stamp, ws)
    after = transform(spark, raw.read(), ws, raise_on_failure=False).summary
    return fx.summary_changes(before, after)


def without_undone(spark: SparkSession, responses: DataFrame, ws: Workspace) -> DataFrame:
    """The responses of runs that were not taken back."""
    if not exists(spark, ws.undone_runs):
        return responses
    undone = spark.read.schema("run_id bigint").parquet(ws.undone_runs)
    return responses.join(undone, "run_id", "left_anti").select(*responses.columns)


def undo_run(spark: SparkSession, responses: DataFrame, raw: RawTable, run_id: int, ws: NamedWorkspace) -> DataFrame:
    """Take back what one run brought into the raw table, a table by name; returns the whole table.

    Its rows go to a table of their own.  Objects that are then no longer stored come from the
    first load of another run that lists them.  Later loads skip the run's responses.
    Rows are told apart by key and stamp, so the loads must have been stamped with the time of
    their fetch.  Doing it again changes nothing.
    """
    flat = feed.flatten_loadable(feed.decoded_batch(without_undone(spark, responses, ws)), None)
    its = F.col("run_id").eqNullSafe(F.lit(run_id))
    brought = loads.first_load_wins(flat).where(its).select("neo_id", "ingested_at").distinct().alias("b")
    stored = raw.appended().alias("s")
    match = F.col("s.neo_id").eqNullSafe(F.col("b.neo_id")) & (F.col("s.ingested_at") == F.col("b.ingested_at"))
    removed = stored.join(brought, match, "left_semi").checkpoint(eager=True)
    keep(removed, ws.removed, None)
    spark.createDataFrame([(run_id,)], "run_id bigint").write.mode("append").parquet(ws.undone_runs)
    if not removed.isEmpty():
        back = loads.first_load_wins(loads.known_rows(flat.where(~its), removed)).select(*RAW_NAMES)
        raw.replace(stored.join(brought, match, "left_anti").unionByName(back, allowMissingColumns=True))
    transform(spark, raw.read(), ws, raise_on_failure=False)
    return raw.read()
