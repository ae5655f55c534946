"""Appending to the raw table: first load wins, idempotence, NULL keys and the streaming refresh."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import at, document, neo_object, raw_frame, responses_frame, rows, same
from perigee.operators import loads
from perigee.plans import jobs
from perigee.schemas import RAW_NAMES
from perigee.sources import feed
from perigee.sources.raw_table import RawTable

STAMP = datetime(2026, 6, 20, 0, 0, 0)


def parquet_files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_stored_key_with_new_values_is_not_updated(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    raw.append(raw_frame(spark, [dict(neo_id="1", neo_name="old", ingested_at="x")]))
    batch = feed.feed_flatten(responses_frame(spark, [(1, 1, at(20), document(
        {"2026-06-20": [neo_object("1", name="new"), neo_object("2")]}))]), STAMP)
    new = loads.new_rows(batch, raw.read())
    raw.append(new.select(*RAW_NAMES))
    got = {r["neo_id"]: r["neo_name"] for r in raw.read().collect()}
    assert got == {"1": "old", "2": "(2)"}


def test_null_key_matches_stored_null_key(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    batch = raw_frame(spark, [dict(neo_id=None, ingested_at="x"), dict(neo_id="a", ingested_at="x")])
    for _ in range(2):
        raw.append(loads.new_rows(batch, raw.read()))
    assert raw.read().count() == 2


def test_repeats_in_one_batch_all_stored(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    batch = raw_frame(spark, [dict(neo_id="a", ingested_at="x")] * 3)
    raw.append(loads.new_rows(batch, raw.read()))
    assert raw.read().count() == 3


def test_loading_twice_adds_no_rows_and_no_files(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    batch = raw_frame(spark, [dict(neo_id=str(i), ingested_at="x") for i in range(5)])
    _, first = raw.append(loads.new_rows(batch, raw.read()))
    files = parquet_files(raw.location)
    _, second = raw.append(loads.new_rows(batch, raw.read()))
    assert (first, second) == (5, 0)
    assert parquet_files(raw.location) == files


def test_empty_feed_is_a_no_op(spark, workdir):
    responses = responses_frame(spark, [(1, 1, at(20), document({}, element_count=0))])
    raw = RawTable(spark, f"{workdir}/raw")
    result = jobs.ingest(spark, responses, raw, STAMP)
    assert result.inserted == 0
    ws = jobs.Workspace(f"{workdir}/tables")
    out = jobs.transform(spark, raw.read(), ws)
    assert out.summary.count() == 0 and out.total_objects == 0


def three_loads(spark):
    """Overlapping responses (made up): later ones revise key 2 and add key 3; one arrives twice."""
    r1 = document({"2026-06-20": [neo_object("1"), neo_object("2", min_km=0.1, max_km=0.2)]})
    r2 = document({"2026-06-20": [neo_object("2", min_km=0.9, max_km=1.2)], "2026-06-21": [neo_object("3")]})
    return responses_frame(spark, [
        (10, 1, at(20), r1),
        (11, 2, at(21), r2),
        (12, 3, at(22), r2),
        (13, 3, at(22, 7), "Too Many Requests", 429),
    ])


def test_one_pass_equals_loading_one_response_at_a_time(spark, workdir):
    responses = three_loads(spark)
    one_pass = RawTable(spark, f"{workdir}/a")
    jobs.ingest(spark, responses, one_pass, STAMP)
    stepwise = RawTable(spark, f"{workdir}/b")
    for rid in (10, 11, 12, 13):
        jobs.ingest(spark, responses.filter(f"response_id = {rid}"), stepwise, STAMP)
    assert same(rows(one_pass.read()), rows(stepwise.read()))
    got = {r["neo_id"]: r["max_diameter_km"] for r in one_pass.read().collect()}
    assert got == {"1": 0.64, "2": 0.2, "3": 0.64}


def test_load_counts_report_each_load(spark, workdir):
    responses = three_loads(spark)
    result = jobs.ingest(spark, responses, RawTable(spark, f"{workdir}/raw"), STAMP,
                         jobs.Workspace(f"{workdir}/t"))
    got = sorted(tuple(r) for r in result.load_counts.collect())
    assert got == [(10, 2, 2, 2), (11, 2, 2, 1), (12, 2, 2, 0)]
    failed = spark.read.parquet(f"{workdir}/t/failed_loads").collect()
    assert [(r["response_id"], r["failure_reason"]) for r in failed] == [(13, "http_status")]


def land(spark, responses, landing, ids):
    responses.filter(responses.response_id.isin(ids)).coalesce(1).write.mode("append").parquet(landing)


def counts_logged(spark, ws):
    return sorted(tuple(r) for r in spark.read.parquet(ws.load_log).drop("load").collect())


def listings(spark, found):
    """Flattened rows from (key, load) pairs; a load's number gives its time."""
    rows_ = raw_frame(spark, [{"neo_id": key, "neo_name": f"{i}", "ingested_at": str(load)} for i, (key, load) in enumerate(found)])
    return rows_.withColumn("response_id", F.col("ingested_at").cast("long")).withColumn("fetched_at", F.timestamp_seconds("response_id"))


def test_appended_rows_keep_whole_first_loads_of_new_keys(spark):
    found = [("a", 2), ("a", 1), ("a", 1), (None, 3), (None, 2), (None, 2), ("known", 1), ("b", 3)]
    stored = raw_frame(spark, [{"neo_id": "known"}, {"neo_id": "known"}])
    names = lambda stored: sorted(r.neo_name for r in loads.appended_rows(listings(spark, found), stored).collect())
    assert names(stored) == ["1", "2", "4", "5", "7"]
    assert names(stored.union(raw_frame(spark, [{"neo_id": None}]))) == ["1", "2", "7"]
    assert names(stored.limit(0)) == ["1", "2", "4", "5", "6", "7"]


def test_appended_rows_are_moved_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        appended = loads.appended_rows(listings(spark, [("a", 1), ("b", 2)]), raw_frame(spark, [{"neo_id": "b"}]))
        plan = spark._jvm.PythonSQLUtils.explainString(appended._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("neo_name" in columns for columns in moved) == 1


def test_a_load_appends_without_reading_snapshots(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw", snapshots=(f"{workdir}/absent",))
    for _ in range(2):
        raw.append(raw_frame(spark, [{"neo_id": "1"}, {"neo_id": "1"}, {"neo_id": None}]), load=0)
        assert raw.appended().count() == 3


def test_rows_that_another_tables_load_wrote_are_stored_rows(spark, workdir):
    RawTable(spark, f"{workdir}/seed").append(raw_frame(spark, [{"neo_id": "1"}, {"neo_id": None}]), load=0)
    raw = RawTable(spark, f"{workdir}/raw", snapshots=(f"{workdir}/seed",))
    saved = responses_frame(spark, [(1, 1, at(1), document({"2026-06-20": [neo_object("1"), neo_object(None), neo_object("2")]}))])
    for _ in range(2):
        result = jobs.ingest(spark, saved, raw, at(2), load=0)
        assert [r.neo_id for r in result.appended.collect()] == ["2"]
        assert raw.read().count() == 3
