"""Decoding, flattening, previews and request windows on small made-up inputs."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import approach, at, document, neo_object, responses_frame
from perigee.schemas import FEED_RUNS_DDL
from perigee.sources import feed, windows

STAMP = datetime(2026, 6, 20, 0, 0, 0)


def scan(spark, payloads, status=200):
    items = [(i + 1, 1, at(20), p, status) for i, p in enumerate(payloads)]
    return [(r["failure_reason"], r["element_count"]) for r in
            feed.feed_scan(responses_frame(spark, items)).orderBy("response_id").collect()]


def flat(spark, payload):
    return feed.feed_flatten(responses_frame(spark, [(1, 1, at(20), payload)]), STAMP).collect()


def test_two_days_flatten_to_two_rows(spark):
    doc = document({"2026-06-20": [neo_object("2001")], "2026-06-21": [neo_object("2002", hazardous=True)]})
    got = {r["neo_id"]: r for r in flat(spark, doc)}
    assert set(got) == {"2001", "2002"}
    assert got["2002"]["is_potentially_hazardous"] is True
    assert got["2001"]["relative_velocity_kmh"] == 71234.25
    assert got["2001"]["miss_distance_km"] == 8765432.75
    assert got["2001"]["ingested_at"] == "2026-06-20T00:00:00.000000+00:00"


def test_empty_or_null_approach_list_keeps_row_with_zeros(spark):
    empty = neo_object("9999", approaches=[])
    null = neo_object("9998")
    null["close_approach_data"] = None
    rows = flat(spark, document({"2026-06-20": [empty, null]}))
    assert len(rows) == 2
    for r in rows:
        assert r["close_approach_date"] is None and r["orbiting_body"] is None
        assert r["relative_velocity_kmh"] == 0.0 and r["miss_distance_km"] == 0.0


def test_first_approach_only_even_if_a_later_one_is_closer(spark):
    obj = neo_object("1", approaches=[approach(km="5000000.0"), approach(day="2026-07-01", km="100.0")])
    (r,) = flat(spark, document({"2026-06-20": [obj]}))
    assert r["miss_distance_km"] == 5000000.0 and r["close_approach_date"] == "2026-06-20"


def test_absent_measures_default_to_zero_and_numbers_are_accepted(spark):
    obj = neo_object("1", approaches=[approach(kmh=..., km=12345.5)])
    (r,) = flat(spark, document({"2026-06-20": [obj]}))
    assert r["relative_velocity_kmh"] == 0.0 and r["miss_distance_km"] == 12345.5


def test_object_listed_twice_and_empty_day(spark):
    doc = document({"2026-06-20": [neo_object("1"), neo_object("1")], "2026-06-21": []})
    assert len(flat(spark, doc)) == 2


def test_failure_reasons(spark):
    good = document({"2026-06-20": [neo_object("1")]})
    no_name = neo_object("2")
    del no_name["name"]
    null_name = neo_object("3", name=None)
    null_name["name"] = None
    null_diameter = neo_object("4")
    null_diameter["estimated_diameter"] = None
    null_velocity = neo_object("5", approaches=[approach(kmh=None)])
    text_velocity = neo_object("6", approaches=[approach(kmh="abc")])
    null_parent = neo_object("7")
    null_parent["close_approach_data"][0]["miss_distance"] = None
    payloads = [
        good,
        good[:-5],  # cut off
        json.dumps({"near_earth_objects": {}}),  # no element_count
        document({"2026-06-20": [no_name]}),
        document({"2026-06-20": [null_name]}),
        document({"2026-06-20": [null_diameter]}),
        document({"2026-06-20": [null_velocity]}),
        document({"2026-06-20": [text_velocity]}),
        document({"2026-06-20": [null_parent]}),
        document({}, element_count=0),
    ]
    assert scan(spark, payloads) == [
        (None, 1),
        ("malformed_json", None),
        ("missing_field", None),
        ("missing_field", None),
        (None, 1),
        ("missing_field", None),
        ("bad_number", None),
        ("bad_number", None),
        ("bad_number", None),
        (None, 0),
    ]
    assert scan(spark, ['{"error": "rate limited"}'], status=429) == [("http_status", None)]


def test_declared_count_is_kept_when_it_disagrees(spark):
    assert scan(spark, [document({"2026-06-20": [neo_object("1")]}, element_count=5)]) == [(None, 5)]


def test_null_name_is_kept_as_null(spark):
    obj = neo_object("3")
    obj["name"] = None
    (r,) = flat(spark, document({"2026-06-20": [obj]}))
    assert r["neo_name"] is None


def test_trailing_window_keeps_eight_dates(spark):
    days = {f"2024-01-{d:02d}": [neo_object(str(d))] for d in range(1, 11)}
    rows = feed.feed_flatten(responses_frame(spark, [(1, 1, at(20), document(days))]), STAMP)
    got = sorted(r["feed_date"] for r in feed.in_trailing_window(rows, date(2024, 1, 9)).collect())
    assert got == [f"2024-01-{d:02d}" for d in range(2, 10)]


def test_batch_preview_follows_document_order(spark):
    days = {
        "2026-06-22": [neo_object(str(i), name=f"c{i}") for i in range(3)],
        "2026-06-20": [neo_object(str(10 + i), name=f"a{i}") for i in range(5)],
        "2026-06-21": [neo_object(str(20 + i), name=f"b{i}") for i in range(5)],
    }
    responses = responses_frame(spark, [(7, 1, at(20), document(days))])
    got = [(r["position"], r["neo_name"]) for r in feed.batch_preview(responses, 7, STAMP).orderBy("position").collect()]
    names = ["c0", "c1", "c2", "a0", "a1", "a2", "a3", "a4", "b0", "b1"]
    assert got == list(enumerate(names, start=1))


def test_batch_preview_rejects_unloadable_response(spark):
    responses = responses_frame(spark, [(7, 1, at(20), "not json")])
    with pytest.raises(ValueError):
        feed.batch_preview(responses, 7, STAMP)


def runs_frame(spark, items):
    return spark.createDataFrame(
        [(i, datetime.combine(d, datetime.min.time()).replace(hour=6), s, e, "manual") for i, d, s, e in items],
        FEED_RUNS_DDL,
    )


def test_request_windows_defaults_and_splitting(spark):
    runs = runs_frame(spark, [
        (1, date(2024, 1, 9), None, None),
        (2, date(2024, 1, 9), None, "2024-01-20"),
        (3, date(2024, 1, 9), "2024-01-01", "2024-01-20"),
        (4, date(2024, 1, 9), "2024-01-10", "2024-01-01"),
        (5, date(2024, 1, 9), " 2024-01-01", None),
        (6, date(2024, 1, 9), "2024-02-30", None),
        (7, date(2024, 1, 9), "2024-01-09", None),
    ])
    got = [tuple(r) for r in windows.request_windows(runs).orderBy("run_id", "window_no").collect()]
    assert got == [
        (1, 1, date(2024, 1, 2), date(2024, 1, 9)),
        (2, 1, date(2024, 1, 2), date(2024, 1, 9)),
        (2, 2, date(2024, 1, 10), date(2024, 1, 17)),
        (2, 3, date(2024, 1, 18), date(2024, 1, 20)),
        (3, 1, date(2024, 1, 1), date(2024, 1, 8)),
        (3, 2, date(2024, 1, 9), date(2024, 1, 16)),
        (3, 3, date(2024, 1, 17), date(2024, 1, 20)),
        (7, 1, date(2024, 1, 9), date(2024, 1, 9)),
    ]


def test_one_stamp_for_every_row(spark):
    days = {"2026-06-20": [neo_object(str(i)) for i in range(20)]}
    rows = feed.feed_flatten(responses_frame(spark, [(1, 1, at(20), document(days))]).repartition(4), STAMP)
    assert rows.select(F.countDistinct("ingested_at")).first()[0] == 1


def test_request_windows_match_reference_sql(spark, data_dir):
    from helpers import duck
    from perigee.plans import tables

    for scale in ("odd", "sf0.001", "sf0.1"):
        folder = f"{data_dir}/{scale}"
        got = [tuple(r) for r in tables.request_windows(spark, folder).orderBy("run_id", "window_no").collect()]
        expected = duck(windows.REQUEST_WINDOWS_SQL + " ORDER BY run_id, window_no",
                        feed_runs=tables.table_path(folder, "feed_runs"))
        assert got == expected


def test_a_malformed_later_approach_changes_nothing(spark):
    obj = neo_object("5")
    obj["close_approach_data"].append({"relative_velocity": {"kilometers_per_hour": "n/a"}, "miss_distance": 7})
    doc = document({"2026-06-20": [obj]})
    assert scan(spark, [doc]) == [(None, 1)]
    assert flat(spark, doc) == flat(spark, document({"2026-06-20": [neo_object("5")]}))


def test_trailing_window_skips_keys_that_are_no_dates(spark):
    doc = document({"unknown": [neo_object("5")], "2026-06-20": [neo_object("6")]})
    rows = feed.feed_flatten(responses_frame(spark, [(1, 1, at(20), doc)]), STAMP)
    assert [r["neo_id"] for r in feed.in_trailing_window(rows, "2026-06-21").collect()] == ["6"]


def test_newest_loadable_response_is_found_backwards(spark, monkeypatch):
    good, day = document({"2026-06-20": [neo_object("1")]}), at(1)
    items = [(i, i, day + timedelta(hours=i), good if i in (3, 4) else "{") for i in range(60)]
    items += [(70, 5, day + timedelta(hours=4), good), (100, 1, at(28), good, 500)]
    responses = responses_frame(spark, items)
    decoded, decode = [], feed.decode_responses
    monkeypatch.setattr(feed, "decode_responses", lambda some: decoded.append(some.count()) or decode(some))
    assert feed.newest_loadable(responses)["response_id"] == 70
    assert decoded == [4, 32, 25]
    assert feed.newest_loadable(responses.where("response_id between 5 and 60")) is None
