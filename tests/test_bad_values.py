"""Values of the wrong kind cost their response, or when salvaging only their object."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

import feed_model
from helpers import approach, at, document, neo_object, responses_frame, rows, same
from perigee.functions.stamps import format_stamp
from perigee.plans import jobs, tables
from perigee.sources.raw_table import RawTable

DAY = "2026-06-20"
BAD = [
    dict(absolute_magnitude_h="n/a"), dict(is_sentry_object="maybe"), dict(close_approach_data=["x"]), dict(close_approach_data={"a": 1}),
    dict(name={"first": "x"}), dict(nasa_jpl_url=["x"]), dict(approaches=[dict(approach(), orbiting_body=["Earth"])]),
    dict(estimated_diameter={"kilometers": {"estimated_diameter_min": "wide", "estimated_diameter_max": 1}}),
]


def answers(spark):
    items = [(i, i, at(1, 1) + timedelta(hours=i), document({DAY: [neo_object("1", **bad), neo_object(f"good{i}")]})) for i, bad in enumerate(BAD)]
    items.append((50, 50, at(20), document({DAY: [neo_object("1", absolute_magnitude_h="17.5", is_sentry_object=None)]})))
    items += [(60, 60, at(20), "{"), (61, 61, at(20), "{}"), (62, 62, at(20), "no", 500)]
    return responses_frame(spark, items)


def test_bad_values_are_reported_and_all_others_load(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    result = jobs.ingest(spark, answers(spark), raw, at(21), jobs.Workspace(workdir))
    assert [(r.neo_id, r.abs_magnitude, r.is_sentry_object) for r in result.appended.collect()] == [("1", 17.5, None)]
    failed = {r.response_id: r.failure_reason for r in spark.read.parquet(f"{workdir}/failed_loads").collect()}
    assert failed == {i: "bad_value" for i in range(len(BAD))} | {60: "malformed_json", 61: "missing_field", 62: "http_status"}


def test_salvage_loads_the_other_objects(spark, workdir):
    raw = RawTable(spark, f"{workdir}/raw")
    found = jobs.salvage(spark, answers(spark), raw, jobs.Workspace(workdir)).collect()
    assert sorted(r.neo_id for r in found) == sorted(["1"] + [f"good{i}" for i in range(len(BAD))])
    assert next(r.ingested_at for r in found if r.neo_id == "1") == format_stamp(at(20))
    aside = spark.read.parquet(f"{workdir}/set_aside").collect()
    assert sorted((r.response_id, r.entry_pos, r.reason) for r in aside) == [(i, 0, "bad_value") for i in range(len(BAD))]
    assert all(json.loads(r.entry)["id"] == "1" for r in aside)
    unread = spark.read.parquet(f"{workdir}/failed_loads").collect()
    assert sorted((r.response_id, r.failure_reason) for r in unread) == [(60, "malformed_json"), (61, "missing_field"), (62, "http_status")]
    assert jobs.salvage(spark, answers(spark), raw, jobs.Workspace(workdir)).count() == 0


def test_salvage_reads_each_response_once(spark, workdir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    saved = answers(spark)
    jobs.salvage(spark, saved.mapInPandas(counted, saved.schema), RawTable(spark, f"{workdir}/raw"), jobs.Workspace(workdir))
    assert read.value == saved.count()


def test_salvage_tells_odd_entries_from_readable_ones(spark, workdir):
    # Made up for the test: values that a cast would accept, values that may be null, and odd lists.
    nameless = neo_object("nameless")
    del nameless["name"]
    entries = [
        (neo_object(5), "bad_value"), (neo_object("flag", is_sentry_object="true"), "bad_value"),
        (neo_object("body", approaches=[approach(body=3)]), "bad_value"), ("text", "bad_value"), (None, "bad_value"),
        (nameless, "missing_field"), (neo_object("speed", approaches=[approach(kmh="fast")]), "bad_number"),
        (neo_object(None), None), (neo_object("still", close_approach_data=None), None), (neo_object("plain"), None), (neo_object("plain"), None),
    ]
    days = {DAY: [entry for entry, _ in entries], "2026-06-21": neo_object("single"), "2026-06-22": None, "2026-06-23": []}
    saved = responses_frame(spark, [
        (1, 1, at(1), json.dumps({"near_earth_objects": days})), (2, 2, at(2), document({})), (2, 2, at(2), "{"), (3, None, at(3), json.dumps({"near_earth_objects": []})),
        (4, 4, at(4), document({DAY: [neo_object("late")]}), None), (5, 5, at(5), None),
    ])
    found = jobs.salvage(spark, saved, RawTable(spark, f"{workdir}/raw"), jobs.Workspace(workdir)).collect()
    assert sorted(str(r.neo_id) for r in found) == ["None", "plain", "plain", "single", "still"]
    aside = spark.read.parquet(f"{workdir}/set_aside").collect()
    expected = [(DAY, i, fault) for i, (_, fault) in enumerate(entries) if fault] + [("2026-06-22", 0, "bad_value")]
    assert sorted((r.feed_date, r.entry_pos, r.reason) for r in aside) == sorted(expected)
    unread = spark.read.parquet(f"{workdir}/failed_loads").collect()
    assert sorted((r.response_id, r.status_code or 0, r.failure_reason) for r in unread) == [
        (2, 200, "malformed_json"), (3, 200, "missing_field"), (4, 0, "http_status"), (5, 200, "malformed_json"),
    ]


def salvaged(folder):
    """Appended rows by the plain model, one entry and one load at a time."""
    seen, out = feed_model.stored_keys(folder), []
    for r in sorted(feed_model.load_responses(folder), key=lambda r: (r["fetched_at"], r["response_id"])):
        try:
            days = json.loads(r["payload"])["near_earth_objects"] if r["status_code"] == 200 else {}
        except (ValueError, KeyError):
            continue
        new = []
        for day, entries in days.items():
            for entry in entries:
                single = {"element_count": 1, "near_earth_objects": {day: [entry]}}
                if feed_model.classify(200, json.dumps(single))[0] is None:
                    new += [row[2:] for row in feed_model.flatten(0, single, format_stamp(r["fetched_at"]))]
        out += [row for row in new if row[0] not in seen]
        seen |= {row[0] for row in new}
    return sorted(out, key=lambda row: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row))


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_salvage_equals_loading_entries_one_by_one(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    assert same(rows(tables.salvage_ingest(spark, folder, root=workdir)), salvaged(folder))
