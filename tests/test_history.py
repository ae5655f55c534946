"""Versions, approaches, alerts, coverage and repair on whole tables, against plain-Python models."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from feed_model import DECIMAL, classify, flatten, load_responses, model
from helpers import duck, rows, same
from perigee.functions.stamps import format_stamp
from perigee.operators import facts as fx
from perigee.operators import history
from perigee.plans import jobs, tables
from perigee.streaming import alerts

STAMP = datetime(2026, 3, 4, 5, 6, 7)
SCALES = ["odd", "sf0.001"]


def ordered(values):
    return sorted(values, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def loadable(folder):
    """Saved responses that can be loaded, with their documents, in fetch order."""
    found = [(r, classify(r["status_code"], r["payload"])[1]) for r in load_responses(folder)]
    return sorted(((r, doc) for r, doc in found if doc), key=lambda x: (x[0]["fetched_at"], x[0]["response_id"]))


@pytest.mark.parametrize("scale", SCALES)
def test_object_versions(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    versions = {}
    for r, doc in loadable(folder):
        latest = {row[2]: row[3:14] for row in flatten(r["response_id"], doc, "") if row[2] is not None}
        for key, shown in latest.items():
            known = versions.setdefault(key, [])
            if known and known[-1][3] == shown:
                known[-1][2] += 1
            else:
                known.append([r["fetched_at"], r["response_id"], 1, shown])
    expected = []
    for key, known in versions.items():
        ends = [v[0] for v in known[1:]] + [None]
        expected += [(key, i + 1, v[0], end, v[1], v[2], *v[3]) for i, (v, end) in enumerate(zip(known, ends))]
    assert same(rows(tables.object_versions(spark, folder)), ordered(expected))


def approach_problem(obj, element):
    if not isinstance(element, dict):
        return "no_object"
    if obj["id"] is None:
        return "no_id"
    if element.get("close_approach_date") is None:
        return "no_date"
    for parent, leaf in (("relative_velocity", "kilometers_per_hour"), ("miss_distance", "kilometers")):
        if parent in element:
            value = element[parent].get(leaf, 0) if isinstance(element[parent], dict) else None
            if value is None or isinstance(value, bool) or not DECIMAL.match(str(value)):
                return "bad_number"
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_approach_facts(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    latest, seen, unusable = {}, {}, Counter()
    for r, doc in loadable(folder):
        for obj in (o for day in doc["near_earth_objects"].values() for o in day):
            for e in obj["close_approach_data"] or []:
                problem = approach_problem(obj, e)
                if problem:
                    unusable[problem] += 1
                    continue
                key = (obj["id"], e["close_approach_date"], e.get("orbiting_body"))
                speed = float(e.get("relative_velocity", {}).get("kilometers_per_hour", 0))
                latest[key] = (obj["name"], obj["is_potentially_hazardous_asteroid"], speed,
                               float(e.get("miss_distance", {}).get("kilometers", 0)))
                seen.setdefault(key, set()).add(r["response_id"])
    got = tables.approach_facts(spark, folder, root=workdir)
    short = rows(got.drop("miss_distance_lunar", "proximity_category"))
    assert same(short, ordered((*k, *v, len(seen[k])) for k, v in latest.items()))
    written = spark.read.parquet(f"{workdir}/unusable_approaches").groupBy("reason").count()
    assert {r["reason"]: r["count"] for r in written.collect()} == dict(unusable)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_coverage(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    runs = Counter()
    for w in tables.request_windows(spark, folder).collect():
        runs.update(w["window_start"] + timedelta(i) for i in range((w["window_end"] - w["window_start"]).days + 1))
    expected, day = {}, min(runs)
    while day <= max(runs):
        covering = [(r, doc) for r, doc in loadable(folder) if r["window_start"] <= day <= r["window_end"]]
        last = covering[-1] if covering else None
        expected[day] = (runs[day], len(covering), last and last[0]["fetched_at"],
                         last and len(last[1]["near_earth_objects"].get(day.isoformat(), [])))
        day += timedelta(1)
    assert {r[0]: tuple(r[1:]) for r in tables.feed_coverage(spark, folder, root=workdir).collect()} == expected
    again = []
    for w in spark.read.parquet(f"{workdir}/missing_windows").collect():
        days = (w["window_end"] - w["window_start"]).days + 1
        assert 1 <= days <= 8
        again += [w["window_start"] + timedelta(i) for i in range(days)]
    assert sorted(again) == sorted(d for d, v in expected.items() if v[1] == 0)


def violations(stored):
    """Totals and violations of raw rows, counted one by one."""
    keys = Counter(r[0] for r in stored)
    diameters = [round((r[6] + r[7]) / 2, 6) for r in stored if r[6] is not None and r[7] is not None]
    return (len(stored), sum(r[3] is True for r in stored), keys[None], sum(n > 1 for n in keys.values()),
            sum(r[10] is not None and r[10] < 0 for r in stored), sum(d <= 0 for d in diameters))


@pytest.mark.parametrize("scale", SCALES)
def test_validation_history(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    found = model(folder, "")
    stored = [tuple(r) for r in tables.read_raw(spark, folder).collect()]
    expected = [(0, None, *violations(stored))]
    for i, load in enumerate(found["loads"]):
        stored += [r[2:] for r in found["appended"] if r[0] == load[1]]
        expected.append((i + 1, load[1], *violations(stored)))
    assert sorted(tuple(r) for r in tables.validation_history(spark, folder).collect()) == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_approach_calendar(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = duck(history.APPROACH_CALENDAR_SQL, neo_raw=tables.table_path(folder, "neo_raw"))
    assert same(rows(tables.approach_calendar(spark, folder)), ordered(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_store_repair(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    raw = [tuple(r) for r in tables.read_raw(spark, folder).collect()]
    best = {}
    for r in raw:
        rank = (r[12], tuple((v is not None, v) for v in r))
        if violations([r])[2:] == (0, 0, 0, 0) and (r[0] not in best or rank < best[r[0]][0]):
            best[r[0]] = (rank, r)
    kept = tables.store_repair(spark, folder, root=workdir)
    assert rows(kept) == ordered(r for _, r in best.values())
    aside = spark.read.parquet(f"{workdir}/quarantine")
    assert aside.where("reason is null").isEmpty()
    assert Counter(raw) == Counter(tuple(r) for r in kept.unionByName(aside.drop("reason")).collect())
    assert rows(history.sound_rows(kept)) == rows(kept)


@pytest.mark.parametrize("scale", SCALES)
def test_date_range_run(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    answer, doc = [x for x in loadable(folder) if (x[0]["window_end"] - x[0]["window_start"]).days == 7][-1]
    start, end = answer["window_start"].isoformat(), answer["window_end"].isoformat()
    same_window = [x for x in loadable(folder) if (x[0]["window_start"], x[0]["window_end"]) == (answer["window_start"], answer["window_end"])]
    stored = tables.read_raw(spark, folder)
    keys = {r[0] for r in stored.select("neo_id").collect()}
    new = [r[2:] for r in flatten(0, same_window[-1][1], format_stamp(STAMP)) if r[2] not in keys]
    got = tables.date_range_run(spark, folder, start, end, as_of=STAMP, stamp=STAMP, root=workdir)
    expected = fx.fact_table(stored.union(spark.createDataFrame(new, stored.schema)))
    assert same(rows(got), rows(expected))


def test_date_range_without_an_answer_changes_nothing(spark, data_dir, workdir):
    folder = f"{data_dir}/odd"
    with pytest.raises(jobs.NothingToLoad):
        tables.date_range_run(spark, folder, "1999-01-01", "1999-01-20", as_of=STAMP, root=workdir)
    with pytest.raises(ValueError):
        tables.date_range_run(spark, folder, "2026-01-09", "2026-01-02", as_of=STAMP, root=workdir)
    assert tables.raw_over(spark, folder, workdir).read().count() == tables.read_raw(spark, folder).count()


@pytest.mark.parametrize("scale", SCALES)
def test_alerts_are_raised_once(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    expected = {}
    for r, doc in loadable(folder):
        for obj in (o for day in doc["near_earth_objects"].values() for o in day):
            e = (obj["close_approach_data"] or [{}])[0] or {}
            km = e.get("miss_distance", {}).get("kilometers")
            key = (obj["id"], e.get("close_approach_date"))
            if None in key or km is None or not obj["is_potentially_hazardous_asteroid"] or not 0 <= float(km) < 1_000_000:
                continue
            speed = float(e.get("relative_velocity", {}).get("kilometers_per_hour", 0))
            expected.setdefault(key, (*key, r["response_id"], r["fetched_at"], obj["name"], float(km), speed))
    responses = tables.read_responses(spark, folder)
    middle = sorted(r["fetched_at"] for r in load_responses(folder))[responses.count() // 2]
    early = responses.where(responses.fetched_at < middle)
    # The first half arrives again with the second.
    for part in (early, responses):
        part.write.mode("append").parquet(f"{workdir}/landing")
        got = alerts.alert_over(spark, f"{workdir}/landing", workdir)
    assert same(rows(got), ordered(expected.values()))
