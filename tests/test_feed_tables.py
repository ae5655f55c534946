"""The feed jobs on whole tables, against the plain-Python model."""

from __future__ import annotations

from datetime import datetime

import pytest

from feed_model import model
from helpers import rows, same
from perigee.functions.stamps import format_stamp
from perigee.plans import tables

STAMP = datetime(2026, 2, 3, 4, 5, 6, 7)
SCALES = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(scope="module")
def models(data_dir):
    return {s: model(f"{data_dir}/{s}", format_stamp(STAMP)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_scan(spark, data_dir, models, scale):
    got = {r["response_id"]: (r["failure_reason"], r["element_count"], r["loadable"])
           for r in tables.feed_scan(spark, f"{data_dir}/{scale}").collect()}
    expected = {k: (reason, count, reason is None) for k, (reason, count) in models[scale]["scan"].items()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_failed_loads_are_the_unloadable_responses(spark, data_dir, models, scale):
    got = tables.failed_loads(spark, f"{data_dir}/{scale}")
    assert "loadable" not in got.columns and "element_count" not in got.columns
    expected = {k: reason for k, (reason, _) in models[scale]["scan"].items() if reason is not None}
    assert {r["response_id"]: r["failure_reason"] for r in got.collect()} == expected


@pytest.mark.parametrize("scale", SCALES)
def test_flatten(spark, data_dir, models, scale):
    got = rows(tables.feed_flatten(spark, f"{data_dir}/{scale}", STAMP))
    assert same(got, sorted(models[scale]["flat"], key=_key))


@pytest.mark.parametrize("scale", SCALES)
def test_first_load_wins(spark, data_dir, models, scale):
    got = rows(tables.first_load_wins(spark, f"{data_dir}/{scale}", STAMP))
    assert same(got, sorted(models[scale]["first"], key=_key))


@pytest.mark.parametrize("scale", SCALES)
def test_load_counts(spark, data_dir, models, scale):
    got = {r[0]: tuple(r[1:]) for r in tables.load_counts(spark, f"{data_dir}/{scale}", STAMP).collect()}
    assert got == models[scale]["counts"]


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_job_appends_what_the_loads_would(spark, data_dir, models, scale, workdir):
    folder = f"{data_dir}/{scale}"
    got = rows(tables.ingest_job(spark, folder, STAMP, root=workdir))
    expected = sorted((r[2:] for r in models[scale]["appended"]), key=_key)
    assert same(got, expected)
    again = tables.ingest_job(spark, folder, STAMP, root=workdir)
    assert again.count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_new_and_known_split_the_run_batch(spark, data_dir, models, scale):
    folder = f"{data_dir}/{scale}"
    run_id = tables.latest_loaded_run(spark, folder)
    new = rows(tables.new_objects(spark, folder, run_id, STAMP))
    known = rows(tables.known_objects(spark, folder, run_id, STAMP))
    mine = {rid for _, rid, run, _, _ in models[scale]["loads"] if run == run_id}
    batch = [r for r in models[scale]["flat"] if r[0] in mine]
    from feed_model import stored_keys
    stored = stored_keys(folder)
    assert same(new, sorted([r for r in batch if r[2] not in stored], key=_key))
    assert same(known, sorted([r for r in batch if r[2] in stored], key=_key))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_run_history_sums_its_loads(spark, data_dir, models, scale):
    folder = f"{data_dir}/{scale}"
    got = {r["run_id"]: (r["loaded"], r["parsed"], r["inserted"])
           for r in tables.run_history(spark, folder, STAMP).collect()}
    expected = {}
    for _, rid, run, _, _ in models[scale]["loads"]:
        _, parsed, inserted = models[scale]["counts"][rid]
        loaded, p, i = expected.get(run, (True, 0, 0))
        expected[run] = (True, p + parsed, i + inserted)
    runs = tables.read_runs(spark, folder).select("run_id").collect()
    for r in runs:
        expected.setdefault(r[0], (False, 0, 0))
    assert got == expected


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_revised_objects(spark, data_dir, models, scale):
    folder = f"{data_dir}/{scale}"
    got = {r["neo_id"]: (r["first_response_id"], r["later_listings"], r["revisions"], r["last_revision_response_id"])
           for r in tables.revised_objects(spark, folder).collect()}
    def measures(row):
        return (row[5], row[7], row[8], row[9], row[10], row[11], row[12])

    first = {}
    later = {}
    for _, rid, _, _, rows_ in models[scale]["loads"]:
        keys = {row[2] for row in rows_}
        for k in keys:
            if k not in first:
                first[k] = (rid, {measures(row) for row in rows_ if row[2] == k})
            else:
                for row in rows_:
                    if row[2] == k:
                        later.setdefault(k, []).append((rid, measures(row) not in first[k][1]))
    expected = {}
    for k, listings in later.items():
        revised = [rid for rid, is_revised in listings if is_revised]
        if revised:
            expected[k] = (first[k][0], len(listings), len(revised), revised[-1])
    assert got == expected
