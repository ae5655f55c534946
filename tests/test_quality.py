"""The four checks, the gate and gated publishing."""

from __future__ import annotations

import os

import pytest

from helpers import duck, raw_frame, rows, same
from perigee.operators import facts as fx
from perigee.operators import quality as qc
from perigee.plans import jobs, tables

GOOD = dict(min_diameter_km=0.05, max_diameter_km=0.1, miss_distance_km=5e6, relative_velocity_kmh=4.5e4,
            is_potentially_hazardous=False, ingested_at="2026-06-20T00:00:00")


def report(spark, recs):
    return {r["check_no"]: r for r in qc.quality_report(fx.fact_table(raw_frame(spark, recs))).collect()}


def test_clean_data_passes(spark):
    got = report(spark, [dict(GOOD, neo_id=str(i)) for i in range(3)])
    assert [got[i]["message"] for i in range(1, 5)] == [
        "No null neo_ids", "No duplicate neo_ids", "No negative miss distances", "All diameters positive"]
    assert all(r["passed"] for r in got.values())
    qc.enforce([r.asDict() for r in got.values()])


def test_each_check_fails_on_its_own(spark):
    cases = {
        1: [dict(GOOD, neo_id=None), dict(GOOD, neo_id="a")],
        2: [dict(GOOD, neo_id="a"), dict(GOOD, neo_id="a")],
        3: [dict(GOOD, neo_id="a", miss_distance_km=-1000.0)],
        4: [dict(GOOD, neo_id="a", min_diameter_km=0.0, max_diameter_km=0.0)],
    }
    for check, recs in cases.items():
        got = report(spark, recs)
        assert [n for n, r in got.items() if not r["passed"]] == [check], check


def test_three_copies_count_once_and_null_keys(spark):
    recs = [dict(GOOD, neo_id="a")] * 3 + [dict(GOOD, neo_id=None)] * 2
    got = report(spark, recs)
    assert got[1]["violations"] == 2 and got[1]["message"] == "2 rows with null neo_id"
    assert got[2]["violations"] == 2 and got[2]["message"] == "2 duplicate neo_ids found"


def test_null_measures_pass_distance_and_diameter(spark):
    got = report(spark, [dict(GOOD, neo_id="a", miss_distance_km=None, min_diameter_km=None)])
    assert got[3]["passed"] and got[4]["passed"]


def test_gate_lists_every_failure_in_order(spark):
    recs = [dict(GOOD, neo_id="a", miss_distance_km=-1000.0, min_diameter_km=0.0, max_diameter_km=0.0)]
    got = report(spark, recs)
    with pytest.raises(ValueError) as err:
        qc.enforce([r.asDict() for r in got.values()])
    assert str(err.value) == (
        "Data validation failed: ['1 rows with negative miss_distance_km', '1 rows with zero/negative diameter']"
    )


def test_transform_publishes_before_validating(spark, workdir):
    recs = [dict(GOOD, neo_id="a")] * 2
    ws = jobs.Workspace(workdir)
    with pytest.raises(qc.DataValidationError):
        jobs.transform(spark, raw_frame(spark, recs), ws)
    assert spark.read.parquet(ws.facts).count() == 2
    assert spark.read.parquet(ws.summary).count() == 1


def test_gated_publish_writes_nothing_on_failure(spark, workdir):
    ws = jobs.Workspace(workdir)
    with pytest.raises(qc.DataValidationError):
        jobs.gated_publish(spark, raw_frame(spark, [dict(GOOD, neo_id="a")] * 2), ws)
    assert not os.path.exists(ws.facts) and not os.path.exists(ws.summary)
    report_rows = jobs.gated_publish(spark, raw_frame(spark, [dict(GOOD, neo_id="a")]), ws)
    assert all(r["passed"] for r in report_rows)
    assert spark.read.parquet(ws.facts).count() == 1
    assert spark.read.parquet(ws.summary).count() == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_report_matches_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = rows(tables.quality_report(spark, folder))
    expected = sorted(duck(qc.QUALITY_REPORT_SQL, neo_raw=tables.table_path(folder, "neo_raw")))
    assert same(got, expected)
    gated = rows(tables.gated_publish(spark, folder))
    assert same(gated, expected)
