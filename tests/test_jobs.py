"""The jobs that write, over whole tables, against the reference SQL of what they publish."""

from __future__ import annotations

from datetime import datetime

import pytest

from helpers import duck, rows, same
from perigee.operators import facts as fx
from perigee.plans import tables

STAMP = datetime(2026, 3, 4, 5, 6, 7)


def _sorted(values):
    return sorted(values, key=lambda r: tuple((v is None, repr(type(v)), v if v is not None else 0) for v in r))


def _close(got, expected):
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    for g, e in zip(got, expected):
        for u, v in zip(g[3:], e[3:]):
            assert (u is None and v is None) or abs(u - v) <= 1e-6 * max(1.0, abs(v))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_transform_job_publishes_the_summary(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    got = rows(tables.transform_job(spark, folder, root=workdir))
    expected = _sorted(duck(fx.HAZARD_SUMMARY_SQL, neo_raw=tables.table_path(folder, "neo_raw")))
    assert same(got, expected)
    written = rows(spark.read.parquet(f"{workdir}/fct_neo"))
    assert same(written, _sorted(duck(fx.FACT_TABLE_SQL, neo_raw=tables.table_path(folder, "neo_raw"))))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_full_run_summarizes_stored_and_appended_rows(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    got = rows(tables.full_run(spark, folder, stamp=STAMP, root=workdir))
    stored = f"{workdir}/raw_neo"
    sql = fx.HAZARD_SUMMARY_SQL.replace("FROM neo_raw", "FROM (SELECT * FROM neo_raw UNION ALL SELECT * FROM appended)")
    expected = _sorted(duck(sql, neo_raw=tables.table_path(folder, "neo_raw"), appended=f"{stored}/*.parquet"))
    _close(got, expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_refreshed_facts_cover_every_stored_row(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    got = rows(tables.refreshed_facts(spark, folder, STAMP, root=workdir))
    sql = fx.FACT_TABLE_SQL.replace("FROM neo_raw", "FROM (SELECT * FROM neo_raw UNION ALL SELECT * FROM appended)")
    expected = _sorted(duck(sql, neo_raw=tables.table_path(folder, "neo_raw"), appended=f"{workdir}/raw_neo/*.parquet"))
    assert same(got, expected)
    appended = tables.ingest_job(spark, folder, STAMP, root=workdir)
    assert appended.count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_idempotent_append_adds_new_objects_once(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    run_id = tables.latest_loaded_run(spark, folder)
    stored = rows(tables.idempotent_append(spark, folder, run_id, STAMP, root=workdir))
    new = tables.new_objects(spark, folder, run_id, STAMP).drop("response_id", "feed_date")
    expected = rows(tables.read_raw(spark, folder).unionByName(new))
    assert same(stored, expected)
