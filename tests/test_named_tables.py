"""Tables by name: replaced in one step, compacted while rows arrive."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from helpers import raw_frame, rows, same
from perigee.operators import facts as fx
from perigee.plans import jobs, tables


@pytest.fixture
def ws(workdir):
    return jobs.NamedWorkspace(workdir, f"test_{uuid.uuid4().hex}")


def objects(spark, *keys):
    return raw_frame(spark, [{"neo_id": k, "miss_distance_km": 5.0, "min_diameter_km": 1.0, "max_diameter_km": 2.0} for k in keys])


def test_a_refresh_that_dies_leaves_the_old_tables(spark, ws, monkeypatch):
    jobs.transform(spark, objects(spark, "1", "2"), ws)
    began_before = spark.table(f"{ws.database}.fct_neo")
    write = DataFrameWriter.parquet

    def die(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", die)
    with pytest.raises(RuntimeError):
        jobs.transform(spark, objects(spark, "3"), ws)
    monkeypatch.setattr(DataFrameWriter, "parquet", write)
    assert spark.table(f"{ws.database}.fct_neo").count() == 2
    jobs.transform(spark, objects(spark, "3", "4", "5"), ws)
    assert spark.table(f"{ws.database}.fct_neo").count() == 3
    assert spark.table(f"{ws.database}.dim_hazard_summary").first()["total_objects"] == 3
    assert began_before.count() in (2, 3)


def test_compaction_keeps_every_row_and_those_that_arrive(spark, ws, monkeypatch):
    raw = ws.raw_table(spark)
    for i in range(8):
        raw.append(objects(spark, str(i), "repeated", None), load=i)
    before = rows(raw.read())
    point_to = type(raw.named).point_to

    def append_first(self, *args):
        objects(spark, "late").write.mode("append").parquet(raw.location)
        point_to(self, *args)

    monkeypatch.setattr(type(raw.named), "point_to", append_first)
    assert raw.compact() >= 9
    monkeypatch.setattr(type(raw.named), "point_to", point_to)
    assert same(rows(raw.read()), rows(objects(spark, "late").union(spark.createDataFrame(before, raw.read().schema))))
    assert len(raw.files()) < 5
    assert spark.table(f"{ws.database}.raw_neo").count() == 25
    assert raw.with_loads().where("load_id = 3").count() == 3
    raw.append(objects(spark, "new"))
    assert spark.table(f"{ws.database}.raw_neo").count() == 26
    raw.compact()
    assert raw.read().count() == 26


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_release_reports_what_changed(spark, data_dir, scale, ws):
    folder = f"{data_dir}/{scale}"
    found = tables.release_refresh(spark, folder, ws.root, ws.database)
    stored = tables.read_raw(spark, folder)
    old = {r[:2]: r for r in rows(fx.hazard_summary(fx.fact_table(stored)))}
    new = rows(fx.hazard_summary(fx.fact_table(stored.union(tables.ingest_job(spark, folder)))))
    expected = [(*r[:2], old[r[:2]][2] if r[:2] in old else 0, r[2], old[r[:2]][4] if r[:2] in old else None, r[4]) for r in new]
    assert same(rows(found), expected)


@pytest.mark.parametrize("scale, nth", [("odd", 0), ("sf0.001", 3)])
def test_undoing_a_run_equals_never_loading_it(spark, data_dir, scale, nth, ws):
    folder = f"{data_dir}/{scale}"
    responses = tables.read_responses(spark, folder)
    runs = [r.run_id for r in tables.failed_loads(spark, folder).select("run_id").union(responses.select("run_id")).distinct().orderBy("run_id").collect()]
    raw = ws.raw_table(spark, (tables.table_path(folder, "neo_raw"),))
    brought = jobs.ingest(spark, responses, raw, None, ws).listed.join(responses, "response_id").select("run_id").distinct().orderBy("run_id").collect()
    undone = brought[min(nth, len(brought) - 1)].run_id
    other = jobs.NamedWorkspace(f"{ws.root}/other", f"{ws.database}_other")
    without = other.raw_table(spark, (tables.table_path(folder, "neo_raw"),))
    jobs.ingest(spark, responses.where(~responses.run_id.eqNullSafe(undone)), without, None, other)
    expected = rows(without.read())
    assert same(rows(jobs.undo_run(spark, responses, raw, undone, ws)), expected)
    assert undone in runs and spark.read.parquet(ws.removed).count() > 0
    jobs.ingest(spark, responses, raw, None, ws)
    assert same(rows(jobs.undo_run(spark, responses, raw, undone, ws)), expected)
