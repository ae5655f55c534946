"""Plan properties of the core jobs: JVM-only expressions, pruned scans, pushed filters."""

from __future__ import annotations

import pytest

from perigee.plans import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "derived_measures", "fact_table", "hazard_summary", "hazard_summary_order", "object_counts",
    "quality_report", "feed_scan", "feed_flatten", "request_windows", "first_load_wins", "load_counts",
    "new_objects", "known_objects", "revised_objects",
])
def test_no_python_in_plan(spark, data_dir, name):
    text = plan_text(getattr(tables, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_counts_read_one_column(spark, data_dir):
    text = plan_text(tables.object_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<is_potentially_hazardous:boolean>" in text


def test_summary_reads_only_measures(spark, data_dir):
    text = plan_text(tables.hazard_summary(spark, f"{data_dir}/sf0.001"))
    assert "nasa_jpl_url" not in text and "neo_name" not in text and "ingested_at" not in text


def test_run_filter_reaches_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = tables.new_objects(spark, folder, run_id=tables.latest_loaded_run(spark, folder))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id," in plan_text(df)


@pytest.mark.parametrize("partitions", [1, 64])
def test_payloads_are_parsed_where_they_are_read(spark, partitions):
    from perigee.sources import feed
    from helpers import document, responses_frame, at

    responses = responses_frame(spark, [(i, 1, at(20), document({"2026-06-20": []})) for i in range(64)])
    plan = plan_text(feed.decode_responses(responses.coalesce(partitions)).select("response_id", "loadable"))
    assert "Exchange" not in plan
