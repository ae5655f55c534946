"""Facts, summary and counts: worked examples, band edges and the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import duck, raw_frame, rows, same
from perigee.functions.rounding import round_half_away
from perigee.operators import facts as fx
from perigee.plans import tables

STAMP = "2026-06-20T00:00:00"

# Made-up objects with measures whose results are easy to work out.
CLEAN = [
    dict(neo_id="731", neo_name="Wren", is_potentially_hazardous=False, is_sentry_object=True,
         abs_magnitude=16.1, min_diameter_km=1.4, max_diameter_km=2.2, close_approach_date="2031-02-03",
         relative_velocity_kmh=16093.44, miss_distance_km=7688000.0, orbiting_body="Venus", ingested_at=STAMP),
    dict(neo_id="732", neo_name="Finch", is_potentially_hazardous=True, is_sentry_object=False,
         abs_magnitude=24.4, min_diameter_km=0.03, max_diameter_km=0.07, close_approach_date="2031-05-17",
         relative_velocity_kmh=80467.2, miss_distance_km=19220000.0, orbiting_body="Earth", ingested_at=STAMP),
    dict(neo_id="733", neo_name="Heron", is_potentially_hazardous=False, is_sentry_object=False,
         abs_magnitude=19.9, min_diameter_km=0.2, max_diameter_km=0.4, close_approach_date="2031-11-29",
         relative_velocity_kmh=32186.88, miss_distance_km=96100000.0, orbiting_body="Earth", ingested_at=STAMP),
]
NO_APPROACH = dict(neo_id="740", neo_name="Never near", is_potentially_hazardous=False, is_sentry_object=False,
                   abs_magnitude=18.0, min_diameter_km=0.6, max_diameter_km=0.8, relative_velocity_kmh=0.0,
                   miss_distance_km=0.0, ingested_at=STAMP)


def test_fact_rows_keep_count_and_drop_url(spark):
    facts = fx.fact_table(raw_frame(spark, CLEAN))
    assert facts.count() == 3
    assert "nasa_jpl_url" not in facts.columns
    assert len(facts.columns) == 17


def test_worked_measures_and_classes(spark):
    facts = fx.fact_table(raw_frame(spark, CLEAN + [NO_APPROACH]))
    got = {r["neo_id"]: r for r in facts.collect()}
    assert [got[k]["avg_diameter_km"] for k in ("731", "732", "733")] == [1.8, 0.05, 0.3]
    assert [got[k]["relative_velocity_mph"] for k in ("731", "732", "733", "740")] == [10000.0, 50000.0, 20000.0, 0.0]
    assert [got[k]["miss_distance_lunar"] for k in ("731", "732", "733")] == [20.0, 50.0, 250.0]
    assert [got[k]["size_category"] for k in ("731", "732", "733", "740")] == [
        "Very Large (1km+)", "Medium (10m - 100m)", "Large (100m - 1km)", "Large (100m - 1km)"]
    assert [got[k]["proximity_category"] for k in ("731", "732", "733", "740")] == [
        "Close (1M - 10M km)", "Moderate (10M - 50M km)", "Distant (50M+ km)", "Very Close (< 1M km)"]


def test_summary_worked_example_in_order(spark):
    summary = fx.ordered_summary(fx.hazard_summary(fx.fact_table(raw_frame(spark, CLEAN + [NO_APPROACH]))))
    assert [tuple(r) for r in summary.collect()] == [
        (True, "Medium (10m - 100m)", 1, 19220000.0, 19220000.0, 80467.2, 80467.2, 0.05),
        (False, "Large (100m - 1km)", 2, 48050000.0, 0.0, 16093.44, 32186.88, 0.5),
        (False, "Very Large (1km+)", 1, 7688000.0, 7688000.0, 16093.44, 16093.44, 1.8),
    ]


def test_rounding_is_half_away_in_double_arithmetic(spark):
    df = spark.createDataFrame([(0.145,), (2.5,), (-2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got[0] == 0.14
    got0 = [r[0] for r in df.select(round_half_away(F.col("x"), 0)).collect()]
    assert got0 == [0.0, 3.0, -3.0, None]


def test_size_uses_rounded_midpoint_and_band_edges(spark):
    recs = [
        dict(neo_id="a", min_diameter_km=0.0099996, max_diameter_km=0.0099996),
        dict(neo_id="b", min_diameter_km=0.01, max_diameter_km=0.01),
        dict(neo_id="c", min_diameter_km=0.1, max_diameter_km=0.1),
        dict(neo_id="d", min_diameter_km=1.0, max_diameter_km=1.0),
        dict(neo_id="e", min_diameter_km=None, max_diameter_km=1.0),
    ]
    got = {r["neo_id"]: r["size_category"] for r in fx.size_classes(raw_frame(spark, recs)).collect()}
    assert got == {
        "a": "Medium (10m - 100m)",
        "b": "Medium (10m - 100m)",
        "c": "Large (100m - 1km)",
        "d": "Very Large (1km+)",
        "e": "Very Large (1km+)",
    }


def test_proximity_band_edges(spark):
    recs = [dict(neo_id=str(i), miss_distance_km=d) for i, d in
            enumerate([1e6, 1e7, 5e7, -1000.0, 0.0, None])]
    got = [r["proximity_category"] for r in
           fx.proximity_classes(raw_frame(spark, recs)).orderBy(F.col("neo_id").cast("int")).collect()]
    assert got == ["Close (1M - 10M km)", "Moderate (10M - 50M km)", "Distant (50M+ km)",
                   "Very Close (< 1M km)", "Very Close (< 1M km)", "Distant (50M+ km)"]


def test_hazard_filter_drops_false_and_null(spark):
    recs = CLEAN + [dict(neo_id="x", is_potentially_hazardous=None)]
    got = fx.hazardous_objects(fx.fact_table(raw_frame(spark, recs)))
    assert [r["neo_id"] for r in got.collect()] == ["732"]


def test_summary_order_ties_by_size_and_null_flag_last(spark):
    recs = [
        dict(neo_id="1", is_potentially_hazardous=None, min_diameter_km=2.0, max_diameter_km=2.0),
        dict(neo_id="2", is_potentially_hazardous=False, min_diameter_km=0.5, max_diameter_km=0.5),
        dict(neo_id="3", is_potentially_hazardous=False, min_diameter_km=0.05, max_diameter_km=0.05),
        dict(neo_id="4", is_potentially_hazardous=True, min_diameter_km=0.001, max_diameter_km=0.001),
    ]
    pos = fx.summary_positions(fx.hazard_summary(fx.fact_table(raw_frame(spark, recs))))
    assert [(r[0], r[1], r[2]) for r in pos.orderBy("position").collect()] == [
        (1, True, "Small (< 10m)"),
        (2, False, "Large (100m - 1km)"),
        (3, False, "Medium (10m - 100m)"),
        (4, None, "Very Large (1km+)"),
    ]


def test_counts_on_empty_table(spark):
    got = fx.object_counts(raw_frame(spark, [])).collect()
    assert [tuple(r) for r in got] == [(0, 0)]


def test_summary_counts_add_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = tables.hazard_summary(spark, folder).agg(F.sum("total_objects")).first()[0]
    assert total == tables.read_raw(spark, folder).count()


def test_results_do_not_depend_on_partitions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    raw = tables.read_raw(spark, folder)
    a = rows(fx.hazard_summary(fx.fact_table(raw)))
    b = rows(fx.hazard_summary(fx.fact_table(raw.repartition(7, "abs_magnitude"))))
    assert same(a, b)


ORACLES = [
    ("derived_measures", fx.DERIVED_MEASURES_SQL),
    ("size_category", fx.SIZE_CATEGORY_SQL),
    ("proximity_category", fx.PROXIMITY_CATEGORY_SQL),
    ("fact_table", fx.FACT_TABLE_SQL),
    ("hazardous_objects", fx.HAZARDOUS_OBJECTS_SQL),
    ("hazard_summary", fx.HAZARD_SUMMARY_SQL),
    ("hazard_summary_order", fx.HAZARD_SUMMARY_ORDER_SQL),
    ("object_counts", fx.OBJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    folder = f"{data_dir}/{scale}"
    got = rows(getattr(tables, name)(spark, folder))
    expected = sorted(duck(sql, neo_raw=tables.table_path(folder, "neo_raw")), key=lambda r: tuple(
        (v is None, repr(type(v)), v if v is not None else 0) for v in r))
    assert same(got, expected)
