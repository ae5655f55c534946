"""Small helpers shared by the tests."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import duckdb

from perigee.schemas import FEED_RESPONSES_DDL, RAW_DDL


def rows(df, order=None):
    """Collected rows as tuples, sorted so that comparisons ignore row order."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=_sort_key) if order is None else out


def _sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def same(a, b):
    """Row lists equal, with -0.0 equal to 0.0 and floats compared within 1e-9 relative."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) and math.isnan(v):
                    continue
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=0.0) and u != v:
                    return False
            elif u != v:
                return False
    return True


def duck(sql: str, **tables: str):
    """Run reference SQL in DuckDB over Parquet files given as view name -> path."""
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def raw_frame(spark, records):
    """A raw-table DataFrame from dicts; missing columns are NULL."""
    from perigee.schemas import RAW_NAMES

    data = [tuple(r.get(c) for c in RAW_NAMES) for r in records]
    return spark.createDataFrame(data, RAW_DDL)


def neo_object(neo_id, name=None, hazardous=False, min_km=0.31, max_km=0.64, approaches=None, **extra):
    """A feed object as the live feed lists it (made up for the tests)."""
    obj = {
        "id": neo_id,
        "neo_reference_id": neo_id,
        "name": name if name is not None else f"({neo_id})",
        "nasa_jpl_url": f"https://example.org/neo/{neo_id}",
        "absolute_magnitude_h": 17.3,
        "estimated_diameter": {"kilometers": {"estimated_diameter_min": min_km, "estimated_diameter_max": max_km}},
        "is_potentially_hazardous_asteroid": hazardous,
        "close_approach_data": approaches if approaches is not None else [approach()],
        "is_sentry_object": False,
    }
    obj.update(extra)
    return obj


def approach(day="2026-06-20", kmh="71234.25", km="8765432.75", body="Earth"):
    out = {"close_approach_date": day, "orbiting_body": body}
    if kmh is not ...:
        out["relative_velocity"] = {"kilometers_per_second": "1.0", "kilometers_per_hour": kmh}
    if km is not ...:
        out["miss_distance"] = {"astronomical": "0.01", "kilometers": km}
    return out


def document(days: dict, element_count=None) -> str:
    doc = {"links": {}, "near_earth_objects": days}
    doc["element_count"] = sum(len(v) for v in days.values()) if element_count is None else element_count
    return json.dumps(doc)


def responses_frame(spark, items):
    """Saved responses from (response_id, run_id, fetched_at, payload[, status]) tuples."""
    data = []
    for item in items:
        rid, run, fetched, payload = item[:4]
        status = item[4] if len(item) > 4 else 200
        data.append((rid, run, date(2026, 6, 20), date(2026, 6, 27), fetched, status, payload))
    return spark.createDataFrame(data, FEED_RESPONSES_DDL)


def at(day: int, hour: int = 6) -> datetime:
    return datetime(2026, 6, day, hour, 0, 0)
