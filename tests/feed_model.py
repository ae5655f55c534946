"""A plain-Python model of decoding, flattening and loading saved responses.

It walks each payload with ``json`` and replays the loads one at a time, the
slow obvious way, so the Spark jobs can be compared with it on whole tables.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

REQUIRED = ("id", "name", "nasa_jpl_url", "is_potentially_hazardous_asteroid", "is_sentry_object",
            "absolute_magnitude_h", "close_approach_data", "estimated_diameter")
DECIMAL = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _number_ok(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and bool(DECIMAL.match(v))


def _first(obj):
    cad = obj.get("close_approach_data")
    return cad[0] if cad else None


def classify(status, payload):
    """(failure_reason or None, parsed document or None)."""
    if status != 200:
        return "http_status", None
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed_json", None
    if not isinstance(doc, dict):
        return "malformed_json", None
    days = doc.get("near_earth_objects")
    if "element_count" not in doc or not isinstance(days, dict):
        return "missing_field", None
    for objs in days.values():
        if not isinstance(objs, list):
            return "missing_field", None
        for o in objs:
            if not all(k in o for k in REQUIRED):
                return "missing_field", None
            ed = o["estimated_diameter"]
            km = ed.get("kilometers") if isinstance(ed, dict) else None
            if not isinstance(km, dict) or "estimated_diameter_min" not in km or "estimated_diameter_max" not in km:
                return "missing_field", None
    for objs in days.values():
        for o in objs:
            a = _first(o) or {}
            for parent, leaf in (("relative_velocity", "kilometers_per_hour"), ("miss_distance", "kilometers")):
                if parent in a:
                    p = a[parent]
                    if not isinstance(p, dict):
                        return "bad_number", None
                    if leaf in p and not _number_ok(p[leaf]):
                        return "bad_number", None
    return None, doc


def _double(v):
    return None if v is None else float(v)


def flatten(response_id, doc, stamp_text):
    out = []
    for day, objs in doc["near_earth_objects"].items():
        for o in objs:
            a = _first(o) or {}
            km = o["estimated_diameter"]["kilometers"]
            rv = a.get("relative_velocity") or {}
            md = a.get("miss_distance") or {}
            out.append((
                response_id, day, o["id"], o["name"], o["nasa_jpl_url"],
                o["is_potentially_hazardous_asteroid"], o["is_sentry_object"],
                _double(o["absolute_magnitude_h"]),
                _double(km["estimated_diameter_min"]), _double(km["estimated_diameter_max"]),
                a.get("close_approach_date"),
                _double(rv.get("kilometers_per_hour", 0.0)), _double(md.get("kilometers", 0.0)),
                a.get("orbiting_body"), stamp_text,
            ))
    return out


def load_responses(folder):
    return pq.read_table(f"{folder}/feed_responses.parquet").to_pylist()


def stored_keys(folder):
    return set(pq.read_table(f"{folder}/neo_raw.parquet", columns=["neo_id"]).column("neo_id").to_pylist())


def model(folder, stamp_text):
    """scan rows, flattened rows, per-load (declared, parsed, inserted) and appended rows."""
    responses = load_responses(folder)
    scan, flat, loads = {}, [], []
    for r in responses:
        reason, doc = classify(r["status_code"], r["payload"])
        scan[r["response_id"]] = (reason, doc["element_count"] if doc else None)
        if doc is not None:
            rows = flatten(r["response_id"], doc, stamp_text)
            flat.extend(rows)
            loads.append((r["fetched_at"], r["response_id"], r["run_id"], doc["element_count"], rows))
    loads.sort(key=lambda x: (x[0], x[1]))
    seen = stored_keys(folder)
    first_rows, counts, appended = [], {}, []
    first_seen = set()
    for _, rid, _, declared, rows in loads:
        keys = {row[2] for row in rows}
        first_rows.extend(row for row in rows if row[2] not in first_seen)
        first_seen |= keys
        new = [row for row in rows if row[2] not in seen]
        appended.extend(new)
        seen |= keys
        counts[rid] = (declared, len(rows), len(new))
    return dict(scan=scan, flat=flat, first=first_rows, counts=counts, appended=appended, loads=loads)
