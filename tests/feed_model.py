"""A plain-Python model of the feed rules, used as a brute-force oracle.

It reads documents with the standard ``json`` module and applies the current
document choice, the verdicts and the flattening rules one document at a time.
Tests compare the Spark jobs with it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
ABSENT = object()


def parse(body):
    try:
        return json.loads(body)
    except ValueError:
        return ABSENT


def current_documents(fetches):
    """fetches: iterable of dicts with doc_id, run_date, segment, fetched_at, http_status, body."""
    by_id = {}
    for f in fetches:
        if f["http_status"] == 200:
            by_id[f["doc_id"]] = f
    best = {}
    for f in by_id.values():
        key = (f["run_date"], f["segment"])
        if key not in best or (f["fetched_at"], f["doc_id"]) > (best[key]["fetched_at"], best[key]["doc_id"]):
            best[key] = f
    return best


def get(node, key):
    if isinstance(node, dict) and key in node:
        return node[key]
    return ABSENT


def path(node, *keys):
    for k in keys:
        node = get(node, k)
        if node is ABSENT:
            return ABSENT
    return node


def numeric(v, commas=False):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return math.isfinite(v)
    if isinstance(v, str):
        s = v.replace(",", "") if commas else v
        return NUMERAL.fullmatch(s) is not None
    return False


def bad_number(v, commas=False):
    return v is not ABSENT and (v is None or not numeric(v, commas))


def real_date(s):
    if not isinstance(s, str) or not ISO_DATE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def bad_date(v):
    if v is ABSENT or v is None or v == "":
        return False
    return real_date(v) is None


def approaches_of(obj):
    cad = get(obj, "close_approach_data")
    return cad if isinstance(cad, list) else []


def object_bad(obj):
    meters = path(obj, "estimated_diameter", "meters")
    return (
        get(obj, "name") is None
        or get(obj, "estimated_diameter") is None
        or meters is None
        or bad_number(get(meters, "estimated_diameter_min") if meters is not ABSENT else ABSENT)
        or bad_number(get(meters, "estimated_diameter_max") if meters is not ABSENT else ABSENT)
    )


def approach_bad(a):
    rv, md = get(a, "relative_velocity"), get(a, "miss_distance")
    return (
        rv is None
        or md is None
        or bad_number(get(rv, "kilometers_per_hour") if rv is not ABSENT else ABSENT, True)
        or bad_number(get(md, "kilometers") if md is not ABSENT else ABSENT, True)
        or bad_number(get(md, "astronomical") if md is not ABSENT else ABSENT)
        or bad_number(get(md, "lunar") if md is not ABSENT else ABSENT)
        or bad_date(get(a, "close_approach_date"))
    )


def object_rejected(obj):
    return object_bad(obj) or any(approach_bad(a) for a in approaches_of(obj))


def verdict(status, body):
    if status != 200:
        return "http_error"
    doc = parse(body)
    if doc is ABSENT:
        return "invalid_json"
    neo = get(doc, "near_earth_objects")
    if neo is None:
        return "failed"
    lists = neo.values() if isinstance(neo, dict) else []
    for lst in lists:
        if lst is None:
            return "failed"
        for obj in lst if isinstance(lst, list) else []:
            if object_rejected(obj):
                return "failed"
    if not any(approaches_of(o) for lst in lists if isinstance(lst, list) for o in lst):
        return "empty"
    return "ok"


WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def num(v, commas=False, absent=0.0):
    if v is ABSENT:
        return absent
    if v is None or not numeric(v, commas):
        return None
    if isinstance(v, str):
        return float(v.replace(",", "") if commas else v)
    return float(v)


def text(v, absent):
    if v is ABSENT:
        return absent
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def flag(v):
    if v is ABSENT:
        return False
    return v if isinstance(v, bool) or v is None else None


def flatten_object(obj):
    meters = path(obj, "estimated_diameter", "meters")
    name = get(obj, "name")
    return {
        "neo_id": text(get(obj, "id"), None),
        "neo_reference_id": text(get(obj, "neo_reference_id"), None),
        "name": "" if name is ABSENT else name.strip(),
        "absolute_magnitude_h": num(get(obj, "absolute_magnitude_h")),
        "estimated_diameter_min_meters": num(get(meters, "estimated_diameter_min") if meters is not ABSENT else ABSENT),
        "estimated_diameter_max_meters": num(get(meters, "estimated_diameter_max") if meters is not ABSENT else ABSENT),
        "is_potentially_hazardous": flag(get(obj, "is_potentially_hazardous_asteroid")),
        "is_sentry_object": flag(get(obj, "is_sentry_object")),
        "nasa_jpl_url": text(get(obj, "nasa_jpl_url"), ""),
    }


def flatten_approach(a):
    rv, md = get(a, "relative_velocity"), get(a, "miss_distance")
    epoch = get(a, "epoch_date_close_approach")
    return {
        "observation_date": real_date(get(a, "close_approach_date")),
        "epoch_close_approach": None if epoch in (ABSENT, None) else int(epoch),
        "relative_velocity_kmh": num(get(rv, "kilometers_per_hour") if rv is not ABSENT else ABSENT, True),
        "miss_distance_km": num(get(md, "kilometers") if md is not ABSENT else ABSENT, True),
        "miss_distance_astronomical": num(get(md, "astronomical") if md is not ABSENT else ABSENT),
        "miss_distance_lunar": num(get(md, "lunar") if md is not ABSENT else ABSENT),
        "orbiting_body": text(get(a, "orbiting_body"), "Earth"),
    }


def flatten_document(doc):
    """(date_key, row) pairs of one parsed, valid document."""
    neo = get(doc, "near_earth_objects")
    for key, lst in (neo.items() if isinstance(neo, dict) else []):
        for obj in lst if isinstance(lst, list) else []:
            for a in approaches_of(obj):
                yield key, {**flatten_object(obj), **flatten_approach(a)}


def flatten_feed(fetches):
    rows = []
    for (run_date, segment), f in current_documents(fetches).items():
        if verdict(200, f["body"]) != "ok":
            continue
        for _key, row in flatten_document(parse(f["body"])):
            rows.append({"run_date": run_date, "segment": segment, **row})
    return rows


VALUE_COLUMNS = [
    "neo_id", "neo_reference_id", "name", "observation_date", "epoch_close_approach",
    "absolute_magnitude_h", "estimated_diameter_min_meters", "estimated_diameter_max_meters",
    "is_potentially_hazardous", "is_sentry_object", "relative_velocity_kmh", "miss_distance_km",
    "miss_distance_astronomical", "miss_distance_lunar", "orbiting_body", "nasa_jpl_url",
]


def value_key(row):
    return tuple("NaN" if isinstance(row[c], float) and row[c] != row[c] else row[c] for c in VALUE_COLUMNS)


def day_batches(fetches, days):
    """({day: blocked}, {day: [rows]}) for the given run dates."""
    blocked, batch = {}, {}
    for (run_date, _segment), f in current_documents(fetches).items():
        if run_date not in days:
            continue
        v = verdict(200, f["body"])
        blocked[run_date] = blocked.get(run_date, False) or v in ("invalid_json", "failed")
        rows = batch.setdefault(run_date, [])
        if v == "ok":
            rows.extend(row for _k, row in flatten_document(parse(f["body"])))
    return blocked, batch


def backfill(stored, fetches, days):
    """The one-job multi-day load rule."""
    blocked, batch = day_batches(fetches, set(days))
    loaded = {d for d in days if not blocked.get(d, False) and batch.get(d)}
    kept = [r for r in stored if r["observation_date"] is None or r["observation_date"] not in loaded]
    kept_keys = {value_key(r) for r in kept}
    out = list(kept)
    for d in loaded:
        for r in batch[d]:
            p = r["observation_date"]
            if p in loaded:
                if p <= d:
                    out.append(r)
            elif value_key(r) not in kept_keys:
                out.append(r)
    return out


def replay(stored, fetches, days):
    """The daily rule applied to each run date in ascending order."""
    blocked, batch = day_batches(fetches, set(days))
    table = list(stored)
    for d in sorted(days):
        if blocked.get(d, False) or not batch.get(d):
            continue
        kept = [r for r in table if r["observation_date"] != d]
        keys = {value_key(r) for r in kept}
        table = (
            kept
            + [r for r in batch[d] if r["observation_date"] == d]
            + [r for r in batch[d] if r["observation_date"] != d and value_key(r) not in keys]
        )
    return table


def declared(doc):
    ec = get(doc, "element_count")
    if ec is ABSENT:
        return 0
    return ec if isinstance(ec, int) and not isinstance(ec, bool) else None


def census(fetches):
    rows = []
    for (rd, seg), f in current_documents(fetches).items():
        doc = parse(f["body"])
        if doc is ABSENT:
            continue
        neo = get(doc, "near_earth_objects")
        n_keys = 0 if neo is ABSENT else (len(neo) if isinstance(neo, dict) else None)
        if isinstance(neo, dict) and neo:
            for k, lst in neo.items():
                rows.append((rd, seg, k, n_keys, declared(doc), len(lst) if isinstance(lst, list) else None))
        else:
            rows.append((rd, seg, None, n_keys, declared(doc), None))
    return rows


def census_mismatch(fetches):
    rows = []
    for (rd, seg), f in current_documents(fetches).items():
        if verdict(200, f["body"]) not in ("ok", "empty"):
            continue
        doc = parse(f["body"])
        neo = get(doc, "near_earth_objects")
        n = sum(len(lst) for lst in neo.values() if isinstance(lst, list)) if isinstance(neo, dict) else 0
        ec = declared(doc)
        if ec is None or ec != n:
            rows.append((rd, seg, f["doc_id"], ec, n))
    return rows


def skipped(fetches):
    rows = []
    for (rd, seg), f in current_documents(fetches).items():
        if verdict(200, f["body"]) != "ok":
            continue
        for k, lst in get(parse(f["body"]), "near_earth_objects").items():
            for obj in lst if isinstance(lst, list) else []:
                if not approaches_of(obj):
                    o = flatten_object(obj)
                    rows.append((rd, seg, k, o["neo_id"], o["name"]))
    return rows


def off_day(fetches):
    rows = []
    for (rd, seg), f in current_documents(fetches).items():
        if verdict(200, f["body"]) != "ok":
            continue
        for k, row in flatten_document(parse(f["body"])):
            if row["observation_date"] is None or row["observation_date"] != real_date(k):
                rows.append((rd, seg, k, row["neo_id"], row["observation_date"], row["epoch_close_approach"]))
    return rows


def missing(fetches, start, end):
    segments = {f["segment"] for f in fetches}
    cur = current_documents(fetches)
    rows = []
    d = start
    while d <= end:
        for seg in segments:
            f = cur.get((d, seg))
            v = None if f is None else verdict(200, f["body"])
            if f is None:
                rows.append((d, seg, "no_document"))
            elif v in ("invalid_json", "failed"):
                rows.append((d, seg, v))
        d += dt.timedelta(days=1)
    return rows


def rejects(fetches):
    """(reject keys without reason, kept rows) of per-object quarantine."""
    out, kept = [], []
    for (rd, seg), f in current_documents(fetches).items():
        doc = parse(f["body"])
        if doc is ABSENT or get(doc, "near_earth_objects") is None:
            out.append((rd, seg, None, None))
            continue
        neo = get(doc, "near_earth_objects")
        for k, lst in (neo.items() if isinstance(neo, dict) else []):
            if lst is None:
                out.append((rd, seg, k, None))
                continue
            for obj in lst if isinstance(lst, list) else []:
                if object_rejected(obj):
                    out.append((rd, seg, k, text(get(obj, "id"), None)))
                else:
                    for a in approaches_of(obj):
                        kept.append({"run_date": rd, "segment": seg, **flatten_object(obj), **flatten_approach(a)})
    return out, kept
