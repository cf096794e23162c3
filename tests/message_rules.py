"""A plain-Python statement of the message rules, applied record by record,
used as an independent check of the Spark ingestion."""

import datetime as dt
import json
import re

KEYS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
POINT = re.compile(r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?")


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _const(_):
    raise ValueError("not strict JSON")


def parse_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def parse_point(text):
    m = POINT.fullmatch(text)
    if not m:
        return None
    lon, lat = float(m.group(1)), float(m.group(2))
    if -180 <= lon <= 180 and -90 <= lat <= 90:
        return lon, lat
    return None


def check(body):
    """(reason or None, parsed dict)."""
    if body is None:
        return "not_json", {}
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_constant=_const)
    except (ValueError, _Dup):
        return "not_json", {}
    if not isinstance(obj, dict):
        return "not_json", {}
    if any(k not in obj for k in KEYS):
        return "missing_key", {}
    for k in ("region", "datasource"):
        if not isinstance(obj[k], str) or len(obj[k]) > 255:
            return "bad_label", {}
    out = {"region": obj["region"], "datasource": obj["datasource"]}
    for k, p in (("origin_coord", "origin"), ("destination_coord", "destination")):
        v = obj[k]
        if v is None:
            out[p] = (None, None)
            continue
        pt = parse_point(v) if isinstance(v, str) else None
        if pt is None:
            return "bad_point", {}
        out[p] = pt
    t = obj["datetime"]
    if t is None:
        out["datetime"] = None
    else:
        ts = parse_time(t) if isinstance(t, str) else None
        if ts is None:
            return "bad_time", {}
        out["datetime"] = ts
    return None, out


def envelope_outcome(records, by_record=False):
    """Per record (position, reason, stored, lost_reason, parsed)."""
    checked = [check(r["body"]) for r in records]
    batch_bad = any(c[0] in ("not_json", "missing_key", "bad_label") for c in checked)
    cut = min((i // 500 for i, c in enumerate(checked) if c[0] in ("bad_point", "bad_time")), default=None)
    out = []
    for i, (reason, parsed) in enumerate(checked):
        if by_record:
            stored, lost = reason is None, reason
        else:
            chunk = cut is not None and i // 500 >= cut
            stored = reason is None and not batch_bad and not chunk
            lost = reason or ("batch_rejected" if batch_bad else ("chunk_lost" if chunk else None))
        out.append((i, reason, stored, lost, parsed))
    return out
