"""A plain-Python statement of the envelope rules, row by row, to test the Spark expressions."""

from __future__ import annotations

import datetime as dt
import json
import re

TS = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?"
)


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _bad_constant(_):
    raise ValueError("not JSON")


def parse_instant(text):
    m = TS.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return base


def classify(body):
    """(reason or None, name or None) for one posted body."""
    try:
        doc = json.loads(body, object_pairs_hook=_no_dups, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    meta = doc.get("metadata")
    name = meta.get("name") if isinstance(meta, dict) else None
    name = name if isinstance(name, str) else None
    if not isinstance(meta, dict):
        return "bad_metadata", None
    fields = [meta.get(k) for k in ("name", "version", "timestamp")]
    if not all(isinstance(f, str) for f in fields) or fields[0] == "" or fields[1] == "":
        return "bad_metadata", name
    if not isinstance(doc.get("payload"), dict):
        return "bad_payload", name
    if parse_instant(fields[2]) is None:
        return "bad_timestamp", name
    return None, name
