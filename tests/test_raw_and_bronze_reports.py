"""Raw-layer, bronze and further silver reports against plain-Python computations."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from eventstrata.operators import raw_stats
from eventstrata.plans import reports, runs
from eventstrata.sources import tables
from tests.envelope_rules import parse_instant

SCALES = ["sf0.01", "odd"]


def _lines(spark, data_root, scale):
    return tables.landed_lines(spark, f"{data_root}/{scale}").collect()


def _str(v):
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", SCALES)
def test_scans(spark, data_root, scale):
    lines = _lines(spark, data_root, scale)
    got = {(r.path, r.line_no): r for r in reports.run_scan_jsonl_recursive(spark, f"{data_root}/{scale}").collect()}
    want = [r for r in lines if r.path.startswith("page_load/")]
    assert sorted(got) == sorted((r.path, r.line_no) for r in want)
    for r in want:
        doc, row = json.loads(r.line), got[(r.path, r.line_no)]
        m = doc["metadata"]
        assert (row.event_name, row.event_version, row.event_time) == (m["name"], m["version"], m["timestamp"])
        assert json.loads(row.payload) == doc["payload"]
    got = {(r.path, r.line_no): tuple(r)[2:] for r in reports.run_scan_event_type(spark, f"{data_root}/{scale}").collect()}
    want = {}
    for r in lines:
        if r.path.startswith("click/v1/"):
            doc = json.loads(r.line)
            parts = r.path.split("/")
            p = doc["payload"]
            want[(r.path, r.line_no)] = (int(parts[-4]), int(parts[-3]), int(parts[-2]), doc["metadata"]["timestamp"],
                                         _str(p.get("page")), _str(p.get("element")), _str(p.get("user_name")))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_raw_day_vs_utc_day(spark, data_root, scale):
    want = {}
    for r in _lines(spark, data_root, scale):
        parts = r.path.split("/")
        folder = dt.date(int(parts[-4]), int(parts[-3]), int(parts[-2]))
        ts = parse_instant(json.loads(r.line)["metadata"]["timestamp"])
        if ts is not None and ts.date() != folder:
            want[(r.path, r.line_no)] = (folder, ts.date())
    got = {(r.path, r.line_no): (r.folder_date, r.utc_date)
           for r in reports.run_raw_day_vs_utc_day(spark, f"{data_root}/{scale}").collect()}
    assert got == want


def _leaves(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _leaves(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            _leaves(v, f"{path}[]", out)
    else:
        kind = ("boolean" if isinstance(value, bool) else "int" if isinstance(value, int)
                else "float" if isinstance(value, float) else "string" if isinstance(value, str) else None)
        out[path].add(kind)


def _merged(seen):
    seen = seen - {None}
    return ("bigint" if seen == {"int"} else "double" if seen in ({"float"}, {"int", "float"})
            else "boolean" if seen == {"boolean"} else "string")


@pytest.mark.parametrize("scale", SCALES)
def test_schema_reports(spark, data_root, scale):
    lines = _lines(spark, data_root, scale)
    kinds = defaultdict(lambda: defaultdict(set))
    keys = defaultdict(lambda: defaultdict(set))
    for r in lines:
        doc = json.loads(r.line)
        key = (doc["metadata"]["name"], doc["metadata"]["version"])
        _leaves(doc["payload"], "", kinds[key])
        keys[key[0]][key[1]] |= set(doc["payload"])
    want = {}
    for (name, version), paths in kinds.items():
        for path, seen in paths.items():
            want[(name, version, path)] = _merged(seen)
    got = {tuple(r)[:3]: r.field_type for r in reports.run_infer_event_schema(spark, f"{data_root}/{scale}").collect()}
    assert got == want

    drift = {}
    for name, versions in keys.items():
        if len(versions) < 2:
            continue
        all_v = sorted(versions)
        for field in set().union(*versions.values()):
            having = sorted(v for v, ks in versions.items() if field in ks)
            if len(having) < len(all_v):
                drift[(name, field)] = (having, all_v)
    got = {(r.event_name, r.field): (list(r.versions), list(r.all_versions))
           for r in reports.run_schema_drift_by_version(spark, f"{data_root}/{scale}").collect()}
    assert got == drift

    fields = set()
    for r in lines:
        if r.path.startswith("page_load/v2/"):
            doc = json.loads(r.line)
            fields |= {f"metadata.{k}" for k in doc["metadata"]} | {f"payload.{k}" for k in doc["payload"]}
    table = {"metadata.name", "metadata.timestamp", "metadata.version", "payload.browser", "payload.page",
             "payload.user_name"}
    want = {f: "new" for f in fields - table} | {f: "missing" for f in table - fields}
    got = {r.field: r.status for r in reports.run_bronze_schema_check(spark, f"{data_root}/{scale}").collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_bronze_reports(spark, data_root, scale):
    bronze = tables.bronze_page_load(spark, f"{data_root}/{scale}").collect()
    texts = {r.metadata.timestamp for r in bronze}
    got = {r.timestamp_text: r.event_ts for r in reports.run_cast_event_time(spark, f"{data_root}/{scale}").collect()}
    assert got == {t: parse_instant(t) for t in texts}
    mapped = [(r.metadata.name, r.metadata.version, parse_instant(r.metadata.timestamp), r.payload.page,
               r.payload.user_name, r.payload.browser) for r in bronze]
    got = Counter(tuple(r) for r in reports.run_flatten_page_loads(spark, f"{data_root}/{scale}").collect())
    assert got == Counter(mapped)
    audit = reports.run_row_count_audit(spark, f"{data_root}/{scale}").first()
    assert tuple(audit) == (len(bronze), len(set(mapped)), len(bronze) - len(set(mapped)))
    dedup = reports.run_dedup_rows(spark, f"{data_root}/{scale}").collect()
    assert len(dedup) == len({(tuple(r.metadata), tuple(r.payload)) for r in bronze})


@pytest.mark.parametrize("scale", SCALES)
def test_silver_extras(spark, data_root, scale):
    silver = tables.silver_page_load(spark, f"{data_root}/{scale}").collect()
    daily = Counter((r.event_ts.date(), r.page) for r in silver if r.event_ts is not None and r.page is not None)
    by_page = defaultdict(dict)
    for (d, p), n in daily.items():
        by_page[p][d] = n
    want = {}
    for p, days in by_page.items():
        first = min(days)
        for d, n in days.items():
            if (d - first).days < 7:
                continue
            prior = [days.get(d - dt.timedelta(days=i), 0) for i in range(1, 8)]
            mean = sum(prior) / 7
            std = math.sqrt(sum((x - mean) ** 2 for x in prior) / 7)
            if std > 0 and abs(n - mean) > 3 * std:
                want[(d, p)] = (n, mean, std, (n - mean) / std)
    got = {(r.date, r.page): (r.loads, r.mean_7d, r.std_7d, r.z)
           for r in reports.run_anomaly_days(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[k], v))

    def canon(page):
        c = page.split("?", 1)[0]
        if len(c) > 1 and c.endswith("/"):
            c = c[:-1]
        return c.lower()

    groups = defaultdict(lambda: [set(), 0])
    for r in silver:
        if r.page is not None:
            g = groups[canon(r.page)]
            g[0].add(r.page)
            g[1] += 1
    want = {c: (sorted(v, key=lambda s: s.encode("utf-16-be")), n) for c, (v, n) in groups.items() if len(v) >= 2}
    got = {r.canonical_page: (list(r.variants), r.loads)
           for r in reports.run_page_spelling_variants(spark, f"{data_root}/{scale}").collect()}
    assert {k: (sorted(v[0]), v[1]) for k, v in got.items()} == {k: (sorted(v[0]), v[1]) for k, v in want.items()}

    users = defaultdict(set)
    for r in silver:
        if r.event_ts is not None and r.user_name is not None:
            users[r.event_ts.date()].add(r.user_name)
    got = {r.date: r.approx_users for r in reports.run_approx_daily_active_users(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(users)
    for d, u in users.items():
        exact = len(u)
        assert got[d] == exact if exact < 100 else abs(got[d] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_encode_events_round_trip(spark, data_root, scale):
    silver = tables.silver_page_load(spark, f"{data_root}/{scale}").collect()
    want = Counter()
    for r in silver:
        ts = r.event_ts.strftime("%Y-%m-%dT%H:%M:%S.%f") if r.event_ts else None
        want[json.dumps({"metadata": {"name": r.event_name, "version": r.event_version, "timestamp": ts},
                         "payload": {"page": r.page, "user_name": r.user_name, "browser": r.browser}},
                        sort_keys=True)] += 1
    got = Counter(json.dumps(json.loads(r.line), sort_keys=True)
                  for r in runs.run_encode_events(spark, f"{data_root}/{scale}").collect())
    assert got == want


def test_schema_of_odd_payloads(spark):
    # Invented payloads whose kinds Spark's own types would blur; each has an event name of its own, then all share one.
    payloads = [
        '{"a": 1}', '{"a": 2.0}', '{"a": 1e3}', '{"a": 12345678901234567890}', '{"a": [1, 2.5]}', '{"a": [5, "x"]}', '{"a": []}', '{"a": [null]}',
        '{"a": {}}', '{"a": [{}, null]}', '{"a": [{"b": 1}, {"b": null, "c": true}]}', '{"a": [{"b": 1}, 7]}', '{"a": [[1], [true]]}',
        '{"a": [{"b": 1}]}', '{"a": [{"b": 1}, null]}', '{"a": null}', '{"x: DECIMAL(1,2)": "VARIANT", "d.e": 0.5}', '{"a": 1, "a": "x"}', "{}",
    ]
    events = [(f"e{i}", p) for i, p in enumerate(payloads)] + [("all", p) for p in payloads]
    rows = [(f"{n}/v1/2026/3/1/x", i, '{"metadata": {"name": "%s", "version": "v1"}, "payload": %s}' % (n, p)) for i, (n, p) in enumerate(events)]
    kinds = defaultdict(lambda: defaultdict(set))
    for name, payload in events:
        _leaves(json.loads(payload), "", kinds[name])
    got = raw_stats.infer_event_schema(spark.createDataFrame(rows, tables.LANDED_LINES)).collect()
    assert {(r.event_name, r.field_path): r.field_type for r in got} == {
        (name, path): _merged(seen) for name, paths in kinds.items() for path, seen in paths.items()
    }
