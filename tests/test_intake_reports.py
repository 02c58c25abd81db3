"""Intake reports against plain-Python computations over every post."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from eventstrata.plans import reports
from eventstrata.sources import tables
from tests.envelope_rules import classify, parse_instant

SCALES = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module")
def posts_by_scale(spark, data_root):
    out = {}
    for scale in SCALES:
        rows = tables.intake_posts(spark, f"{data_root}/{scale}").collect()
        accepted = []
        for r in rows:
            reason, _ = classify(r.body)
            if reason is None:
                doc = json.loads(r.body)
                accepted.append((r, doc, parse_instant(doc["metadata"]["timestamp"])))
        out[scale] = (rows, accepted)
    return out


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _str(v):
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", SCALES)
def test_routing_and_landing(spark, data_root, posts_by_scale, scale):
    _, accepted = posts_by_scale[scale]
    want = {}
    for r, doc, _ in accepted:
        m = doc["metadata"]
        y, mo, d = (int(x) for x in m["timestamp"][:10].split("-"))
        want[r.post_seq] = (m["name"], m["version"], y, mo, d, f"{m['name']}/{m['version']}/{y}/{mo}/{d}")
    got = {r.post_seq: tuple(r)[1:] for r in reports.run_routing_key(spark, f"{data_root}/{scale}").collect()}
    assert got == want
    counts = Counter(want.values())
    landing = {(r.prefix, r.event_name, r.event_version, r.year, r.month, r.day): r.n_events
               for r in reports.run_landing_counts(spark, f"{data_root}/{scale}").collect()}
    assert landing == {(k[5], *k[:5]): n for k, n in counts.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_event_mix_and_lateness(spark, data_root, posts_by_scale, scale):
    _, accepted = posts_by_scale[scale]
    mix = Counter((ts.date(), doc["metadata"]["name"], doc["metadata"]["version"]) for _, doc, ts in accepted)
    got = {(r.event_date, r.event_name, r.event_version): r.events
           for r in reports.run_event_type_mix_per_day(spark, f"{data_root}/{scale}").collect()}
    assert got == dict(mix)
    late = defaultdict(lambda: [0, None])
    for r, _, ts in accepted:
        received = _naive(r.received_at)
        lag = (received - ts) // dt.timedelta(microseconds=1)
        s = 1_000_000
        bucket = ("future" if lag < 0 else "under_1m" if lag < 60 * s else "under_1h" if lag < 3600 * s
                  else "under_1d" if lag < 86400 * s else "under_7d" if lag < 7 * 86400 * s else "over_7d")
        cell = late[(received.date(), bucket)]
        cell[0] += 1
        cell[1] = lag if cell[1] is None else max(cell[1], lag)
    want = {k: (v[0], math.floor(v[1] / 1e6)) for k, v in late.items()}
    got = {(r.arrival_date, r.bucket): (r.posts, r.max_lag_seconds)
           for r in reports.run_late_arrival_profile(spark, f"{data_root}/{scale}").collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_normalize(spark, data_root, posts_by_scale, scale):
    _, accepted = posts_by_scale[scale]
    want = {}
    for r, doc, _ in accepted:
        if doc["metadata"]["name"] != "page_load":
            continue
        p = doc["payload"]
        want[r.post_seq] = (doc["metadata"]["version"], _str(p.get("page")), _str(p.get("user_name")),
                            _str(p.get("browser")), p.get("load_ms") if _is_int(p.get("load_ms")) else None,
                            _str(p.get("referrer")))
    got = {r.post_seq: tuple(r)[1:] for r in reports.run_decode_page_load_payload(spark, f"{data_root}/{scale}").collect()}
    assert got == want
    norm = {r.post_seq: r for r in reports.run_normalize_envelope(spark, f"{data_root}/{scale}").collect()}
    assert set(norm) == {r.post_seq for r, _, _ in accepted}
    for r, doc, _ in accepted:
        row = norm[r.post_seq]
        m = doc["metadata"]
        assert (row.name, row.version, row.timestamp) == (m["name"], m["version"], m["timestamp"])
        assert json.loads(row.payload) == doc["payload"]
        assert repr(json.loads(row.payload)) == repr(doc["payload"]), "number spelling kept"


@pytest.mark.parametrize("scale", SCALES)
def test_purchases_errors_and_rejects(spark, data_root, posts_by_scale, scale):
    rows, accepted = posts_by_scale[scale]
    first = {}
    for r, doc, ts in accepted:
        p = doc["payload"]
        if (doc["metadata"]["name"] == "purchase" and isinstance(p.get("order_ref"), str)
                and isinstance(p.get("currency"), str) and isinstance(p.get("amount"), (int, float))
                and not isinstance(p.get("amount"), bool)):
            if p["order_ref"] not in first or r.post_seq < first[p["order_ref"]][0]:
                first[p["order_ref"]] = (r.post_seq, ts.date(), p["currency"], float(p["amount"]))
    rev = defaultdict(lambda: [0, 0.0])
    for _, date, cur, amount in first.values():
        rev[(date, cur)][0] += 1
        rev[(date, cur)][1] += amount
    got = {(r.date, r.currency): (r.orders, r.revenue)
           for r in reports.run_purchase_revenue_per_day(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(rev)
    for k, (n, total) in rev.items():
        assert got[k][0] == n and abs(got[k][1] - total) < 1e-6

    err = defaultdict(list)
    for _, doc, ts in accepted:
        if doc["metadata"]["name"] == "error":
            p = doc["payload"]
            err[(_str(p.get("page")), p.get("code") if _is_int(p.get("code")) else None)].append(ts)
    got = {(r.page, r.code): (r.events, r.first_seen, r.last_seen)
           for r in reports.run_error_events_by_page(spark, f"{data_root}/{scale}").collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in err.items()}

    rejects = Counter()
    for r in rows:
        reason, name = classify(r.body)
        if reason is not None:
            rejects[(reason, name)] += 1
    got = {(r.reason, r.event_name): r.posts
           for r in reports.run_reject_reason_counts(spark, f"{data_root}/{scale}").collect()}
    assert got == dict(rejects)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_and_percentiles(spark, data_root, posts_by_scale, scale):
    _, accepted = posts_by_scale[scale]
    users = Counter(doc["payload"]["user_name"] for _, doc, _ in accepted
                    if isinstance(doc["payload"].get("user_name"), str))
    n = sum(users.values())
    got = {r.user_name: r.est_posts for r in reports.run_heavy_hitter_users(spark, f"{data_root}/{scale}").collect()}
    for user, count in users.items():
        if count >= 0.01 * n:
            assert user in got
        if count < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - users[user]) <= 0.001 * n

    loads = defaultdict(list)
    for _, doc, _ in accepted:
        m, p = doc["metadata"], doc["payload"]
        if m["name"] == "page_load" and m["version"] == "v2" and _is_int(p.get("load_ms")):
            loads[_str(p.get("page"))].append(p["load_ms"])
    got = {r.page: r for r in reports.run_approx_load_time_percentiles(spark, f"{data_root}/{scale}").collect()}
    assert set(got) == set(loads)
    for page, values in loads.items():
        values.sort()
        row = got[page]
        assert row.samples == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            target = q * len(values)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack + 1


@pytest.mark.parametrize("scale", SCALES)
def test_day_completeness(spark, data_root, posts_by_scale, scale):
    _, accepted = posts_by_scale[scale]
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r, doc, ts in accepted:
        if doc["metadata"]["name"] != "page_load":
            continue
        late = (_naive(r.received_at).date() - ts.date()).days
        cell = want[ts.date()]
        cell[0] += 1
        cell[1] += late <= 0
        cell[2] += late <= 1
        cell[3] += late <= 7
    got = {r.date: (r.loads, r.by_day_end, r.by_1d, r.by_7d, r.share_by_7d)
           for r in reports.run_day_completeness(spark, f"{data_root}/{scale}").collect()}
    assert got == {d: (*v, v[3] / v[0]) for d, v in want.items()}
