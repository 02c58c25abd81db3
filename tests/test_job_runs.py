"""Landing and streaming runs over the whole intake table against plain-Python results."""

import json
import os
from collections import Counter, defaultdict

import pytest

from eventstrata.plans import jobs, runs
from eventstrata.session import fresh_dir
from eventstrata.sources.raw_layer import read_raw_layer
from eventstrata.sources import tables
from tests.envelope_rules import classify, parse_instant

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def intake(spark, data_root, scale):
    rows = tables.intake_posts(spark, f"{data_root}/{scale}").collect()
    out = []
    for r in rows:
        reason, _ = classify(r.body)
        doc = json.loads(r.body) if reason is None else None
        out.append((r, reason, doc, parse_instant(doc["metadata"]["timestamp"]) if doc else None))
    return out


def _landed_want(intake):
    want = {}
    for r, reason, doc, _ in intake:
        if reason is None:
            m = doc["metadata"]
            y, mo, d = (int(x) for x in m["timestamp"][:10].split("-"))
            want[r.post_seq] = (m["name"], m["version"], y, mo, d, m["timestamp"], doc["payload"])
    return want


@pytest.mark.parametrize("job", ["land_intake_batch", "land_intake_stream"])
def test_landing_runs(spark, data_root, intake, job, scale):
    got = {r.post_seq: (*tuple(r)[1:7], json.loads(r.payload))
           for r in getattr(runs, f"run_{job}")(spark, f"{data_root}/{scale}").collect()}
    assert got == _landed_want(intake)


def test_streaming_counts(spark, data_root, intake, scale):
    pages = Counter()
    rejects = Counter()
    for r, reason, doc, ts in intake:
        if reason is None and doc["metadata"]["name"] == "page_load":
            page = doc["payload"].get("page")
            pages[(ts.replace(hour=0, minute=0, second=0, microsecond=0), page if isinstance(page, str) else None)] += 1
        if reason is not None:
            received = r.received_at.replace(tzinfo=None)
            rejects[(received.replace(minute=0, second=0, microsecond=0), reason)] += 1
    got = {(r.date, r.page): r.posts for r in runs.run_streaming_page_counts(spark, f"{data_root}/{scale}").collect()}
    assert got == dict(pages)
    got = {(r.hour, r.reason): r.posts for r in runs.run_streaming_reject_counts(spark, f"{data_root}/{scale}").collect()}
    assert got == dict(rejects)


def test_streaming_dedup(spark, data_root, intake, scale):
    first = {}
    for r, _, _, _ in intake:
        if r.body not in first or r.post_seq < first[r.body]:
            first[r.body] = r.post_seq
    got = [r.post_seq for r in runs.run_streaming_dedup_posts(spark, f"{data_root}/{scale}").collect()]
    assert sorted(got) == sorted(first.values())


def test_streaming_sessions_and_gold(spark, data_root, intake, scale):
    seen = set()
    loads = defaultdict(list)
    gold_rows = set()
    for r, reason, doc, ts in sorted(intake, key=lambda x: x[0].post_seq):
        if reason is not None or doc["metadata"]["name"] != "page_load":
            continue
        p = doc["payload"]
        if doc["metadata"]["version"] == "v1":
            text = {k: p.get(k) if isinstance(p.get(k), str) else None for k in ("page", "user_name", "browser")}
            gold_rows.add(("page_load", "v1", ts, text["page"], text["user_name"], text["browser"]))
        if r.body in seen or not isinstance(p.get("user_name"), str):
            seen.add(r.body)
            continue
        seen.add(r.body)
        loads[p["user_name"]].append(ts)
    want = set()
    for user, times in loads.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                want.add((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((user, start, prev, n))
    got = {tuple(r) for r in runs.run_streaming_user_sessions(spark, f"{data_root}/{scale}").collect()}
    assert got == want
    gold = Counter((row[2].replace(hour=0, minute=0, second=0, microsecond=0) if row[2] else None, row[3])
                   for row in gold_rows)
    got = {(r.date, r.page): r.page_load_count for r in runs.run_intake_to_gold_stream(spark, f"{data_root}/{scale}").collect()}
    assert got == dict(gold)


def test_landing_accounts_for_every_post(spark, data_root, scale):
    root = fresh_dir(spark, "accounting")
    posts = tables.intake_posts(spark, f"{data_root}/{scale}")
    jobs.land_posts(posts, os.path.join(root, "raw"), os.path.join(root, "quarantine"))
    landed = read_raw_layer(spark, os.path.join(root, "raw")).count()
    rejected = spark.read.parquet(os.path.join(root, "quarantine")).count()
    assert landed + rejected == posts.count()
