"""Users' plans over time and the effect of slow pages, against plain-Python results over whole tables."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest

from eventstrata.operators import signups
from eventstrata.operators.timeline import followed_within
from eventstrata.plans import jobs, reports, runs
from eventstrata.sources import tables
from tests.envelope_rules import parse_instant


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _events(spark, tables_dir, kind):
    """(payload, instant) of the distinct lines of one event name that have a user and a readable time."""
    lines = {r.line for r in tables.landed_lines(spark, tables_dir).collect() if r.path.startswith(f"{kind}/")}
    docs = [(d["payload"], parse_instant(d["metadata"]["timestamp"])) for d in map(json.loads, lines)]
    return [(p, ts) for p, ts in docs if ts and isinstance(p.get("user_name"), str)]


def _periods(rows):
    """(user, plan, from, to) from (user, instant, plan)."""
    by_user = defaultdict(dict)
    for user, ts, plan in rows:
        by_user[user][ts] = min(plan, by_user[user].get(ts, plan))
    out = []
    for user, plans in by_user.items():
        starts = []
        for ts in sorted(plans):
            if not starts or starts[-1][1] != plans[ts]:
                starts.append((ts, plans[ts]))
        ends = [ts for ts, _ in starts[1:]] + [None]
        out += [(user, plan, ts, end) for (ts, plan), end in zip(starts, ends)]
    return sorted(out, key=str)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_user_plans_whatever_the_order_of_lines(spark, tables_dir):
    signed_up = [(p["user_name"], ts, p["plan"]) for p, ts in _events(spark, tables_dir, "signup") if isinstance(p.get("plan"), str)]
    want = _periods(signed_up)
    assert want and _sorted(runs.run_build_user_plans(spark, tables_dir)) == want

    lake, _ = runs.new_lake(spark, "late_signups")
    lines = tables.landed_lines(spark, tables_dir)
    for part in ("line_no % 2 = 0", "xxhash64(line) % 3 = 0", "true", "true"):
        got = _sorted(jobs.update_user_plans(lake, lines.where(part)))
    assert got == want
    assert lake.read("silver", "signups").count() == len(set(signed_up))


def test_plans_of_a_busy_user(spark):
    rng = random.Random(5)
    at = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=10 * rng.randrange(300))
    rows = [(rng.choice(["busy"] * 5 + ["a", "b"]), at(), rng.choice(["free", "pro", "Pro"])) for _ in range(400)]
    got = signups.plan_periods(spark.createDataFrame(rows, signups.SIGNUPS), bucket_seconds=60)
    assert _sorted(got) == _periods(rows)
    assert signups.plan_periods(spark.createDataFrame([], signups.SIGNUPS)).count() == 0


def _is_exit(ts, times, gap):
    return not any(ts < t <= ts + dt.timedelta(seconds=gap) for t in times)


def test_slow_load_exits(spark, tables_dir):
    loads, times = _events(spark, tables_dir, "page_load"), defaultdict(set)
    for p, ts in loads:
        times[p["user_name"]].add(ts)
    counts = defaultdict(lambda: [0, 0])
    for p, ts in loads:
        if type(p.get("load_ms")) is int and p["load_ms"] >= 0:
            counts[p["load_ms"] // 1000][0] += 1
            counts[p["load_ms"] // 1000][1] += _is_exit(ts, times[p["user_name"]], 1800)
    want = {second: (n, exits, exits / n) for second, (n, exits) in counts.items()}
    assert want and {r[0]: tuple(r)[1:] for r in reports.run_slow_load_exits(spark, tables_dir).collect()} == want


@pytest.mark.parametrize("same_instant", [True, False])
def test_followed_at_the_edges_of_the_gap(spark, same_instant):
    rng = random.Random(6)
    at = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=rng.randrange(4000))
    rows = [(rng.choice("aab"), at(), i) for i in range(300)]
    events = spark.createDataFrame(rows, "user_name string, event_ts timestamp, i int")
    got = followed_within(events, 30, by="i % 2 = 0", same_instant=same_instant)

    def followed(user, ts, i):
        gaps = [(t - ts).total_seconds() for u, t, j in rows if u == user and j % 2 == 0 and (same_instant or t != ts)]
        return any(0 <= gap <= 30 for gap in gaps)

    want = {row: followed(*row) for row in rows}
    assert {tuple(r)[:3]: r.followed for r in got.collect()} == want and set(want.values()) == {True, False}
