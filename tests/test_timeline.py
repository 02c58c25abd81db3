"""Timeline operators against brute-force Python, with buckets small enough to cut sessions."""

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from eventstrata.operators import timeline
from eventstrata.sources import tables

T0 = dt.datetime(2026, 3, 1)


def _silver(spark, rows):
    return spark.createDataFrame(
        [("page_load", "v1", ts, page, user, "Chrome") for user, ts, page in rows], tables.SILVER_PAGE_LOAD
    )


def _rows():
    # A busy user with loads every 10 minutes across many buckets, gaps of exactly 30 minutes and
    # just over, equal times, and a few quiet users; all invented for the test.
    rows = [("probe", T0 + dt.timedelta(minutes=10 * i), "/home") for i in range(200)]
    rows += [("probe", T0 + dt.timedelta(days=2), "/cart"), ("probe", T0 + dt.timedelta(days=2), "/about")]
    rows += [("a", T0, "/home"), ("a", T0 + dt.timedelta(minutes=30), "/products"),
             ("a", T0 + dt.timedelta(minutes=60, seconds=1), "/cart"),
             ("a", T0 + dt.timedelta(minutes=60, seconds=1), "/checkout"),
             ("b", T0 + dt.timedelta(hours=5), "/home")]
    return rows


def _brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    by_user = defaultdict(list)
    for user, ts, page in rows:
        by_user[user].append((ts, page))
    out = {}
    for user, loads in by_user.items():
        loads.sort()
        no, prev = 0, None
        for ts, page in loads:
            if prev is None or ts - prev > gap:
                no += 1
                out[(user, no)] = [ts, ts, 0, set()]
            s = out[(user, no)]
            s[1] = ts
            s[2] += 1
            s[3].add(page)
            prev = ts
    return {k: (v[0], v[1], v[2], len(v[3])) for k, v in out.items()}


def test_sessions_across_buckets(spark):
    rows = _rows()
    events = _silver(spark, rows).select("user_name", "event_ts", "page")
    got = (
        timeline.sessionize(events, bucket_seconds=60)
        .groupBy("user_name", "session_no")
        .agg(F.min("event_ts").alias("s"), F.max("event_ts").alias("e"), F.count("*").alias("n"),
             F.countDistinct("page").alias("p"))
        .collect()
    )
    assert {(r.user_name, r.session_no): (r.s, r.e, r.n, r.p) for r in got} == _brute_sessions(rows)


def test_user_sessions_matches_brute_force(spark):
    rows = _rows()
    got = timeline.user_sessions(_silver(spark, rows)).collect()
    want = _brute_sessions(rows)
    assert {(r.user_name, r.session_no): (r.session_start, r.session_end, r.loads, r.distinct_pages)
            for r in got} == want


def test_transitions_respect_order_and_gap(spark):
    got = {(r.from_page, r.to_page): r.transitions
           for r in timeline.page_transitions(_silver(spark, _rows())).collect()}
    assert got[("/home", "/products")] == 1
    assert ("/products", "/cart") not in got
    assert got[("/cart", "/checkout")] == 1
    assert got[("/home", "/home")] == 199
    assert got[("/about", "/cart")] == 1


def test_checkout_funnel_brute_force(spark):
    rows = [("u1", T0, "/home"), ("u1", T0 + dt.timedelta(minutes=1), "/products/x"),
            ("u1", T0 + dt.timedelta(minutes=2), "/cart"), ("u1", T0 + dt.timedelta(minutes=3), "/checkout"),
            ("u2", T0, "/cart"), ("u2", T0 + dt.timedelta(minutes=1), "/home"),
            ("u2", T0 + dt.timedelta(minutes=1), "/products"), ("u3", T0, "/products"),
            ("u3", T0 + dt.timedelta(hours=1), "/home")]
    got = {(r.date, r.step): r.users for r in timeline.checkout_funnel(_silver(spark, rows)).collect()}
    day = T0.date()
    assert [got[(day, s)] for s in (1, 2, 3, 4)] == [3, 2, 1, 1]


def test_page_rank_matches_power_iteration(spark, data_root):
    silver = tables.silver_page_load(spark, f"{data_root}/sf0.01")
    edges = timeline.page_transitions(silver).collect()
    pages = sorted({e.from_page for e in edges} | {e.to_page for e in edges})
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.from_page], idx[e.to_page]] += e.transitions
    out = w.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += score[i] * w[i] / out[i]
        new = 0.15 / n + 0.85 * (flow + score[out == 0].sum() / n)
        if np.abs(new - score).sum() < 1e-14:
            score = new
            break
        score = new
    got = {r.page: r.score for r in timeline.page_transition_rank(silver).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for p in pages:
        assert abs(got[p] - score[idx[p]]) < 1e-9
