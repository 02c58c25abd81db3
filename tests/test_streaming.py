"""Streaming jobs: restarts neither lose nor repeat, late events count, reruns add nothing."""

import datetime as dt
import os


from eventstrata.session import fresh_dir
from eventstrata.sources.tables import INTAKE_POSTS
from eventstrata.streaming import counts, landing, layers, retries, sessions


def _body(ts, page, user="u1"):
    return ('{"metadata":{"name":"page_load","version":"v1","timestamp":"%s"},'
            '"payload":{"page":"%s","user_name":"%s","browser":null}}' % (ts, page, user))


def _wave(spark, folder, name, rows):
    spark.createDataFrame(rows, INTAKE_POSTS).coalesce(1).write.parquet(os.path.join(folder, name))


def test_restart_and_late_events(spark):
    root = fresh_dir(spark, "stream")
    incoming = os.path.join(root, "incoming")
    arrival = dt.datetime(2026, 3, 10)
    # Invented posts: a retry, a rejected body, and a second wave holding an event six days old.
    _wave(spark, incoming, "w1", [
        (1, arrival, _body("2026-03-10T10:00:00", "/home")),
        (2, arrival, _body("2026-03-10T10:00:00", "/home")),
        (3, arrival, "{"),
    ])

    def source():
        return spark.readStream.schema(INTAKE_POSTS).option("recursiveFileLookup", True).parquet(incoming)

    state = os.path.join(root, "state")
    counts.start_page_counts(source(), state, available_now=True)
    retries.start_dedup_posts(source(), state, available_now=True)
    layers.start_intake_to_gold(source(), os.path.join(root, "raw"), os.path.join(state, "gold"), available_now=True)
    _wave(spark, incoming, "w2", [
        (4, arrival + dt.timedelta(days=1), _body("2026-03-04T10:00:00", "/cart")),
        (5, arrival + dt.timedelta(days=1), _body("2026-03-10T10:00:00", "/home")),
    ])
    for _ in range(2):
        counts.start_page_counts(source(), state, available_now=True)
        retries.start_dedup_posts(source(), state, available_now=True)
        layers.start_intake_to_gold(source(), os.path.join(root, "raw"), os.path.join(state, "gold"), available_now=True)

    page_totals = {(r.date, r.page): r.posts for r in counts.page_counts(spark, state).collect()}
    assert page_totals == {(dt.datetime(2026, 3, 10), "/home"): 3, (dt.datetime(2026, 3, 4), "/cart"): 1}
    firsts = sorted(r.post_seq for r in retries.deduped_posts(spark, state).collect())
    assert firsts == [1, 3, 4]
    gold = {(r.date, r.page): r.page_load_count
            for r in layers.gold_from_increments(spark, os.path.join(state, "gold")).collect()}
    assert gold == {(dt.datetime(2026, 3, 10), "/home"): 1, (dt.datetime(2026, 3, 4), "/cart"): 1}
    landed = landing.landed_events(spark, os.path.join(state, "gold", "landing")).collect()
    assert sorted(r.post_seq for r in landed) == [1, 2, 4, 5]
    raw = spark.read.text(os.path.join(root, "raw"))
    assert raw.count() == 4


def test_sessions_reopen_with_late_loads(spark):
    root = fresh_dir(spark, "sessions")
    incoming = os.path.join(root, "incoming")
    arrival = dt.datetime(2026, 3, 10)
    _wave(spark, incoming, "w1", [
        (1, arrival, _body("2026-03-10T10:00:00", "/home")),
        (2, arrival, _body("2026-03-10T11:00:00", "/cart")),
    ])

    def source():
        return spark.readStream.schema(INTAKE_POSTS).option("recursiveFileLookup", True).parquet(incoming)

    sessions.start_user_sessions(source(), root, available_now=True)
    assert sessions.user_sessions(spark, root).count() == 2
    _wave(spark, incoming, "w2", [(3, arrival, _body("2026-03-10T10:30:00", "/about"))])
    sessions.start_user_sessions(source(), root, available_now=True)
    found = sessions.user_sessions(spark, root).collect()
    assert [(r.session_start, r.session_end, r.loads) for r in found] == [
        (dt.datetime(2026, 3, 10, 10), dt.datetime(2026, 3, 10, 11), 3)
    ]
    _wave(spark, incoming, "w3", [
        (4, arrival, _body("2026-03-10T10:15:00", "/cart")),
        (5, arrival, _body("2026-03-10T10:30:00", "/about")),
        (6, arrival, _body("2026-03-10T11:31:00", "/home")),
        (7, arrival, _body("2026-03-10T09:30:00", "/home", user="u2")),
    ])
    sessions.start_user_sessions(source(), root, available_now=True)
    sessions.start_user_sessions(source(), root, available_now=True)
    found = sorted(tuple(r) for r in sessions.user_sessions(spark, root).collect())
    assert found == [
        ("u1", dt.datetime(2026, 3, 10, 10), dt.datetime(2026, 3, 10, 11), 4),
        ("u1", dt.datetime(2026, 3, 10, 11, 31), dt.datetime(2026, 3, 10, 11, 31), 1),
        ("u2", dt.datetime(2026, 3, 10, 9, 30), dt.datetime(2026, 3, 10, 9, 30), 1),
    ]
