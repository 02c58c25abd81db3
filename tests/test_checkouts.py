"""Abandoned checkouts over restarts, late purchases and retries, against a plain-Python result."""

import datetime as dt
import json
import os
from collections import defaultdict

from pyspark.sql import functions as F

from eventstrata.session import fresh_dir
from eventstrata.sources import tables
from eventstrata.streaming import checkouts
from tests.envelope_rules import classify, parse_instant

DAY = dt.timedelta(hours=24)


def _abandoned(bodies):
    opened, bought = set(), defaultdict(set)
    for body in bodies:
        if classify(body)[0] is not None:
            continue
        doc = json.loads(body)
        ts, user = parse_instant(doc["metadata"]["timestamp"]), doc["payload"].get("user_name")
        if not isinstance(user, str):
            continue
        if doc["metadata"]["name"] == "purchase":
            bought[user].add(ts)
        elif doc["metadata"]["name"] == "page_load" and doc["payload"].get("page") == "/checkout":
            opened.add((user, ts))
    return {(user, ts) for user, ts in opened if not any(ts <= t <= ts + DAY for t in bought[user])}


def test_checkouts_over_waves_of_posts(spark, data_root):
    waves = tables.read_table(spark, os.path.join(data_root, "sf0.01"), "intake_waves")
    root = fresh_dir(spark, "checkouts")
    incoming, state = os.path.join(root, "incoming"), os.path.join(root, "state")
    seen = []
    for part in (1, 2, 0):  # odd waves, then even ones, many of them late, then nothing new
        new = waves.where(F.col("wave") % 2 == part % 2) if part else waves.limit(0)
        new.write.mode("append").parquet(incoming)
        seen += [r.body for r in new.collect()]
        checkouts.start_checkouts(spark.readStream.schema(waves.schema).parquet(incoming), state, available_now=True)
        got = [tuple(r) for r in checkouts.abandoned_checkouts(spark, state).collect()]
        assert len(got) == len(set(got)) and set(got) == _abandoned(seen) and got


def _post(name, day, hour, **payload):
    stamp = f"2026-03-{day:02d}T{hour:02d}:00"
    return json.dumps({"metadata": {"name": name, "version": "v1", "timestamp": stamp}, "payload": {"user_name": "ann", **payload}})


def test_late_purchase_withdraws_a_checkout(spark):
    # Invented posts of one shopper; the purchase comes exactly 24 hours after the first checkout.
    root = fresh_dir(spark, "late_purchase")
    incoming, state = os.path.join(root, "incoming"), os.path.join(root, "state")
    found = []
    for body in ([_post("page_load", 1, 9, page="/checkout"), _post("page_load", 2, 10, page="/checkout")], [_post("purchase", 2, 9)]):
        rows = [(i, dt.datetime(2026, 3, 3), b) for i, b in enumerate(body)]
        spark.createDataFrame(rows, tables.INTAKE_POSTS).write.mode("append").parquet(incoming)
        checkouts.start_checkouts(spark.readStream.schema(tables.INTAKE_POSTS).parquet(incoming), state, available_now=True)
        found.append(sorted(r.checkout_ts for r in checkouts.abandoned_checkouts(spark, state).collect()))
    assert found == [[dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 2, 10)], [dt.datetime(2026, 3, 2, 10)]]
