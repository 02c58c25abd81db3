"""Ordered items, campaign credit and mended posts against plain-Python results over whole tables."""

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from eventstrata.operators import orders
from eventstrata.plans import recovery, reports, runs
from eventstrata.session import fresh_dir
from eventstrata.sources import raw_layer, tables
from tests.envelope_rules import classify, parse_instant


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _text(value):
    return value if isinstance(value, str) else None


def _whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _item_rows(lines):
    rows = set()
    for line in lines:
        doc = json.loads(line)
        p, m = doc["payload"], doc["metadata"]
        amount = p.get("amount")
        try:
            amount = None if isinstance(amount, bool) else float(amount)
        except (TypeError, ValueError):
            amount = None
        items = p.get("items") if isinstance(p.get("items"), list) and p["items"] else None
        for number, item in enumerate(items or [None], 1):
            item = item if isinstance(item, dict) else {}
            rows.add((_text(p.get("order_ref")), number if items else None, _text(item.get("sku")), _whole(item.get("qty")),
                      _text(p.get("user_name")), _text(p.get("currency")), amount, _text(p.get("coupon")), m["version"],
                      parse_instant(m["timestamp"])))
    return rows


def test_order_items(spark, tables_dir):
    lines = [r.line for r in tables.landed_lines(spark, tables_dir).collect() if r.path.startswith("purchase/")]
    got = runs.run_build_silver_order_items(spark, tables_dir).collect()
    assert Counter(map(tuple, got)) == Counter(_item_rows(lines))


def test_order_items_of_odd_payloads(spark):
    # Invented purchases whose items or amounts are missing or of another kind.
    payloads = [
        {}, {"items": None}, {"items": []}, {"items": "x"}, {"items": {"sku": "a"}}, {"items": [{"sku": "a", "qty": 2}, None, 5, {"qty": "2"}]},
        {"items": [{"sku": 1, "qty": 1.5}]}, {"amount": "12.5", "order_ref": 7}, {"amount": "1x"}, {"amount": True}, {"amount": [1]}, {"amount": 3},
    ]
    lines = [json.dumps({"metadata": {"name": "purchase", "version": "v9", "timestamp": "junk"}, "payload": p}) for p in payloads]
    table = spark.createDataFrame([(f"purchase/v9/2026/3/1/{i}", 1, line) for i, line in enumerate(lines)], tables.LANDED_LINES)
    assert Counter(map(tuple, orders.order_items(table).collect())) == Counter(_item_rows(lines))


def _credit(loads, bought):
    """The campaign of each (user, time): the latest at or before it, of equal times the smallest."""
    by_user = defaultdict(list)
    for user, ts, campaign in loads:
        by_user[user].append((ts, campaign))
    out = []
    for user, ts in bought:
        before = [(t, c) for t, c in by_user[user] if t <= ts]
        latest = max((t for t, _ in before), default=None)
        out.append(min((c for t, c in before if t == latest), default=None))
    return out


def test_campaign_revenue(spark, tables_dir):
    loads = []
    for r in tables.silver_page_load(spark, tables_dir).collect():
        if r.event_ts and r.user_name is not None and "?" in (r.page or ""):
            parts = [p[13:] for p in r.page.split("?", 1)[1].split("&") if p.startswith("utm_campaign=") and len(p) > 13]
            loads += [(r.user_name, r.event_ts, parts[0])] if parts else []
    first = {}
    for r in tables.landed_lines(spark, tables_dir).collect():
        doc = json.loads(r.line)
        p, ts = doc["payload"], parse_instant(doc["metadata"]["timestamp"])
        if r.path.startswith("purchase/") and ts and _text(p.get("order_ref")) is not None and _text(p.get("user_name")) is not None:
            if isinstance(p.get("amount"), (int, float)) and not isinstance(p["amount"], bool):
                row = (ts, r.path, r.line_no, p["user_name"], _text(p.get("currency")), float(p["amount"]))
                first[p["order_ref"]] = min(first.get(p["order_ref"], row), row)
    found = defaultdict(list)
    rows = list(first.values())
    for row, campaign in zip(rows, _credit(loads, [(r[3], r[0]) for r in rows])):
        if campaign is not None:
            found[campaign, row[4]].append(row)
    want = {key: (len(rows), len({r[3] for r in rows}), pytest.approx(sum(r[5] for r in rows))) for key, rows in found.items()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.run_campaign_revenue(spark, tables_dir).collect()}
    assert got == want and got


def test_credit_with_equal_times_and_a_busy_user(spark):
    rng = random.Random(4)
    at = lambda: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=10 * rng.randrange(200))
    user = lambda: rng.choice(["busy"] * 5 + ["a", "b"])
    loads = [(user(), at(), rng.choice("xyz")) for _ in range(150)]
    bought = [(user(), at(), i) for i in range(300)]
    got = orders.credited_orders(
        spark.createDataFrame(loads, "user_name string, event_ts timestamp, campaign string"),
        spark.createDataFrame(bought, "user_name string, event_ts timestamp, n int"),
        stretch_seconds=60,
    ).orderBy("n").collect()
    assert [r.campaign for r in got] == _credit(loads, [b[:2] for b in bought])


def _mended(body):
    if classify(body)[0] is None:
        return None
    body = body.removeprefix("\ufeff")
    try:
        doc = json.loads(body)
        stamp = doc["metadata"]["timestamp"]
        if isinstance(stamp, str) and len(stamp) == 15 and stamp[8] == "T" and (stamp[:8] + stamp[9:]).isdecimal() and stamp.isascii():
            spelt = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[9:11]}:{stamp[11:13]}:{stamp[13:]}"
            assert body.count(stamp) == 1
            body = body.replace(stamp, spelt)
    except (ValueError, KeyError, TypeError):
        pass
    return json.loads(body) if classify(body)[0] is None else None


def test_recovered_posts_land_once(spark, tables_dir, monkeypatch):
    posts = tables.intake_posts(spark, tables_dir)
    want = {r.post_seq: doc for r in posts.collect() if (doc := _mended(r.body))}
    assert want
    root = fresh_dir(spark, "recovery")
    raw, state = os.path.join(root, "raw"), os.path.join(root, "state")

    def stop(*args):
        raise RuntimeError("stopped before landing")

    with monkeypatch.context() as patch:
        patch.setattr(raw_layer, "write_landing", stop)
        with pytest.raises(RuntimeError):
            recovery.recover_posts(posts.where("post_seq % 2 = 0"), raw, state)
    for _ in range(2):
        got = recovery.recover_posts(posts, raw, state).collect()
        header = lambda doc: tuple(doc["metadata"][k] for k in ("name", "version", "timestamp"))
        assert {r.post_seq: (r.event_name, r.event_version, r.event_time, json.loads(r.payload)) for r in got} == {
            seq: (*header(doc), doc["payload"]) for seq, doc in want.items()
        }
        assert len(got) == len(want) == raw_layer.read_raw_layer(spark, raw).count()
