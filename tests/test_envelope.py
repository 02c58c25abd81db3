"""Envelope validation and event-time parsing against plain-Python statements of the rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import event_instant
from eventstrata.operators import intake
from eventstrata.sources import tables
from tests.envelope_rules import classify, parse_instant

# Hand-made bodies, invented for this test: one change each to a valid page-load envelope.
VALID = '{"metadata":{"name":"page_load","version":"v1","timestamp":"2024-03-05T10:00:00"},"payload":{"page":"/home"}}'
CASES = {
    VALID: None,
    VALID.replace("2024-03-05T10:00:00", "2024-03-05T23:30:00-05:00"): None,
    VALID.replace("2024-03-05T10:00:00", "2024-03-05"): None,
    VALID.replace('{"page":"/home"}', "{}"): None,
    VALID.replace('{"page":"/home"}', '{"a":null,"b":[1,2],"c":{"d":1.0}}'): None,
    VALID[:-1] + ',"extra":1}': None,
    VALID.replace('"page_load"', '"a/b"'): None,
    VALID[:-5]: "bad_json",
    VALID.replace('"page":"/home"', '"page":"/home","page":"/x"'): "bad_json",
    "[" + VALID + "]": "bad_json",
    "﻿" + VALID: "bad_json",
    VALID + " x": "bad_json",
    VALID + "}": "bad_json",
    VALID + "]": "bad_json",
    VALID + ",0]": "bad_json",
    VALID + ",0] x": "bad_json",
    VALID + "," + VALID: "bad_json",
    "": "bad_json",
    "nan": "bad_json",
    VALID.replace('"name":"page_load",', ""): "bad_metadata",
    VALID.replace('"page_load"', "null"): "bad_metadata",
    VALID.replace('"page_load"', "7"): "bad_metadata",
    VALID.replace('"v1"', '""'): "bad_metadata",
    VALID.replace('"metadata"', '"meta"'): "bad_metadata",
    VALID.replace('{"page":"/home"}', "null"): "bad_payload",
    VALID.replace('{"page":"/home"}', "[1]"): "bad_payload",
    VALID.replace(',"payload":{"page":"/home"}', ""): "bad_payload",
}
for stamp in ["junk", "", "2024", "10:00:00", "2024-02-30T00:00:00", "20240305T100000",
              "03/05/2026 10:00", "2026-13-01T00:00:00", "2024-03-05T24:00:00", "2024-03-05T10:00:60",
              "2024-03-05T10:00:00+02:00\\n"]:
    CASES[VALID.replace("2024-03-05T10:00:00", stamp)] = "bad_timestamp"


def _posts(spark, bodies):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 1), b) for i, b in enumerate(bodies)], tables.INTAKE_POSTS
    )


def test_hand_cases(spark):
    bodies = list(CASES)
    got = {r.post_seq: r.reason for r in intake.validate_envelope(_posts(spark, bodies)).collect()}
    for i, body in enumerate(bodies):
        assert got[i] == CASES[body], body
        assert classify(body)[0] == CASES[body], body


def test_routing_of_offset_time(spark):
    body = VALID.replace("2024-03-05T10:00:00", "2024-03-05T23:30:00-05:00")
    row = intake.routing_key(_posts(spark, [body])).first()
    assert (row.year, row.month, row.day, row.prefix) == (2024, 3, 5, "page_load/v1/2024/3/5")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_post_matches_rules(spark, data_root, scale):
    posts = tables.intake_posts(spark, f"{data_root}/{scale}")
    classified = intake.classify(posts).select("body", "reason", "event_name", "event_ts").collect()
    assert len(classified) == posts.count()
    for row in classified:
        reason, name = classify(row.body)
        assert row.reason == reason, row.body
        assert row.event_name == name, row.body
        if reason is None:
            assert row.event_ts.replace(tzinfo=None) == parse_instant(
                __import__("json").loads(row.body)["metadata"]["timestamp"]
            )


def test_event_instant_forms(spark):
    texts = ["2026-03-05", "2026-03-05T10:00", "2026-03-05 10:00:00", "2026-03-05T10:00:00.1",
             "2026-03-05T10:00:00.123456Z", "2026-03-05T23:30:00-05:00", "2026-03-05T10:00:00+05:30",
             "20260305T101500", "2026-02-29T00:00:00", "2024-02-29T00:00:00", "nan", " 2026-03-05", "2026-03-05T10:00:00+02:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", event_instant(F.col("t")).alias("ts")).collect()}
    for t in texts:
        assert got[t] == parse_instant(t), t
