"""Reports over raw lines read each line's time from its JSON once, however often they refer to it."""

import re

import pytest
from pyspark.sql import functions as F

from eventstrata.operators import load_speed, orders, raw_stats, refine, signups
from eventstrata.plans import jobs
from eventstrata.session import fresh_dir
from eventstrata.sources import raw_layer, tables
from eventstrata.sources.catalog import Lake

STEPS = {
    "raw_day_vs_utc_day": raw_stats.raw_day_vs_utc_day,
    "timed_loads": load_speed.timed_loads,
    "signups": signups.signups,
    "order_items": orders.order_items,
    "first_orders": orders.first_orders,
    "page_loads_v2": refine.page_loads_v2,
}


@pytest.mark.parametrize("step", STEPS)
def test_time_is_read_from_a_line_once(spark, step):
    plan = STEPS[step](spark.createDataFrame([], tables.LANDED_LINES))._jdf.queryExecution().optimizedPlan()
    # Reading a text field refers to it twice: for its kind and for its value.
    assert 1 <= plan.toString().count("$.metadata.timestamp") <= 2


def test_bronze_load_reads_a_line_once(spark):
    lines = spark.createDataFrame([], "line string")
    plan = jobs.checked_lines(lines, tables.BRONZE_PAGE_LOAD)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "get_json_object" not in plan


def test_paths_are_cut_without_a_pattern(spark):
    rows = {
        "web/page_load/v1/2026/3/05/a.jsonl": ("web/page_load", "v1", 2026, 3, 5),
        "/v1/2026/3/5/a": ("", "v1", 2026, 3, 5),
        "page_load/v1/2026/march/5/a": ("page_load", "v1", 2026, None, 5),
        "v1/2026/3/5/a": ("", "", None, None, None),
        "page_load//2026/3/5/a": ("", "", None, None, None),
        None: (None, None, None, None, None),
    }
    paths = spark.createDataFrame([(path,) for path in rows], "path string")
    routed = paths.select("path", *[part.alias(key) for key, part in raw_layer.path_routing(F.col("path")).items()])
    assert {r[0]: tuple(r[1:]) for r in routed.collect()} == rows
    plan = routed._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan
    assert len(set(re.findall(r"(?:split|substring_index)\([^()]*\)", plan))) == 1  # one cut of the path for all parts


def test_checked_lines_give_the_rows_of_plain_parsing(spark):
    # Lines made up for the test: repeated keys, values of other types, missing parts and broken JSON.
    texts = [
        '{"metadata":{"name":"a","timestamp":"t","version":2},"payload":{"page":"/1","page":"/2","browser":null}}',
        '{"metadata":null,"payload":{}}', '{"payload":{"page":1.0,"user_name":{"a": 1}}}', '{"payload":"x"}', '{"payload":{', "{}", "[]", "",
    ]
    lines = spark.createDataFrame([(text,) for text in texts], "line string")
    parsed = [f(lines, tables.BRONZE_PAGE_LOAD).collect() for f in (jobs.checked_lines, jobs.parsed_lines)]
    assert parsed[0] == parsed[1] and parsed[0][0].payload.page == "/2"


def test_first_load_takes_fields_that_are_not_declared(spark):
    root = fresh_dir(spark, "first_fields")
    lake = Lake(spark, root, prefix="first_fields_")
    line = '{"metadata":{"name":"page_load","timestamp":"2026-03-05","version":"v1"},"payload":{"page":"/","load_ms":5}}'
    keyed = "line string, name string, version string, year int, month int, day int"
    raw_layer.write_raw_layer(spark.createDataFrame([(line, "page_load", "v1", 2026, 3, 5)], keyed), f"{root}/raw")
    for copies in (1, 2):
        loaded = jobs.load_bronze(spark, lake, f"{root}/raw", "page_load", "v1")
        assert [(r.payload.page, r.payload.load_ms, r.payload.browser) for r in loaded.collect()] == [("/", 5, None)] * copies
