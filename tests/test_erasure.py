"""Erasing a person: what stays, which files are left alone, and loads afterwards."""

import os
from collections import Counter

from pyspark.sql import functions as F

from eventstrata.plans import erasure, jobs
from eventstrata.session import fresh_dir
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake
from eventstrata.streaming import raw_loads

LINE = '{"metadata":{"name":"%s","timestamp":"2026-03-%02d","version":"v1"},"payload":{"page":"/a","user_name":%s}}'
# Invented people; the first two spellings are one person.
EVENTS = [
    ("page_load", 1, '"Ann"'), ("page_load", 1, '"bob"'), ("page_load", 1, '"bob"'), ("page_load", 2, '" ann "'), ("page_load", 3, '"bob"'),
    ("page_load", 3, "null"), ("click", 1, '"ann"'), ("a/b", 2, '"ANN"'), ("a/b", 2, '"anne"'), ("click", 4, "7"),
]


def _files(folder):
    folder = folder.removeprefix("file:")
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(folder) for f in fs if f.startswith("part-")}


def test_erased_person_leaves_every_layer(spark):
    root = fresh_dir(spark, "erasure")
    raw, state = os.path.join(root, "raw"), os.path.join(root, "state")
    lake = Lake(spark, root, prefix="erasure_")
    columns = "line string, name string, version string, year int, month int, day int"
    rows = spark.createDataFrame([(LINE % e, e[0], "v1", 2026, 3, e[1]) for e in EVENTS], columns)
    raw_layer.write_raw_layer(rows.where("day < 3"), raw)
    raw_layer.write_landing(rows.where("day >= 3"), raw, "one")
    raw_loads.load_new_files(spark, lake, raw, state)
    jobs.build_gold(spark, lake, jobs.read_silver(lake))
    before = _files(root)

    assert erasure.erase_user(spark, lake, raw, "ann ", load_state=state) == {"raw": 4, "bronze": 2, "silver": 2}
    left = {(r.layer, r.user_name): r.remaining_rows for r in erasure.rows_per_user(spark, lake, raw).collect()}
    assert left == {
        ("raw", "bob"): 3, ("raw", "anne"): 1, ("raw", None): 2, ("bronze", "bob"): 3, ("bronze", None): 1, ("silver", "bob"): 2, ("silver", None): 1,
    }
    gold = jobs.read_gold(lake).select(F.dayofmonth("date"), "page_load_count").collect()
    assert Counter(map(tuple, gold)) == Counter([(1, 1), (3, 2)])
    after = _files(root)
    untouched = [f for f in before if ("day=3" in f or "day=2026-03-03" in f) and "gold" not in f]
    assert untouched and all(after.get(f) == before[f] for f in untouched)

    assert erasure.erase_user(spark, lake, raw, "ann", load_state=state) == {"raw": 0, "bronze": 0, "silver": 0}
    assert _files(root) == after
    raw_loads.load_new_files(spark, lake, raw, state)
    assert jobs.read_bronze(lake, "page_load_v1").count() == 4


def test_erased_person_leaves_the_other_silver_tables(spark):
    # Invented signups and purchases; the first two names are one person.
    root = fresh_dir(spark, "erasure_silver")
    lake, raw = Lake(spark, root, prefix="erasure_silver_"), os.path.join(root, "raw")
    row = '{"metadata":{"name":"%s","timestamp":"2026-03-0%d","version":"v1"},"payload":{"page":"/a","plan":"pro","user_name":"%s"}}'
    events = [(name, day, user) for name in ("page_load", "signup", "purchase") for day, user in enumerate(("Ann", " ann", "bob"), 1)]
    lines = spark.createDataFrame([(row % e, e[0], "v1", 2026, 3, e[1]) for e in events], "line string, name string, version string, year int, month int, day int")
    raw_layer.write_raw_layer(lines, raw)
    jobs.load_bronze(spark, lake, raw, "page_load", "v1")
    jobs.build_silver(spark, lake, jobs.read_bronze(lake, "page_load_v1"))
    landed = lines.select(F.concat("name", F.lit("/v1/2026/3/"), "day", F.lit("/x")).alias("path"), F.lit(1).alias("line_no"), "line")
    jobs.build_order_items(lake, landed)
    jobs.update_user_plans(lake, landed)
    for deleted in (6, 0):
        assert erasure.erase_user(spark, lake, raw, "ann")["silver"] == deleted
        for table in (jobs.SILVER_TABLE, jobs.ORDER_ITEMS_TABLE, jobs.SIGNUPS_TABLE, jobs.USER_PLANS_TABLE):
            assert [r.user_name for r in lake.read(jobs.SILVER, table).collect()] == ["bob"]
