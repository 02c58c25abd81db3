"""The hand-worked bronze -> silver -> gold case, reruns, merges and landing round trips."""

import datetime as dt
import os
import uuid

from pyspark.sql import Row
from pyspark.sql import functions as F

from eventstrata.operators import refine
from eventstrata.plans import jobs
from eventstrata.session import fresh_dir
from eventstrata.sources.catalog import Lake
from eventstrata.sources.tables import BRONZE_PAGE_LOAD, INTAKE_POSTS

# Nine invented page loads: copies, two spellings of one instant, a null, an offset into the next
# UTC day, an unreadable time and a null page.
CASE = [
    ("2024-03-05T10:00:00", "/home", "u1", "Chrome"),
    ("2024-03-05T10:00:00", "/home", "u1", "Chrome"),
    ("2024-03-05T11:00:00+01:00", "/home", "u1", "Chrome"),
    ("2024-03-05T10:00:00", "/home", "u1", None),
    ("2024-03-05T10:00:00", "/home", "u1", None),
    ("2024-03-05T23:59:59.999999", "/cart", "u2", "Edge"),
    ("2024-03-05T23:30:00-05:00", "/home", "u2", "Safari"),
    ("junk", "/home", "u3", "Firefox"),
    ("2024-03-08T00:00:00", None, "u3", "Firefox"),
]
GOLD = {
    (dt.datetime(2024, 3, 5), "/home", 2),
    (dt.datetime(2024, 3, 5), "/cart", 1),
    (dt.datetime(2024, 3, 6), "/home", 1),
    (dt.datetime(2024, 3, 8), None, 1),
    (None, "/home", 1),
}


def _bronze(spark):
    return spark.createDataFrame(
        [Row(metadata=Row(name="page_load", timestamp=t, version="v1"),
             payload=Row(browser=b, page=p, user_name=u)) for t, p, u, b in CASE],
        BRONZE_PAGE_LOAD,
    )


def _lake(spark, label):
    return Lake(spark, fresh_dir(spark, label), prefix=f"t{uuid.uuid4().hex[:8]}_")


def _gold_rows(df):
    return [(r.date, r.page, r.page_load_count) for r in df.collect()]


def test_silver_and_gold_of_hand_case(spark):
    lake = _lake(spark, "hand")
    silver, audit = jobs.build_silver(spark, lake, _bronze(spark))
    assert silver.count() == 6
    assert audit == {"rows_in": 9, "rows_out": 6}
    gold = jobs.build_gold(spark, lake, silver)
    assert sorted(map(str, _gold_rows(gold))) == sorted(map(str, GOLD))
    jobs.build_gold(spark, lake, silver)
    assert len(_gold_rows(lake.read(jobs.GOLD, jobs.GOLD_TABLE))) == 5
    silver_again, _ = jobs.build_silver(spark, lake, _bronze(spark).unionAll(_bronze(spark)))
    assert silver_again.count() == 6


def test_silver_differences_of_hand_case(spark):
    expected = refine.refine_page_loads(_bronze(spark))
    assert refine.silver_differences(_bronze(spark), expected).count() == 0
    no_browser = expected.where("browser IS NULL")
    stored = expected.where("page <> '/cart' OR page IS NULL").unionAll(no_browser).unionAll(
        expected.where("browser = 'Safari'").withColumn("user_name", F.lit(None).cast("string"))
    )
    found = refine.silver_differences(_bronze(spark), stored).collect()
    assert {(r.page, r.user_name, r.browser, r.status, r.stored_copies) for r in found} == {
        ("/cart", "u2", "Edge", "missing", 0), ("/home", "u1", None, "repeated", 2), ("/home", None, "Safari", "extra", 1)
    }
    assert len(found) == 3


def test_gold_append_doubles(spark):
    lake = _lake(spark, "append")
    silver, _ = jobs.build_silver(spark, lake, _bronze(spark))
    jobs.build_gold(spark, lake, silver, mode="append")
    gold = jobs.build_gold(spark, lake, silver, mode="append")
    rows = _gold_rows(gold)
    assert len(rows) == 10 and sum(r[2] for r in rows) == 12


def test_upsert_gold_days_keeps_other_days(spark):
    lake = _lake(spark, "upsert")
    silver, _ = jobs.build_silver(spark, lake, _bronze(spark))
    lake.create_table(jobs.GOLD, jobs.GOLD_TABLE, jobs.GOLD_STORED, jobs.GOLD_PARTITION)
    old = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1), "/home", 4), (dt.datetime(2024, 3, 1), "/home", 4),
         (dt.datetime(2024, 3, 5), "/home", 9), (None, "/home", 7)],
        jobs.GOLD_PAGE_LOADS,
    )
    lake.insert(jobs.with_gold_day(old), jobs.GOLD, jobs.GOLD_TABLE)
    other_day = os.path.join(lake.location(jobs.GOLD, jobs.GOLD_TABLE).removeprefix("file:"), "load_day=2024-03-01")
    before = _files(other_day)
    first = sorted(map(str, _gold_rows(jobs.upsert_gold_days(spark, lake, silver))))
    second = sorted(map(str, _gold_rows(jobs.upsert_gold_days(spark, lake, silver))))
    assert first == second
    assert before and _files(other_day) == before
    assert first == sorted(map(str, list(GOLD) + [(dt.datetime(2024, 3, 1), "/home", 4)] * 2))


def test_new_payload_field_stops_bronze_load(spark, tmp_path):
    lake = _lake(spark, "schema")
    raw = fresh_dir(spark, "raw")
    rows = spark.createDataFrame(
        [('{"metadata":{"name":"page_load","timestamp":"2024-03-05","version":"v1"},"payload":{"page":"/"}}',
          "page_load", "v1", 2024, 3, 5)],
        "line string, name string, version string, year int, month int, day int",
    )
    from eventstrata.sources.raw_layer import write_raw_layer

    write_raw_layer(rows, raw)
    loaded = jobs.load_bronze(spark, lake, raw, "page_load", "v1")
    assert loaded.count() == 1
    extra = rows.withColumn("line", F.regexp_replace("line", '"page":"/"', '"page":"/","load_ms":5'))
    write_raw_layer(extra, raw)
    # Another catalog prefix over the same root stands for a new session: the existing table's
    # schema still decides.
    lake = Lake(spark, lake.root, prefix=f"t{uuid.uuid4().hex[:8]}_")
    try:
        jobs.load_bronze(spark, lake, raw, "page_load", "v1")
        raise AssertionError("expected a schema mismatch")
    except ValueError as err:
        assert "payload.load_ms" in str(err)


def test_landing_round_trip(spark):
    root = fresh_dir(spark, "landing")
    body = '{"metadata":{"name":"a/b","version":"v1","timestamp":"2024-03-05T23:30:00-05:00"},"payload":{"x":1.0,"n":null},"k":1}'
    posts = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 6), body), (2, dt.datetime(2024, 3, 6), "{")], INTAKE_POSTS
    )
    landed = jobs.land_posts(posts, os.path.join(root, "raw"), os.path.join(root, "q")).collect()
    assert [(r.event_name, r.year, r.month, r.day) for r in landed] == [("a/b", 2024, 3, 5)]
    from eventstrata.sources.raw_layer import read_raw_layer

    raw = read_raw_layer(spark, os.path.join(root, "raw")).collect()
    assert [(r.name, r.version, r.day) for r in raw] == [("a/b", "v1", 5)]
    assert '"x":1.0' in raw[0].line and '"n":null' in raw[0].line and '"k"' not in raw[0].line
    assert spark.read.parquet(os.path.join(root, "q")).first().reason == "bad_json"


def _files(folder):
    return sorted(
        os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")
    )


def test_silver_upsert_only_adds_files(spark):
    lake = _lake(spark, "touched")
    jobs.build_silver(spark, lake, _bronze(spark))
    location = lake.location(jobs.SILVER, jobs.SILVER_TABLE).removeprefix("file:")
    untouched = os.path.join(location, "event_day=2024-03-08")
    before = _files(untouched)
    assert before
    late = spark.createDataFrame(
        [Row(metadata=Row(name="page_load", timestamp="2024-03-05T12:00:00", version="v1"),
             payload=Row(browser="Edge", page="/about", user_name="u9"))],
        BRONZE_PAGE_LOAD,
    )
    stored = _files(location)
    merged = jobs.upsert_silver(spark, lake, late)
    assert merged.count() == 7
    assert _files(untouched) == before
    assert set(stored) < set(_files(location))
    assert jobs.upsert_silver(spark, lake, late).count() == 7


def test_new_session_sees_partitioned_tables(spark):
    lake = _lake(spark, "sessions")
    jobs.build_silver(spark, lake, _bronze(spark))
    # Another catalog prefix over the same root stands for a new session with an empty catalog.
    again = Lake(spark, lake.root, prefix=f"t{uuid.uuid4().hex[:8]}_")
    late = spark.createDataFrame(
        [Row(metadata=Row(name="page_load", timestamp="2024-03-05T12:00:00", version="v1"),
             payload=Row(browser="Edge", page="/about", user_name="u9"))],
        BRONZE_PAGE_LOAD,
    )
    merged = jobs.upsert_silver(spark, again, late)
    assert merged.count() == 7
    assert jobs.read_silver(lake).count() == 7


def test_failing_rows_are_set_aside(spark):
    lake = _lake(spark, "checks")
    for _ in range(2):
        quarantine, audit = jobs.build_checked_silver(lake, _bronze(spark).unionAll(_bronze(spark).where("payload.user_name = 'u3'")))
        assert audit == {"rows_read": 11, "rows_passed": 7, "rows_failed": 4}
        got = {(r.timestamp, r.page, r.user_name, tuple(r.failed_checks), r.copies) for r in quarantine.collect()}
        assert got == {("junk", "/home", "u3", ("bad_time",), 2), ("2024-03-08T00:00:00", None, "u3", ("no_page",), 2)}
        assert jobs.read_silver(lake).count() == 4


def test_busy_days_are_read_by_several_tasks(spark, tmp_path, monkeypatch):
    """Bronze with 8 busy days and 40 quiet ones: no task of the silver build reads half of the rows."""
    day = F.when(F.col("id") < 48_000, F.col("id") % 8).otherwise(8 + F.col("id") % 40).cast("int")
    rows = spark.range(48_040).select(
        F.struct(F.lit("page_load").alias("name"), F.date_add(F.lit("2026-03-01").cast("date"), day).cast("string").alias("timestamp"),
                 F.lit("v1").alias("version")).alias("metadata"),
        F.struct(F.lit("Edge").alias("browser"), F.sha2(F.col("id").cast("string"), 256).alias("page"), F.lit("kim").alias("user_name")).alias("payload"),
    )
    lake = Lake(spark, str(tmp_path), prefix="busy_days_")
    lake.create_or_append(jobs.with_written_day(rows), jobs.BRONZE, "page_load_v1", jobs.BRONZE_PARTITION)
    bronze = jobs.read_bronze(lake, "page_load_v1")
    write, largest = Lake.overwrite, []

    def measured(*args, **kwargs):
        read = bronze.select("payload.page").groupBy(F.spark_partition_id().alias("task")).count()
        largest.append(read.agg(F.max("count")).first()[0])
        write(*args, **kwargs)

    monkeypatch.setattr(Lake, "overwrite", measured)
    silver, audit = jobs.build_silver(spark, lake, bronze)
    assert silver.count() == audit["rows_out"] == 48_040
    assert largest[0] < 24_020
