"""Operators without one fixed answer: null injection, forecasting and bot detection."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from eventstrata.operators import forecast, quality, synth, timeline
from eventstrata.sources import tables


def test_null_injection_is_seeded_and_spares_other_columns(spark, data_root):
    silver = tables.silver_page_load(spark, f"{data_root}/sf0.01")
    nulled = synth.inject_nulls(silver, "browser", 0.25, seed=3)
    again = synth.inject_nulls(silver.repartition(5), "browser", 0.25, seed=3)
    assert sorted(map(str, nulled.collect())) == sorted(map(str, again.collect()))
    others = [c for c in silver.columns if c != "browser"]
    assert nulled.select(others).exceptAll(silver.select(others)).isEmpty()
    had, left = (df.where(F.col("browser").isNotNull()).count() for df in (silver, nulled))
    assert abs(left / had - 0.75) < 0.03


def test_forecast_beats_naive_on_held_out_week(spark, data_root):
    gold = tables.gold_page_loads(spark, f"{data_root}/sf0.1")
    history = forecast.gold_daily_history(gold)
    last = history.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=7)
    train = gold.where(F.to_date("date") <= F.lit(cut))
    predicted = {(r.page, r.forecast_date): r.forecast_loads
                 for r in forecast.forecast_page_loads(train).collect()}
    actual = {(r.page, r.date): r.loads for r in history.where(F.col("date") > F.lit(cut)).collect()}
    top = Counter()
    for (page, _), n in actual.items():
        top[page] += n
    pages = [p for p, _ in top.most_common(6)]
    err_model = err_zero = 0.0
    for page in pages:
        for i in range(1, 8):
            day = cut + dt.timedelta(days=i)
            truth = actual.get((page, day), 0)
            err_model += abs(predicted.get((page, day), 0.0) - truth)
            err_zero += truth
    assert err_model < 0.5 * err_zero


def test_bot_detection_flags_a_probe(spark):
    # Invented traffic: a probe loading a page every 60 seconds and a person browsing irregularly.
    t0 = dt.datetime(2026, 3, 1)
    rows = [("page_load", "v1", t0 + dt.timedelta(seconds=60 * i), "/home", "probe.bot", "Edge") for i in range(300)]
    gaps = [5, 400, 30, 2000, 90, 15, 7000, 45, 300, 60] * 8
    ts = t0
    for g in gaps:
        ts += dt.timedelta(seconds=g)
        rows.append(("page_load", "v1", ts, "/products", "a.person", "Firefox"))
    silver = spark.createDataFrame(rows, tables.SILVER_PAGE_LOAD)
    posts = spark.createDataFrame([], tables.INTAKE_POSTS)
    flags = {r.user_name: r for r in quality.detect_bot_users(silver, posts).collect()}
    assert flags["probe.bot"].is_bot and "regular_gaps" in flags["probe.bot"].reason
    assert not flags["a.person"].is_bot


def test_bot_detection_on_lake_tables(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    flags = quality.detect_bot_users(tables.silver_page_load(spark, tables_dir), tables.intake_posts(spark, tables_dir))
    flagged = {r.user_name for r in flags.where("is_bot").collect()}
    assert "monitor.probe" in flagged
    assert len(flagged) <= 10


def test_sessionize_keeps_every_row(spark):
    silver = spark.createDataFrame(
        [("page_load", "v1", dt.datetime(2026, 3, 1, h), "/home", "u", None) for h in range(5)],
        tables.SILVER_PAGE_LOAD,
    )
    rows = timeline.sessionize(silver.select("user_name", "event_ts", "page")).collect()
    assert len(rows) == 5 and [r.session_no for r in sorted(rows, key=lambda r: r.event_ts)] == [1, 2, 3, 4, 5]
