"""Values far beyond what the sample tables hold."""

import datetime as dt

from pyspark.sql import functions as F

from eventstrata.functions.timestamps import utc_date
from eventstrata.operators import metrics
from eventstrata.sources.catalog import Lake, new_fields
from eventstrata.session import fresh_dir


def test_last_instant_of_the_last_year_keeps_its_date(spark):
    last = F.timestamp_micros(F.lit(253402300799999999))
    assert spark.range(1).select(utc_date(last).cast("string").alias("d")).first().d == "9999-12-31"


def test_anomaly_days_with_billions_of_loads(spark, monkeypatch):
    loads = [5_000_000_000 + i % 2 for i in range(8)] + [9_000_000_000]
    rows = [(dt.date(2026, 3, 1 + i), "/home", n) for i, n in enumerate(loads)]
    daily = spark.createDataFrame(rows, "date date, page string, loads long")
    monkeypatch.setattr(metrics, "daily_page_counts", lambda silver: daily)
    found = metrics.anomaly_days(daily).collect()
    assert [r.date for r in found] == [dt.date(2026, 3, 9)]
    assert 0.49 < found[0].std_7d < 0.5


def test_tables_with_odd_nested_names_and_arrays(spark):
    lake = Lake(spark, fresh_dir(spark, "odd-names"), "oddnames_")
    rows = spark.sql("SELECT named_struct('utm-source', 'a', 'items', array(named_struct('sku', 1))) AS payload")
    lake.create_or_append(rows, "bronze", "clicks")
    assert lake.read("bronze", "clicks").select("payload.`utm-source`").first()[0] == "a"
    wider = spark.sql("SELECT named_struct('items', array(named_struct('sku', 1, 'size', 2))) AS payload")
    assert new_fields(wider.schema, rows.schema) == ["payload.items.size"]
