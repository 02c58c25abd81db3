"""Plan properties: pushed filters, pruned nested reads, ordered positions without a second sort."""

from eventstrata.operators import refine
from eventstrata.plans import reports
from eventstrata.sources import tables
from eventstrata.sources.tables import INTAKE_POSTS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filter_reaches_scan(spark, data_root):
    plan = _plan(reports.run_filter_page(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,/home)]" in plan


def test_flatten_reads_only_needed_fields(spark, data_root):
    bronze = tables.bronze_page_load(spark, f"{data_root}/sf0.01")
    plan = _plan(refine.flatten_page_loads(bronze).select("event_ts", "page"))
    assert "ReadSchema: struct<metadata:struct<timestamp:string>,payload:struct<page:string>>" in plan


def test_positions_in_returned_order(spark, data_root):
    df = reports.run_sort_by_event_time(spark, f"{data_root}/odd")
    rows = df.collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    times = [r.event_ts for r in rows]
    nulls = sum(t is None for t in times)
    assert all(t is None for t in times[:nulls])
    assert times[nulls:] == sorted(times[nulls:])


def test_intake_report_reads_only_bodies(spark, data_root):
    plan = _plan(reports.run_landing_counts(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<body:string>" in plan


def test_sessions_use_hash_aggregation(spark, data_root):
    plan = _plan(reports.run_user_sessions(spark, f"{data_root}/sf0.01"))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert "HashAggregate" in plan
