"""Landing and incremental loads: stops between writes, left-over files, and any split into runs."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventstrata.plans import jobs
from eventstrata.session import fresh_dir
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake
from eventstrata.sources.tables import INTAKE_POSTS
from eventstrata.streaming import batch_log, landing, raw_loads
from tests.envelope_rules import parse_instant

LINE = '{"metadata":{"name":"%s","timestamp":"%s","version":"v1"},"payload":{"page":"%s","user_name":null}}'


def _write(spark, raw, rows):
    """Invented events as raw lines."""
    lines = [(LINE % row, row[0], "v1", 2026, 3, int(row[1].replace("-", "")[6:8])) for row in rows]
    raw_layer.write_raw_layer(spark.createDataFrame(lines, "line string, name string, version string, year int, month int, day int"), raw)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_any_split_into_runs_gives_the_same_layers(spark, table_format):
    times = ["2026-03-05T10:00:00", "2026-03-05T11:00:00+01:00", "2026-03-01", "20260305T101010"]
    events = [("page_load", times[i % 4], f"/p{i % 7}") for i in range(40)] + [("Page_Load", times[0], "/other")]
    expected = {("page_load", "v1", parse_instant(t), page, None, None) for name, t, page in events if name == "page_load"}
    for cuts in ([0, 41], [0, 10, 11, 30, 41]):
        root = fresh_dir(spark, "loads")
        lake = Lake(spark, os.path.join(root, "lake"), prefix=f"loads{len(cuts)}{table_format}_", table_format=table_format)
        raw, state = os.path.join(root, "raw"), os.path.join(root, "state")
        for first, last in zip(cuts, cuts[1:]):
            _write(spark, raw, events[first:last])
            silver = raw_loads.load_new_files(spark, lake, raw, state)
        files = sorted(silver.inputFiles())
        again = raw_loads.load_new_files(spark, lake, raw, state)
        assert sorted(again.inputFiles()) == files
        assert Counter(map(tuple, again.collect())) == Counter(expected)
        bronze = jobs.read_bronze(lake, "page_load_v1")
        assert Counter((r.metadata.timestamp, r.payload.page) for r in bronze.collect()) == Counter(
            (t, page) for name, t, page in events if name == "page_load"
        )


def test_batch_that_stopped_before_silver_is_loaded_once(spark, monkeypatch):
    root = fresh_dir(spark, "stopped")
    lake = Lake(spark, os.path.join(root, "lake"), prefix="stopped_")
    raw, state = os.path.join(root, "raw"), os.path.join(root, "state")
    _write(spark, raw, [("page_load", "2026-03-05", "/a"), ("page_load", "2026-03-06", "/a")])

    def stop(*args):
        raise RuntimeError("stopped between the two writes")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "upsert_silver", stop)
        with pytest.raises(Exception, match="stopped between"):
            raw_loads.load_new_files(spark, lake, raw, state)
    assert jobs.read_bronze(lake, "page_load_v1").count() == 2
    assert raw_loads.load_new_files(spark, lake, raw, state).count() == 2
    assert jobs.read_bronze(lake, "page_load_v1").count() == 2


@pytest.mark.parametrize("stop_at", ["quarantine", "ledger", "counts"])
def test_landing_that_stops_between_writes(spark, monkeypatch, stop_at):
    root = fresh_dir(spark, "waves")
    incoming, raw, state = (os.path.join(root, name) for name in ("incoming", "raw", "state"))
    bodies = [LINE % ("page_load", "2026-03-05", "/a"), LINE % ("page_load", "2026-03-06", "/a"), "{", LINE % ("click", "2026-03-05", "/b")]
    posts = [(i, dt.datetime(2026, 3, 7), body) for i, body in enumerate(bodies * 2)]
    table = spark.createDataFrame(posts, INTAKE_POSTS).withColumn("wave", (F.col("post_seq") % 3).cast("int"))
    table.write.parquet(os.path.join(incoming, "one"))
    source = lambda: spark.readStream.schema(table.schema).option("recursiveFileLookup", True).parquet(incoming)
    run = lambda: landing.start_landing(source(), raw, state, available_now=True, report_by=("wave",))
    plain = batch_log.BatchLog.write

    def write(log, rows, batch_id):
        if log.root.endswith(stop_at):
            raise RuntimeError("stopped")
        plain(log, rows, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(batch_log.BatchLog, "write", write)
        with pytest.raises(Exception, match="stopped"):
            run()
    # What a writer that died half-way leaves aside is never read.
    spark.createDataFrame([("left over",)], "line string").write.text(os.path.join(raw, "stream", "_staged", "x", "name=page_load"))
    run()
    run()
    lines = raw_layer.read_raw_layer(spark, raw)
    assert lines.count() == 6 == landing.landed_events(spark, state).count()
    assert landing.quarantined_posts(spark, state).count() == 2
    report = landing.landing_report(spark, state)
    per_folder = lambda rows, n: Counter({tuple(r)[:3]: r[3] for r in rows.collect()})
    assert per_folder(report.groupBy("event_name", "event_version", "day").agg(F.sum("n_events")), 3) == per_folder(
        lines.groupBy("name", "version", "day").count(), 3
    )
    assert {r.wave for r in report.collect()} == {0, 1, 2}


def test_event_types_never_share_a_table(spark):
    names = [("page_load", "v1"), ("Page_Load", "v1"), ("page/load", "v1"), ("page", "load_v1"), ("page_load_v1", ""), ("日", "v1"), ("月", "v1")]
    tables = {jobs.bronze_table_name(*event) for event in names}
    assert len({t.lower() for t in tables}) == len(names) and "page_load_v1" in tables
    rows = spark.createDataFrame(names, "name string, version string")
    named = rows.select("name", "version", jobs.bronze_table_column(F.col("name"), F.col("version")).alias("table")).collect()
    assert all(r.table == jobs.bronze_table_name(r.name, r.version) for r in named)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_plain_tree_goes_to_a_table_for_each_event_type(spark, tmp_path, table_format):
    line = lambda payload: '{"metadata":{"name":"x","timestamp":"2026-3","version":"v1"},"payload":%s}' % payload
    files = {
        "page_load/v1/2026/3/5/a.jsonl": [line('{"n": 1.0}'), line('{"n": "1.0"}'), line('{"n": "1.0"}')],
        "page_load/v1/2026/3/6/b c+%20d.jsonl": [line("{}")],
        "Page_Load/v1/2026/3/5/a.jsonl": [line('{"n": [1, {"m": null}]}')],
        "web/page_load/v1/2026/3/5/a.jsonl": [line('{"w": true}')],
    }
    root = tmp_path / "a tree"
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("\n".join(lines) + "\n")
    lake = Lake(spark, fresh_dir(spark, "tree"), prefix=f"tree_{table_format}_", table_format=table_format)
    for run in (1, 2):
        loaded = jobs.load_event_types(spark, lake, str(root))
        counts = {(r.event_name, r.event_version): n for t in loaded.values() for r, n in Counter(t.select("event_name", "event_version").collect()).items()}
        assert counts == {("page_load", "v1"): 4 * run, ("Page_Load", "v1"): run, ("web/page_load", "v1"): run}
        assert len(loaded) == 3
    assert {r.payload for r in loaded["page_load_v1"].collect()} == {'{"n":1.0}', '{"n":"1.0"}', "{}"}


def test_starting_a_stream_does_not_list_all_files(spark, monkeypatch):
    raw = fresh_dir(spark, "listing")
    assert raw_layer.stream_raw_lines(spark, raw) == {}
    nothing = spark.createDataFrame([], "line string, name string, version string, year int, month int, day int")
    raw_layer.write_landing(nothing, raw, "empty")
    assert raw_layer.stream_raw_lines(spark, raw) == {}
    lines = spark.createDataFrame([("{}", "page_load", "v1", 2026, 3, 5)], nothing.schema)
    raw_layer.write_landing(lines, raw, "first")
    monkeypatch.setattr(raw_layer, "_lines_below", None)
    assert list(raw_layer.stream_raw_lines(spark, raw)) == [raw_layer.STREAM_FOLDER]
    raw_layer.write_raw_layer(lines, raw)
    assert list(raw_layer.stream_raw_lines(spark, raw)) == [raw_layer.BATCH_FOLDER, raw_layer.STREAM_FOLDER]


def test_loads_open_only_files_of_their_event_type(spark):
    root = fresh_dir(spark, "own_files")
    raw, lake = os.path.join(root, "raw"), Lake(spark, root, prefix="own_files_")
    _write(spark, raw, [("page_load", "2026-03-05T10:00:00", "/home"), ("click", "2026-03-05T10:00:00", "/home")])
    clicks = os.path.join(raw, "batch", "name=click", "version=v1", "year=2026", "month=3", "day=5")
    with open(os.path.join(clicks.removeprefix("file:"), "broken.txt.gz"), "w") as file:
        file.write("made up for the test: not a gzip file, so whoever opens it fails")
    assert [r.page for r in raw_loads.load_new_files(spark, lake, raw, os.path.join(root, "state")).collect()] == ["/home"]
