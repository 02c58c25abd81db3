"""Command-line entry point for the lake's jobs, for ``spark-submit`` or ``python -m``.

    spark-submit eventstrata/plans/cli.py --root s3a://lake land --posts .../intake_posts.parquet
    python -m eventstrata.plans.cli --root /data/lake refresh
    python -m eventstrata.plans.cli --root /data/lake sql "SELECT * FROM gold.page_loads_per_day"
    python -m eventstrata.plans.cli report page_loads_per_day --tables /data/tables --output /out

The lake keeps its layers below ``--root``: ``raw/`` (JSON Lines), ``quarantine/``, ``bronze/``,
``silver/`` and ``gold/`` (Parquet tables in the session catalog), and ``state/`` for stream
checkpoints. Every command pins the session time zone to UTC.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.plans import erasure, jobs, reports
from eventstrata.session import use_utc
from eventstrata.sources import raw_layer
from eventstrata.sources.catalog import Lake
from eventstrata.streaming import common, landing, raw_loads


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="eventstrata", description=__doc__.split("\n\n")[0])
    p.add_argument("--root", help="lake root folder (layers live below it)")
    p.add_argument("--prefix", default="", help="prefix for the catalog namespaces")
    p.add_argument("--format", default="parquet", help="file format of the tables, such as parquet or orc")
    p.add_argument("--name", default="page_load", help="event name of the bronze table")
    p.add_argument("--version", default="v1", help="event version of the bronze table")
    sub = p.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="validate posted bodies and append them to the raw layer")
    land.add_argument("--posts", required=True, help="Parquet of posts (post_seq, received_at, body)")
    stream_land = sub.add_parser("stream-land", help="land posts continuously from a folder")
    stream_land.add_argument("--posts-folder", required=True)
    stream_land.add_argument("--once", action="store_true", help="process what is there and stop")

    sub.add_parser("bronze", help="append every raw line of one event type to bronze")
    sub.add_parser("bronze-incremental", help="append only raw files not loaded before")
    tree = sub.add_parser("load-tree", help="load a plain name/version/year/month/day tree, one table per event type")
    tree.add_argument("--tree", required=True, help="root of the tree of raw files")
    sub.add_parser("silver-incremental", help="carry page loads from new raw files through bronze into silver")
    sub.add_parser("silver", help="rebuild silver from bronze")
    sub.add_parser("order-items", help="rebuild the silver table of ordered items from raw purchases")
    sub.add_parser("user-plans", help="add raw signups to silver and renew the table of users' plans")
    sub.add_parser("upsert-silver", help="merge bronze into silver, appending the rows it lacks")
    gold = sub.add_parser("gold", help="rebuild gold from silver")
    gold.add_argument("--append", action="store_true", help="append a full aggregate instead")
    sub.add_parser("upsert-gold-days", help="replace the gold days silver covers")
    sub.add_parser("refresh", help="raw to bronze to silver to gold in one job")
    reload = sub.add_parser("reload-days", help="replace bronze days with a fresh load of their folders")
    reload.add_argument("--first", required=True, type=dt.date.fromisoformat)
    reload.add_argument("--last", required=True, type=dt.date.fromisoformat)
    compact = sub.add_parser("compact", help="rewrite the raw layer into few large files per folder")
    compact.add_argument("--out", required=True, help="new raw root to write")

    erase = sub.add_parser("erase-user", help="delete one person's events from every layer")
    erase.add_argument("--person", required=True, help="user name; case and spaces around it don't matter")
    erase.add_argument("--incremental", action="store_true", help="new raw files are loaded by silver-incremental")

    sql = sub.add_parser("sql", help="run a query over the lake's tables and show the result")
    sql.add_argument("query")
    sql.add_argument("--limit", type=int, default=20)
    report = sub.add_parser("report", help="run a report over a folder of lake tables")
    report.add_argument("report_name")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    report.add_argument("--output", help="write the result as Parquet here instead of showing it")
    return p


def _show_or_write(df: DataFrame, output: str | None, limit: int = 20) -> None:
    if output:
        df.write.mode("errorifexists").parquet(output)
    else:
        df.show(limit, truncate=False)


def routed_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """The raw layer's lines with their routing key as path."""
    return raw_layer.read_raw_layer(spark, raw_root).withColumn("path", F.concat_ws("/", "name", "version", "year", "month", "day"))


def run(argv: list[str], spark: SparkSession | None = None) -> DataFrame | None:
    """Run one command; returns the DataFrame the command produced, if any."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"eventstrata {args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "report":
        fn = getattr(reports, f"run_{args.report_name}", None)
        if fn is None:
            raise SystemExit(f"unknown report {args.report_name!r}")
        result = fn(spark, args.tables)
        _show_or_write(result, args.output)
        return result
    if not args.root:
        raise SystemExit("--root is required for this command")
    lake = Lake(spark, args.root, args.prefix, args.format)
    raw = os.path.join(args.root, "raw")
    table = jobs.bronze_table_name(args.name, args.version)
    load_state = lambda table: os.path.join(args.root, "state", f"bronze_{table}")
    result: DataFrame | None = None
    if args.command == "land":
        result = jobs.land_posts(spark.read.parquet(args.posts), raw, os.path.join(args.root, "quarantine"))
    elif args.command == "stream-land":
        state = os.path.join(args.root, "state", "landing")
        landing.start_landing(common.intake_stream(spark, args.posts_folder), raw, state, available_now=args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
        result = landing.landing_report(spark, state)
    elif args.command == "bronze":
        result = jobs.load_bronze(spark, lake, raw, args.name, args.version)
    elif args.command == "bronze-incremental":
        if (args.name, args.version) not in jobs.DECLARED_BRONZE and not lake.attach(jobs.BRONZE, table):
            raise SystemExit("load this event type once with 'bronze', which takes its schema from the lines")
        raw_loads.start_raw_loads(spark, lake, raw, load_state(table), args.name, args.version, jobs.bronze_fields(lake, table))
        result = jobs.read_bronze(lake, table)
    elif args.command == "load-tree":
        loaded = jobs.load_event_types(spark, lake, args.tree)
        print("\n".join(f"{lake.namespace(jobs.EVENTS_LAYER)}.{name}" for name in loaded))
    elif args.command == "silver-incremental":
        result = raw_loads.load_new_files(spark, lake, raw, load_state(table))
    elif args.command == "silver":
        result, audit = jobs.build_silver(spark, lake, jobs.read_bronze(lake, table))
        print(f"bronze rows read: {audit['rows_in']}, silver rows kept: {audit['rows_out']}")
    elif args.command == "order-items":
        result = jobs.build_order_items(lake, routed_lines(spark, raw))
    elif args.command == "user-plans":
        result = jobs.update_user_plans(lake, routed_lines(spark, raw))
    elif args.command == "erase-user":
        state = load_state(table) if args.incremental else None
        print("rows deleted:", erasure.erase_user(spark, lake, raw, args.person, args.name, args.version, state))
        result = erasure.rows_per_user(spark, lake, raw, args.name, args.version)
    elif args.command == "upsert-silver":
        result = jobs.upsert_silver(spark, lake, jobs.read_bronze(lake, table))
    elif args.command == "gold":
        result = jobs.build_gold(spark, lake, jobs.read_silver(lake), "append" if args.append else "overwrite")
    elif args.command == "upsert-gold-days":
        result = jobs.upsert_gold_days(spark, lake, jobs.read_silver(lake))
    elif args.command == "refresh":
        result = jobs.refresh_all_layers(spark, lake, raw)
    elif args.command == "reload-days":
        result = jobs.reload_bronze_days(spark, lake, raw, args.name, args.version, args.first, args.last)
    elif args.command == "compact":
        result = jobs.compact_raw_layer(spark, raw, args.out)
    elif args.command == "sql":
        for layer, name in ((jobs.BRONZE, table), (jobs.SILVER, jobs.SILVER_TABLE), (jobs.GOLD, jobs.GOLD_TABLE)):
            lake.attach(layer, name)
        result = spark.sql(args.query)
        result.show(args.limit, truncate=False)
    return result


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
