"""The command line runs the pipeline end to end over a landed intake table."""

import os

from pyspark.sql import functions as F

from eventstrata.plans import cli
from eventstrata.session import fresh_dir
from eventstrata.sources import tables


def test_land_refresh_and_query(spark, data_root):
    root = fresh_dir(spark, "cli")
    posts = tables.table_path(f"{data_root}/sf0.001", "intake_posts")
    landed = cli.run(["--root", root, "--prefix", "cli_", "land", "--posts", posts], spark)
    assert landed.count() > 0
    gold = cli.run(["--root", root, "--prefix", "cli_", "refresh"], spark)
    total = gold.agg({"page_load_count": "sum"}).first()[0]
    silver = cli.run(["--root", root, "--prefix", "cli_", "sql", "SELECT count(*) AS n FROM cli_silver.page_load"], spark)
    assert total == silver.first().n
    again = cli.run(["--root", root, "--prefix", "cli_", "upsert-gold-days"], spark)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, gold.collect()), key=str)
    # A second catalog prefix over the same root stands for a new session: the tables are attached
    # from their files.
    reattached = cli.run(["--root", root, "--prefix", "cli_new_", "sql",
                          "SELECT sum(page_load_count) AS n FROM cli_new_gold.page_loads_per_day"], spark)
    assert reattached.first().n == total
    days = cli.run(["--root", root, "--prefix", "cli_new_", "sql",
                    "SELECT count(DISTINCT event_day) AS n FROM cli_new_silver.page_load"], spark)
    assert days.first().n > 1
    report = cli.run(["report", "daily_active_users", "--tables", f"{data_root}/sf0.001"], spark)
    assert report.count() > 0
    assert os.path.isdir(os.path.join(root.removeprefix("file:"), "raw"))


def test_stream_and_maintenance_commands(spark, data_root):
    root = fresh_dir(spark, "cli2")
    base = ["--root", root, "--prefix", "cli2_"]
    folder = f"{data_root}/sf0.001"
    # The stream reads only the intake table's file from the folder.
    posts_dir = os.path.join(root.removeprefix("file:"), "incoming")
    spark.read.parquet(tables.table_path(folder, "intake_posts")).write.parquet(posts_dir)
    report = cli.run(base + ["stream-land", "--posts-folder", posts_dir, "--once"], spark)
    landed = report.agg({"n_events": "sum"}).first()[0]
    assert landed > 0
    n_bronze = cli.run(base + ["bronze-incremental"], spark).count()
    assert 0 < n_bronze <= landed
    assert cli.run(base + ["bronze-incremental"], spark).count() == n_bronze
    reloaded = cli.run(base + ["reload-days", "--first", "2026-03-10", "--last", "2026-03-12"], spark)
    assert reloaded.count() == n_bronze
    silver = cli.run(base + ["silver"], spark)
    assert cli.run(base + ["upsert-silver"], spark).count() == silver.count()
    cli.run(base + ["gold"], spark)
    doubled = cli.run(base + ["gold", "--append"], spark)
    assert doubled.agg({"page_load_count": "sum"}).first()[0] == 2 * silver.count()
    assert cli.run(base + ["silver-incremental"], spark).count() == silver.count()
    compacted = cli.run(base + ["compact", "--out", os.path.join(root, "raw_compacted")], spark)
    assert compacted.count() == landed


def test_batch_and_stream_landings_share_a_lake(spark, data_root):
    root = fresh_dir(spark, "cli3")
    base = ["--root", root, "--prefix", "cli3_"]
    posts = tables.table_path(f"{data_root}/sf0.001", "intake_posts")
    posts_dir = os.path.join(root.removeprefix("file:"), "incoming")
    spark.read.parquet(posts).write.parquet(posts_dir)
    batch = cli.run(base + ["land", "--posts", posts], spark).count()
    once = cli.run(base + ["bronze"], spark).count()
    cli.run(base + ["stream-land", "--posts-folder", posts_dir, "--once"], spark)
    assert cli.run(base + ["compact", "--out", os.path.join(root, "raw_compacted")], spark).count() == 2 * batch
    assert cli.run(base + ["bronze"], spark).count() == 3 * once
    # A new catalog prefix stands for a new process, which finds the tables by their files.
    later = ["--root", root, "--prefix", "cli3_later_"]
    silver = cli.run(later + ["silver"], spark).count()
    assert cli.run(["--root", root, "--prefix", "cli3_last_", "gold"], spark).agg({"page_load_count": "sum"}).first()[0] == silver
    assert cli.run(later + ["reload-days", "--first", "2026-03-01", "--last", "2026-03-02"], spark).count() < 3 * once


def test_commands_about_people(spark, data_root):
    root = fresh_dir(spark, "cli4")
    base = ["--root", root, "--prefix", "cli4_"]
    cli.run(base + ["land", "--posts", tables.table_path(f"{data_root}/sf0.001", "intake_posts")], spark)
    cli.run(base + ["refresh"], spark)
    plans = cli.run(base + ["user-plans"], spark)
    assert cli.run(base + ["order-items"], spark).where("order_ref IS NOT NULL").count() > 0
    person, n_plans = plans.first().user_name, plans.count()
    left = cli.run(base + ["erase-user", "--person", person.upper()], spark)
    assert left.count() > 0 and left.where(F.lower(F.trim("user_name")) == person.lower().strip()).isEmpty()
    assert cli.run(base + ["sql", "SELECT * FROM cli4_silver.user_plans"], spark).count() < n_plans
