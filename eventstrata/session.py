"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every day boundary in the lake is a UTC day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use another value of a session setting for some steps, then restore the old one."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their tables, stream checkpoints and lineage cuts below it. Without
    the setting, a fresh folder below the warehouse takes its place, which all executors share too.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        return sc.getCheckpointDir().rstrip("/")
    below_warehouse = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_eventstrata", uuid.uuid4().hex)
    sc.setCheckpointDir(below_warehouse)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared root for one job run."""
    return os.path.join(shared_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, with its lineage cut.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a local one.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
