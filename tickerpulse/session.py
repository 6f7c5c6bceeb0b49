"""Session helpers: the settings the library relies on and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # streams that remember every article keep those ids on disk, not on the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tickerpulse", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All timestamps of the data model are UTC; dates are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh folder of its own, since there
    the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tickerpulse-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession, name: str) -> str:
    """A folder that later sessions find again, for what they share, such as models.

    It lies in ``spark.tickerpulse.dir`` if that is set, else directly in
    ``spark.checkpoint.dir``; Spark itself adds a folder per session to the latter.
    Without either it lasts as long as the session's own work folder.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.tickerpulse.dir", None) or conf.get("spark.checkpoint.dir", None)
    return f"{(base or shared_dir(spark)).rstrip('/')}/{name}"


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unique folder path for one run of a job (not created yet)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str | None:
    """The local file path behind a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
