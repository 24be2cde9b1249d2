"""Spark session settings and the shared work folder.

Jobs that write intermediate tables or result files put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by all executors, so a lost executor never takes a needed file with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "hotgrid") -> SparkSession:
    """A single-machine session for tests and small runs (no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder the cluster names in ``spark.checkpoint.dir`` is used as it
    is. Only a single-machine session (``local[...]`` master) without one
    gets a fresh folder of its own; on a cluster a missing setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        return configured.rstrip("/")
    path = sc.getCheckpointDir() or configured
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach before running this job"
            )
        path = tempfile.mkdtemp(prefix="hotgrid-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused path under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def small_state_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for streams that remember little, such as file names.

    Every micro-batch opens and commits each partition of a stream's state, so
    small state is kept in one partition per core, not in as many as a large shuffle has.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    key = "spark.sql.shuffle.partitions"
    session.conf.set(key, str(min(int(spark.conf.get(key)), spark.sparkContext.defaultParallelism)))
    return session


@contextmanager
def folder_names_as_text(spark: SparkSession) -> Iterator[None]:
    """Reads opened inside the block keep ``column=value`` folder names as strings.

    Spark would otherwise turn a run named ``007`` into the number 7.
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)
