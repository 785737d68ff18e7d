"""Session settings and the shared working folder.

Jobs that cut lineage, write tables or keep streaming state need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; only when a session has none (a laptop or a unit
test) does :func:`shared_dir` fall back to a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings every job in this package assumes.  Timestamps are compared and
#: bucketed in UTC, and adaptive execution re-plans joins and partition counts
#: from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tallyho") -> SparkSession:
    """Build (or reuse) a local session with the package defaults.

    Meant for development and tests; on a cluster the caller owns the
    session and only needs :data:`DEFAULT_CONF`.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one if unset.

    The folder is read from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  A local fallback is created only when neither is
    set, which happens in local runs and tests, never on a configured cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local context (Spark Connect) use the setting alone
    if sc is not None:
        configured = configured or sc.getCheckpointDir()
    if configured:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tallyho-ckpt-")
    if sc is not None:
        sc.setCheckpointDir(local)  # later calls read it from there: the setting itself is fixed once a session runs
    return local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run of a job."""
    root = shared_dir(spark)
    # The context checkpoint dir gets a random sub-folder appended by Spark;
    # keep job outputs beside it under a readable name.
    return f"{root}/tallyho-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def at_least_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Deal shuffles to ``number`` tasks or more while the block runs.

    Spark's number is fixed, so what a task holds grows with the tables.  Plans
    take the setting when they run, so the block must write or count its result.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), number)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
