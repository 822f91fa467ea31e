"""Spark session settings and the shared working folder.

Jobs that cut lineage or stage writes use the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). A local session
built by :func:`local_session` sets one only when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every session of the library expects: adaptive execution (runtime
# broadcast choice, partition coalescing, skew-join splitting), UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM never compiles longer methods, such as one that cleans all columns of a page at once.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",  # tables have one folder per season
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Settings for writing cleaned pages, also in sessions that don't follow the recommendations.
CLEANING_CONF = {
    "spark.sql.codegen.hugeMethodLimit": RECOMMENDED_CONF["spark.sql.codegen.hugeMethodLimit"],
    # Rows dealt out by race stay where they are when each driver's constructor is joined to them.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Landed pages take about 20 bytes a row on the network, but over 15 times that once they are cleaned and
    # sorted: parts of the usual size would not fit in a task's memory. The number of parts follows the input.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
}


@contextmanager
def cleaning_settings(spark: SparkSession) -> Iterator[None]:
    """The session with :data:`CLEANING_CONF`, for as long as the block runs."""
    before = {k: spark.conf.get(k, None) for k in CLEANING_CONF}
    try:
        for k, v in CLEANING_CONF.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "chequer") -> SparkSession:
    """A local session with the recommended settings (tests, single-machine runs)."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    b = b.config("spark.driver.memory", os.environ.get("CHEQUER_DRIVER_MEMORY", "8g"))
    spark = b.getOrCreate()
    if checkpoint_dir and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder named by the session, required for staged writes.

    On a cluster it must be configured (a shared file system). A local-mode
    session without one gets a fresh folder of this machine, since there every
    task runs on this machine.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for staged writes")
        d = tempfile.mkdtemp(prefix="chequer-")
        spark.conf.set(CHECKPOINT_CONF, d)
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared working folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
