"""Session helpers: a recommended configuration and the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# The private local folder chosen when no shared folder is configured. Core
# settings cannot change on a running session, so the choice is kept here.
LOCAL_DIR_CONF = "libretto.localWorkDir"

# Settings the jobs are written for. Adaptive execution re-plans joins from
# runtime sizes and splits skewed shuffle partitions; the rest are defaults
# restated so that a cluster profile cannot silently turn them off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "libretto", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a private folder is created and registered;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_DIR_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(HDFS, object store) before running jobs that write tables")
    value = tempfile.mkdtemp(prefix="libretto-")
    spark.conf.set(LOCAL_DIR_CONF, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location under the shared folder, e.g. ``work_path(spark, 'tables', 'x')``."""
    return "/".join([shared_dir(spark), "libretto", *parts])


def run_id() -> str:
    """A unique, time-ordered name for one run's output."""
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
