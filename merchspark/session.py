"""Spark session settings and the shared work folder.

Jobs that must cut lineage or keep streaming state write under the folder
the cluster names in ``spark.checkpoint.dir``; it is read from the session,
never assumed.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every merchandising job relies on: adaptive execution re-plans
# joins from runtime sizes (a broadcast only below the size threshold,
# sort-merge above it), splits skewed partitions and coalesces small ones.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "merchspark",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the job settings; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the cluster, or None when none is configured."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster; raises when none is configured.

    A local session has no other machines to share with, so it gets a new
    temporary folder.
    """
    root = shared_folder(spark)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="merchspark-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs that keep state need a shared folder"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Keeps a configured checkpoint folder; sets ``fallback`` only where none is set.

    The setting itself cannot change in a running session, so the fallback
    goes to the Spark context, where ``shared_folder`` finds it.
    """
    if not shared_folder(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    It is removed when this Python process ends: results that read it may be
    used until then.
    """
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    atexit.register(remove_folder, spark, path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``run_folder`` gave; one that is gone is no error."""
    jvm = spark.sparkContext._gateway.jvm
    try:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except (Py4JError, OSError):  # the JVM has ended before this process
        pass
