"""Session settings and the storage locations a job writes to.

Stored marts live under a store folder: the session setting
``spark.tenantlens.store`` when given (set it to keep marts and the
incremental trend across applications), else a folder of the current Spark
application inside ``spark.sql.warehouse.dir``.  On a cluster both name
shared storage.
Streaming checkpoints and lineage cuts go to ``spark.checkpoint.dir``; it is
only set here when the session has none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

STORE_SETTING = "spark.tenantlens.store"

# Settings a job relies on: adaptive execution re-plans joins and splits
# skewed partitions at runtime; the session time zone only affects display,
# since every UTC computation here is zone independent.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tenantlens", master: str | None = None, **settings) -> SparkSession:
    """A session with the recommended settings plus any given ones
    (dots in setting names are written as double underscores)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    for key, value in settings.items():
        builder = builder.config(key.replace("__", "."), str(value))
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """Folder that holds the stored marts of this session: the configured
    store, else a folder of this Spark application inside the warehouse, so
    that applications without a configured store never overwrite each
    other's marts."""
    root = spark.conf.get(STORE_SETTING, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/tenantlens/{spark.sparkContext.applicationId}"
    return root.rstrip("/")


def store_for_source(spark: SparkSession, source_dir: str) -> str:
    """Store folder for the marts built from one source folder, so that marts
    of different datasets never overwrite each other."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark)}/{digest}"


def checkpoint_root(spark: SparkSession) -> str:
    """The stable checkpoint folder of the session (``spark.checkpoint.dir``),
    or one under the store when the session names none.  Streaming
    checkpoints live below it, so a stream resumes across applications."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = store_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext a checkpoint folder for ``DataFrame.checkpoint``
    when it has none, taken from ``checkpoint_root``."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))
