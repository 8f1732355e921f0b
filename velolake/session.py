"""Session settings and shared storage locations.

Jobs take the caller's SparkSession. They only adjust settings that change
results (UTC session time) and read shared folders from the session: the
lake root from ``spark.velolake.lake`` and, when that is unset, a folder
beside the cluster's checkpoint directory (``spark.checkpoint.dir``). A
local session with neither gets a fresh temporary folder, which is only
valid because a local master shares one file system with its tasks.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "spark.velolake.lake"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: all feed times are UTC wall-clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster; a temporary one for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="velolake-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def lake_root(spark: SparkSession) -> str:
    """Root URI of the lake that holds canonical and error datasets."""
    configured = _conf(spark, LAKE_CONF)
    if configured:
        return configured.rstrip("/")
    if _is_local(spark) and not (spark.sparkContext.getCheckpointDir()
                                 or _conf(spark, "spark.checkpoint.dir")):
        root = tempfile.mkdtemp(prefix="velolake-lake-")
    else:
        root = checkpoint_root(spark) + "/velolake-lake"
    spark.conf.set(LAKE_CONF, root)
    return root


def lake_for(spark: SparkSession, source_dir: str) -> str:
    """Lake folder for datasets derived from one landing folder, so that runs over
    different landings (e.g. environments) never merge into each other's tables."""
    tag = os.path.basename(source_dir.rstrip("/")) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in tag)
    return f"{lake_root(spark)}/{safe}-{digest}"
