"""Session settings and the shared work folder.

Every job expects ANSI SQL semantics, UTC session time, and JSON documents
whose repeated member names keep the last value.
``prepare`` applies those settings to a session.  It leaves adaptive
execution settings a user has set alone, but always sets the JSON
duplicate-key rule and the UTC session time zone, which the jobs' results
depend on.

Written tables (layer stores, staging tables, saved models, stream
checkpoints) live under one shared folder.  On a cluster that folder must be
visible to every executor, so it is taken from ``spark.checkpoint.dir`` (or
the directory given to ``SparkContext.setCheckpointDir``).  Only a
local-mode session without any such setting falls back to a fixed folder in
the machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables, saved models and checkpoints.

    The folder is ``spark.checkpoint.dir`` when configured, else the folder
    given to ``SparkContext.setCheckpointDir`` (which checkpoints into a
    per-context subfolder of it).  The base is therefore the same for every
    session pointed at it, so saved models and partial results are found
    again.  A local-mode session with neither setting uses a fixed folder in
    the machine's temporary directory; on a cluster one must be configured.
    The context's checkpoint directory is registered when it is missing.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        base = configured
    elif current:
        base = current.rstrip("/").rsplit("/", 1)[0]
    elif sc.master.startswith("local"):
        base = os.path.join(tempfile.gettempdir(), "pricelake-shared")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not current:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    base = shared_dir(spark)
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
