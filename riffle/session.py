"""Session helpers: a local session for tests and the shared work folder.

Jobs that write intermediate or staged data put it under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors and survives the loss of any of them.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("riffle")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only when neither is set and the session runs in
    local mode, as in tests, a fresh folder is made and registered as the
    checkpoint folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    made = tempfile.mkdtemp(prefix="riffle-checkpoints-")
    log.warning("spark.checkpoint.dir is not set; using %s, which only suits local runs", made)
    sc.setCheckpointDir(made)
    return sc.getCheckpointDir() or made


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark).rstrip('/')}/riffle-{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` and the path as its object, for listing and small files."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), found


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://") :] if path.startswith("file:///") else path[len("file:") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def qualified_uri(path: str) -> str:
    """The path as Spark's file listing reports it (``file:/abs`` for local paths)."""
    if path.startswith("file:"):
        return "file:/" + local_path(path).lstrip("/").rstrip("/")
    if "://" in path:
        return path.rstrip("/")
    return "file:" + os.path.abspath(path).rstrip("/")
