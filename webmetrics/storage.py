"""Where jobs put the tables they write.

Jobs that persist a table take an explicit output path.  Callers that have no
path of their own use :func:`work_dir`, which places tables under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  A local
session without that setting gets a fresh private folder, which is only
acceptable in local mode.

Jobs that maintain a table over many runs use :func:`table_dir`, which gives
the same path in every session.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


#: Setting that names the shared folder of tables kept from run to run.
TABLES_SETTING = "spark.webmetrics.tables.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store path) before running jobs that "
            "write tables or cut lineage."
        )
    local = tempfile.mkdtemp(prefix="webmetrics-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one run of job ``name``."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/webmetrics/{name}/{uuid.uuid4().hex}"


def table_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where job ``name`` keeps the table it maintains from the landed table at ``source``, in this run and later ones.

    It lies under the folder that ``spark.webmetrics.tables.dir`` names, else under ``spark.checkpoint.dir``.  With
    neither set, tables last as long as the session.
    """
    base = spark.conf.get(TABLES_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/webmetrics/tables/{name}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf).exists(jpath)


def is_local_path(path: str) -> bool:
    return path.startswith("file:") or "://" not in path and os.path.isabs(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that the glob ``pattern`` matches."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    found = jpath.getFileSystem(conf).globStatus(jpath)
    return [status.getPath().toString() for status in found or []]


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the actions inside the block, then restore the previous values."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
