"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that every job relies on.  Times in the data carry no zone, so the
# session zone is pinned to keep any zone-aware function from shifting them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "riskloom", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Other settings of the session for what runs within."""
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables, models and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only when the session names
    none, and only on a local master, does the library pick a fresh folder of its
    own and register it as the checkpoint folder; on a cluster that would be a
    different disk on every machine, so it raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="riskloom-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`, e.g. ``work_path(spark, "tables", "x")``."""
    return "/".join([work_root(spark), *parts])


def _store(spark: SparkSession, path: str):
    """The path and the store that it names."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    jvm_path, store = _store(spark, path)
    return store.exists(jvm_path)


def files_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files of a folder; none if it is not there."""
    jvm_path, store = _store(spark, path)
    names = [status.getPath().getName() for status in store.listStatus(jvm_path)] if store.exists(jvm_path) else []
    return [name for name in names if not name.startswith(("_", "."))]


def set_file_order(spark: SparkSession, paths: list[str]) -> None:
    """Give files times of change a millisecond apart, the last one now."""
    first = int(time.time() * 1000) - len(paths)
    for number, path in enumerate(paths, 1):
        jvm_path, store = _store(spark, path)
        store.setTimes(jvm_path, first + number, -1)


def output_path(spark: SparkSession, kind: str, name: str, data_dir: str) -> str:
    """Stable folder for what a job writes from the tables in ``data_dir``.

    Reruns over the same input land in the same folder and replace it.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return work_path(spark, kind, name, tag)


def table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
