"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew splitting) and no UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "biomonitor", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; set the
    shuffle partition count to roughly total input size / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example an object-store or HDFS path)")
    root = tempfile.mkdtemp(prefix="biomonitor-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/biomonitor/{job}-{uuid.uuid4().hex[:12]}"


def finished_or_new(spark: SparkSession, path: str) -> tuple[str, bool]:
    """A folder for output that may be left over from a stopped run: the first
    of ``path``, ``path-2``, ``path-3``, ... that a job has finished writing
    (then true) or that does not exist yet. Unfinished folders stay untouched."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    attempt, folder = 1, path.rstrip("/")
    while True:
        place = jvm.org.apache.hadoop.fs.Path(folder)
        files = place.getFileSystem(conf)
        if files.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")):
            return folder, True
        if not files.exists(place):
            return folder, False
        attempt += 1
        folder = f"{path.rstrip('/')}-{attempt}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a small derived table (links, requests, per-request statistics)
    to a new folder under the shared checkpoint root and read it back.

    Later plans then start from its saved rows instead of re-deriving (and
    re-planning) its lineage, and a lost executor re-reads the table rather
    than recomputing it. The table is computed once, unlike an uncached
    ``checkpoint()``.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for jobs that run
    Python on executors), like ``--py-files``; done once per application."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="biomonitor-pkg-"), "biomonitor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
