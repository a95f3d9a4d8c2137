"""Session settings and the shared work folder.

Jobs that write tables (quarantines, updated graphs, streaming sinks and checkpoints) put them under the folder
that the cluster names in ``spark.checkpoint.dir``, so that every executor and a restarted driver see the same
files. When no folder is configured and the session runs in local mode, a fresh temporary folder is created
and registered as the checkpoint folder; on a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # State that is never dropped would fill the heap with the default store.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "vltava", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting, a UTC clock and Arrow transfer enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, read from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="vltava-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``; never reused, never deleted."""
    return f"{work_dir(spark)}/vltava/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``vltava`` importable by Python workers: zip the package once per application and add it.

    Only the operators that run Python inside tasks (page parsing, scoring items and corpus operators) need this.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="vltava-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "vltava"), "zip", root_dir=os.path.dirname(package_dir), base_dir="vltava"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    fs, hadoop_path = _status(spark, path)
    return bool(fs.exists(hadoop_path))


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match ``pattern``, in order."""
    fs, hadoop_path = _status(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _status(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
