"""Session set-up and the shared storage folder jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every shopflow job relies on.  AQE re-plans joins (broadcast when a
# side proves small at run time, split skewed partitions) and coalesces small
# shuffle partitions; UTC keeps window bounds and text output stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with shopflow's defaults, overridable by `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder, so that a laptop run
    needs no set-up; on a cluster the setting is required, because a folder
    local to one machine would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shopflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, location: str):
    """The Hadoop file system that holds `location`, the path there, and the JVM."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether a path is a folder, on any file system Spark reaches."""
    fs, path, _ = file_system(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the storage root for one run of `job`."""
    location = f"{storage_root(spark)}/shopflow/{job}-{uuid.uuid4().hex[:12]}"
    fs, path, _ = file_system(spark, location)
    fs.mkdirs(path)
    return location
