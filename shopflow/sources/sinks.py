"""Sinks: topic storage with idempotent appends, and versioned tables.

Topic storage is a parquet folder partitioned by a topic directory and by
the batch that wrote the rows.  A batch is written with dynamic partition
overwrite, so re-running a batch (a retry after a stop) replaces its own
files instead of adding a second copy.  The shop's fixed topics each get a
directory; the per-customer reply topics share one directory and every
other topic another, so the folder count stays small however many
customers there are.  Rows are sorted by topic within each file, so a read
of one reply topic skips row groups by their topic statistics.

Versioned tables keep each version in its own folder; readers take the
newest complete one, and older versions stay readable.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.schemas import (
    MESSAGE_COLUMNS, MESSAGES, PURCHASES_TOPIC, REORDER_TOPIC, REPLY_TOPIC_PREFIX, SALE_AMOUNT_TOPIC,
    SALE_COUNT_TOPIC, SALE_PRICE_TOPIC, SHIPMENTS_TOPIC, WINDOW_COUNT_TOPIC, WINDOW_PRICE_COUNT_TOPIC,
)
from shopflow.session import file_system

# Topics that get a directory of their own.
OWN_DIR_TOPICS = (PURCHASES_TOPIC, SHIPMENTS_TOPIC, REORDER_TOPIC, SALE_COUNT_TOPIC, SALE_PRICE_TOPIC,
                  SALE_AMOUNT_TOPIC, WINDOW_COUNT_TOPIC, WINDOW_PRICE_COUNT_TOPIC)
REPLIES_DIR = "replies"
OTHER_DIR = "other"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def topic_dir(topic: Column) -> Column:
    """Directory of a topic: its own for the fixed topics, else the replies or the other directory."""
    return (F.when(topic.isin(*OWN_DIR_TOPICS), topic)
            .when(topic.startswith(REPLY_TOPIC_PREFIX), F.lit(REPLIES_DIR))
            .otherwise(F.lit(OTHER_DIR)))


def append_topic_records(records: DataFrame, location: str, batch_id: str | int) -> None:
    """Append message rows to topic storage as batch `batch_id`; retries replace.

    Rows are dealt out evenly first, so that what one task sorts stays small however large the input's parts are.
    """
    batch = str(batch_id)
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
        raise ValueError("batch_id must be plain text")
    missing = [c for c in MESSAGE_COLUMNS if c not in records.columns]
    out = records
    for name in missing:
        out = out.withColumn(name, F.lit(None).cast(MESSAGES[name].dataType))
    (out.select(*MESSAGE_COLUMNS)
     .withColumn("topic_dir", topic_dir(F.col("topic")))
     .withColumn("batch", F.lit(batch))
     .hint("rebalance", F.col("seq"))
     .sortWithinPartitions("topic_dir", "topic", "seq")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic_dir", "batch").parquet(location))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a parquet table at `path` (a retry replaces its files) and read it back.

    What Spark shuffled for the table is deleted once the table is written, so a job of many steps holds the shuffle
    files of one step only.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_topic_storage(spark: SparkSession, location: str, topic: str | None = None) -> DataFrame:
    """Read topic storage back: one row per distinct seq, optionally one topic only.

    Filtering on the topic directory prunes whole folders before any file is
    opened.
    """
    schema = T.StructType(MESSAGES.fields + [T.StructField("topic_dir", T.StringType()),
                                             T.StructField("batch", T.StringType())])
    df = spark.read.schema(schema).option("basePath", location).parquet(location)
    if topic is not None:
        df = df.where((F.col("topic_dir") == topic_dir(F.lit(topic))) & (F.col("topic") == topic))
    # Stored copies of a record are identical rows, so dropping equal rows
    # leaves one per seq.
    return df.select(*MESSAGE_COLUMNS).distinct()


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create a folder (and its parents) if it is missing, on any file system Spark reaches."""
    fs, path, _ = file_system(spark, location)
    if not fs.exists(path):
        fs.mkdirs(path)


def complete_parts(spark: SparkSession, location: str, column: str) -> list[int]:
    """Numbers N of the finished parts `column=N` under `location` (their write left a _SUCCESS marker)."""
    fs, path, jvm = file_system(spark, location)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = re.fullmatch(rf"{re.escape(column)}=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _versions(spark: SparkSession, location: str) -> list[int]:
    fs, path, jvm = file_system(spark, location)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = re.fullmatch(r"version=(\d+)", name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def write_versioned(df: DataFrame, location: str, version: int | None = None) -> int:
    """Write `df` as a new version of the table at `location`; returns the version.

    With an explicit version (a streaming batch id plus one), a retry rewrites
    that same version, so readers never see a half-applied batch twice.
    """
    spark = df.sparkSession
    if version is None:
        existing = _versions(spark, location)
        version = (existing[-1] + 1) if existing else 1
    df.write.mode("overwrite").parquet(f"{location.rstrip('/')}/version={version:09d}")
    return version


def read_latest_version(spark: SparkSession, location: str, version: int | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table (or a given one); None if empty."""
    versions = _versions(spark, location)
    if not versions:
        return None
    chosen = versions[-1] if version is None else version
    return spark.read.parquet(f"{location.rstrip('/')}/version={chosen:09d}")


def table_versions(spark: SparkSession, location: str) -> list[int]:
    """The complete versions of a versioned table, oldest first."""
    return _versions(spark, location)


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write one small file from the Spark driver, on any file system Spark reaches."""
    fs, path, _ = file_system(spark, location)
    out = fs.create(path)
    try:
        out.write(content)
    finally:
        out.close()
