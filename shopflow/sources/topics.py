"""Topic tables: one row per record as read from a topic.

A topic table is parquet with the seven message columns.  It may be a
single file (``purchase_msgs.parquet``) or a folder of files, such as the
topic storage written by :func:`shopflow.sources.sinks.append_topic_records`.
Everything is read with the declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import MESSAGE_COLUMNS, MESSAGES
from shopflow.session import is_folder

# Table name of each kind of topic record in a folder of tables.
TOPIC_TABLES = {
    "purchases": "purchase_msgs",
    "shipments": "shipment_msgs",
    "reorders": "reorder_msgs",
    "feeds": "feed_msgs",
}


# Topic numbers in record ids: seq = number << 56 | partition << 40 | offset.
TOPIC_NUMBERS = {
    "purchases-topic": 1,
    "shipments-topic": 2,
    "reorder-topic": 3,
    "my-reply-topic": 4,
    "max-topic": 5,
    "profit-topic": 6,
}


def record_seq(topic: Column, partition: Column, offset: Column) -> Column:
    """The record id of a topic record: topic number, partition and offset packed in 64 bits."""
    number = F.lit(None).cast("bigint")
    for name, n in TOPIC_NUMBERS.items():
        number = F.when(topic == name, F.lit(n).cast("bigint")).otherwise(number)
    return (F.shiftleft(number, 56) + F.shiftleft(partition.cast("bigint"), 40) + offset.cast("bigint")).alias("seq")


def read_kafka_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str], streaming: bool = True,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Topic records straight from Kafka, as message rows (needs the Spark Kafka connector).

    Kafka's own columns map onto the message schema; the record id is built
    from topic, partition and offset, so a redelivered record keeps its id.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).options(**(options or {})).load())
    return raw.select(record_seq(F.col("topic"), F.col("partition"), F.col("offset")),
                      "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("ts"), F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"))


def table_path(tables_dir: str, name: str) -> str:
    """The parquet path of a named table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of one topic table with the declared message schema."""
    return spark.read.schema(MESSAGES).parquet(path).select(*MESSAGE_COLUMNS)


def read_messages(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """The named topic tables of a folder, as one message DataFrame."""
    frames = [read_topic_table(spark, table_path(tables_dir, n)) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic table (a parquet file or a folder of them).

    A file source needs a folder, so a single file is read as its folder
    with a glob filter on its name; that folder should hold tables only,
    not the output folders of running jobs.
    """
    reader = spark.readStream.schema(MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder).select(*MESSAGE_COLUMNS)
    return reader.parquet(path).select(*MESSAGE_COLUMNS)


def dedup_by_seq(df: DataFrame) -> DataFrame:
    """One row per seq.  Redelivered records are identical rows with one seq.

    Because copies are identical, and every decoded row is a function of its
    record alone, dropping equal rows keeps exactly one row per seq.  That
    is a hash aggregate on the whole row (partial aggregation drops copies
    within a map partition first), where keeping one row per seq key would
    need a sort-based aggregate to carry the string columns.  The shuffle
    hashes the whole row, seq included, so it spreads evenly whatever the
    key skew of the payload.
    """
    return df.distinct()
