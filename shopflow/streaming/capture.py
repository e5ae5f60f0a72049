"""Capturing topics into topic storage, and appending records to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources.sinks import append_topic_records
from shopflow.sources.topics import stream_topic_table
from shopflow.streaming.runner import run_available


def topic_stream(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All records of the given topic tables as one stream, copies removed by seq.

    The de-duplication keeps one state entry per seq, so a copy delivered
    days later is still recognised; with the RocksDB state store that state
    lives on local disk of the executors and in the checkpoint.
    """
    streams = [stream_topic_table(spark, p) for p in paths]
    return reduce(DataFrame.unionByName, streams).dropDuplicates(["seq"])


def capture_topics(spark: SparkSession, paths: list[str], storage: str, checkpoint: str) -> None:
    """Copy topic tables into topic storage incrementally (partitioned by topic)."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_topic_records(batch, storage, batch_id)
    run_available(topic_stream(spark, paths), checkpoint, sink, output_mode="append")
