"""What jobs deliver: tables and topic records written under one run folder.

A job writes each output once and hands back the stored copy, so whatever
reads it next (another report, a test, the caller) reads the table instead
of recomputing its lineage, and the lineage of the returned DataFrame is cut
at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import job_folder
from shopflow.sources.sinks import append_topic_records, save_table

__all__ = ["publish", "run_folder", "save_table", "save_text"]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the session's shared storage."""
    return job_folder(spark, job)


def save_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (the text sink of rendered reports)."""
    lines.select(column).write.mode("overwrite").text(path)


def publish(records: DataFrame, folder: str, batch_id: str | int = "batch") -> None:
    """Append message rows (seq, topic, ts, key, value) to the topic storage in `folder`."""
    append_topic_records(records, f"{folder}/topics", batch_id)
