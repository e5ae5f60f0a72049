"""Stored tables of a job's steps."""

import time

from pyspark.sql import functions as F

from shopflow.sources.sinks import SHUFFLE_CLEANUP, save_table


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_a_saved_table_leaves_no_shuffle_files(spark, tmp_path):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    saved = save_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "table"))
    end = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left
    assert {r["k"]: r["count"] for r in saved.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
