"""Reports kept current from topic streams.

Two styles, both checkpointed and readable while running:

* Spark's own streaming aggregation (state store, update mode), each batch's
  changed keys appended to a change log (:func:`live_report`,
  :func:`topic_key_counts_stream`) or merged into a live table
  (:func:`financial_summary_stream`, :func:`windowed_sales_stream`).
* One stream feeding all eight reports (:func:`reporting_service`): each
  micro-batch is reduced to partial aggregates that merge into the stored
  ones (counts and sums add, maxima take the max), so one pass over the
  topics keeps every report current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators import reports as rep
from shopflow.operators import windows as win
from shopflow.operators import wire
from shopflow.schemas import MONEY_SUM
from shopflow.sources.sinks import (
    append_topic_records, read_latest_version, save_table, table_versions, write_versioned,
)
from shopflow.sources.topics import stream_topic_table
from shopflow.streaming.live_table import (
    changelog_sink, changelog_snapshot, snapshot, upserter, windowed_snapshot, windowed_upserter,
)
from shopflow.streaming.runner import run_available

_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_seconds(text: str) -> int:
    """Seconds in an interval written as '<n> <unit>' ('10 minutes', '1 day')."""
    number, unit = text.split()
    return int(number) * _SECONDS[unit.lower().rstrip("s")]


def _stream(spark: SparkSession, paths: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [stream_topic_table(spark, p) for p in paths]).dropDuplicates(["seq"])


def live_report(spark: SparkSession, feed_path: str, folder: str) -> DataFrame:
    """Report 2 kept current from the sale-count feed; returns the current snapshot."""
    counts = rep.sales_by_item(wire.decode_sale_feeds(_stream(spark, [feed_path])))
    run_available(counts, f"{folder}/checkpoint", changelog_sink(f"{folder}/changes"))
    empty = spark.createDataFrame([], "item string, n_sales bigint")
    return changelog_snapshot(spark, f"{folder}/changes", ["item"], empty)


def financial_summary_stream(spark: SparkSession, feed_path: str, shipment_path: str, folder: str) -> DataFrame:
    """Report 5 kept current from the amount feed and the shipments."""
    feeds = wire.decode_sale_feeds(_stream(spark, [feed_path]))
    shipments = wire.decode_shipments(_stream(spark, [shipment_path]))
    money = (rep.feed_rows(feeds, "profit-topic")
             .select(F.col("amount").cast(MONEY_SUM).alias("r"), F.lit(None).cast(MONEY_SUM).alias("e"))
             .unionByName(shipments.select(F.lit(None).cast(MONEY_SUM).alias("r"),
                                           (F.col("qty") * F.col("unit_cost")).cast(MONEY_SUM).alias("e"))))
    totals = money.agg(F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                       F.coalesce(F.sum("e"), F.lit(0)).cast(MONEY_SUM).alias("expenses"))
    run_available(totals, f"{folder}/checkpoint", upserter(f"{folder}/table", []))
    return rep.summary_from_totals(snapshot(spark, f"{folder}/table"))


def topic_key_counts_stream(spark: SparkSession, paths: list[str], folder: str) -> DataFrame:
    """Running record counts per (topic, key) over every shop topic."""
    counts = rep.topic_key_counts(_stream(spark, paths))
    run_available(counts, f"{folder}/checkpoint", changelog_sink(f"{folder}/changes"))
    empty = spark.createDataFrame([], "topic string, key string, n bigint")
    return changelog_snapshot(spark, f"{folder}/changes", ["topic", "key"], empty)


def windowed_sales_stream(spark: SparkSession, feed_path: str, folder: str,
                          retention: str = win.RETENTION, size: str = win.WINDOW) -> DataFrame:
    """Sales per item and window on the live feed, late sales accepted until retention expires.

    The watermark trails the latest event time by `retention`; copies are
    dropped within it, and a window's state is dropped once the watermark
    passes its end, so state stays bounded by the retention.
    """
    raw = (stream_topic_table(spark, feed_path).withWatermark("ts", retention)
           .dropDuplicatesWithinWatermark(["seq"]))
    counts = (wire.decode_sale_feeds(raw).where(F.col("feed") == "my-reply-topic")
              .groupBy(F.window("ts", size).alias("w"), "item").agg(F.count(F.lit(1)).alias("n_sales"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item", "n_sales"))
    sink = windowed_upserter(f"{folder}/table", ["window_start", "item"], interval_seconds(retention),
                             interval_seconds(size))
    run_available(counts, f"{folder}/checkpoint", sink)
    return windowed_snapshot(spark, f"{folder}/table")


# Partial aggregates per report: (grouping keys, {column: merge function}).
_MERGE = {
    "sales": (["item"], {"n_sales": F.sum}),
    "prices": (["item"], {"max_price": F.max}),
    "reorders": (["item"], {"n_reorders": F.sum, "total_qty": F.sum}),
    "money": ([], {"revenue": F.sum, "expenses": F.sum}),
    "sales_window": (["window_start", "window_end", "item"], {"n_sales": F.sum}),
    "prices_window": (["window_start", "window_end", "item"], {"max_price": F.max}),
    "earnings_window": (["window_start", "window_end", "item"], {"price_sum": F.sum, "revenue": F.sum}),
    "latest": ([], {"ts": F.max}),
}


def _partials(batch: DataFrame) -> dict[str, DataFrame]:
    topic = F.col("topic")
    feeds = wire.decode_sale_feeds(batch.where(topic.isin("my-reply-topic", "max-topic", "profit-topic")))
    reorders = wire.decode_reorders(batch.where(topic == "reorder-topic"))
    shipments = wire.decode_shipments(batch.where(topic == "shipments-topic"))
    money = rep.financial_summary(rep.feed_rows(feeds, "profit-topic"), shipments).select("revenue", "expenses")
    return {
        "sales": rep.sales_by_item(feeds),
        "prices": rep.max_price_by_item(feeds),
        "reorders": rep.avg_reorder_qty(reorders).select("item", "n_reorders", "total_qty"),
        "money": money,
        "sales_window": win.sales_by_item_window(feeds),
        "prices_window": win.max_price_window(feeds),
        "earnings_window": win.item_earnings_window(feeds),
        # Retained windows count back from the latest sale-feed record, as in batch.
        "latest": batch.where(topic.isin("my-reply-topic", "max-topic", "profit-topic")).agg(F.max("ts").alias("ts")),
    }


def _merge(name: str, previous: DataFrame | None, partial: DataFrame) -> DataFrame:
    keys, measures = _MERGE[name]
    rows = partial if previous is None else partial.unionByName(previous)
    aggs = [fn(c).cast(partial.schema[c].dataType).alias(c) for c, fn in measures.items()]
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)


# Window tables of the reporting service: windows that have closed move to
# an append-only part, so a batch rewrites only the open windows.
_WINDOWED = ("sales_window", "prices_window", "earnings_window")


def reporting_service(spark: SparkSession, paths: list[str], folder: str,
                      retention: str = win.RETENTION, size: str = win.WINDOW) -> DataFrame:
    """All eight reports kept current from one stream of every topic; returns their text lines.

    Each table keeps its newest version as the merge of all partials so
    far.  For the per-window tables only windows still open are rewritten:
    a window ending more than retention plus one window length before the
    latest sale record is closed, and its rows go once to an append-only
    part.  A record later than that is not dropped; its partial lands in
    the closed part too, and closed partials are merged when the reports
    are rendered, so results stay exact.
    """
    horizon = F.expr(f"INTERVAL {interval_seconds(retention) + interval_seconds(size)} SECONDS")

    def previous_version(at: str, batch_id: int):
        earlier = [v for v in table_versions(spark, at) if v <= batch_id]
        return read_latest_version(spark, at, earlier[-1]) if earlier else None

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        partials = _partials(batch)
        at = f"{folder}/latest"
        write_versioned(_merge("latest", previous_version(at, batch_id), partials.pop("latest")), at,
                        version=batch_id + 1)
        bound = read_latest_version(spark, at, batch_id + 1).select((F.col("ts") - horizon).alias("_closed_before"))
        for name, partial in partials.items():
            at = f"{folder}/{name}"
            merged = _merge(name, previous_version(at, batch_id), partial)
            if name in _WINDOWED:
                flagged = (merged.crossJoin(F.broadcast(bound))
                           .withColumn("_closed", F.coalesce(F.col("window_end") <= F.col("_closed_before"),
                                                             F.lit(False)))
                           .drop("_closed_before").persist())
                flagged.where("_closed").drop("_closed").write.mode("overwrite").parquet(
                    f"{at}/closed/batch={batch_id}")
                write_versioned(flagged.where(~F.col("_closed")).drop("_closed"), at, version=batch_id + 1)
                flagged.unpersist()
            else:
                write_versioned(merged, at, version=batch_id + 1)
        batch.unpersist()

    run_available(_stream(spark, paths), f"{folder}/checkpoint", sink, output_mode="append")
    return render_reports(spark, folder)


def _window_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open windows of a reporting-service window table merged with its closed partials."""
    at = f"{folder}/{name}"
    versions = table_versions(spark, at)
    current = read_latest_version(spark, at)
    schema = T.StructType(current.schema.fields + [T.StructField("batch", T.IntegerType())])
    closed = (spark.read.schema(schema).parquet(f"{at}/closed")
              .where(F.col("batch") <= versions[-1] - 1).drop("batch"))
    return _merge(name, closed, current)


def render_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of the eight reports from the reporting service's current tables."""
    t = {name: (_window_table(spark, folder, name) if name in _WINDOWED
                else read_latest_version(spark, f"{folder}/{name}")) for name in _MERGE}
    as_of = t["latest"].select("ts")
    reorders = t["reorders"].withColumn("avg_qty", F.expr("total_qty div n_reorders"))
    return rep.report_text_lines({
        1: t["sales"].agg(F.coalesce(F.sum("n_sales"), F.lit(0)).cast("bigint").alias("n_sales")),
        2: t["sales"],
        3: t["prices"],
        4: reorders,
        5: rep.summary_from_totals(t["money"]),
        6: t["sales_window"],
        7: win.max_price_retained(t["prices_window"], as_of),
        8: win.top_item_retained(win.item_earnings_retained(t["earnings_window"], as_of)),
    })


def window_count_feed_stream(spark: SparkSession, feed_path: str, folder: str,
                             retention: str = win.RETENTION, size: str = win.WINDOW) -> DataFrame:
    """Windowed sale and price counts, published as update records to the xmin and imax topics.

    An update-mode aggregate per (window, topic, key), with a watermark of
    the retention so that a window's state is dropped once it can no longer
    change.  Every micro-batch appends the counts it changed as
    ``key-->count`` records; the record offset is the batch id, so the last
    record per window and key is the current count.  Returns that current
    count per window and key.
    """
    raw = (stream_topic_table(spark, feed_path).withWatermark("ts", retention)
           .dropDuplicatesWithinWatermark(["seq"]))
    counts = win.window_count_feed(raw.select("seq", "ts", "topic", "key"), size)

    def sink(batch: DataFrame, batch_id: int) -> None:
        records = batch.select(
            F.xxhash64("topic", "key", "window_start", F.lit(batch_id)).alias("seq"), "topic",
            F.lit(0).alias("topic_partition"), F.lit(batch_id).cast("bigint").alias("topic_offset"),
            F.col("window_start").alias("ts"), "key", "value", "window_end")
        stored = save_table(records, f"{folder}/updates/batch={batch_id}")
        append_topic_records(stored.drop("window_end"), f"{folder}/topics", batch_id)

    run_available(counts, f"{folder}/checkpoint", sink)
    updates = spark.read.parquet(f"{folder}/updates")
    last = F.max_by(F.struct("window_end", "value"), "topic_offset")
    return (updates.groupBy(F.col("ts").alias("window_start"), "topic", "key").agg(last.alias("u"))
            .select("window_start", F.col("u.window_end").alias("window_end"), "topic", "key",
                    F.col("u.value").alias("value")))
