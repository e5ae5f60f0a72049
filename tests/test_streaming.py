"""Streaming jobs equal their batch forms, survive a restart, and sinks are idempotent.

Rows written by these tests are made up for them, damaged records included.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopflow.operators import ledger_views as views
from shopflow.plans import inputs
from shopflow.plans import ledger as L
from shopflow.plans import reports as R
from shopflow.sources.sinks import append_topic_records, read_topic_storage
from shopflow.streaming import reports as stream_reports
from tests.conftest import GOLDEN, T0, rows, write_tables

LEDGER_COLS = ("seq", "step", "item_id", "outcome", "unit_price", "stock_after", "reorder_qty", "order_seq")


def _split(folder: str, target: str, name: str, upto_seq: int):
    """Write a topic table's rows with seq <= upto_seq into a folder; return the rest."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    seqs = table.column("seq").to_pylist()
    os.makedirs(f"{target}/{name}", exist_ok=True)
    first = table.filter([s <= upto_seq for s in seqs])
    rest = table.filter([s > upto_seq for s in seqs])
    pq.write_table(first, f"{target}/{name}/part-0.parquet")
    return rest


def _mk(path):
    os.makedirs(path, exist_ok=True)
    return path


def test_retried_topic_batch_appends_nothing_twice(spark, tables, tmp_path):
    folder = tables(**GOLDEN)
    records = inputs.messages(spark, folder, "purchases", "shipments")
    storage = str(tmp_path / "topics")
    append_topic_records(records, storage, 0)
    append_topic_records(records, storage, 0)
    raw = spark.read.parquet(storage)
    assert raw.count() == records.count()
    assert rows(read_topic_storage(spark, storage, "purchases-topic"), "seq") == [(s,) for s, _, _ in
                                                                                 GOLDEN["purchases"]]


def test_topic_records_of_one_large_part_are_sorted_in_several_tasks(spark, tmp_path):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    records = spark.range(0, 20_000, 1, 1).select(F.col("id").alias("seq"), F.lit("purchases-topic").alias("topic"),
                                                  F.lit(T0).alias("ts"), F.lit("k").alias("key"), F.lit("v").alias("value"))
    spark.conf.set(merging, "false")  # or these few rows would be put together again
    try:
        append_topic_records(records, str(tmp_path / "topics"), 0)
    finally:
        spark.conf.set(merging, before)
    written = spark.read.parquet(str(tmp_path / "topics"))
    assert written.count() == 20_000 and len(written.inputFiles()) > 1


def test_reply_topics_share_one_folder(spark, tables, tmp_path):
    folder = tables(**GOLDEN)
    replies = views.reply_routing(views.customer_replies(L.inventory_ledger(spark, folder)))
    storage = str(tmp_path / "topics")
    append_topic_records(replies.withColumnRenamed("seq", "ledger_seq")
                         .selectExpr("order_seq AS seq", "topic", "ts", "key", "value"), storage, 0)
    assert [d for d in os.listdir(storage) if d.startswith("topic_dir=")] == ["topic_dir=replies"]
    c1 = rows(read_topic_storage(spark, storage, "my-reply-topic-c1"), "value")
    assert c1 == [("accept$prod A",), ("accept$prod A",), ("accepted$prod A$15.6",)]


def sale(seq, sec):
    return (seq, sec, "my-reply-topic", "prod A", "prod A")


def test_windowed_stream_counts_late_sales_within_retention(spark, tmp_path):
    # Made-up sale-count records: one on time, one 5 minutes late, one 30 minutes late.
    live = str(_mk(tmp_path / "feed"))
    write_tables(str(_mk(tmp_path / "a")), feeds=[sale(1, 0), sale(2, 3600)])
    pq.write_table(pq.read_table(f"{tmp_path}/a/feed_msgs.parquet"), f"{live}/part-0.parquet")
    out = str(tmp_path / "run")
    stream_reports.windowed_sales_stream(spark, live, out, retention="10 minutes")
    write_tables(str(_mk(tmp_path / "b")), feeds=[sale(3, 3600 - 300), sale(4, 3600 - 1800)])
    pq.write_table(pq.read_table(f"{tmp_path}/b/feed_msgs.parquet"), f"{live}/part-1.parquet")
    table = stream_reports.windowed_sales_stream(spark, live, out, retention="10 minutes")
    got = [(w.hour, w.minute, n) for w, _, n in rows(table, "window_start", "item", "n_sales")]
    assert got == [(0, 0, 1), (0, 54, 1), (1, 0, 1)]
    # The first window can no longer change, so it was moved out of the open windows.
    closed = [(w.hour, w.minute) for (w,) in rows(spark.read.parquet(f"{out}/table/closed"), "window_start")]
    assert closed == [(0, 0)]


def test_window_count_stream_publishes_each_update(spark, tmp_path):
    # Made-up sale-count records for one window, arriving in two batches.
    live = str(_mk(tmp_path / "feed"))
    write_tables(str(_mk(tmp_path / "a")), feeds=[sale(1, 10), sale(2, 20)])
    pq.write_table(pq.read_table(f"{tmp_path}/a/feed_msgs.parquet"), f"{live}/part-0.parquet")
    out = str(tmp_path / "run")
    stream_reports.window_count_feed_stream(spark, live, out)
    write_tables(str(_mk(tmp_path / "b")), feeds=[sale(3, 30), sale(2, 20)])
    pq.write_table(pq.read_table(f"{tmp_path}/b/feed_msgs.parquet"), f"{live}/part-1.parquet")
    current = stream_reports.window_count_feed_stream(spark, live, out)
    assert rows(current, "topic", "key", "value") == [("xmin", "prod A", "prod A-->3")]
    published = rows(read_topic_storage(spark, f"{out}/topics", "xmin"), "topic_offset", "value")
    assert [v for _, v in published] == ["prod A-->2", "prod A-->3"]


def test_live_tables_resume_after_a_stop(spark, tmp_path):
    from shopflow.operators import reports as rep
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feeds = pq.read_table(f"{source}/feed_msgs.parquet")
    ships = pq.read_table(f"{source}/shipment_msgs.parquet")
    live = str(_mk(tmp_path / "live"))
    _mk(f"{live}/feeds")
    _mk(f"{live}/ships")
    half_f, half_s = feeds.num_rows // 2, ships.num_rows // 2
    pq.write_table(feeds.slice(0, half_f), f"{live}/feeds/part-0.parquet")
    pq.write_table(ships.slice(0, half_s), f"{live}/ships/part-0.parquet")
    report_at, money_at = str(tmp_path / "report"), str(tmp_path / "money")
    stream_reports.live_report(spark, f"{live}/feeds", report_at)
    stream_reports.financial_summary_stream(spark, f"{live}/feeds", f"{live}/ships", money_at)
    pq.write_table(feeds.slice(half_f), f"{live}/feeds/part-1.parquet")
    pq.write_table(ships.slice(half_s), f"{live}/ships/part-1.parquet")
    counts = stream_reports.live_report(spark, f"{live}/feeds", report_at)
    money = stream_reports.financial_summary_stream(spark, f"{live}/feeds", f"{live}/ships", money_at).first()
    all_feeds = inputs.sale_feeds(spark, source)
    assert rows(counts, "item", "n_sales") == rows(rep.sales_by_item(all_feeds), "item", "n_sales")
    want = rep.financial_summary(rep.feed_rows(all_feeds, "profit-topic"), inputs.shipments(spark, source)).first()
    assert money == want


def test_reporting_service_across_batches_equals_batch_reports(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    live = str(_mk(tmp_path / "live"))
    names = ("purchase_msgs", "shipment_msgs", "reorder_msgs", "feed_msgs")
    tables = {n: pq.read_table(f"{source}/{n}.parquet") for n in names}
    for n, t in tables.items():
        _mk(f"{live}/{n}")
        pq.write_table(t.slice(0, t.num_rows // 2), f"{live}/{n}/part-0.parquet")
    paths = [f"{live}/{n}" for n in names]
    out = str(tmp_path / "run")
    stream_reports.reporting_service(spark, paths, out, retention="1 hour")
    for n, t in tables.items():
        pq.write_table(t.slice(t.num_rows // 2), f"{live}/{n}/part-1.parquet")
    streamed = stream_reports.reporting_service(spark, paths, out, retention="1 hour")
    # Some windows closed after the first batch and got late partials in the second.
    assert spark.read.parquet(f"{out}/sales_window/closed").where("batch = 0").count() > 0
    batch_lines = R.report_text_lines(spark, source)
    assert rows(streamed.where("report NOT IN (7, 8)"), "report", "line") == rows(
        batch_lines.where("report NOT IN (7, 8)"), "report", "line")


def test_topic_capture_resumes_without_loss_or_repeats(spark, tmp_path):
    from shopflow.sources.topics import TOPIC_TABLES
    from shopflow.streaming.capture import capture_topics
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    live = str(_mk(tmp_path / "live"))
    later = {}
    for name in TOPIC_TABLES.values():
        table = pq.read_table(f"{source}/{name}.parquet")
        _mk(f"{live}/{name}")
        pq.write_table(table.slice(0, table.num_rows // 2), f"{live}/{name}/part-0.parquet")
        later[name] = table.slice(table.num_rows // 2)
    paths = [f"{live}/{n}" for n in TOPIC_TABLES.values()]
    storage, checkpoint = str(tmp_path / "topics"), str(tmp_path / "checkpoint")
    capture_topics(spark, paths, storage, checkpoint)
    for name, rest in later.items():
        pq.write_table(rest, f"{live}/{name}/part-1.parquet")
    capture_topics(spark, paths, storage, checkpoint)
    captured = read_topic_storage(spark, storage)
    raw = spark.read.parquet(storage)
    cols = ("seq", "topic", "topic_partition", "topic_offset", "ts", "key", "value")
    one_pass = inputs.messages(spark, source, *TOPIC_TABLES).distinct()
    assert raw.count() == one_pass.count()  # nothing stored twice, even copies split across the stop
    assert rows(captured, *cols) == rows(one_pass, *cols)
