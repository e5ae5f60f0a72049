"""Values at the edges: line breaks inside numbers, amounts too large for money, and returns near a half."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.operators import ledger_views, reports, wire
from shopflow.plans import ledger
from shopflow.sources import sinks, topics
from tests.conftest import at

BREAKS = ["\n", "\r", "\u2028"]


def messages(spark, topic, values):
    rows = [(i, topic, 0, i, at(i), v, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq long, topic string, topic_partition int, topic_offset long, "
                                       "ts timestamp, key string, value string")


@pytest.mark.parametrize("topic, decode, good, parts", [
    ("purchases-topic", wire.decode_purchases, "1$13.0$5$c", (0, 1, 2)),
    ("shipments-topic", wire.decode_shipments, "prod A$5$7.0", (1, 2)),
    ("reorder-topic", wire.decode_reorders, "prod A$7", (1,)),
])
def test_a_line_break_after_a_number_is_malformed(spark, topic, decode, good, parts):
    values = [good]
    for i in parts:
        for end in BREAKS:
            fields = good.split("$")
            fields[i] += end
            values.append("$".join(fields))
    records = messages(spark, topic, values)
    decoded = {r["seq"] for r in decode(records).collect()}
    rejected = {r["seq"]: r["reason"] for r in wire.malformed_messages(records).collect()}
    assert decoded == {0}
    assert set(rejected) == set(range(1, len(values)))
    assert set(rejected.values()) == {"bad_number"}


@pytest.mark.parametrize("revenue, expenses, percent", [
    ("1000049.9999", "1000000", "0.00"), ("1000050", "1000000", "0.01"), ("999950", "1000000", "-0.01"),
    ("999950.0001", "1000000", "0.00"), ("250", "100", "150.00"), ("5", "0", None),
])
def test_return_is_rounded_once(spark, revenue, expenses, percent):
    sales = spark.createDataFrame([(Decimal(revenue),)], "amount decimal(18,4)")
    shipments = spark.createDataFrame([(1, Decimal(expenses))], "qty long, unit_cost decimal(18,4)")
    row = reports.financial_summary(sales, shipments).first()
    assert row["roi_pct"] == (None if percent is None else Decimal(percent))


def test_one_large_value_leaves_other_items_alone(spark, tables):
    most = 2**63 - 1
    folder = tables(shipments=[(1, 0, "big$1$1.0"), (2, 1, f"big${most}$1.0"), (3, 2, "dear$2$99999999999999"),
                               (4, 3, "plain$5$10")],
                    purchases=[(5, 10, "3$13.0$2$c")])
    rows = {r["seq"]: r for r in ledger.inventory_ledger(spark, folder).collect()}
    assert rows[2]["outcome"] == "restocked" and rows[2]["stock_after"] is None
    assert rows[3]["outcome"] == "created" and rows[3]["unit_price"] is None
    assert rows[5]["outcome"] == "accepted" and rows[5]["stock_after"] == 3


def test_a_sale_too_large_for_money_has_no_amount(spark):
    sale = spark.range(1).select(
        *(F.lit(None).cast("string").alias(c) for c in ("seq", "step", "ts", "order_seq", "item_id", "item", "customer")),
        F.lit(10**9).alias("qty"), F.lit(Decimal("99999999999999")).cast("decimal(18,4)").alias("unit_price"),
        F.lit("accepted").alias("outcome"))
    assert ledger_views.ledger_sales(sale).first()["amount"] is None


def test_a_stream_reads_a_table_folder_that_only_spark_can_reach(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "feed_msgs.parquet")
    messages(spark, "my-reply-topic", ["a", "b", "c"]).repartition(2).write.parquet(path)
    monkeypatch.setattr(os.path, "isdir", lambda _: False)
    query = (topics.stream_topic_table(spark, path).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state")).format("parquet").start(str(tmp_path / "out")))
    query.awaitTermination(60)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_one_file_written_from_the_driver(spark, tmp_path):
    sinks.write_file(spark, str(tmp_path / "a" / "one.bin"), b"\x00\xff")
    assert (tmp_path / "a" / "one.bin").read_bytes() == b"\x00\xff"
