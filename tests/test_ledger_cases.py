"""Ledger rules on edge cases, and the eight reports on the golden scenario.

Every input row here is made up for the tests, damaged records included.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import ledger_views as views
from shopflow.operators import reports as rep
from shopflow.operators import windows as win
from shopflow.operators import wire
from shopflow.plans import inputs
from shopflow.plans import ledger as L
from tests.conftest import GOLDEN, T0, rows

D = Decimal


def outcomes(spark, folder):
    return rows(L.inventory_ledger(spark, folder), "seq", "step", "outcome", "stock_after", "reorder_qty")


def test_price_tolerance_is_inclusive(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 100, 100)],
                    purchases=[(1, 1, "1$12.89$1$c"), (2, 2, "1$12.90$1$c"), (3, 3, "1$13.10$1$c"),
                               (4, 4, "1$13.11$1$c")])
    assert [o[2] for o in outcomes(spark, folder)] == ["rejected", "accepted", "accepted", "rejected"]


def test_price_is_checked_before_stock(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 2, 20)], purchases=[(1, 1, "1$20.0$5$c")])
    assert outcomes(spark, folder) == [(1, 0, "rejected", 2, None)]


def test_purchase_before_first_shipment_is_unknown_and_not_queued(spark, tables):
    folder = tables(purchases=[(1, 1, "1$13.0$1$c")], shipments=[(2, 2, "prod A$5$10")])
    assert outcomes(spark, folder) == [(1, 0, "unknown", None, None), (2, 0, "created", 5, None)]


def test_every_low_stock_sale_reorders_again(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 5, 20)],
                    purchases=[(1, 1, "1$13.0$1$c"), (2, 2, "1$13.0$1$c")])
    assert [o[4] for o in outcomes(spark, folder)] == [16, 17]


def test_restock_releases_every_waiting_purchase_that_fits(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 0, 20)],
                    purchases=[(1, 1, "1$13.0$6$c1"), (2, 2, "1$13.0$9$c2"), (3, 3, "1$13.0$3$c3")],
                    shipments=[(4, 4, "prod A$10$10")])
    got = rows(L.inventory_ledger(spark, folder), "seq", "step", "outcome", "order_seq", "stock_after")
    assert got == [(1, 0, "backordered", 1, 0), (2, 0, "backordered", 2, 0), (3, 0, "backordered", 3, 0),
                   (4, 0, "restocked", None, 10), (4, 1, "released", 1, 4), (4, 2, "released", 3, 1)]
    waiting = rows(L.open_backorders(spark, folder), "order_seq", "qty")
    assert waiting == [(2, 9)]


def test_malformed_records_change_nothing(spark, tables):
    # Made-up damaged records of every kind the decoders must refuse.
    bad_purchases = ["1$13.0$5", "1$13.0$5$", "x$1$1$c", "1$13.0$2.5$c", "1$13.0$0$c", None]
    bad_shipments = ["prod A$5", "a$b$5$1", "prod A$-4$2", "prod A$5$NaN"]
    folder = tables(items=[(1, "prod A", 13.0, 10, 10)],
                    purchases=[(10 + i, i, "purchases", v) for i, v in enumerate(bad_purchases)],
                    shipments=[(20 + i, i, v, v) for i, v in enumerate(bad_shipments)])
    assert L.inventory_ledger(spark, folder).count() == 0
    raw = inputs.messages(spark, folder, "purchases", "shipments")
    reasons = dict(rows(wire.malformed_messages(raw), "seq", "reason"))
    assert set(reasons) == {10, 11, 12, 13, 14, 15, 20, 21, 22, 23}
    assert reasons[15] == "null_value" and reasons[14] == "bad_quantity" and reasons[10] == "field_count"


def test_float_text_is_read_exactly(spark, tables):
    folder = tables(shipments=[(1, 1, "prod A$1$3.8999999"), (2, 2, "prod B$1$1.0E7")])
    assert rows(inputs.shipments(spark, folder), "item", "unit_cost") == [
        ("prod A", D("3.9000")), ("prod B", D("10000000.0000"))]


def test_same_timestamp_lower_seq_first_and_copies_skipped(spark, tables):
    folder = tables(shipments=[(2, 5, "prod A$5$10")],
                    purchases=[(1, 5, "1$13.0$1$c"), (3, 5, "1$13.0$1$c"), (3, 5, "1$13.0$1$c")],
                    items=[(0, "prod Z", 1.0, 1, 1)])
    got = [(s, o) for s, _, o, _, _ in outcomes(spark, folder)]
    # id 1 is the first new name after the greatest existing id 0.
    assert got == [(1, "unknown"), (2, "created"), (3, "accepted")]


def test_negative_reorders_count_in_report_4_but_do_not_ship(spark, tables):
    folder = tables(reorders=[(1, 1, "prod A$-8"), (2, 2, "prod A$1")],
                    quotes=[(1, "SUP-1", "prod A", 2.0, T0)])
    avg = rows(rep.avg_reorder_qty(inputs.owner_reorders(spark, folder)), "item", "n_reorders", "total_qty",
               "avg_qty")
    assert avg == [("prod A", 2, -7, -3)]
    shipped = rows(cat.price_reorders(inputs.owner_reorders(spark, folder), inputs.quotes(spark, folder)),
                   "seq", "qty", "unit_cost")
    assert shipped == [(2, 1, D("2.0000"))]


def test_empty_input_reports(spark, tables):
    folder = tables()
    feeds = inputs.sale_feeds(spark, folder)
    assert rep.total_sales(feeds).first()["n_sales"] == 0
    fin = rep.financial_summary(rep.feed_rows(feeds, "profit-topic"), inputs.shipments(spark, folder)).first()
    assert (fin["revenue"], fin["expenses"], fin["profit"], fin["roi_pct"]) == (0, 0, 0, None)
    assert rep.sales_by_item(feeds).count() == 0
    assert win.top_item(win.item_earnings_window(feeds)).count() == 0
    assert win.top_item_retained(win.item_earnings_retained(win.item_earnings_window(feeds), "2026-03-02")).count() == 0


def test_top_item_tie_goes_to_smallest_name(spark, tables):
    feeds = [(1, 1, "max-topic", "prod B$2.0", "prod B$2.0"), (2, 2, "max-topic", "prod A$2.0", "prod A$2.0")]
    folder = tables(feeds=feeds)
    earnings = win.item_earnings_window(inputs.sale_feeds(spark, folder))
    assert rows(win.top_item(earnings), "item", "value") == [("prod A", D("2.0000"))]


def golden_feeds(spark, folder):
    """The golden scenario's sales, published as feed records and decoded again."""
    ledger = L.inventory_ledger(spark, folder)
    records = views.sale_feeds(views.ledger_sales(ledger), keep=("order_seq",))
    messages = records.select((F.col("order_seq") * 10 + F.when(F.col("topic") == "my-reply-topic", 0)
                               .when(F.col("topic") == "max-topic", 1).otherwise(2)).alias("seq"),
                              "topic", F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("topic_offset"),
                              "ts", "key", "value")
    return wire.decode_sale_feeds(messages)


def test_golden_reports(spark, tables):
    folder = tables(**GOLDEN)
    feeds = golden_feeds(spark, folder)
    sales = views.ledger_sales(L.inventory_ledger(spark, folder))
    # Report 1 and 2, from the ledger's sales.
    t = rep.ledger_total_sales(sales).first()
    assert (t["n_sales"], t["units"]) == (6, 37)
    assert rows(rep.ledger_sales_by_item(sales), "item", "n_sales", "units") == [("prod A", 4, 22), ("prod B", 2, 15)]
    # Report 3: the true maximum per item.
    assert rows(rep.max_price_by_item(feeds), "item", "max_price") == [("prod A", D("15.6")), ("prod B", D("3.25"))]
    # Report 4 over the owner's and the shop's reorders.
    owner = inputs.owner_reorders(spark, folder)
    reorders = views.all_reorders(owner, views.ledger_reorders(L.inventory_ledger(spark, folder)))
    assert rows(rep.avg_reorder_qty(reorders), "item", "n_reorders", "total_qty", "avg_qty") == [
        ("prod A", 3, 54, 18), ("prod B", 4, 19, 4)]
    # Report 5.
    fin = rep.financial_summary(sales, inputs.shipments(spark, folder)).first()
    assert (fin["revenue"], fin["expenses"], fin["profit"], fin["roi_pct"]) == (
        D("345.15"), D("426.00"), D("-80.85"), D("-18.98"))
    # Report 6 per window.
    w6 = rows(win.sales_by_item_window(feeds), "window_start", "item", "n_sales")
    assert [(w.minute, i, n) for w, i, n in w6] == [(0, "prod A", 2), (0, "prod B", 1), (2, "prod A", 2),
                                                    (4, "prod B", 1)]
    # Report 7 per window and retained.
    w7 = rows(win.max_price_window(feeds), "window_start", "item", "max_price")
    assert [(w.minute, i, p) for w, i, p in w7] == [(0, "prod A", D("13")), (0, "prod B", D("3.25")),
                                                    (2, "prod A", D("15.6")), (4, "prod B", D("2.6"))]
    as_of = "2026-03-01 00:05:00"
    assert rows(win.max_price_retained(win.max_price_window(feeds), as_of), "item", "max_price") == [
        ("prod A", D("15.6")), ("prod B", D("3.25"))]
    # Report 8 per window and retained.
    earnings = win.item_earnings_window(feeds)
    w8 = rows(win.top_item(earnings), "window_start", "item", "value")
    assert [(w.minute, i, v) for w, i, v in w8] == [(0, "prod A", D("26")), (2, "prod A", D("28.6")),
                                                    (4, "prod B", D("2.6"))]
    top = win.top_item_retained(win.item_earnings_retained(earnings, as_of)).first()
    assert (top["item"], top["value"]) == ("prod A", D("54.6"))


def test_customer_outcomes_and_backorder_waits_on_golden(spark, tables):
    folder = tables(**GOLDEN)
    got = rows(L.customer_outcomes(spark, folder), "customer", "n_purchases", "n_accepted", "n_rejected",
               "n_unknown", "n_backordered", "n_released", "spent")
    assert got == [("c1", 3, 2, 0, 0, 1, 1, D("288.6")), ("c2", 5, 3, 1, 1, 0, 0, D("56.55")),
                   ("c3", 1, 0, 0, 0, 1, 0, D("0"))]
    waits = rows(L.backorder_wait_by_item(spark, folder), "item_id", "item", "n_released", "units_released",
                 "avg_wait_s", "max_wait_s", "n_waiting", "units_waiting")
    assert waits == [(1, "prod A", 1, 6, 70.0, 70.0, 0, 0), (2, "prod B", 0, 0, None, None, 1, 13)]


def test_ledger_does_not_depend_on_partitioning(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cols = ("seq", "step", "item_id", "outcome", "unit_price", "stock_after", "reorder_qty", "order_seq")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(rows(L.inventory_ledger(spark, folder), *cols))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and len(results[0]) > 0


def test_golden_report_lines(spark, tables):
    folder = tables(**GOLDEN)
    feeds = golden_feeds(spark, folder)
    as_of = feeds.select("ts")
    lines = rep.report_text_lines({
        1: rep.total_sales(feeds),
        2: rep.sales_by_item(feeds),
        3: rep.max_price_by_item(feeds),
        4: rep.avg_reorder_qty(inputs.owner_reorders(spark, folder)),
        5: rep.financial_summary(rep.feed_rows(feeds, "profit-topic"), inputs.shipments(spark, folder)),
        6: win.sales_by_item_window(feeds),
        7: win.max_price_retained(win.max_price_window(feeds), as_of),
        8: win.top_item_retained(win.item_earnings_retained(win.item_earnings_window(feeds), as_of)),
    })
    assert rows(lines, "report", "line") == sorted([
        (1, "Quantity >> 6"),
        (2, "Item: prod A Quantity >> 4"), (2, "Item: prod B Quantity >> 2"),
        (3, "Item: prod A Max price >> 15.6"), (3, "Item: prod B Max price >> 3.25"),
        (4, "Item: prod A Average >> 20"), (4, "Item: prod B Average >> 8"),
        (5, "Revenue: -18.98%"), (5, "Profit: 345.15"), (5, "Expenses: 426.0"),
        (6, "Item: prod A Quantity >> 2"), (6, "Item: prod B Quantity >> 1"), (6, "Item: prod A Quantity >> 2"),
        (6, "Item: prod B Quantity >> 1"),
        (7, "Item: prod A Max price >> 15.6"), (7, "Item: prod B Max price >> 3.25"),
        (8, "Item: prod A Profit >> 54.6"),
    ])


def test_stockout_span_ends_at_the_next_restock(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 2, 20)],
                    purchases=[(1, 10, "1$13.0$2$c1"), (2, 20, "1$13.0$1$c2")],
                    shipments=[(3, 50, "prod A$1$10"), (4, 60, "prod A$5$10")])
    spans = rows(L.stockout_spans(spark, folder), "item_id", "start_seq", "end_seq", "zero_seconds")
    # Sold out at 10 s; the restock at 50 s releases the waiting unit and sells out again; restocked at 60 s.
    assert spans == [(1, 1, 3, 40.0), (1, 3, 4, 10.0)]


def test_price_change_history_on_golden(spark, tables):
    folder = tables(**GOLDEN)
    got = rows(L.price_change_history(spark, folder), "item_id", "seq", "outcome", "old_price", "new_price")
    assert got == [(1, 101, "created", None, D("13")), (1, 111, "restocked", D("13"), D("15.6")),
                   (2, 102, "created", None, D("3.25")), (2, 112, "restocked", D("3.25"), D("2.6"))]


def test_same_price_again_is_not_a_change(spark, tables):
    folder = tables(items=[(1, "prod A", 13.0, 5, 5)],
                    shipments=[(1, 1, "prod A$5$10"), (2, 2, "prod A$5$10"), (3, 3, "prod A$5$11")])
    got = rows(L.price_change_history(spark, folder), "seq", "old_price", "new_price")
    assert got == [(3, D("13"), D("14.3"))]


def test_a_name_on_two_ids_is_restocked_on_the_smaller(spark, tables):
    folder = tables(items=[(5, "prod A", 13.0, 1, 10), (9, "prod A", 13.0, 2, 10), (3, "prod B", 1.0, 0, 1)],
                    shipments=[(1, 1, "prod A$4$10"), (2, 2, "prod C$2$1")],
                    purchases=[(3, 3, "9$13.0$1$c1"), (4, 4, "10$1.3$1$c2")])
    got = rows(L.inventory_ledger(spark, folder), "seq", "item_id", "outcome", "stock_after")
    # prod C is new and takes the id after the greatest existing one (9).
    assert got == [(1, 5, "restocked", 5), (2, 10, "created", 2), (3, 9, "accepted", 1), (4, 10, "accepted", 1)]
    upserted = rows(L.stock_reconciliation(spark, folder), "item_id", "final_stock", "balanced")
    assert upserted == [(3, 0, True), (5, 5, True), (9, 1, True), (10, 1, True)]


def test_item_state_carries_across_arrow_batches(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cols = ("seq", "step", "item_id", "outcome", "unit_price", "stock_after", "reorder_qty", "order_seq")
    whole = rows(L.inventory_ledger(spark, folder), *cols)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        chopped = rows(L.inventory_ledger(spark, folder), *cols)
    finally:
        spark.conf.set(key, before)
    assert chopped == whole and len(whole) > 0


def test_null_opening_values_compare_as_false(spark, tables):
    folder = tables(items=[(1, "prod A", None, None, 10), (2, "prod B", 2.0, 3, None)],
                    purchases=[(1, 1, "1$99.0$5$c"), (2, 2, "2$2.0$3$c"), (3, 3, "2$2.0$1$c")],
                    shipments=[(4, 4, "prod A$2$1")])
    got = rows(L.inventory_ledger(spark, folder), "seq", "item_id", "outcome", "unit_price", "stock_after",
               "reorder_qty")
    # No list price: no price check; no stock: nothing is above it; no initial stock: never low.
    assert got == [(1, 1, "accepted", None, None, None), (2, 2, "accepted", D("2"), 0, None),
                   (3, 2, "backordered", D("2"), 0, None), (4, 1, "restocked", D("1.3"), None, None)]


def test_retention_boundary_and_latest_window(spark, tables):
    def price_rec(seq, sec, price):
        return (seq, sec, "max-topic", f"prod A${price}", f"prod A${price}")

    day = 86400
    # Windows: [0, 2 min) ends exactly one day before the latest record; [2 min, 4 min) ends later.
    folder = tables(feeds=[price_rec(1, 60, "5.0"), price_rec(2, 150, "7.0"), price_rec(3, day + 120, "6.0")])
    feeds = inputs.sale_feeds(spark, folder)
    as_of = feeds.select("ts")
    windows = win.max_price_window(feeds)
    kept = rows(win.retained(windows, as_of), "window_start", "max_price")
    assert [(w.day, w.hour, w.minute, p) for w, p in kept] == [(1, 0, 2, D("7")), (2, 0, 2, D("6"))]
    assert rows(win.max_price_retained(windows, as_of), "item", "max_price") == [("prod A", D("7"))]
    latest = rows(win.max_price_latest_window(windows, as_of), "window_start", "max_price")
    assert [(w.day, w.minute, p) for w, p in latest] == [(2, 2, D("6"))]
