"""Jobs that judge each record against the item table, with results worked out by hand. All records are made up."""

from __future__ import annotations

from decimal import Decimal

from shopflow.plans import catalog, reports
from tests.conftest import rows

ITEMS = [(1, "cup", 13.0, 10, 20), (2, "pan", 2.5, 0, 8), (3, "lid", None, 4, None)]


def test_reorders_that_single_purchases_would_raise(spark, tables):
    folder = tables(items=ITEMS, purchases=[
        (1, 0, "1$13.0$6$a"),     # leaves 4 of 20, under a quarter
        (2, 1, "1$13.1$5$a"),     # leaves exactly a quarter
        (3, 2, "1$13.0$14$a"),    # four more than the stock
        (4, 3, "1$13.2$14$a"),    # refused for its price
        (5, 4, "2$2.5$9$a"),      # nine more than the stock of an item that opened with eight
        (6, 5, "1$12.9$10$a"), (6, 5, "1$12.9$10$a"), (7, 6, "8$1.0$1$a"), (8, 7, "8$1.0$0$a")])
    assert rows(catalog.low_stock_reorders(spark, folder), "seq", "item", "qty") == [(1, "cup", 16), (6, "cup", 20)]
    assert rows(catalog.stockout_reorders(spark, folder), "seq", "item", "qty") == [(3, "cup", 16), (5, "pan", -1)]
    assert rows(catalog.unknown_item_purchases(spark, folder), "seq", "item_id", "qty") == [(7, 8, 1)]


def test_shipments_set_prices_and_cost_money(spark, tables):
    folder = tables(shipments=[(1, 0, "cup$3$7"), (2, 1, "pan$2$0.0385"), (2, 1, "pan$2$0.0385"), (3, 2, "pan$x$1")],
                    feeds=[(4, 0, "profit-topic", "26.0", "cup"), (5, 1, "profit-topic", "0.125", "pan"),
                           (5, 1, "profit-topic", "0.125", "pan"), (6, 2, "max-topic", "cup$13.0", "cup$13.0")])
    # 0.0385 x 1.30 = 0.05005, rounded half up to four places.
    assert rows(catalog.markup_prices(spark, folder), "seq", "price") == [(1, Decimal("9.1000")), (2, Decimal("0.0501"))]
    assert reports.total_expenses(spark, folder).first()[0] == Decimal("21.0770")
    assert reports.total_revenue(spark, folder).first()[0] == Decimal("26.1250")


def test_registered_ids_survive_a_second_run(spark, tables, tmp_path):
    first = tables(items=ITEMS, shipments=[(5, 50, "pot$3$7"), (6, 60, "jar$3$7")])
    assert rows(catalog.register_items(spark, first, f"{tmp_path}/run"), "item_id", "item") == [(4, "pot"), (5, "jar")]
    # An earlier shipment of a new name arrives late.
    second = tables(items=ITEMS, shipments=[(1, 10, "urn$1$1"), (5, 50, "pot$3$7"), (6, 60, "jar$3$7")])
    assert rows(catalog.register_items(spark, second, f"{tmp_path}/run"), "item_id", "item") == [(4, "pot"), (5, "jar"), (6, "urn")]
