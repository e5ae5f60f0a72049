"""Jobs for the all-time and windowed reports over the topic tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import reports as rep
from shopflow.operators import windows as win
from shopflow.plans import inputs
from shopflow.plans.outputs import publish, run_folder, save_table, save_text
from shopflow.schemas import SALE_AMOUNT_TOPIC, SALE_COUNT_TOPIC, SALE_PRICE_TOPIC
from shopflow.sources.topics import dedup_by_seq


def topic_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic and record key over all shop topics, copies counted once."""
    raw = inputs.messages(spark, tables_dir, "purchases", "shipments", "reorders", "feeds")
    return rep.topic_key_counts(dedup_by_seq(raw.select("seq", "topic", "key")))


def total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: the number of sales in the sale-count feed."""
    return rep.total_sales(inputs.sale_feed(spark, tables_dir, SALE_COUNT_TOPIC))


def sales_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: sales per item in the sale-count feed."""
    return rep.sales_by_item(inputs.sale_feed(spark, tables_dir, SALE_COUNT_TOPIC, "item"))


def max_price_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: the highest unit price each item sold at, from the price feed."""
    return rep.max_price_by_item(inputs.sale_feed(spark, tables_dir, SALE_PRICE_TOPIC, "item", "unit_price"))


def avg_reorder_qty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 over the owner's reorders: count, total and mean quantity truncated toward zero."""
    return rep.avg_reorder_qty(inputs.owner_reorders(spark, tables_dir))


def total_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity times unit cost over every valid shipment."""
    return rep.total_expenses(inputs.shipments(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum of the amount feed."""
    return rep.total_revenue(inputs.sale_feed(spark, tables_dir, SALE_AMOUNT_TOPIC, "amount"))


def financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 from the amount feed and all shipments."""
    amounts = inputs.sale_feed(spark, tables_dir, SALE_AMOUNT_TOPIC, "amount")
    return rep.financial_summary(amounts, inputs.shipments(spark, tables_dir))


def sales_by_item_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 6: sales per item and 2-minute window."""
    return win.sales_by_item_window(inputs.sale_feed(spark, tables_dir, SALE_COUNT_TOPIC, "ts", "item"))


def price_counts_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per item, unit price and 2-minute window."""
    return win.price_counts_window(inputs.sale_feed(spark, tables_dir, SALE_PRICE_TOPIC, "ts", "item", "unit_price"))


def max_price_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 7: the highest unit price per item and 2-minute window."""
    return win.max_price_window(inputs.sale_feed(spark, tables_dir, SALE_PRICE_TOPIC, "ts", "item", "unit_price"))


def item_earnings_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8, first half: summed unit prices and sale amounts per item and window."""
    return win.item_earnings_window(inputs.sale_feeds(spark, tables_dir))


def window_count_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed sale and price counts as xmin and imax records, appended to those topics."""
    folder = run_folder(spark, "window_count_feed")
    raw = inputs.messages(spark, tables_dir, "feeds").select("seq", "ts", "topic", "key")
    updates = save_table(win.window_count_feed(dedup_by_seq(raw)), f"{folder}/updates")
    publish(win.window_count_records(updates), folder)
    return updates


def _as_of(spark: SparkSession, tables_dir: str) -> Column:
    """The time of the latest feed record, as a constant that filters can carry into the scan; null if there is none."""
    latest = inputs.feeds_ts(spark, tables_dir).agg(F.unix_micros(F.max("ts"))).first()[0]
    return F.timestamp_micros(F.lit(latest).cast("long"))


def _retained_from(as_of: Column) -> Column:
    """Records up to this moment are in no retained window."""
    return as_of - F.expr(f"INTERVAL {win.RETENTION}") - F.expr(f"INTERVAL {win.WINDOW}")


def retained_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 6 rows of the windows still retained one day back from the latest feed record."""
    as_of = _as_of(spark, tables_dir)
    sales = inputs.sale_feed(spark, tables_dir, SALE_COUNT_TOPIC, "ts", "item", since=_retained_from(as_of))
    return win.retained_windows(win.sales_by_item_window(sales), as_of)


def max_price_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 7 merged over the retained windows: one highest price per item."""
    as_of = _as_of(spark, tables_dir)
    prices = inputs.sale_feed(spark, tables_dir, SALE_PRICE_TOPIC, "ts", "item", "unit_price", since=_retained_from(as_of))
    return win.max_price_retained(win.max_price_window(prices), as_of)


def item_earnings_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8's measures summed over the retained windows, per item."""
    as_of = _as_of(spark, tables_dir)
    feeds = inputs.sale_feeds(spark, tables_dir, since=_retained_from(as_of))
    return win.item_earnings_retained(win.item_earnings_window(feeds), as_of)


def max_price_latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 7 for the window holding the latest feed record only."""
    as_of = _as_of(spark, tables_dir)
    prices = inputs.sale_feed(spark, tables_dir, SALE_PRICE_TOPIC, "ts", "item", "unit_price",
                              since=as_of - F.expr(f"INTERVAL {win.WINDOW}"))
    return win.max_price_latest_window(win.max_price_window(prices), as_of)


def top_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8, second half: the top-earning item of each window (ties to the smallest name)."""
    return win.top_item(item_earnings_window(spark, tables_dir))


def top_item_retained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 8 merged over the retained windows: the single top-earning item."""
    return win.top_item_retained(item_earnings_retained(spark, tables_dir))


def report_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight reports rendered as the lines the reporting service prints, written as text."""
    folder = run_folder(spark, "report_text_lines")
    feeds = inputs.sale_feeds(spark, tables_dir)
    as_of = inputs.feeds_ts(spark, tables_dir)
    lines = save_table(rep.report_text_lines({
        1: rep.total_sales(feeds),
        2: rep.sales_by_item(feeds),
        3: rep.max_price_by_item(feeds),
        4: rep.avg_reorder_qty(inputs.owner_reorders(spark, tables_dir)),
        5: rep.financial_summary(rep.feed_rows(feeds, "profit-topic"), inputs.shipments(spark, tables_dir)),
        6: win.sales_by_item_window(feeds),
        7: win.max_price_retained(win.max_price_window(feeds), as_of),
        8: win.top_item_retained(win.item_earnings_retained(win.item_earnings_window(feeds), as_of)),
    }), f"{folder}/lines")
    save_text(lines.orderBy("report", "line"), f"{folder}/text")
    return lines
