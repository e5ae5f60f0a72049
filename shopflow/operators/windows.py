"""Reports per 2-minute event-time window, retained windows and top items.

Windows are tumbling, aligned to the epoch (UTC) and end-exclusive.  The
same expressions run on batch DataFrames and on streams; on a stream the
watermark decides how long a window still accepts late records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.schemas import (
    MONEY_SUM, SALE_AMOUNT_TOPIC, SALE_COUNT_TOPIC, SALE_PRICE_TOPIC, WINDOW_COUNT_TOPIC,
    WINDOW_PRICE_COUNT_TOPIC,
)

WINDOW = "2 minutes"
RETENTION = "1 day"


def _windowed(df: DataFrame, size: str, *keys: str):
    return df.groupBy(F.window("ts", size).alias("w"), *keys)


def _flat(cols):
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *cols]


def sales_by_item_window(feeds: DataFrame, size: str = WINDOW) -> DataFrame:
    """Report 6: sales per item and window, from the sale-count feed."""
    return (_windowed(feeds.where(F.col("feed") == SALE_COUNT_TOPIC), size, "item")
            .agg(F.count(F.lit(1)).alias("n_sales"))
            .select(*_flat(["item", "n_sales"])))


def ledger_sales_by_item_window(sales: DataFrame, size: str = WINDOW) -> DataFrame:
    """Report 6 from ledger sales: sales and units per item id and window."""
    return (_windowed(sales, size, "item_id")
            .agg(F.first("item").alias("item"), F.count(F.lit(1)).alias("n_sales"),
                 F.sum("qty").cast("bigint").alias("units"))
            .select(*_flat(["item_id", "item", "n_sales", "units"])))


def price_counts_window(feeds: DataFrame, size: str = WINDOW) -> DataFrame:
    """Sales per item, unit price (as a decimal) and window."""
    return (_windowed(feeds.where(F.col("feed") == SALE_PRICE_TOPIC), size, "item", "unit_price")
            .agg(F.count(F.lit(1)).alias("n_sales"))
            .select(*_flat(["item", "unit_price", "n_sales"])))


def max_price_window(feeds: DataFrame, size: str = WINDOW) -> DataFrame:
    """Report 7: highest unit price per item and window."""
    return (_windowed(feeds.where(F.col("feed") == SALE_PRICE_TOPIC), size, "item")
            .agg(F.max("unit_price").alias("max_price"))
            .select(*_flat(["item", "max_price"])))


def item_earnings_window(feeds: DataFrame, size: str = WINDOW) -> DataFrame:
    """Report 8, first half: per item and window, summed unit prices and sale amounts."""
    rows = feeds.where(F.col("feed").isin(SALE_PRICE_TOPIC, SALE_AMOUNT_TOPIC))
    return (_windowed(rows, size, "item")
            .agg(F.coalesce(F.sum("unit_price"), F.lit(0)).cast(MONEY_SUM).alias("price_sum"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .select(*_flat(["item", "price_sum", "revenue"])))


def window_count_feed(messages: DataFrame, size: str = WINDOW) -> DataFrame:
    """Windowed record counts per key, published as ``key-->count`` without the window."""
    topic = (F.when(F.col("topic") == SALE_COUNT_TOPIC, F.lit(WINDOW_COUNT_TOPIC))
             .when(F.col("topic") == SALE_PRICE_TOPIC, F.lit(WINDOW_PRICE_COUNT_TOPIC)))
    rows = (messages.where(F.col("topic").isin(SALE_COUNT_TOPIC, SALE_PRICE_TOPIC) & F.col("key").isNotNull())
            .select("ts", topic.alias("topic"), "key"))
    return (_windowed(rows, size, "topic", "key").agg(F.count(F.lit(1)).alias("n"))
            .select(*_flat(["topic", "key", F.concat(F.col("key"), F.lit("-->"), F.col("n").cast("string"))
                            .alias("value")])))


def window_count_records(updates: DataFrame) -> DataFrame:
    """window_count_feed rows as message rows for the xmin and imax topics.

    The window is not part of the record, as on the wire; its start is the
    record time, and a hash of (topic, key, window start) is the seq, so a
    rerun writes the same records.
    """
    return updates.select(F.xxhash64("topic", "key", "window_start").alias("seq"), "topic",
                          F.lit(0).alias("topic_partition"), F.lit(None).cast("bigint").alias("topic_offset"),
                          F.col("window_start").alias("ts"), F.col("key"), F.col("value"))


def latest_ts(df: DataFrame) -> Column:
    """The greatest ts of `df`, as a one-row scalar for a later cross join."""
    return df.agg(F.max("ts").alias("_as_of"))


def _as_of_frame(feeds_or_as_of, spark) -> DataFrame:
    if isinstance(feeds_or_as_of, DataFrame):
        return latest_ts(feeds_or_as_of)
    return spark.range(1).select(F.lit(feeds_or_as_of).cast("timestamp").alias("_as_of"))


def retained(windowed: DataFrame, as_of, retention: str = RETENTION) -> DataFrame:
    """Rows of windows still retained: window_end > as_of - retention.

    `as_of` is a timestamp (text or datetime) or a DataFrame whose greatest
    ts is used.  The as-of value is a one-row table joined by broadcast.
    """
    spark = windowed.sparkSession
    bound = _as_of_frame(as_of, spark)
    return (windowed.crossJoin(F.broadcast(bound))
            .where(F.col("window_end") > F.col("_as_of") - F.expr(f"INTERVAL {retention}"))
            .drop("_as_of"))


def retained_windows(windowed_sales: DataFrame, as_of, retention: str = RETENTION) -> DataFrame:
    """Sales per item and window for the retained windows only."""
    return retained(windowed_sales, as_of, retention)


def max_price_retained(max_prices: DataFrame, as_of, retention: str = RETENTION) -> DataFrame:
    """Report 7 in merged form: each item's highest price over all retained windows together."""
    return retained(max_prices, as_of, retention).groupBy("item").agg(F.max("max_price").alias("max_price"))


def item_earnings_retained(earnings: DataFrame, as_of, retention: str = RETENTION) -> DataFrame:
    """Report 8's measures summed over retained windows, per item."""
    return (retained(earnings, as_of, retention).groupBy("item")
            .agg(F.sum("price_sum").cast(MONEY_SUM).alias("price_sum"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue")))


def max_price_latest_window(max_prices: DataFrame, as_of) -> DataFrame:
    """Report 7 for the window holding `as_of` only."""
    bound = _as_of_frame(as_of, max_prices.sparkSession)
    return (max_prices.crossJoin(F.broadcast(bound))
            .where((F.col("window_start") <= F.col("_as_of")) & (F.col("_as_of") < F.col("window_end")))
            .drop("_as_of"))


def _best(measure: str) -> Column:
    # Largest measure first, then the smallest item (strings compare by code point).
    return F.min(F.struct((-F.col(measure)).alias("neg"), F.col("item"), F.col(measure).alias("value")))


def top_item(earnings: DataFrame, by: str = "price_sum") -> DataFrame:
    """Report 8, second half: per window, the item with the greatest measure.

    One aggregate per window (min over (-measure, item)), with partial
    aggregation, instead of ranking every row of every window.
    """
    return (earnings.groupBy("window_start", "window_end").agg(_best(by).alias("b"))
            .select("window_start", "window_end", F.col("b.item").alias("item"),
                    F.col("b.value").cast(MONEY_SUM).alias("value")))


def top_item_retained(earnings_retained: DataFrame, by: str = "price_sum") -> DataFrame:
    """Report 8 in merged form: the single top item over all retained windows together."""
    return (earnings_retained.agg(_best(by).alias("b"))
            .where(F.col("b").isNotNull())
            .select(F.col("b.item").alias("item"), F.col("b.value").cast(MONEY_SUM).alias("value")))
