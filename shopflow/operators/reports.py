"""The all-time reports: sales counts, peak prices, reorder sizes and money.

Every report is one aggregate with Spark's partial (map-side) aggregation,
so only one small row per key and map task crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import money_text
from shopflow.schemas import MONEY_SUM, SALE_AMOUNT_TOPIC, SALE_COUNT_TOPIC, SALE_PRICE_TOPIC


def topic_key_counts(messages: DataFrame) -> DataFrame:
    """Records per (topic, key), null keys left out, keys compared as exact text."""
    return (messages.where(F.col("key").isNotNull())
            .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")))


def feed_rows(feeds: DataFrame, feed: str) -> DataFrame:
    """The rows of one sale feed."""
    return feeds.where(F.col("feed") == feed)


def total_sales(feeds: DataFrame) -> DataFrame:
    """Report 1 from the sale-count feed: the number of sales (0 when none)."""
    return feed_rows(feeds, SALE_COUNT_TOPIC).agg(F.count(F.lit(1)).alias("n_sales"))


def sales_by_item(feeds: DataFrame) -> DataFrame:
    """Report 2 from the sale-count feed: sales per item."""
    return feed_rows(feeds, SALE_COUNT_TOPIC).groupBy("item").agg(F.count(F.lit(1)).alias("n_sales"))


def max_price_by_item(feeds: DataFrame) -> DataFrame:
    """Report 3: the highest unit price each item sold at, compared as decimals."""
    return feed_rows(feeds, SALE_PRICE_TOPIC).groupBy("item").agg(F.max("unit_price").alias("max_price"))


def avg_reorder_qty(reorders: DataFrame) -> DataFrame:
    """Report 4: reorders per item, their total and the mean truncated toward zero."""
    n, total = F.count(F.lit(1)), F.sum("qty")
    return (reorders.groupBy("item").agg(n.alias("n_reorders"), total.alias("total_qty"))
            .withColumn("avg_qty", F.expr("total_qty div n_reorders")))


def total_expenses(shipments: DataFrame) -> DataFrame:
    """Sum of qty * unit_cost over all shipments, exact; 0 when none."""
    return shipments.agg(F.coalesce(F.sum(F.col("qty") * F.col("unit_cost")), F.lit(0)).cast(MONEY_SUM)
                         .alias("expenses"))


def total_revenue(feeds: DataFrame) -> DataFrame:
    """Sum of the amount feed; 0 when none."""
    return feed_rows(feeds, SALE_AMOUNT_TOPIC).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def _summary(revenue, expenses):
    profit = (revenue - expenses).cast(MONEY_SUM)
    # Hundredths of a percent, rounded half away from zero.  Taking the remainder off first makes the
    # division exact, so nothing is rounded twice.
    doubled = F.abs(profit) * F.lit(20000) + expenses
    hundredths = F.try_divide(doubled - F.try_mod(doubled, expenses * F.lit(2)), expenses * F.lit(2))
    roi = F.when(expenses != 0, F.when(profit < 0, -hundredths).otherwise(hundredths) / F.lit(100)).cast("decimal(38,2)")
    return revenue.cast(MONEY_SUM).alias("revenue"), expenses.cast(MONEY_SUM).alias("expenses"), \
        profit.alias("profit"), roi.alias("roi_pct")


def financial_summary(sales_amounts: DataFrame, shipments: DataFrame) -> DataFrame:
    """Report 5: revenue, expenses, profit and return on expenses in percent.

    `sales_amounts` has an ``amount`` column (the amount feed or ledger
    sales).  Both sums come from one aggregate over a union of the two
    inputs, which also runs unchanged on streams.
    """
    money = (sales_amounts.select(F.col("amount").cast(MONEY_SUM).alias("r"), F.lit(None).cast(MONEY_SUM).alias("e"))
             .unionByName(shipments.select(F.lit(None).cast(MONEY_SUM).alias("r"),
                                           (F.col("qty") * F.col("unit_cost")).cast(MONEY_SUM).alias("e"))))
    sums = money.agg(F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                     F.coalesce(F.sum("e"), F.lit(0)).cast(MONEY_SUM).alias("expenses"))
    return sums.select(*_summary(F.col("revenue"), F.col("expenses")))


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Report 5 from a row holding revenue and expenses sums."""
    return totals.select(*_summary(F.col("revenue"), F.col("expenses")))


def ledger_total_sales(sales: DataFrame) -> DataFrame:
    """Report 1 from ledger sales: sales and units (0 when none)."""
    return sales.agg(F.count(F.lit(1)).alias("n_sales"),
                     F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units"))


def ledger_sales_by_item(sales: DataFrame) -> DataFrame:
    """Report 2 from ledger sales: sales and units per item id."""
    return (sales.groupBy("item_id")
            .agg(F.first("item").alias("item"), F.count(F.lit(1)).alias("n_sales"),
                 F.sum("qty").cast("bigint").alias("units")))


def report_text_lines(reports: dict[int, DataFrame]) -> DataFrame:
    """The eight reports rendered as the service prints them: (report, line).

    `reports` maps the report number to its rows: 1 total_sales, 2
    sales_by_item, 3 max_price_by_item, 4 avg_reorder_qty, 5
    financial_summary, 6 sales_by_item_window, 7 max_price_retained, 8
    top_item_retained.
    """
    def lines(n, col):
        return lambda df: df.select(F.lit(n).alias("report"), col.alias("line"))
    item = F.concat(F.lit("Item: "), F.col("item"))
    render = {
        1: lines(1, F.concat(F.lit("Quantity >> "), F.col("n_sales").cast("string"))),
        2: lines(2, F.concat(item, F.lit(" Quantity >> "), F.col("n_sales").cast("string"))),
        3: lines(3, F.concat(item, F.lit(" Max price >> "), money_text(F.col("max_price")))),
        4: lines(4, F.concat(item, F.lit(" Average >> "), F.col("avg_qty").cast("string"))),
        6: lines(6, F.concat(item, F.lit(" Quantity >> "), F.col("n_sales").cast("string"))),
        7: lines(7, F.concat(item, F.lit(" Max price >> "), money_text(F.col("max_price")))),
        8: lines(8, F.concat(item, F.lit(" Profit >> "), money_text(F.col("value")))),
    }
    parts = []
    for n, df in sorted(reports.items()):
        if n == 5:
            parts.append(df.select(F.lit(5).alias("report"), F.explode(F.array(
                F.when(F.col("roi_pct").isNotNull(),
                       F.concat(F.lit("Revenue: "), F.col("roi_pct").cast("string"), F.lit("%"))),
                F.concat(F.lit("Profit: "), money_text(F.col("revenue"))),
                F.concat(F.lit("Expenses: "), money_text(F.col("expenses"))))).alias("line"))
                         .where(F.col("line").isNotNull()))
        else:
            parts.append(render[n](df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
