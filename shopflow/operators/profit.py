"""What each sale earned, with the units sold taken from the stock in the order in which they came in."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.asof import asof_latest
from shopflow.functions.running import with_running
from shopflow.operators.catalog import MARKUP
from shopflow.operators.ledger_views import ledger_sales
from shopflow.schemas import MONEY_SUM

# An item's units are dealt to tasks in ranges of this many.
RANGE_UNITS = 10_000


def stock_layers(ledger: DataFrame, shipments: DataFrame, items: DataFrame, markup: Decimal = MARKUP) -> DataFrame:
    """Each item's units in the order in which they came in, as layers of one unit cost.

    `start` counts the item's units before the layer, and `paid` and `unpriced` what those cost and how many
    of them have no known cost.  The opening stock comes first, at the list price without the markup.  Items whose
    opening stock is unknown or below zero have no layers.
    """
    opening = items.where("stock >= 0").select(
        "item_id", F.lit(0).cast("timestamp").alias("ts"), F.lit(-1).cast("bigint").alias("seq"), F.col("stock").alias("qty"),
        F.round(F.col("price") / F.lit(markup), 4).cast(MONEY_SUM).alias("unit_cost"))
    shipped = (ledger.where("outcome in ('created', 'restocked')").select("item_id", "ts", "seq", "qty")
               .join(shipments.select("seq", F.col("unit_cost").cast(MONEY_SUM)), "seq", "left")
               .join(items.where("stock is null or stock < 0").select("item_id"), "item_id", "left_anti"))
    layers = opening.unionByName(shipped).withColumns({
        "cost": (F.coalesce("unit_cost", F.lit(0)) * F.col("qty")).cast(MONEY_SUM),
        "unknown": F.when(F.col("unit_cost").isNull(), F.col("qty")).otherwise(0)})
    return with_running(layers, "item_id", ["ts", "seq"], {
        "start": ("sum", "qty"), "paid": ("sum", "cost"), "unpriced": ("sum", "unknown")})


def sale_profit(ledger: DataFrame, shipments: DataFrame, items: DataFrame) -> DataFrame:
    """Each sale of the ledger with the cost of its units, oldest units first, and its profit.

    The oldest n units of an item have one total cost, so a sale costs that of the units sold up to and
    including it less that of those sold before.  Both are read off the layer that the unit count falls into.
    `shipments` has each shipment once.  Cost and profit are null if the cost of any unit isn't known.
    """
    sales = ledger_sales(ledger).select("seq", "step", "ts", "order_seq", "item_id", "item", "qty", "amount")
    sales = with_running(sales, "item_id", ["ts", "seq", "step"], {"before": ("sum", "qty")})
    ends = sales.withColumn("end", F.explode(F.array(
        F.struct(F.col("before").alias("units"), F.lit(-1).alias("sign")),
        F.struct((F.col("before") + F.col("qty")).alias("units"), F.lit(1).alias("sign"))))).drop("before")
    # Of layers that start at one unit, the last has units.
    layers = stock_layers(ledger, shipments, items).select(
        "item_id", F.col("start").alias("_t"), F.col("seq").alias("_n"), "start", "paid", "unpriced", "unit_cost")
    found = asof_latest(ends.withColumns({"_t": F.col("end.units"), "_n": F.lit(2**63 - 1)}), layers, "item_id",
                        ["start", "paid", "unpriced", "unit_cost"], cell=lambda units: F.floor(units / RANGE_UNITS))
    into, sign = F.col("end.units") - F.col("start"), F.col("end.sign")
    paid = F.col("paid") + F.coalesce("unit_cost", F.lit(0)) * into
    unpriced = F.col("unpriced") + F.when(F.col("unit_cost").isNull(), into).otherwise(0)
    kept = ["ts", "order_seq", "item_id", "item", "qty", "amount"]
    cost = F.when(F.col("unpriced") == 0, F.col("cost")).cast(MONEY_SUM)
    return (found.groupBy("seq", "step").agg(
        *(F.first(c).alias(c) for c in kept), F.sum(sign * paid).alias("cost"), F.sum(sign * unpriced).alias("unpriced"))
        .select("seq", "step", *kept, cost.alias("cost"), (F.col("amount") - cost).cast(MONEY_SUM).alias("profit")))
