"""The list price at which the shop could accept the most units asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schemas import MONEY

# A list price accepts offers up to 0.10 away from it; prices are counted in steps of 0.0001.
STEPS = 10_000
TOLERANCE_STEPS = 1_000
# Offers of one item are dealt to tasks in price ranges of this many steps.
RANGE_STEPS = 100 * STEPS


def best_price(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item with offers, the units its list price accepts and the price that accepts the most.

    Every purchase counts as an offer for its quantity.  The offers that one list price accepts lie within twice the
    tolerance, and the highest such price lies one tolerance above the lowest of them, so each offered price
    is tried as the lowest.  Of prices that accept equally many units, the highest is taken.  Items need a unique
    `item_id`; a null list price accepts nothing.
    """
    step = (F.col("offered_price") * STEPS).cast("bigint")
    offers = (purchases.where("offered_price is not null").groupBy("item_id", step.alias("low"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("units")))
    # Each price range also gets the offers just above it, which its highest prices reach.
    own, reached = (F.floor((F.col("low") - below) / RANGE_STEPS) for below in (0, 2 * TOLERANCE_STEPS))
    within = Window.partitionBy("item_id", "range").orderBy("low").rangeBetween(0, 2 * TOLERANCE_STEPS)
    tried = (offers.withColumn("range", F.explode(F.array_distinct(F.array(own, reached))))
             .withColumn("accepted", F.sum("units").over(within)).where(F.col("range") == own))
    at_price = F.abs(F.col("low") - (F.col("price") * STEPS).cast("bigint")) <= TOLERANCE_STEPS
    best = F.max(F.struct("accepted", "low"))
    return (tried.join(items.select("item_id", "item", "price"), "item_id").groupBy("item_id").agg(
        F.first("item").alias("item"), F.first("price").alias("price"), F.sum("n").alias("n_offers"),
        F.sum("units").alias("units_asked"), F.sum(F.when(at_price, F.col("units")).otherwise(0)).alias("units_at_price"),
        best.alias("best"))
        .select("item_id", "item", "price", "n_offers", "units_asked", "units_at_price",
                ((F.col("best.low") + TOLERANCE_STEPS).cast("decimal(20,0)") / STEPS).try_cast(MONEY).alias("best_price"),
                F.col("best.accepted").alias("best_units")))
