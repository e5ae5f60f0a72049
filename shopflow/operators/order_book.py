"""What became of each reorder: the shipments that filled it and the units still on order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.asof import asof_latest
from shopflow.functions.running import with_running

# An item's units are dealt to tasks in ranges of this many.
RANGE_UNITS = 10_000


def order_book(reorders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Settle positive reorders against the shipments after them, per item name and oldest reorder first.

    The units ordered of an item are numbered in order, and so are the units delivered on an order; unit n
    delivered fills unit n ordered.  Units that come while nothing is on order are surplus and fill nothing: after
    any shipment, the surplus so far is the most by which deliveries had ever run ahead of orders.  So running totals
    settle everything, and no reorder is paired with more than its first and last shipment.  Reorders without an
    item name get nothing; reorders that are equal in all columns are settled one after the other.
    """
    wanted = reorders.where("qty > 0").select("seq", "ts", "item", F.col("qty").cast("bigint").alias("qty"), "reason")
    # A shipment fills only reorders before it, so it comes first among records at one place.
    records = wanted.where("item is not null").withColumns(
        {"is_order": F.lit(1), "ordered": F.col("qty"), "shipped": F.lit(0).cast("bigint")}).unionByName(
        shipments.where("item is not null").select(
            "seq", "ts", "item", F.col("qty").cast("bigint").alias("qty"), F.lit(None).cast("string").alias("reason"),
            F.lit(0).alias("is_order"), F.lit(0).cast("bigint").alias("ordered"), F.col("qty").cast("bigint").alias("shipped")))
    order = ["ts", "seq", "is_order", "qty", "reason"]
    records = with_running(records, "item", order, {"start": ("sum", "ordered"), "came": ("sum", "shipped")})

    deliveries = records.where("is_order = 0").withColumn("ahead", F.col("came") + F.col("qty") - F.col("start"))
    deliveries = with_running(deliveries.drop("start"), "item", order, {"most_ahead": ("max", "ahead")})
    surplus = F.greatest(F.lit(0), "most_ahead")
    deliveries = deliveries.withColumns({
        "from_unit": F.col("came") - surplus,
        "to_unit": F.col("came") + F.col("qty") - F.greatest(surplus, "ahead")}).where("to_unit > from_unit")
    deliveries = with_running(deliveries.withColumn("one", F.lit(1)), "item", order, {"number": ("sum", "one")}).select(
        "item", F.col("from_unit").alias("_t"), F.col("seq").alias("_n"), "to_unit", "number",
        F.col("ts").alias("shipment_ts"))

    first_and_last = F.explode(F.array(*(F.struct(F.lit(last).alias("is_last"), unit.alias("unit")) for last, unit in (
        (False, F.col("start")), (True, F.col("start") + F.col("qty") - 1)))))
    units = records.where("is_order = 1").select("seq", "ts", "item", "qty", "reason", "start", first_and_last.alias("end"))
    found = asof_latest(units.withColumns({"_t": F.col("end.unit"), "_n": F.lit(2**63 - 1)}), deliveries, "item",
                        ["to_unit", "number", "shipment_ts"], cell=lambda unit: F.floor(unit / RANGE_UNITS))
    settled = found.groupBy("item", "start").agg(
        *(F.first(c).alias(c) for c in ("seq", "ts", "qty", "reason")),
        *(F.max(F.when(F.col("end.is_last") == last, F.struct("to_unit", "number", "shipment_ts"))).alias(name)
          for name, last in (("first", False), ("last", True))))
    settled = settled.withColumn("filled", F.greatest(
        F.lit(0), F.least(F.coalesce("last.to_unit", F.lit(0)), F.col("start") + F.col("qty")) - F.col("start")))
    nameless = wanted.where("item is null").withColumns({
        "filled": F.lit(0).cast("bigint"), "n_shipments": F.lit(0).cast("bigint"),
        "first_ts": F.lit(None).cast("timestamp"), "done_ts": F.lit(None).cast("timestamp")})
    columns = ["seq", "ts", "item", "qty", "reason", "filled", (F.col("qty") - F.col("filled")).alias("open_qty"),
               "n_shipments", "first_ts", "done_ts"]
    return settled.withColumns({
        "n_shipments": F.when(F.col("filled") > 0, F.col("last.number") - F.col("first.number") + 1).otherwise(0),
        "first_ts": F.when(F.col("filled") > 0, F.col("first.shipment_ts")),
        "done_ts": F.when(F.col("filled") == F.col("qty"), F.col("last.shipment_ts")),
    }).select(columns).unionByName(nameless.select(columns))
