"""Item-table operators: typing, listing, lookups, pricing and new items.

These judge each purchase or shipment alone against one snapshot of the
item table.  The ledger (:mod:`shopflow.operators.ledger`) applies the same
rules in sequence, with stock changing between events.

Joins are written as plain equi-joins.  Catalyst and AQE pick the strategy:
a side whose measured size is under ``spark.sql.autoBroadcastJoinThreshold``
is broadcast, anything larger is sort-merge joined, and a key holding a large
share of the rows (a best-selling item) is split by AQE's skew-join handling.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.asof import asof_latest
from shopflow.functions.ranking import with_dense_position
from shopflow.schemas import MONEY

# The shop marks supplier cost up by 30%; offers may differ from the list
# price by at most 0.10; a sale leaving under a quarter of the initial stock
# triggers a reorder.
MARKUP = Decimal("1.30")
PRICE_TOLERANCE = Decimal("0.10")
LOW_STOCK_THRESHOLD = 0.25
MAX_LONG = 2**63 - 1


def catalog_load(items_stored: DataFrame) -> DataFrame:
    """Stored items -> item_id, item, price (money, half up), stock, stock_initial."""
    return items_stored.select(
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("item"),
        F.col("price").cast(MONEY).alias("price"),
        F.col("stock").cast("bigint").alias("stock"),
        F.col("stock_initial").cast("bigint").alias("stock_initial"))


def catalog_listing(items: DataFrame) -> DataFrame:
    """Every item by id and name, sold out or not."""
    return items.select("item_id", "item")


def in_stock_items(items: DataFrame) -> DataFrame:
    """Items with stock on hand (stock > 0; null stock is not on hand)."""
    return items.where(F.col("stock") > 0)


def purchase_item_lookup(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases with the item's name, list price and stock attached (inner join on id)."""
    return (purchases.join(items.select("item_id", "item", "price", "stock", "stock_initial"),
                           "item_id", "inner")
            .select("seq", "ts", "item_id", "offered_price", "qty", "customer",
                    "item", "price", "stock", "stock_initial"))


def unknown_item_purchases(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Purchases naming an id the item table does not hold."""
    return purchases.join(items.select("item_id"), "item_id", "left_anti").select(
        "seq", "ts", "item_id", "offered_price", "qty", "customer")


def price_check(orders: DataFrame, tolerance: Decimal | str = PRICE_TOLERANCE) -> DataFrame:
    """Add price_ok = |price - offered_price| <= tolerance, exactly in decimals."""
    tol = F.lit(Decimal(str(tolerance))).cast(MONEY)
    return orders.withColumn("price_ok", F.abs(F.col("price") - F.col("offered_price")) <= tol)


def stockout_reorders(checked: DataFrame) -> DataFrame:
    """Priced-right purchases asking for more than the stock: reorder the shortfall-adjusted quantity."""
    return (checked.where(F.col("price_ok") & (F.col("qty") > F.col("stock")))
            .select("seq", "ts", "item",
                    (F.col("stock_initial") - (F.col("qty") - F.col("stock"))).alias("qty"),
                    F.lit("stockout").alias("reason")))


def is_low_stock(stock_left, stock_initial, threshold: float = LOW_STOCK_THRESHOLD):
    """stock_left / stock_initial < threshold; a null or zero initial stock is never low."""
    ratio = F.try_divide(stock_left.cast("double"), stock_initial.cast("double"))
    return F.coalesce((stock_initial != 0) & (ratio < F.lit(threshold)), F.lit(False))


def low_stock_reorders(checked: DataFrame, threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Accepted purchases leaving under `threshold` of initial stock: reorder back up to it."""
    left = F.col("stock") - F.col("qty")
    return (checked.where(F.col("price_ok") & (F.col("qty") <= F.col("stock"))
                          & is_low_stock(left, F.col("stock_initial"), threshold))
            .select("seq", "ts", "item", (F.col("stock_initial") - left).alias("qty"),
                    F.lit("low_stock").alias("reason")))


def marked_up(cost, markup: Decimal | str = MARKUP):
    """unit cost times the markup, rounded half up to four places; null if it is too large for money."""
    return F.round(cost * F.lit(Decimal(str(markup))), 4).try_cast(MONEY)


def markup_prices(shipments: DataFrame, markup: Decimal | str = MARKUP) -> DataFrame:
    """Shipments with the list price they set: unit_cost * markup."""
    return shipments.withColumn("price", marked_up(F.col("unit_cost"), markup))


def catalog_names(items: DataFrame) -> DataFrame:
    """Each name held by the item table with the smallest id holding it."""
    return (items.where(F.col("item").isNotNull())
            .groupBy("item").agg(F.min("item_id").alias("item_id")))


def register_items(shipments: DataFrame, items: DataFrame, markup: Decimal | str = MARKUP,
                   saved: DataFrame | None = None) -> DataFrame:
    """New names first seen in a shipment, with new ids and opening price and stock.

    A name is new when no item row holds exactly that text.  Ids continue
    after the greatest existing id, ranked by the (ts, seq) of each name's
    first shipment, with no gaps.  The ranking is computed in parallel
    (:func:`with_dense_position`).

    `saved` is the result of an earlier run: its names keep their ids, also
    when a late shipment turns out to be their first, and only names it lacks
    are numbered, after its greatest id.
    """
    named = items.select("item").where(F.col("item").isNotNull()).distinct()
    firsts = (shipments.join(named, "item", "left_anti")
              .groupBy("item")
              .agg(F.min(F.struct("ts", "seq", "qty", "unit_cost")).alias("first"))
              .select("item", F.col("first.ts").alias("first_ts"), F.col("first.seq").alias("first_seq"),
                      F.col("first.qty").alias("stock_initial"), F.col("first.unit_cost").alias("unit_cost")))
    ids = items.select("item_id") if saved is None else items.select("item_id").unionByName(saved.select("item_id"))
    max_id = ids.agg(F.coalesce(F.max("item_id"), F.lit(0)).alias("max_id"))
    unseen = firsts if saved is None else firsts.join(saved, "item", "left_anti")
    ranked = with_dense_position(unseen, ["first_ts", "first_seq"], "rank")
    columns = ["item", "first_seq", "first_ts", marked_up(F.col("unit_cost"), markup).alias("price"), "stock_initial"]
    new = ranked.crossJoin(F.broadcast(max_id)).select((F.col("max_id") + F.col("rank")).alias("item_id"), *columns)
    if saved is None:
        return new
    known = firsts.join(saved.select("item", "item_id"), "item").select("item_id", *columns)
    unshipped = saved.join(named, "item", "left_anti").join(firsts, "item", "left_anti")
    return new.unionByName(known).unionByName(unshipped)


def item_keys(items: DataFrame, registered: DataFrame) -> DataFrame:
    """Name -> id for every shipment name: the item table's smallest id, else the new id."""
    return catalog_names(items).unionByName(registered.select("item", "item_id"))


def shipment_item_lookup(shipments: DataFrame, items: DataFrame, registered: DataFrame) -> DataFrame:
    """Shipments with the item id of their name and whether they create the item."""
    keys = item_keys(items, registered)
    firsts = registered.select("item", F.col("first_seq").alias("_first_seq"))
    return (shipments.join(keys, "item", "left")
            .join(firsts, "item", "left")
            .withColumn("is_new", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)))
            .select("seq", "ts", "item", "qty", "unit_cost", "item_id", "is_new"))


def backorder_matches(backorders: DataFrame, items: DataFrame) -> DataFrame:
    """Waiting purchases the given stock could fill, each taken alone (equi plus theta semi join)."""
    stock = items.select(F.col("item_id").alias("_id"), F.col("stock").alias("_stock"))
    return backorders.join(stock, (backorders["item_id"] == stock["_id"]) & (stock["_stock"] >= backorders["qty"]),
                           "left_semi")


def sample_in_stock_items(items: DataFrame, draws: int, seed: int) -> DataFrame:
    """Draw ids uniformly in 0..max(item_id) and return the in-stock item hit, if any.

    The draw is a hash of (seed, draw number), so it is repeatable and needs
    no driver-side random state.  ``spark.range`` spreads the draws over the
    cluster; the join to in-stock items is an equi-join on the id.
    """
    spark = items.sparkSession
    max_id = items.agg(F.max("item_id").alias("max_id"))
    h = F.xxhash64(F.lit(seed), F.col("draw"))
    drawn = (spark.range(draws).withColumnRenamed("id", "draw")
             .crossJoin(F.broadcast(max_id))
             .withColumn("drawn_id", F.when(F.col("max_id") >= 0, F.pmod(h, F.col("max_id") + 1)))
             .select("draw", "drawn_id"))
    hits = in_stock_items(items).select(F.col("item_id"), "item", "price", "stock")
    return (drawn.join(hits, drawn["drawn_id"] == hits["item_id"], "left")
            .select("draw", "drawn_id", "item_id", "item", "price", "stock"))


def usable_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes that can price a shipment: those with a positive cost."""
    return quotes.where(F.col("unit_cost") > 0)


def price_reorders(reorders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Positive reorders priced at the latest usable quote in force for their name.

    A usable quote has a positive cost.  The quote in force at a reorder is
    the latest with ``quoted_at <= ts``; quotes at one instant go to the
    largest quote_id.  Reorders without one are left out.
    """
    usable = (usable_quotes(quotes)
              .select("item", F.col("quoted_at").alias("_t"), F.col("quote_id").alias("_n"),
                      F.col("unit_cost").cast(MONEY).alias("unit_cost"), "quote_id"))
    wanted = (reorders.where(F.col("qty") > 0)
              .select("seq", "ts", "item", "qty", F.col("ts").alias("_t"),
                      F.lit(MAX_LONG).cast("bigint").alias("_n")))
    return (asof_latest(wanted, usable, "item", ["unit_cost", "quote_id"])
            .where(F.col("quote_id").isNotNull())
            .select("seq", "ts", "item", "qty", "unit_cost", "quote_id"))


def price_at_purchase(events: DataFrame, items: DataFrame, markup: Decimal | str = MARKUP) -> DataFrame:
    """The list price in force at each purchase: set by the item's latest earlier shipment.

    An as-of lookup within each item's events ordered by (ts, seq): the
    marked-up cost of the latest earlier shipment, else the item table's
    price, else null.
    """
    shipments = (events.where((F.col("kind") == "shipment") & F.col("item_id").isNotNull())
                 .select("item_id", F.col("ts").alias("_t"), F.col("seq").alias("_n"),
                         marked_up(F.col("unit_cost"), markup).alias("_shipped")))
    purchases = (events.where(F.col("kind") == "purchase")
                 .select("seq", "ts", "item_id", "offered_price", F.col("ts").alias("_t"),
                         F.col("seq").alias("_n")))
    catalog = items.select("item_id", F.col("price").alias("_catalog_price"))
    return (asof_latest(purchases, shipments, "item_id", ["_shipped"])
            .join(catalog, "item_id", "left")
            .select("seq", "ts", "item_id", "offered_price",
                    F.coalesce(F.col("_shipped"), F.col("_catalog_price")).alias("price")))


def reorder_fill_lag(reorders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each reorder with the item's first shipment after it and the time until that shipment.

    Reorders and shipments name items by name; "after" is in (ts, seq)
    order.  The next shipment is found with the as-of lookup in reversed
    time order, split into time buckets, so a best-selling item does not
    land in one task.  Reorders not followed by a shipment have no match.
    """
    def reverse(ts, seq):
        return F.timestamp_micros(-F.unix_micros(ts)).alias("_t"), (-seq).alias("_n")

    left = reorders.select("seq", "ts", "item", "qty", "reason", *reverse(F.col("ts"), F.col("seq")))
    right = shipments.select("item", *reverse(F.col("ts"), F.col("seq")),
                             F.col("seq").alias("shipment_seq"), F.col("ts").alias("shipment_ts"),
                             F.col("qty").alias("shipment_qty"))
    found = asof_latest(left, right, "item", ["shipment_seq", "shipment_ts", "shipment_qty"])
    lag = (F.unix_micros("shipment_ts") - F.unix_micros("ts")) / F.lit(1_000_000)
    return found.select("seq", "ts", "item", "qty", "reason", "shipment_seq", "shipment_ts", "shipment_qty",
                        lag.alias("lag_seconds"))
