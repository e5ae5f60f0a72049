"""Tables derived from the ledger: sales, reorders, replies, feeds, stock.

The ledger is the one record of every decision; everything the shop
publishes is a projection or a per-item aggregate of it, so a job commits
the ledger once and derives all of these from the stored table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.asof import asof_latest
from shopflow.functions.running import with_running
from shopflow.functions.text import money_text
from shopflow.schemas import (
    MONEY, MONEY_SUM, REPLY_TOPIC_PREFIX, SALE_AMOUNT_TOPIC, SALE_COUNT_TOPIC, SALE_PRICE_TOPIC,
)

SALE_OUTCOMES = ("accepted", "released")


def _order(*cols):
    return F.struct(*[F.col(c) for c in cols])


def ledger_sales(ledger: DataFrame) -> DataFrame:
    """Every immediate (accepted) and released sale, with amount = unit_price * qty."""
    return (ledger.where(F.col("outcome").isin(*SALE_OUTCOMES))
            .select("seq", "step", "ts", "order_seq", "item_id", "item", "customer", "qty", "unit_price",
                    (F.col("unit_price") * F.col("qty")).try_cast(MONEY).alias("amount")))


def ledger_reorders(ledger: DataFrame) -> DataFrame:
    """The shop's automatic reorders: stock-outs (backordered rows) and low stock (accepted rows)."""
    reason = F.when(F.col("outcome") == "backordered", "stockout").when(F.col("outcome") == "accepted", "low_stock")
    return (ledger.where(F.col("reorder_qty").isNotNull())
            .select("seq", "ts", "item", F.col("reorder_qty").alias("qty"), reason.alias("reason")))


def all_reorders(owner_reorders: DataFrame, automatic: DataFrame) -> DataFrame:
    """Owner and automatic reorders together, repeats kept (UNION ALL)."""
    cols = ["seq", "ts", "item", "qty", "reason"]
    return owner_reorders.select(*cols).unionByName(automatic.select(*cols))


def _last_of_each_item(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every batch of ledger rows the last row per item."""
    keys = [(c, "ascending") for c in ("item_id", "ts", "seq", "step")]
    for batch in batches:
        order = pc.sort_indices(batch, sort_keys=keys, null_placement="at_start")
        item = batch["item_id"].dictionary_encode("encode").indices.take(order).to_numpy()
        yield batch.take(order.filter(pa.array(np.diff(item, append=-1) != 0)))


def inventory_snapshot(ledger: DataFrame, as_of=None) -> DataFrame:
    """Each touched item's price and stock after its last known row at or before `as_of`.

    `as_of` is a timestamp literal or column; by default the latest row.  Spark
    sorts what it aggregates by a row of several columns, so each batch of the
    ledger is first cut down to the last row of each of its items.
    """
    rows = ledger.where(F.col("outcome") != "unknown")
    if as_of is not None:
        rows = rows.where(F.col("ts") <= (as_of if not isinstance(as_of, str) else F.lit(as_of).cast("timestamp")))
    rows = rows.select("item_id", "ts", "seq", "step", "item", "unit_price", "stock_after", "stock_initial")
    rows = rows.mapInArrow(_last_of_each_item, rows.schema)
    last = F.max_by(F.struct("item", "unit_price", "stock_after", "stock_initial"), _order("ts", "seq", "step"))
    return (rows.groupBy("item_id").agg(last.alias("s"))
            .select("item_id", F.col("s.item").alias("item"), F.col("s.unit_price").alias("price"),
                    F.col("s.stock_after").alias("stock"), F.col("s.stock_initial").alias("stock_initial")))


def open_backorders(ledger: DataFrame) -> DataFrame:
    """Backordered purchases that no restock has released yet."""
    released = ledger.where(F.col("outcome") == "released").select("order_seq")
    return (ledger.where(F.col("outcome") == "backordered")
            .join(released, "order_seq", "left_anti")
            .select("order_seq", "ts", "item_id", "item", "customer", "qty"))


def released_backorders(ledger: DataFrame) -> DataFrame:
    """Released backorders with the wait (ordered_ts -> released_ts) and the price paid."""
    ordered = ledger.where(F.col("outcome") == "backordered").select("order_seq", F.col("ts").alias("ordered_ts"))
    return (ledger.where(F.col("outcome") == "released")
            .join(ordered, "order_seq", "inner")
            .select("order_seq", "item_id", "item", "customer", "qty", "unit_price",
                    (F.col("unit_price") * F.col("qty")).try_cast(MONEY).alias("amount"),
                    "ordered_ts", F.col("ts").alias("released_ts"), F.col("seq").alias("released_seq"), "step"))


def customer_replies(ledger: DataFrame) -> DataFrame:
    """The reply each purchase gets; a backorder gets none until it is released."""
    outcome, item = F.col("outcome"), F.col("item")
    reply = (F.when(outcome == "accepted", F.concat(F.lit("accept$"), item))
             .when(outcome == "rejected", F.concat(F.lit("rejected$"), item))
             .when(outcome == "unknown", F.lit("none"))
             .when(outcome == "released",
                   F.concat(F.lit("accepted$"), item, F.lit("$"), money_text(F.col("unit_price")))))
    return (ledger.where(outcome.isin("accepted", "rejected", "unknown", "released"))
            .select("customer", "order_seq", "ts", "seq", "step", reply.alias("reply")))


def reply_routing(replies: DataFrame) -> DataFrame:
    """Each reply as a record of its customer's own topic, key '1'."""
    return replies.select(F.concat(F.lit(REPLY_TOPIC_PREFIX), F.col("customer")).alias("topic"),
                          F.lit("1").alias("key"), F.col("reply").alias("value"),
                          "ts", "seq", "step", "order_seq")


def sale_feeds(sales: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fan each sale out to the three feed topics in their wire format (plus `keep` columns)."""
    price, amount = money_text(F.col("unit_price")), money_text(F.col("amount"))
    priced = F.concat(F.col("item"), F.lit("$"), price)
    records = F.array(
        F.struct(F.lit(SALE_COUNT_TOPIC).alias("topic"), F.col("item").alias("key"), F.col("item").alias("value")),
        F.struct(F.lit(SALE_PRICE_TOPIC).alias("topic"), priced.alias("key"), priced.alias("value")),
        F.struct(F.lit(SALE_AMOUNT_TOPIC).alias("topic"), amount.alias("key"), F.col("item").alias("value")),
    )
    return (sales.select("seq", "step", "ts", *keep, F.inline(records))
            .select("seq", "step", "ts", "topic", "key", "value", *keep))


def first_reply(replies: DataFrame, after=None) -> DataFrame:
    """Each customer's first reply with ts > `after`, by (ts, seq, step)."""
    rows = replies
    if after is not None:
        rows = rows.where(F.col("ts") > (F.lit(after).cast("timestamp") if isinstance(after, str) else after))
    first = F.min_by(F.struct("ts", "seq", "step", "order_seq", "reply"), _order("ts", "seq", "step"))
    return (rows.groupBy("customer").agg(first.alias("r"))
            .select("customer", "r.ts", "r.seq", "r.step", "r.order_seq", "r.reply"))


def items_upsert(items: DataFrame, registered: DataFrame, ledger: DataFrame) -> DataFrame:
    """The item table brought up to date from the ledger.

    Known items and newly registered ones, each with price and stock from its
    last non-unknown ledger row; items without such rows keep their values.
    stock_initial never changes.  A left join of the item list to the
    per-item last state; the last state is one row per item.
    """
    base = items.select("item_id", "item", "price", "stock", "stock_initial").unionByName(
        registered.select("item_id", "item", "price", F.col("stock_initial").alias("stock"), "stock_initial"))
    latest = inventory_snapshot(ledger).select("item_id", F.col("price").alias("_price"),
                                               F.col("stock").alias("_stock"))
    touched = F.col("_price").isNotNull() | F.col("_stock").isNotNull() | F.col("_hit")
    return (base.join(latest.withColumn("_hit", F.lit(True)), "item_id", "left")
            .select("item_id", "item",
                    F.when(F.coalesce(touched, F.lit(False)), F.col("_price")).otherwise(F.col("price")).alias("price"),
                    F.when(F.coalesce(touched, F.lit(False)), F.col("_stock")).otherwise(F.col("stock")).alias("stock"),
                    "stock_initial"))


def stock_reconciliation(items: DataFrame, ledger: DataFrame, upserted: DataFrame, backorders: DataFrame) -> DataFrame:
    """Per item: opening + shipped - sold = final stock?  With units still waiting."""
    moves = (ledger.groupBy("item_id").agg(
        F.sum(F.when(F.col("outcome").isin("created", "restocked"), F.col("qty"))).alias("shipped"),
        F.sum(F.when(F.col("outcome").isin(*SALE_OUTCOMES), F.col("qty"))).alias("sold")))
    waiting = backorders.groupBy("item_id").agg(F.sum("qty").alias("waiting_units"))
    opening = items.select("item_id", F.col("stock").alias("opening_stock"))
    out = (upserted.select("item_id", "item", F.col("stock").alias("final_stock"))
           .join(opening, "item_id", "left")
           .join(moves, "item_id", "left")
           .join(waiting, "item_id", "left")
           .select("item_id", "item",
                   F.coalesce("opening_stock", F.lit(0)).alias("opening_stock"),
                   F.coalesce("shipped", F.lit(0)).cast("bigint").alias("shipped"),
                   F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
                   "final_stock",
                   F.coalesce("waiting_units", F.lit(0)).cast("bigint").alias("waiting_units")))
    balanced = (F.col("opening_stock") + F.col("shipped") - F.col("sold")) == F.col("final_stock")
    return out.withColumn("balanced", balanced)


def backorder_wait_by_item(released: DataFrame, still_open: DataFrame) -> DataFrame:
    """Per item: backorders released and how long they waited, and what still waits.

    `released` is released_backorders rows, `still_open` open_backorders rows.
    Waits are in seconds from the purchase to the releasing shipment.  Both
    sides are aggregated per item before the join, so the join has one row
    per item on each side.
    """
    wait = (F.unix_micros("released_ts") - F.unix_micros("ordered_ts")) / F.lit(1_000_000)
    done = released.groupBy("item_id").agg(
        F.first("item", ignorenulls=True).alias("item_r"),
        F.count(F.lit(1)).alias("n_released"),
        F.sum("qty").alias("units_released"),
        F.round(F.avg(wait), 3).alias("avg_wait_s"),
        F.max(wait).alias("max_wait_s"))
    waiting = still_open.groupBy("item_id").agg(
        F.first("item", ignorenulls=True).alias("item_o"),
        F.count(F.lit(1)).alias("n_waiting"),
        F.sum("qty").alias("units_waiting"))
    return (done.join(waiting, "item_id", "full")
            .select("item_id", F.coalesce("item_r", "item_o").alias("item"),
                    F.coalesce("n_released", F.lit(0)).alias("n_released"),
                    F.coalesce("units_released", F.lit(0)).cast("bigint").alias("units_released"),
                    "avg_wait_s", "max_wait_s",
                    F.coalesce("n_waiting", F.lit(0)).alias("n_waiting"),
                    F.coalesce("units_waiting", F.lit(0)).cast("bigint").alias("units_waiting")))


def customer_outcomes(ledger: DataFrame) -> DataFrame:
    """Per customer: purchases by first outcome, later releases, and money spent.

    One aggregate over the purchase rows of the ledger.  A customer id is a
    free-text field, and a few customers send a large share of purchases;
    partial aggregation keeps that to one row per customer and map task.
    """
    outcome = F.col("outcome")

    def count_of(*names):
        return F.count(F.when(outcome.isin(*names), True))

    spent = F.when(outcome.isin(*SALE_OUTCOMES), F.col("unit_price") * F.col("qty"))
    return (ledger.where(outcome.isin("accepted", "rejected", "unknown", "backordered", "released"))
            .groupBy("customer")
            .agg(count_of("accepted", "rejected", "unknown", "backordered").alias("n_purchases"),
                 count_of("accepted").alias("n_accepted"),
                 count_of("rejected").alias("n_rejected"),
                 count_of("unknown").alias("n_unknown"),
                 count_of("backordered").alias("n_backordered"),
                 count_of("released").alias("n_released"),
                 F.coalesce(F.sum(spent), F.lit(0)).cast(MONEY_SUM).alias("spent")))


def stockout_spans(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Per item, each span of time its stock stood at zero, and how long it lasted.

    A span starts at a sale or release that leaves the stock at zero (the
    stock was positive before, as a sale needs stock), or at the start for
    items that open sold out, and ends at the item's next restock, which
    always brings stock above zero.  Spans still open at the end have no
    end.  The next restock is found with the as-of lookup in reversed time
    order, so a hot item is split into time buckets rather than ranked in
    one window.
    """
    ordered = ["ts", "seq"]
    restocks = ledger.where(F.col("outcome") == "restocked").select("item_id", *ordered)
    starts = (ledger.where(F.col("outcome").isin(*SALE_OUTCOMES) & (F.col("stock_after") == 0))
              .select("item_id", "item", F.col("ts").alias("start_ts"), F.col("seq").alias("start_seq"),
                      # A release is step 1, 2, ... of its shipment: only later shipments can end its span.
                      (F.col("seq") + F.when(F.col("step") > 0, 1).otherwise(0)).alias("_key")))
    reverse_t = F.timestamp_micros(-F.unix_micros("ts"))
    found = asof_latest(
        starts.select("*", F.timestamp_micros(-F.unix_micros("start_ts")).alias("_t"), (-F.col("_key")).alias("_n")),
        restocks.select("item_id", reverse_t.alias("_t"), (-F.col("seq")).alias("_n"),
                        F.col("ts").alias("end_ts"), F.col("seq").alias("end_seq")),
        "item_id", ["end_ts", "end_seq"])
    first_restock = restocks.groupBy("item_id").agg(F.min(F.struct(*ordered)).alias("r"))
    opening = (items.where(F.col("stock") == 0).join(first_restock, "item_id", "left")
               .select("item_id", "item", F.lit(None).cast("timestamp").alias("start_ts"),
                       F.lit(None).cast("bigint").alias("start_seq"),
                       F.col("r.ts").alias("end_ts"), F.col("r.seq").alias("end_seq")))
    spans = found.select("item_id", "item", "start_ts", "start_seq", "end_ts", "end_seq").unionByName(opening)
    seconds = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(1_000_000)
    return spans.withColumn("zero_seconds", seconds)


def price_change_history(ledger: DataFrame, items: DataFrame) -> DataFrame:
    """Each change of an item's list price made by a shipment, with the old and the new price.

    The old price is the one set by the item's latest earlier shipment (an
    as-of lookup, split into time buckets), else the item table's opening
    price; a shipment that sets the same price again is not a change.  The
    new price is the shipment's unit cost with the markup, so the unit cost
    is shown beside it.
    """
    shipped = ledger.where(F.col("outcome").isin("created", "restocked"))
    earlier = asof_latest(
        shipped.select("item_id", "item", "seq", "ts", F.col("unit_price").alias("new_price"), "outcome",
                       F.col("ts").alias("_t"), (F.col("seq") - 1).alias("_n")),
        shipped.select("item_id", F.col("ts").alias("_t"), F.col("seq").alias("_n"),
                       F.col("unit_price").alias("_before")),
        "item_id", ["_before"])
    opening = items.select("item_id", F.col("price").alias("_opening"))
    old = F.coalesce(F.col("_before"), F.col("_opening"))
    return (earlier.join(opening, "item_id", "left")
            .select("item_id", "item", "seq", "ts", "outcome", old.alias("old_price"), "new_price")
            .where(F.col("old_price").isNull() | (F.col("old_price") != F.col("new_price"))))


def release_fairness(ledger: DataFrame) -> DataFrame:
    """Per item with a release, the waiting purchases that later, smaller ones overtook, and what that cost.

    A released purchase overtakes each purchase of its item that was backordered before it and that no shipment
    up to its own released.  So it overtakes one exactly if the latest release among those before it comes after
    its own, and one is passed exactly if the earliest release among those after it comes before its own: two running
    values per item stand in for all pairs.
    """
    # A shipment's place in time; purchases never released come after every shipment.
    never = F.struct(F.lit("9999-12-31").cast("timestamp").alias("ts"), F.lit(2**63 - 1).alias("seq"))
    released = ledger.where("outcome = 'released'").select("order_seq", F.struct("ts", "seq").alias("release"))
    waiting = (ledger.where("outcome = 'backordered'").select("item_id", "item", "ts", "order_seq", "qty")
               .join(released, "order_seq", "left").withColumn("by", F.coalesce("release", never)))
    order = ["ts", "order_seq"]
    passed = with_running(waiting, "item_id", order, {"latest_before": ("max", "by")})
    passed = with_running(passed, "item_id", order, {"first_after": ("min", "by")}, backwards=True)
    is_released = F.col("release").isNotNull()
    overtakes = is_released & F.coalesce(F.col("latest_before") > F.col("by"), F.lit(False))
    is_passed = F.coalesce(F.col("first_after") < F.col("by"), F.lit(False))
    wait = (F.unix_micros("by.ts") - F.unix_micros("first_after.ts")) / 1_000_000
    return (passed.groupBy("item_id").agg(
        F.min("item").alias("item"), F.count_if(is_released).alias("releases"),
        F.count_if(overtakes).alias("overtaking_releases"),
        F.count_distinct(F.when(overtakes, F.col("by"))).alias("overtaking_restocks"),
        F.count_if(is_passed).alias("passed_purchases"),
        F.coalesce(F.sum(F.when(is_passed, F.col("qty"))), F.lit(0)).alias("passed_units"),
        F.count_if(is_passed & ~is_released).alias("passed_open"),
        F.coalesce(F.sum(F.when(is_passed & is_released, wait)), F.lit(0.0)).alias("extra_wait_s"))
        .where("releases > 0"))
