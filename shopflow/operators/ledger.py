"""The per-item inventory ledger and the shop event table that feeds it.

Plan: purchases and shipments (with names resolved to ids) and the opening
item rows are unioned, hash-partitioned on item_id and sorted within each
partition by (item_id, opening first, ts, seq).  ``mapInArrow`` then folds
each item's events through :mod:`shopflow.operators.ledger_rules`, carrying
state across Arrow batches, so a hot item streams through one task without
its history ever being held in memory; only its waiting purchases are.

Redelivered copies (identical rows with one seq) land next to each other
after the sort and are skipped by the fold, so the ledger needs no separate
de-duplication shuffle.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.catalog import (
    LOW_STOCK_THRESHOLD, MARKUP, PRICE_TOLERANCE, marked_up, shipment_item_lookup,
)
from shopflow.operators.ledger_rules import OPENING, PURCHASE, SHIPMENT, WAITING, ItemState, Rules
from shopflow.schemas import LEDGER_COLUMNS, MONEY

UNITS = 10_000  # money is folded in integer ten-thousandths

_FOLD_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("order_seq", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("unit_price_u", T.LongType()),
    T.StructField("stock_after", T.LongType()),
    T.StructField("stock_initial", T.LongType()),
    T.StructField("reorder_qty", T.LongType()),
])
_OUT_NAMES = [f.name for f in _FOLD_OUT.fields]
_ARROW_OUT = pa.schema([
    ("seq", pa.int64()), ("step", pa.int32()), ("ts_us", pa.int64()), ("order_seq", pa.int64()),
    ("item_id", pa.int64()), ("item", pa.string()), ("outcome", pa.string()), ("customer", pa.string()),
    ("qty", pa.int64()), ("unit_price_u", pa.int64()), ("stock_after", pa.int64()),
    ("stock_initial", pa.int64()), ("reorder_qty", pa.int64()),
])


def fitting(values: list, kind: pa.DataType) -> pa.Array:
    """An Arrow column of the values, null where one is too large for the type."""
    try:
        return pa.array(values, type=kind)
    except (OverflowError, pa.ArrowInvalid):
        return pa.array([v if not isinstance(v, int) or -2**63 <= v < 2**63 else None for v in values], type=kind)


def to_units(c):
    """Money as integer ten-thousandths, the fold's exact unit."""
    return (c * F.lit(UNITS)).cast("bigint")


def from_units(c):
    """Integer ten-thousandths back to money."""
    return (c.cast("decimal(20,0)") / F.lit(UNITS)).cast(MONEY)


def shop_events(purchases: DataFrame, shipments_resolved: DataFrame) -> DataFrame:
    """Valid purchases and id-resolved shipments as one event table tagged by kind."""
    p = purchases.select("seq", "ts", F.lit("purchase").alias("kind"), "item_id",
                         F.lit(None).cast("string").alias("item"), "qty", "offered_price",
                         F.lit(None).cast(MONEY).alias("unit_cost"), "customer")
    s = shipments_resolved.select("seq", "ts", F.lit("shipment").alias("kind"), "item_id", "item", "qty",
                                  F.lit(None).cast(MONEY).alias("offered_price"), "unit_cost",
                                  F.lit(None).cast("string").alias("customer"))
    return p.unionByName(s)


def fold_input(events: DataFrame, opening: DataFrame | None, markup: Decimal | str = MARKUP) -> DataFrame:
    """Events and opening item rows in the fold's column layout (money in units)."""
    kind = F.when(F.col("kind") == "purchase", F.lit(PURCHASE)).otherwise(F.lit(SHIPMENT))
    price = F.when(F.col("kind") == "purchase", to_units(F.col("offered_price"))).otherwise(
        to_units(marked_up(F.col("unit_cost"), markup)))
    rows = events.where(F.col("item_id").isNotNull()).select(
        "item_id", F.lit(1).alias("phase"), "seq", F.unix_micros("ts").alias("ts_us"),
        kind.alias("kind"), "item", "qty", price.alias("price_u"),
        F.lit(None).cast("bigint").alias("stock"), F.lit(None).cast("bigint").alias("stock_initial"),
        "customer")
    if opening is not None:
        rows = rows.unionByName(opening.select(
            "item_id", F.lit(0).alias("phase"), F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("bigint").alias("ts_us"), F.lit(OPENING).alias("kind"), "item",
            F.lit(None).cast("bigint").alias("qty"), to_units(F.col("price")).alias("price_u"),
            "stock", "stock_initial", F.lit(None).cast("string").alias("customer")))
    return rows


def make_fold(tolerance_units: int, threshold: float):
    """The mapInArrow function: fold sorted (item_id, phase, ts, seq) rows into ledger rows."""
    rules = Rules(tolerance=tolerance_units, threshold=threshold)

    def fold(batches):
        current, state, last_seq = object(), ItemState(), None
        for batch in batches:
            cols = batch.to_pydict()
            out_rows = []
            item_id_holder = [None]

            def emit(seq, step, ts, order_seq, item, outcome, customer, qty, price, stock, stock_initial, reorder):
                out_rows.append((seq, step, ts, order_seq, item_id_holder[0], item, outcome, customer, qty, price,
                                 stock, stock_initial, reorder))

            for item_id, kind, seq, ts, name, qty, price, stock, stock_initial, customer in zip(
                    cols["item_id"], cols["kind"], cols["seq"], cols["ts_us"], cols["item"], cols["qty"],
                    cols["price_u"], cols["stock"], cols["stock_initial"], cols["customer"]):
                if item_id != current:
                    current, state, last_seq = item_id, ItemState(), None
                item_id_holder[0] = item_id
                if kind == OPENING:
                    state.exists, state.name, state.price = True, name, price
                    state.stock, state.stock_initial = stock, stock_initial
                    continue
                if kind == WAITING:
                    state.queue.append((seq, ts, qty, customer))
                    continue
                if seq == last_seq:
                    continue  # a redelivered copy
                last_seq = seq
                if kind == PURCHASE:
                    rules.purchase(state, seq, ts, qty, price, customer, emit)
                else:
                    rules.shipment(state, seq, ts, name, qty, price, emit)
            columns = list(zip(*out_rows)) if out_rows else [[] for _ in _OUT_NAMES]
            yield pa.RecordBatch.from_arrays(
                [fitting(list(c), f.type) for c, f in zip(columns, _ARROW_OUT)], schema=_ARROW_OUT)

    return fold


def run_ledger(rows: DataFrame, tolerance: Decimal | str = PRICE_TOLERANCE,
               threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Fold prepared rows (see :func:`fold_input`) into ledger rows."""
    tolerance_units = int(Decimal(str(tolerance)) * UNITS)
    folded = (rows.repartition("item_id")
              .sortWithinPartitions("item_id", "phase", "ts_us", "seq")
              .mapInArrow(make_fold(tolerance_units, threshold), _FOLD_OUT))
    return folded.select(
        "seq", "step", F.timestamp_micros("ts_us").alias("ts"), "order_seq", "item_id", "item", "outcome",
        "customer", "qty", from_units(F.col("unit_price_u")).alias("unit_price"), "stock_after",
        "stock_initial", "reorder_qty").select(*LEDGER_COLUMNS)


def inventory_ledger(purchases: DataFrame, shipments: DataFrame, items: DataFrame, registered: DataFrame,
                     markup: Decimal | str = MARKUP, tolerance: Decimal | str = PRICE_TOLERANCE,
                     threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Apply every purchase and shipment to the per-item inventory, in (ts, seq) order per item.

    `purchases` and `shipments` are decoded rows (copies allowed), `items` the
    opening item table (catalog_load rows) and `registered` the ids of new
    names (register_items rows).
    """
    resolved = shipment_item_lookup(shipments, items, registered)
    events = shop_events(purchases, resolved)
    return run_ledger(fold_input(events, items, markup), tolerance, threshold)
