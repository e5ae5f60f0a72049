"""The inventory ledger with the supplier answering reorders as they arise.

The shop's rules are those of :mod:`shopflow.operators.ledger_rules`.  Beside
purchases and shipments, an item's events hold the supplier's quotes and the
owner's reorders, so one pass in time order knows the quote in force whenever a
reorder is raised and applies its shipment before the next record.

A shipment names its item, and goes to the smallest id with that name.  Ids
that share a name are therefore folded together, by one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopflow.operators.catalog import (
    LOW_STOCK_THRESHOLD, MARKUP, PRICE_TOLERANCE, catalog_names, item_keys, marked_up, usable_quotes,
)
from shopflow.operators.ledger import UNITS, fitting, from_units, to_units
from shopflow.operators.ledger_rules import (
    ACCEPTED, BACKORDERED, CREATED, OPENING, PURCHASE, RELEASED, RESTOCKED, SHIPMENT, UNKNOWN, ItemState, Rules,
)
from shopflow.schemas import LEDGER_COLUMNS, MONEY

QUOTE, REORDER = 4, 5

_ROW = ("group_id long, phase int, ts_us long, seq long, kind int, item_id long, item string, qty long, price_u long, "
        "cost_u long, stock long, stock_initial long, customer string")
_OUT = ("seq long, step int, ts_us long, order_seq long, item_id long, item string, outcome string, customer string, "
        "qty long, unit_price_u long, stock_after long, stock_initial long, reorder_qty long, cost_u long, quote_id long")


def _rows(df: DataFrame, **columns) -> DataFrame:
    """The fold's input columns from the given columns or constants, null where not given."""
    return df.select(*(F.lit(columns.get(f.name)).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(_ROW)))


class SuppliedGroup:
    """One replay of a group's events: its items' states under one set of rules, each ledger row given to `emit`."""

    def __init__(self, rules: Rules, group: int, emit: Callable[..., None]):
        self.rules, self.group, self.emit = rules, group, emit
        self.states: defaultdict[int, ItemState] = defaultdict(ItemState)

    def ship(self, seq, ts, name, qty, price, cost, quote_id, step) -> None:
        """Apply one shipment to the group's first id; its rows continue the record's steps."""
        def emit(*row):
            shipped = (cost, quote_id) if row[3] is None else (None, None)
            self.emit(seq, step + row[1], *row[2:4], self.group, *row[4:], *shipped)
        self.rules.shipment(self.states[self.group], seq, ts, name, qty, price, emit)

    def apply(self, kind, ts, seq, item_id, name, qty, price, cost, customer, quote) -> None:
        """Apply one record, and the supplier's answer if it raises a reorder while a quote is in force."""
        if kind == SHIPMENT:
            self.ship(seq, ts, name, qty, price, cost, None, 0)
        elif kind == REORDER:
            if quote and qty > 0:
                self.ship(seq, ts, name, qty, *quote, 0)
        else:
            state, reorder = self.states[item_id], None

            def emit(*row):
                nonlocal reorder
                reorder = row[11]
                self.emit(*row[:4], item_id, *row[4:], None, None)
            self.rules.purchase(state, seq, ts, qty, price, customer, emit)
            if quote and reorder is not None and reorder > 0:
                self.ship(seq, ts, state.name, reorder, *quote, 1)


def _replay(batches, start: Callable[[int], list[SuppliedGroup]]) -> Iterator[None]:
    """Replay rows sorted by group, phase, time, quotes first, and seq; yields after each batch.

    `start` gives the replays of a new group, which all see each event once.
    """
    group, replays, quote, last_seq = None, [], None, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            group_id, _, ts, seq, kind, item_id, name, qty, price, cost, stock, stock_initial, customer = row
            if group_id != group:
                group, replays, quote, last_seq = group_id, start(group_id), None, None
            if kind == OPENING:
                for replay in replays:
                    replay.states[item_id] = ItemState(True, name, price, stock, stock_initial)
            elif kind == QUOTE:
                quote = (price, cost, seq)
            elif seq != last_seq:  # else a redelivered copy
                last_seq = seq
                for replay in replays:
                    replay.apply(kind, ts, seq, item_id, name, qty, price, cost, customer, quote)
        yield


def _fold(rules: Rules):
    """The mapInArrow function that turns sorted events into ledger rows."""
    schema = to_arrow_schema(StructType.fromDDL(_OUT))

    def fold(batches):
        out = []
        for _ in _replay(batches, lambda group: [SuppliedGroup(rules, group, lambda *row: out.append(row))]):
            columns = zip(*out) if out else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [fitting(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            out.clear()

    return fold


def supplied_events(purchases: DataFrame, items: DataFrame, registered: DataFrame, quotes: DataFrame,
                    shipments: DataFrame | None = None, owner_reorders: DataFrame | None = None,
                    markup: Decimal | str = MARKUP) -> DataFrame:
    """All that happens to each group of ids, dealt to tasks by group and sorted for one pass in time order."""
    keys = item_keys(items, registered).withColumnRenamed("item_id", "group_id")
    # Only ids that share their name with a smaller one are folded under another id.
    shared = (items.join(catalog_names(items).withColumnRenamed("item_id", "group_id"), "item")
              .where("item_id != group_id").select("item_id", "group_id"))
    group = F.coalesce("group_id", "item_id")
    c = F.col
    cost = c("unit_cost").try_cast(MONEY)
    parts = [
        _rows(items.join(shared, "item_id", "left"), group_id=group, phase=0, kind=OPENING, item_id=c("item_id"),
              item=c("item"), price_u=to_units(c("price")), stock=c("stock"), stock_initial=c("stock_initial")),
        _rows(purchases.join(shared, "item_id", "left").where("item_id is not null"), group_id=group, phase=1,
              ts_us=F.unix_micros("ts"), seq=c("seq"), kind=PURCHASE, item_id=c("item_id"), qty=c("qty"),
              price_u=to_units(c("offered_price")), customer=c("customer")),
        _rows(usable_quotes(quotes).join(keys, "item"), group_id=c("group_id"), phase=1, ts_us=F.unix_micros("quoted_at"),
              seq=c("quote_id"), kind=QUOTE, price_u=to_units(marked_up(cost, markup)), cost_u=to_units(cost)),
    ]
    if shipments is not None:
        parts.append(_rows(shipments.join(keys, "item"), group_id=c("group_id"), phase=1, ts_us=F.unix_micros("ts"),
                           seq=c("seq"), kind=SHIPMENT, item=c("item"), qty=c("qty"),
                           price_u=to_units(marked_up(cost, markup)), cost_u=to_units(cost)))
    if owner_reorders is not None:
        parts.append(_rows(owner_reorders.join(keys, "item"), group_id=c("group_id"), phase=1, ts_us=F.unix_micros("ts"),
                           seq=c("seq"), kind=REORDER, item=c("item"), qty=c("qty")))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events.repartition("group_id").sortWithinPartitions("group_id", "phase", "ts_us", c("kind") != QUOTE, "seq")


def supplied_ledger(purchases: DataFrame, items: DataFrame, registered: DataFrame, quotes: DataFrame,
                    shipments: DataFrame | None = None, owner_reorders: DataFrame | None = None,
                    markup: Decimal | str = MARKUP, tolerance: Decimal | str = PRICE_TOLERANCE,
                    threshold: float = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Ledger rows of a shop whose positive reorders ship at once, in full, at the quote in force.

    `purchases`, `shipments` and `owner_reorders` are decoded rows (copies
    allowed), `registered` the ids of names the item table lacks.  Beside the
    ledger's columns, shipment rows have their `unit_cost` and, when the
    supplier answered a reorder, its `quote_id`.  A supplied shipment has the seq
    and ts of the record that raised it, and its steps follow that record's own
    row.  Reorders without a positive quantity, an item name or a quote in force
    ship nothing.
    """
    events = supplied_events(purchases, items, registered, quotes, shipments, owner_reorders, markup)
    rules = Rules(tolerance=int(Decimal(str(tolerance)) * UNITS), threshold=threshold)
    folded = events.mapInArrow(_fold(rules), _OUT)
    return (folded.withColumn("ts", F.timestamp_micros("ts_us"))
            .withColumn("unit_price", from_units(F.col("unit_price_u")))
            .select(*LEDGER_COLUMNS, from_units(F.col("cost_u")).alias("unit_cost"), "quote_id"))


_STUDY = ("threshold decimal(3,2), item_id long, item string, n_sales long, units_sold long, revenue decimal(38,4), "
          "backordered long, still_waiting long, units_shipped long, expenses decimal(38,4), final_stock long")


class ItemTotals:
    """What one item's ledger rows add up to; money in ten-thousandths, nulls skipped."""

    def __init__(self) -> None:
        self.item = self.stock = None
        self.sales = self.sold = self.revenue = self.queued = self.released = self.shipped = self.expenses = 0

    def add(self, item, outcome, qty, price, stock, cost) -> None:
        self.item, self.stock = item, stock
        if outcome in (ACCEPTED, RELEASED):
            self.sales += 1
            self.sold += qty
            self.revenue += qty * (price or 0)
            self.released += outcome == RELEASED
        elif outcome == BACKORDERED:
            self.queued += 1
        elif outcome in (CREATED, RESTOCKED):
            self.shipped += qty
            self.expenses += qty * (cost or 0)

    def row(self) -> tuple:
        money = (Decimal(total).scaleb(-4) for total in (self.revenue, self.expenses))
        return (self.item, self.sales, self.sold, next(money), self.queued, self.queued - self.released, self.shipped,
                next(money), self.stock)


def reorder_threshold_study(events: DataFrame, thresholds: list[Decimal],
                            tolerance: Decimal | str = PRICE_TOLERANCE) -> DataFrame:
    """What each item sells, queues and costs when the shop reorders under each of several shares of initial stock.

    `events` are `supplied_events`.  One pass over them replays the shop once per threshold, side by side, so the events are
    sorted and read once however many are studied.  An item that only has purchases from before it existed has no row.
    """
    schema = to_arrow_schema(StructType.fromDDL(_STUDY))
    tolerance_units = int(Decimal(str(tolerance)) * UNITS)

    def study(batches):
        # Totals of the current group, and rows of those before it.
        totals: dict[tuple, ItemTotals] = {}
        finished: list[tuple] = []

        def close() -> None:
            finished.extend((*key, *total.row()) for key, total in totals.items())
            totals.clear()

        def start(group: int) -> list[SuppliedGroup]:
            def replay(threshold: Decimal) -> SuppliedGroup:
                def emit(seq, step, ts, order_seq, item_id, item, outcome, customer, qty, price, stock, initial, reorder,
                         cost, quote_id):
                    if outcome != UNKNOWN:
                        key = (threshold, item_id)
                        if key not in totals:
                            totals[key] = ItemTotals()
                        totals[key].add(item, outcome, qty, price, stock, cost)
                return SuppliedGroup(Rules(tolerance_units, float(threshold)), group, emit)

            close()
            return [replay(threshold) for threshold in thresholds]

        def rows() -> pa.RecordBatch:
            columns = zip(*finished) if finished else [[]] * len(schema)
            batch = pa.RecordBatch.from_arrays(
                [fitting(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
            finished.clear()
            return batch

        for _ in _replay(batches, start):
            yield rows()
        close()
        yield rows()

    return events.mapInArrow(study, _STUDY)
