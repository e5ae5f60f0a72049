"""Jobs built on the inventory ledger rebuilt from the purchase and shipment topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import ledger as led
from shopflow.operators import ledger_views as views
from shopflow.functions.running import with_running
from shopflow.operators import best_price as pricing
from shopflow.operators import merging, profit, stored_ledger, wire
from shopflow.operators import order_book as orders
from shopflow.operators import quote_savings as savings
from shopflow.operators import publishing as pub
from shopflow.operators import reports as rep
from shopflow.operators import windows as win
from shopflow.plans import inputs
from shopflow.plans.outputs import publish, run_folder, save_table
from shopflow.sources.sinks import read_latest_version, write_versioned


def ledger_inputs(spark: SparkSession, tables_dir: str, folder: str | None = None):
    """(items, registered, ledger) for a folder of tables, the last two written to storage.

    The ids given to new item names are saved first (``item_keys``): a rerun in
    the same folder keeps them and numbers only new names.  Then the ledger table is
    written once (``ledger``); every report, feed and snapshot derived from
    it reads the stored table instead of folding the events again.
    Purchases and shipments are decoded without a de-duplication shuffle:
    the ledger's fold skips redelivered copies itself.
    """
    folder = folder or run_folder(spark, "inventory_ledger")
    items = inputs.items(spark, tables_dir)
    shipments = inputs.shipments(spark, tables_dir, unique=False)
    saved = read_latest_version(spark, f"{folder}/item_keys")
    write_versioned(cat.register_items(shipments, items, saved=saved), f"{folder}/item_keys")
    registered = read_latest_version(spark, f"{folder}/item_keys")
    ledger = save_table(
        led.inventory_ledger(inputs.purchases(spark, tables_dir, unique=False), shipments, items, registered),
        f"{folder}/ledger")
    return items, registered, ledger


def inventory_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase and shipment applied to the per-item inventory, in order; the stored ledger table."""
    return ledger_inputs(spark, tables_dir)[2]


def inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each touched item's price and stock after its last ledger row."""
    return views.inventory_snapshot(inventory_ledger(spark, tables_dir))


def open_backorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases still waiting for stock after all input is applied."""
    return views.open_backorders(inventory_ledger(spark, tables_dir))


def released_backorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backorders a restock filled, with the wait and the price paid."""
    return views.released_backorders(inventory_ledger(spark, tables_dir))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.ledger_sales(inventory_ledger(spark, tables_dir))


def ledger_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table (immediate and released sales with amounts), written and read back."""
    folder = run_folder(spark, "ledger_sales")
    return save_table(views.ledger_sales(ledger_inputs(spark, tables_dir, folder)[2]), f"{folder}/sales")


def ledger_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's automatic reorders, also published as reorder-topic records."""
    folder = run_folder(spark, "ledger_reorders")
    ledger = ledger_inputs(spark, tables_dir, folder)[2]
    publish(pub.reorder_records(ledger), folder)
    return views.ledger_reorders(ledger)


def all_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner's reorders and the shop's automatic ones together, repeats kept."""
    automatic = views.ledger_reorders(inventory_ledger(spark, tables_dir))
    return views.all_reorders(inputs.owner_reorders(spark, tables_dir), automatic)


def avg_reorder_qty_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4 over the owner's and the shop's automatic reorders together."""
    return rep.avg_reorder_qty(all_reorders(spark, tables_dir))


def customer_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reply each purchase gets, a backorder only once it is released."""
    return views.customer_replies(inventory_ledger(spark, tables_dir))


def reply_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply as a record of its customer's topic, also appended to those topics."""
    folder = run_folder(spark, "reply_routing")
    ledger = ledger_inputs(spark, tables_dir, folder)[2]
    publish(pub.reply_records(ledger), folder)
    return views.reply_routing(views.customer_replies(ledger))


def sale_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale fanned out to the three feed topics, also appended to those topics."""
    folder = run_folder(spark, "sale_feeds")
    ledger = ledger_inputs(spark, tables_dir, folder)[2]
    publish(pub.feed_records(ledger), folder)
    return views.sale_feeds(views.ledger_sales(ledger))


def first_reply(spark: SparkSession, tables_dir: str, after=None) -> DataFrame:
    """Each customer's first reply after a moment (by default, the first reply of all)."""
    return views.first_reply(customer_replies(spark, tables_dir), after)


def backorder_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open backorders that the opening item table's stock could fill, each alone."""
    items, _, ledger = ledger_inputs(spark, tables_dir)
    return cat.backorder_matches(views.open_backorders(ledger), items)


def ledger_total_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1 from the ledger: sales and units."""
    return rep.ledger_total_sales(_sales(spark, tables_dir))


def ledger_sales_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2 from the ledger: sales and units per item."""
    return rep.ledger_sales_by_item(_sales(spark, tables_dir))


def ledger_sales_by_item_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 6 from the ledger: sales and units per item and window."""
    return win.ledger_sales_by_item_window(_sales(spark, tables_dir))


def ledger_financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5 from the rebuilt ledger's sales and all shipments."""
    return rep.financial_summary(_sales(spark, tables_dir), inputs.shipments(spark, tables_dir))


def stock_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: does opening + shipped - sold equal the final stock?"""
    items, registered, ledger = ledger_inputs(spark, tables_dir)
    upserted = views.items_upsert(items, registered, ledger)
    return views.stock_reconciliation(items, ledger, upserted, views.open_backorders(ledger))


def backorder_wait_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: released backorders with their mean and longest wait, and what still waits."""
    ledger = inventory_ledger(spark, tables_dir)
    return views.backorder_wait_by_item(views.released_backorders(ledger), views.open_backorders(ledger))


def customer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: purchases by outcome, later releases and money spent."""
    return views.customer_outcomes(inventory_ledger(spark, tables_dir))


def stockout_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the spans of time its stock stood at zero until the next restock."""
    items, _, ledger = ledger_inputs(spark, tables_dir)
    return views.stockout_spans(ledger, items)


def reorder_fill_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reorder, the owner's and the shop's, with the item's next shipment and the wait for it."""
    return cat.reorder_fill_lag(all_reorders(spark, tables_dir), inputs.shipments(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list-price change a shipment made, with the old and the new price."""
    items, _, ledger = ledger_inputs(spark, tables_dir)
    return views.price_change_history(ledger, items)


def sale_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each sale earned over what its units had cost the shop, oldest units first."""
    items, _, ledger = ledger_inputs(spark, tables_dir)
    return profit.sale_profit(ledger, inputs.shipments(spark, tables_dir), items)


def release_fairness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, how often restocks filled later, smaller purchases while older, larger ones kept waiting."""
    return views.release_fairness(inventory_ledger(spark, tables_dir))


def order_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reorder, the owner's and the shop's, with the units shipments delivered on it and those still open."""
    reorders = save_table(all_reorders(spark, tables_dir), f"{run_folder(spark, 'order_book')}/reorders")
    return orders.order_book(reorders, inputs.shipments(spark, tables_dir))


def quote_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each reorder, the owner's and the shop's, would have saved at the lowest quote in force."""
    folder = run_folder(spark, "quote_savings")
    known = save_table(savings.quotes_in_force(inputs.quotes(spark, tables_dir)), f"{folder}/quotes")
    return savings.quote_savings(all_reorders(spark, tables_dir), known)


def best_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the list price that would accept the most units asked for, next to the one it has."""
    items, registered, ledger = ledger_inputs(spark, tables_dir)
    return pricing.best_price(inputs.purchases(spark, tables_dir), views.items_upsert(items, registered, ledger))


def run_merged_catalog(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """The item table after all events, with items merged that stand twice under one name spelled differently.

    Writes under `folder` which id was merged into which (`merges`) and the merged table (`items`), each as a new
    version; returns the merged table.
    """
    items, registered, ledger = ledger_inputs(spark, tables_dir, folder)
    current = save_table(views.items_upsert(items, registered, ledger), f"{folder}/items_unmerged")
    write_versioned(merging.merge_map(current), f"{folder}/merges")
    merges = read_latest_version(spark, f"{folder}/merges")
    write_versioned(merging.merged_items(current, merges), f"{folder}/items")
    return read_latest_version(spark, f"{folder}/items")


def merged_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged item table, in a new run folder."""
    return run_merged_catalog(spark, tables_dir, run_folder(spark, "merged_catalog"))


def late_records(messages: DataFrame, days: int = 1) -> DataFrame:
    """The `seq` of each record that stands behind one sent more than `days` later in its topic and partition."""
    records = messages.select("seq", "ts", "topic_offset", F.concat_ws("/", "topic", "topic_partition").alias("channel"))
    seen = with_running(records, "channel", ["topic_offset"], {"latest": ("max", "ts")},
                        span=F.floor(F.col("topic_offset") / 100_000))
    return seen.where(F.col("latest") > F.col("ts") + F.make_dt_interval(F.lit(days))).select("seq").distinct()


def run_ledger_corrections(spark: SparkSession, tables_dir: str, folder: str, days: int = 1) -> DataFrame:
    """Store the ledger of the records that came in time, then bring it up to date with the late ones.

    Writes the quarantine, the stored ledger and the item table before and after (`items`) under `folder`; returns
    the late purchases and those whose result the late records changed.
    """
    raw = inputs.messages(spark, tables_dir, "purchases", "shipments")
    save_table(wire.malformed_messages(raw).distinct(), f"{folder}/quarantine")
    late = save_table(late_records(raw, days), f"{folder}/late")
    items = inputs.items(spark, tables_dir)
    records = (inputs.purchases(spark, tables_dir, unique=False), inputs.shipments(spark, tables_dir, unique=False))
    for how in ("left_anti", "left_semi"):
        stored_ledger.update_ledger(folder, *(r.join(late, "seq", how) for r in records), items)
        write_versioned(views.items_upsert(items, read_latest_version(spark, f"{folder}/item_keys"),
                                           stored_ledger.read_ledger(spark, folder)), f"{folder}/items")
    return stored_ledger.ledger_corrections(
        stored_ledger.read_ledger(spark, folder, 1), stored_ledger.read_ledger(spark, folder), late)


def ledger_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases whose result changes once late records are applied, in a new run folder."""
    return run_ledger_corrections(spark, tables_dir, run_folder(spark, "ledger_corrections"))
