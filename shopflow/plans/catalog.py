"""Jobs over the item table, judged one purchase or shipment at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import catalog as cat
from shopflow.operators import ledger as led
from shopflow.plans import inputs
from shopflow.plans.outputs import run_folder, save_table
from shopflow.sources.sinks import read_latest_version, write_versioned


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item table typed, with prices as money."""
    return inputs.items(spark, tables_dir)


def catalog_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item by id and name, sold out or not."""
    return cat.catalog_listing(inputs.items(spark, tables_dir))


def in_stock_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with stock on hand."""
    return cat.in_stock_items(inputs.items(spark, tables_dir))


def purchase_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases with their item's name, list price and stock."""
    return cat.purchase_item_lookup(inputs.purchases(spark, tables_dir), inputs.items(spark, tables_dir))


def unknown_item_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases naming an id the item table does not hold."""
    return cat.unknown_item_purchases(inputs.purchases(spark, tables_dir), inputs.items(spark, tables_dir))


def price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Looked-up purchases flagged whether the offer is within 0.10 of the list price."""
    return cat.price_check(purchase_item_lookup(spark, tables_dir))


def stockout_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder each priced-right purchase above the stock would raise, judged alone."""
    return cat.stockout_reorders(price_check(spark, tables_dir))


def low_stock_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reorder each accepted purchase leaving under 25% of initial stock would raise, judged alone."""
    return cat.low_stock_reorders(price_check(spark, tables_dir))


def markup_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid shipment with the list price it sets (unit cost times 1.30)."""
    return cat.markup_prices(inputs.shipments(spark, tables_dir))


def register_items(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """New item names with their new ids, first shipment, opening price and stock.

    The assignment is saved in `folder` (by default a new one) as a new version.  A later run with the same folder
    keeps the ids given there and numbers only names that came since.
    """
    location = f"{folder or run_folder(spark, 'register_items')}/item_keys"
    write_versioned(cat.register_items(inputs.shipments(spark, tables_dir, unique=False), inputs.items(spark, tables_dir),
                                       saved=read_latest_version(spark, location)), location)
    return read_latest_version(spark, location)


def _saved_item_ids(spark: SparkSession, tables_dir: str, items: DataFrame, job: str) -> DataFrame:
    """The ids given to new item names, written once for this run and read back.

    Name lookups use the assignment twice (names to ids, and which shipment
    created each item); reading it from storage keeps one computation.
    """
    registered = cat.register_items(inputs.shipments(spark, tables_dir, unique=False), items)
    return save_table(registered, f"{run_folder(spark, job)}/item_keys")


def shipment_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid shipment with its item id and whether it creates the item."""
    items = inputs.items(spark, tables_dir)
    registered = _saved_item_ids(spark, tables_dir, items, "shipment_item_lookup")
    return cat.shipment_item_lookup(inputs.shipments(spark, tables_dir), items, registered)


def shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases and shipments merged into one event table, resolved to item ids."""
    return led.shop_events(inputs.purchases(spark, tables_dir), shipment_item_lookup(spark, tables_dir))


def price_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The list price in force at each purchase.

    The event table is written once for the run: the as-of lookup reads
    each side twice (rows and per-bucket carry), and each read would
    otherwise decode and resolve the topics again.
    """
    events = save_table(shop_events(spark, tables_dir), f"{run_folder(spark, 'price_at_purchase')}/events")
    return cat.price_at_purchase(events, inputs.items(spark, tables_dir))


def price_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each positive owner reorder priced at the supplier quote in force; unquoted items are left out."""
    return cat.price_reorders(inputs.owner_reorders(spark, tables_dir), inputs.quotes(spark, tables_dir))


def sample_in_stock_items(spark: SparkSession, tables_dir: str, draws: int | None = None,
                          seed: int = 42) -> DataFrame:
    """Random browsing draws over the item ids; by default one draw per item row."""
    items = inputs.items(spark, tables_dir)
    if draws is None:
        draws = items.count()
    return cat.sample_in_stock_items(items, draws, seed)
