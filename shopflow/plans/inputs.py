"""Typed inputs of the jobs, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import wire
from shopflow.sources.catalog import read_items, read_quotes
from shopflow.sources.topics import TOPIC_TABLES, dedup_by_seq, read_messages, table_path


def messages(spark: SparkSession, tables_dir: str, *kinds: str) -> DataFrame:
    """Raw records of the given kinds ('purchases', 'shipments', 'reorders', 'feeds')."""
    return read_messages(spark, tables_dir, *[TOPIC_TABLES[k] for k in kinds])


def purchases(spark, tables_dir, unique: bool = True) -> DataFrame:
    """Valid purchase records, typed; one row per seq unless `unique` is off."""
    out = wire.decode_purchases(messages(spark, tables_dir, "purchases"))
    return dedup_by_seq(out) if unique else out


def shipments(spark, tables_dir, unique: bool = True) -> DataFrame:
    """Valid shipment records, typed; one row per seq unless `unique` is off."""
    out = wire.decode_shipments(messages(spark, tables_dir, "shipments"))
    return dedup_by_seq(out) if unique else out


def owner_reorders(spark, tables_dir, unique: bool = True) -> DataFrame:
    """Valid owner reorder records, typed; one row per seq unless `unique` is off."""
    out = wire.decode_reorders(messages(spark, tables_dir, "reorders"))
    return dedup_by_seq(out) if unique else out


def sale_feeds(spark, tables_dir, unique: bool = True, since: Column | None = None) -> DataFrame:
    """Usable sale feed records, typed; one row per seq unless `unique` is off, and only those after `since` if given."""
    raw = messages(spark, tables_dir, "feeds")
    out = wire.decode_sale_feeds(raw if since is None else raw.where(F.col("ts") > since))
    return dedup_by_seq(out) if unique else out


def sale_feed(spark, tables_dir, feed: str, *columns: str, since: Column | None = None) -> DataFrame:
    """One sale feed with the named columns only, so that removing copies moves no others."""
    rows = sale_feeds(spark, tables_dir, unique=False, since=since).where(F.col("feed") == feed)
    return dedup_by_seq(rows.select("seq", *columns)).withColumn("feed", F.lit(feed))


def items(spark, tables_dir) -> DataFrame:
    """catalog_load rows: the opening item table with money prices."""
    return cat.catalog_load(read_items(spark, table_path(tables_dir, "shop_items")))


def quotes(spark, tables_dir) -> DataFrame:
    """The supplier quotes with their declared schema."""
    return read_quotes(spark, table_path(tables_dir, "supplier_quotes"))


def feeds_ts(spark, tables_dir) -> DataFrame:
    """The ts column of every feed record: the default 'as of' of retained reports."""
    return messages(spark, tables_dir, "feeds").select("ts")
