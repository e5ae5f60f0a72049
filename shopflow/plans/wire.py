"""Jobs that decode, quarantine, encode and capture topic records.

Each decoding job also sets the records of its topic that fail to decode
aside, with their reason, in the quarantine table of its run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import wire
from shopflow.plans import inputs
from shopflow.plans.outputs import publish, run_folder, save_table
from shopflow.sources.topics import dedup_by_seq


def _quarantine(spark: SparkSession, tables_dir: str, kind: str, folder: str) -> None:
    raw = inputs.messages(spark, tables_dir, kind)
    save_table(dedup_by_seq(wire.malformed_messages(raw)), f"{folder}/quarantine")


def decode_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid purchase record, typed; one row per seq."""
    _quarantine(spark, tables_dir, "purchases", run_folder(spark, "decode_purchases"))
    return inputs.purchases(spark, tables_dir)


def decode_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid shipment record, typed; one row per seq."""
    _quarantine(spark, tables_dir, "shipments", run_folder(spark, "decode_shipments"))
    return inputs.shipments(spark, tables_dir)


def decode_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid owner reorder, zero and negative quantities kept."""
    _quarantine(spark, tables_dir, "reorders", run_folder(spark, "decode_reorders"))
    return inputs.owner_reorders(spark, tables_dir)


def decode_sale_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sale feeds as one table of item, unit price and amount."""
    return inputs.sale_feeds(spark, tables_dir)


def malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase, shipment and reorder records that fail to decode, with the first reason; written."""
    raw = inputs.messages(spark, tables_dir, "purchases", "shipments", "reorders")
    return save_table(dedup_by_seq(wire.malformed_messages(raw)),
                      f"{run_folder(spark, 'malformed_messages')}/quarantine")


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded purchases, shipments and reorders written back as topic records and appended to their topics."""
    folder = run_folder(spark, "encode_messages")
    records = save_table(wire.encode_messages(inputs.purchases(spark, tables_dir),
                                              inputs.shipments(spark, tables_dir),
                                              inputs.owner_reorders(spark, tables_dir)), f"{folder}/records")
    publish(records, folder)
    return records
