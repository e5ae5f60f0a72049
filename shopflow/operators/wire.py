"""Decoding and encoding the `$`-separated topic records.

Each decoder validates every record on its own (the row of a record never
depends on other records), so decoding is a narrow map over the topic with
no shuffle.  Records that fail get one reason, the first that applies:

``null_value``   the value is null
``field_count``  wrong number of `$`-separated fields (empty trailing ones count)
``empty_field``  a field is empty
``bad_number``   a number field fails its pattern or does not fit
``bad_quantity`` a purchase or shipment quantity is not above zero

Decoders do not remove redelivered copies themselves; callers that need one
row per seq add :func:`shopflow.sources.dedup_by_seq` (or fold copies away
inside a later shuffle, as the ledger does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import (
    field, fields, is_long_text, is_money_text, long_from_text, money_from_text, money_text,
)
from shopflow.schemas import (
    MESSAGE_COLUMNS, MONEY, PURCHASES_TOPIC, REORDER_TOPIC, SALE_AMOUNT_TOPIC, SALE_COUNT_TOPIC,
    SALE_PRICE_TOPIC, SHIPMENTS_TOPIC,
)


def _reason(value: Column, n_fields: int, texts: list[Column], numbers: list[Column],
            quantity: Column | None) -> Column:
    parts = fields(value)
    empty = F.lit(False)
    for t in texts:
        empty = empty | (t == "")
    bad_number = F.lit(False)
    for ok in numbers:
        bad_number = bad_number | ~ok
    reason = (F.when(value.isNull(), "null_value")
              .when(F.size(parts) != n_fields, "field_count")
              .when(empty, "empty_field")
              .when(bad_number, "bad_number"))
    if quantity is not None:
        reason = reason.when(quantity <= 0, "bad_quantity")
    return reason


def _purchase_parts(value: Column):
    parts = fields(value)
    return [field(parts, i) for i in range(4)]


def purchase_reason(value: Column) -> Column:
    """Why a purchase value fails to decode (first reason that applies), else null."""
    item_id, price, qty, customer = _purchase_parts(value)
    return _reason(value, 4, [item_id, price, qty, customer],
                   [is_long_text(item_id), is_money_text(price), is_long_text(qty)],
                   long_from_text(qty))


def shipment_reason(value: Column) -> Column:
    """Why a shipment value fails to decode (first reason that applies), else null."""
    parts = fields(value)
    item, qty, cost = field(parts, 0), field(parts, 1), field(parts, 2)
    return _reason(value, 3, [item, qty, cost], [is_long_text(qty), is_money_text(cost)],
                   long_from_text(qty))


def reorder_reason(value: Column) -> Column:
    """Why a reorder value fails to decode (first reason that applies), else null."""
    parts = fields(value)
    item, qty = field(parts, 0), field(parts, 1)
    return _reason(value, 2, [item, qty], [is_long_text(qty)], None)


# Whole-record shapes of well-formed records: the fields that must be
# integers or unsigned numbers, and non-empty text without `$` elsewhere.
# A record of that shape is valid when its numbers also fit their types
# (and, for purchases and shipments, the quantity is above zero); this is
# the same test as a null reason below, made with one regular expression
# and one split per record instead of one per field.
_INT = "-?[0-9]+"
_NUM = "[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?"
_TEXT = "[^$]+"
PURCHASE_SHAPE = f"^{_INT}[$]{_NUM}[$]{_INT}[$]{_TEXT}\\z"
SHIPMENT_SHAPE = f"^{_TEXT}[$]{_INT}[$]{_NUM}\\z"
REORDER_SHAPE = f"^{_TEXT}[$]{_INT}\\z"


def _shaped(messages: DataFrame, shape: str) -> DataFrame:
    """Records whose value has the given shape, with the value split once into `_p`."""
    return (messages.where(F.col("value").rlike(shape))
            .select("seq", "ts", fields(F.col("value")).alias("_p")))


def decode_purchases(messages: DataFrame) -> DataFrame:
    """Purchase records -> seq, ts, item_id, offered_price, qty, customer."""
    p = F.col("_p")
    typed = _shaped(messages, PURCHASE_SHAPE).select(
        "seq", "ts",
        field(p, 0).try_cast("bigint").alias("item_id"),
        field(p, 1).try_cast(MONEY).alias("offered_price"),
        field(p, 2).try_cast("bigint").alias("qty"),
        field(p, 3).alias("customer"))
    return typed.where(F.col("item_id").isNotNull() & F.col("offered_price").isNotNull() & (F.col("qty") > 0))


def decode_shipments(messages: DataFrame) -> DataFrame:
    """Shipment records -> seq, ts, item, qty, unit_cost."""
    p = F.col("_p")
    typed = _shaped(messages, SHIPMENT_SHAPE).select(
        "seq", "ts",
        field(p, 0).alias("item"),
        field(p, 1).try_cast("bigint").alias("qty"),
        field(p, 2).try_cast(MONEY).alias("unit_cost"))
    return typed.where(F.col("unit_cost").isNotNull() & (F.col("qty") > 0))


def decode_reorders(messages: DataFrame) -> DataFrame:
    """Owner reorder records -> seq, ts, item, qty, reason (null: the owner's own)."""
    p = F.col("_p")
    typed = _shaped(messages, REORDER_SHAPE).select(
        "seq", "ts",
        field(p, 0).alias("item"),
        field(p, 1).try_cast("bigint").alias("qty"),
        F.lit(None).cast("string").alias("reason"))
    return typed.where(F.col("qty").isNotNull())


def decode_sale_feeds(messages: DataFrame) -> DataFrame:
    """The three sale feeds -> seq, ts, feed, item, unit_price, amount.

    ``my-reply-topic``: the key is the item.  ``max-topic``: the key is
    ``item$unit_price``.  ``profit-topic``: the key is the amount and the
    value the item.  Records with a missing, empty or non-numeric needed
    field, and records of other topics, are left out.
    """
    topic, key, value = F.col("topic"), F.col("key"), F.col("value")
    key_parts = fields(key)
    price_item, price_text = field(key_parts, 0), field(key_parts, 1)
    item = (F.when(topic == SALE_COUNT_TOPIC, key)
            .when(topic == SALE_PRICE_TOPIC, price_item)
            .when(topic == SALE_AMOUNT_TOPIC, value))
    usable = (F.when(topic == SALE_COUNT_TOPIC, key.isNotNull() & (key != ""))
              .when(topic == SALE_PRICE_TOPIC,
                    key.isNotNull() & (F.size(key_parts) == 2) & (price_item != "") & is_money_text(price_text))
              .when(topic == SALE_AMOUNT_TOPIC,
                    value.isNotNull() & (value != "") & key.isNotNull() & is_money_text(key))
              .otherwise(F.lit(False)))
    return (messages
            .where(topic.isin(SALE_COUNT_TOPIC, SALE_PRICE_TOPIC, SALE_AMOUNT_TOPIC))
            .where(F.coalesce(usable, F.lit(False)))
            .select("seq", "ts", topic.alias("feed"), item.alias("item"),
                    F.when(topic == SALE_PRICE_TOPIC, money_from_text(price_text)).alias("unit_price"),
                    F.when(topic == SALE_AMOUNT_TOPIC, money_from_text(key)).alias("amount")))


def _well_formed(topic: Column, value: Column) -> Column:
    """The decoders' validity test as one expression (the shape, then the numbers)."""
    parts = fields(value)

    def fits(i, to):
        return field(parts, i).try_cast(to).isNotNull()

    def positive(i):
        return field(parts, i).try_cast("bigint") > 0

    return (F.when(topic == PURCHASES_TOPIC,
                   value.rlike(PURCHASE_SHAPE) & fits(0, "bigint") & fits(1, MONEY) & positive(2))
            .when(topic == SHIPMENTS_TOPIC, value.rlike(SHIPMENT_SHAPE) & positive(1) & fits(2, MONEY))
            .when(topic == REORDER_TOPIC, value.rlike(REORDER_SHAPE) & fits(1, "bigint")))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Purchase, shipment and reorder records that fail to decode, with a reason.

    Most records are well formed; the one-pass validity test sets those
    aside first, and the field-by-field reason is worked out only for the
    rest.
    """
    value, topic = F.col("value"), F.col("topic")
    reason = (F.when(topic == PURCHASES_TOPIC, purchase_reason(value))
              .when(topic == SHIPMENTS_TOPIC, shipment_reason(value))
              .when(topic == REORDER_TOPIC, reorder_reason(value)))
    return (messages.where(topic.isin(PURCHASES_TOPIC, SHIPMENTS_TOPIC, REORDER_TOPIC))
            .where(~F.coalesce(_well_formed(topic, value), F.lit(False)))
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*MESSAGE_COLUMNS, "reason"))


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases as purchase-topic records: key `purchases`, value `item_id$offered_price$qty$customer`."""
    value = F.concat_ws("$", F.col("item_id").cast("string"), money_text(F.col("offered_price")),
                        F.col("qty").cast("string"), F.col("customer"))
    return purchases.select("seq", "ts", F.lit(PURCHASES_TOPIC).alias("topic"),
                            F.lit("purchases").alias("key"), value.alias("value"))


def encode_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments as shipment-topic records: key and value `item$qty$unit_cost`."""
    value = F.concat_ws("$", F.col("item"), F.col("qty").cast("string"), money_text(F.col("unit_cost")))
    return shipments.select("seq", "ts", F.lit(SHIPMENTS_TOPIC).alias("topic"),
                            value.alias("key"), value.alias("value"))


def encode_reorders(reorders: DataFrame) -> DataFrame:
    """Reorders as reorder-topic records: key and value `item$qty`."""
    value = F.concat_ws("$", F.col("item"), F.col("qty").cast("string"))
    return reorders.select("seq", "ts", F.lit(REORDER_TOPIC).alias("topic"),
                           value.alias("key"), value.alias("value"))


def encode_messages(purchases: DataFrame | None = None, shipments: DataFrame | None = None,
                    reorders: DataFrame | None = None) -> DataFrame:
    """Typed purchases, shipments and reorders back to topic records.

    Decoded rows never hold nulls in their fields, so ``concat_ws`` (which
    skips nulls) writes exactly one text per field.
    """
    parts = []
    if purchases is not None:
        parts.append(encode_purchases(purchases))
    if shipments is not None:
        parts.append(encode_shipments(shipments))
    if reorders is not None:
        parts.append(encode_reorders(reorders))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
