"""A ledger that stays stored and is brought up to date with each delivery of records.

A delivery touches some items.  For each of them the ledger is folded again from just before its earliest new
record: the stored rows up to there give the item's stock, price and waiting purchases at that moment, so older
history isn't folded and other items aren't read.  The new rows are stored beside the old ones, together with the
place from which they replace them.

Events and ledger rows are kept in folders by bucket of the item id, so that a delivery opens only the buckets of the
items that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import ledger as led
from shopflow.operators.ledger_rules import OPENING, WAITING
from shopflow.schemas import LEDGER, LEDGER_COLUMNS
from shopflow.sources.sinks import complete_parts, read_latest_version, save_table, write_versioned

BUCKETS = 64
_EVENTS = ("item_id long, phase int, seq long, ts_us long, kind int, item string, qty long, price_u long, stock long, "
           "stock_initial long, customer string, batch int, bucket int")


def _bucket(item_id: Column) -> Column:
    return F.pmod(F.xxhash64(item_id), F.lit(BUCKETS)).cast("int")


def _write(rows: DataFrame, location: str, batch: int) -> None:
    """Store rows as one batch; a repeated run replaces it."""
    (rows.withColumn("bucket", _bucket(F.col("item_id"))).repartition("bucket", "item_id")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{location}/batch={batch}"))


def _read(spark: SparkSession, location: str, schema: str, batches: int, buckets: list[int] | None) -> DataFrame:
    """The stored rows of the first batches, of some buckets only if given."""
    rows = spark.read.schema(schema).parquet(location).where(F.col("batch") < batches)
    return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))


def _place(ts: Column, seq: Column) -> Column:
    return F.struct(ts.alias("ts_us"), seq.alias("seq"))


def _current(spark: SparkSession, folder: str, batches: int, buckets: list[int] | None = None) -> DataFrame:
    """Ledger rows of the first batches that no later one of them replaced."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER) + ", batch int, bucket int"
    if not batches:
        return spark.createDataFrame([], schema)
    rows = _read(spark, f"{folder}/ledger", schema, batches, buckets)
    cuts = spark.read.schema("item_id long, place struct<ts_us: long, seq: long>, batch int").parquet(f"{folder}/cuts").where(
        F.col("batch").between(1, batches - 1)).alias("c")
    replaced = ((F.col("r.item_id") == F.col("c.item_id")) & (F.col("c.batch") > F.col("r.batch"))
                & (_place(F.unix_micros("r.ts"), F.col("r.seq")) >= F.col("c.place")))
    return rows.alias("r").join(cuts, replaced, "left_anti")


def read_ledger(spark: SparkSession, folder: str, batches: int | None = None) -> DataFrame:
    """The ledger as it stands after all deliveries, or after the first few."""
    done = len(complete_parts(spark, f"{folder}/ledger", "batch"))
    return _current(spark, folder, done if batches is None else min(batches, done)).select(*LEDGER_COLUMNS)


def _state_before(history: DataFrame, items: DataFrame, cuts: DataFrame) -> DataFrame:
    """Per touched item its state just before its cut, as fold rows: the item itself and each waiting purchase."""
    before = history.join(cuts, "item_id").where(_place(F.unix_micros("ts"), F.col("seq")) < F.col("place"))
    last = before.where("outcome != 'unknown'").groupBy("item_id").agg(F.max_by(
        F.struct("item", F.col("unit_price").alias("price"), F.col("stock_after").alias("stock"), "stock_initial"),
        F.struct("ts", "seq", "step")).alias("last"))
    opening = items.join(cuts, "item_id", "left_semi").select(
        "item_id", F.struct("item", "price", "stock", "stock_initial").alias("opening"))
    state = opening.join(last, "item_id", "full").select("item_id", F.coalesce("last", "opening").alias("s")).select(
        "item_id", "s.*")
    released = before.where("outcome = 'released'").select("order_seq")
    waiting = before.where("outcome = 'backordered'").join(released, "order_seq", "left_anti").select(
        "item_id", F.lit(0).alias("phase"), "seq", F.unix_micros("ts").alias("ts_us"), F.lit(WAITING).alias("kind"), "qty", "customer")
    return state.select("item_id", F.lit(0).alias("phase"), F.lit(OPENING).alias("kind"), "item",
                        led.to_units(F.col("price")).alias("price_u"), "stock", "stock_initial").unionByName(
        waiting, allowMissingColumns=True)


def update_ledger(folder: str, purchases: DataFrame, shipments: DataFrame, items: DataFrame) -> None:
    """Bring the ledger stored in `folder` up to date with newly delivered purchases and shipments.

    Records may be late, and may repeat records delivered before.  `items` is the item table from before the first
    delivery.  Names that get an id keep it (`item_keys`).  The folder belongs to this ledger; a delivery that
    failed is given again and replaces what it left.
    """
    spark = items.sparkSession
    batch = len(complete_parts(spark, f"{folder}/ledger", "batch"))
    saved = read_latest_version(spark, f"{folder}/item_keys")
    named = cat.register_items(shipments, items, saved=saved)
    if saved is not None:
        # An item opens with its earliest shipment of all deliveries.
        named = named.unionByName(saved).groupBy("item").agg(
            F.min_by(F.struct(*named.columns), F.struct("first_ts", "first_seq")).alias("first")).select("first.*")
    write_versioned(named, f"{folder}/item_keys")
    registered = read_latest_version(spark, f"{folder}/item_keys")
    events = led.shop_events(purchases, cat.shipment_item_lookup(shipments, items, registered))
    _write(led.fold_input(events, None), f"{folder}/events", batch)
    fresh = _read(spark, f"{folder}/events", _EVENTS, batch + 1, None).where(F.col("batch") == batch)
    cuts = save_table(fresh.groupBy("item_id").agg(F.min(_place(F.col("ts_us"), F.col("seq"))).alias("place")),
                      f"{folder}/cuts/batch={batch}").select("item_id", "place")
    buckets = [row.bucket for row in fresh.select("bucket").distinct().collect()]
    again = (_read(spark, f"{folder}/events", _EVENTS, batch + 1, buckets).join(cuts, "item_id")
             .where(_place(F.col("ts_us"), F.col("seq")) >= F.col("place")).drop("place", "batch", "bucket"))
    state = _state_before(_current(spark, folder, batch, buckets), items, cuts)
    _write(led.run_ledger(again.unionByName(state, allowMissingColumns=True)), f"{folder}/ledger", batch)


def purchase_results(ledger: DataFrame) -> DataFrame:
    """One row per purchase with what became of it and the price it sold at; one never released is `waiting`."""
    released = ledger.where("outcome = 'released'").select("order_seq", F.struct("unit_price").alias("release"))
    outcome = F.when(F.col("outcome") != "backordered", F.col("outcome")).when(F.col("release").isNull(), "waiting").otherwise("released")
    price = F.when(F.col("outcome") == "accepted", F.col("unit_price")).otherwise(F.col("release.unit_price"))
    return (ledger.where("order_seq is not null and outcome != 'released'").join(released, "order_seq", "left")
            .select("order_seq", "ts", "item_id", "customer", "qty", outcome.alias("outcome"), price.alias("price")))


def ledger_corrections(old: DataFrame, new: DataFrame, late: DataFrame) -> DataFrame:
    """The purchases that the ledger `new` treats otherwise than `old` did, and those in `late` (`seq`), which came since."""
    before = purchase_results(old).select("order_seq", F.col("outcome").alias("old_outcome"), F.col("price").alias("old_price"))
    both = purchase_results(new).join(before, "order_seq", "left").join(
        late.select(F.col("seq").alias("order_seq"), F.lit(True).alias("late")), "order_seq", "left")
    none = F.lit(0)
    return (both.where("late or not (outcome <=> old_outcome and price <=> old_price)").select(
        "order_seq", "ts", "item_id", "customer", "qty", F.coalesce("late", F.lit(False)).alias("late"), "old_outcome",
        F.col("outcome").alias("new_outcome"), "old_price", F.col("price").alias("new_price"),
        (F.col("qty") * (F.coalesce("price", none) - F.coalesce("old_price", none))).cast("decimal(38,4)").alias("amount_change")))
