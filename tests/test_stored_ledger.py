"""A stored ledger brought up to date by deliveries against one fold of all records. The shop is made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopflow.operators import catalog, stored_ledger
from shopflow.plans import inputs, ledger
from shopflow.sources.sinks import read_latest_version
from tests.conftest import write_tables

COLUMNS = ["seq", "step", "ts", "order_seq", "item", "outcome", "customer", "qty", "unit_price", "stock_after", "reorder_qty"]


def test_deliveries_equal_one_fold_and_leave_other_items_alone(spark, tmp_path):
    pick = random.Random(21)
    purchases = [(5000 + n, pick.randint(0, 9000), f"{pick.randint(1, 9)}$13.0${pick.randint(1, 20)}$c{n % 7}") for n in range(900)]
    shipments = [(100 + n, pick.randint(0, 9000), f"item {pick.randint(1, 12)}${pick.randint(1, 60)}$10") for n in range(250)]
    folder = write_tables(str(tmp_path), purchases=purchases, shipments=shipments,
                          items=[(i, f"item {i}", 13.0, 9 if i > 1 else None, 20) for i in range(1, 9)])
    items, sold, sent = (f(spark, folder) for f in (inputs.items, inputs.purchases, inputs.shipments))
    run = f"{folder}/run"
    # The second delivery comes in any order, and repeats some records of the first.
    part = F.pmod(F.xxhash64("seq"), F.lit(10))
    for wanted in (part < 7, part.between(6, 8), (part == 9) & (F.col("seq") % 2 == 0), part == 9):
        stored_ledger.update_ledger(run, sold.where(wanted), sent.where(wanted), items)
    want = ledger.inventory_ledger(spark, folder).select(COLUMNS).collect()
    assert sorted(map(str, stored_ledger.read_ledger(spark, run).select(COLUMNS).collect())) == sorted(map(str, want))
    opened = [catalog.register_items(sent, items), read_latest_version(spark, f"{run}/item_keys")]
    assert len({str(sorted(map(str, t.select("item", "first_seq", "stock_initial").collect()))) for t in opened}) == 1

    one = sold.where("item_id = 3").orderBy(F.desc("ts")).limit(1).withColumns(
        {"seq": F.lit(9999).cast("long"), "ts": F.col("ts") + F.expr("interval 1 hour")})
    stored_ledger.update_ledger(run, one, sent.limit(0), items)
    added = spark.read.parquet(f"{run}/ledger/batch=4")
    assert [r.seq for r in added.collect()] == [9999]


def test_corrections_list_what_late_records_change(spark, tables):
    day = 86_400
    folder = tables(items=[(1, "cup", 13.0, 5, 5), (2, "pan", 13.0, 5, 5)], shipments=[(10, 0, "pan$1$10")], purchases=[
        (1, 10, "1$13.0$3$a"), (2, 3 * day, "1$13.0$2$b"), (3, 20, "1$13.0$2$c"), (4, 2 * day, "x"), (5, 2 * day + 1, "2$13.0$1$d")])
    rows = ledger.ledger_corrections(spark, folder).orderBy("order_seq").collect()
    assert [(r.order_seq, r.late, r.old_outcome, r.new_outcome, r.amount_change) for r in rows] == [
        (2, False, "accepted", "waiting", -26), (3, True, None, "accepted", 26)]
    in_time = tables(items=[(1, "cup", 13.0, 5, 5)], purchases=[(1, 10, "1$13.0$3$a"), (2, day, "1$13.0$2$b")])
    assert ledger.ledger_corrections(spark, in_time).isEmpty()
