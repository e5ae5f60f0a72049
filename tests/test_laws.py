"""Jobs with no SQL statement, checked on real tables by their laws and by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators import ledger_views as views
from shopflow.plans import catalog as C
from shopflow.plans import inputs
from shopflow.plans import ledger as L
from shopflow.sources.topics import TOPIC_TABLES
from tests.conftest import rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return L.inventory_ledger(spark, folder)


def test_every_item_balances(spark, folder):
    recon = L.stock_reconciliation(spark, folder)
    assert recon.count() > 0
    assert recon.where(~F.coalesce(F.col("balanced"), F.lit(False))).count() == 0


def test_released_backorders_laws(ledger):
    released = views.released_backorders(ledger)
    assert released.count() == released.select("order_seq").distinct().count() > 0
    assert released.where(F.col("released_ts") < F.col("ordered_ts")).count() == 0
    # A purchase is never both released and still open.
    assert released.join(views.open_backorders(ledger), "order_seq", "left_semi").count() == 0


def test_sample_draws_laws(spark, folder):
    first = C.sample_in_stock_items(spark, folder, draws=500, seed=7)
    again = C.sample_in_stock_items(spark, folder, draws=500, seed=7)
    other = C.sample_in_stock_items(spark, folder, draws=500, seed=8)
    assert rows(first, "draw", "drawn_id", "item_id") == rows(again, "draw", "drawn_id", "item_id")
    assert rows(first, "draw", "drawn_id") != rows(other, "draw", "drawn_id")
    assert first.where(F.col("item_id").isNotNull() & (F.col("item_id") != F.col("drawn_id"))).count() == 0
    assert first.where(F.col("item_id").isNotNull() & ~(F.col("stock") > 0)).count() == 0
    max_id = inputs.items(spark, folder).agg(F.max("item_id")).first()[0]
    assert first.where((F.col("drawn_id") < 0) | (F.col("drawn_id") > max_id)).count() == 0


def test_backorder_matches_each_fit_alone(spark, folder, ledger):
    items = inputs.items(spark, folder)
    matches = cat.backorder_matches(views.open_backorders(ledger), items)
    joined = matches.join(items.select("item_id", "stock"), "item_id")
    assert joined.where(F.col("stock") < F.col("qty")).count() == 0
    brute = [(r["order_seq"],) for r in views.open_backorders(ledger).join(
        items.select("item_id", "stock"), "item_id").where(F.col("stock") >= F.col("qty")).collect()]
    assert rows(matches, "order_seq") == sorted(brute)


def test_price_at_purchase_matches_a_plain_search(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    events = C.shop_events(spark, folder).toPandas()
    catalog = {r["item_id"]: r["price"] for r in inputs.items(spark, folder).collect()}
    got = {r["seq"]: r["price"] for r in C.price_at_purchase(spark, folder).collect()}
    shipments = events[events["kind"] == "shipment"].sort_values(["ts", "seq"])
    for p in events[events["kind"] == "purchase"].itertuples():
        earlier = shipments[(shipments["item_id"] == p.item_id)
                            & ((shipments["ts"] < p.ts) | ((shipments["ts"] == p.ts) & (shipments["seq"] < p.seq)))]
        if len(earlier):
            want = (earlier.iloc[-1]["unit_cost"] * cat.MARKUP).quantize(cat.PRICE_TOLERANCE / 1000)
        else:
            want = catalog.get(p.item_id)
        assert got[p.seq] == want, p.seq


def test_first_reply_matches_a_plain_search(spark, ledger):
    replies = views.customer_replies(ledger)
    after = replies.agg(F.expr("percentile_approx(ts, 0.5)")).first()[0]
    got = {r["customer"]: (r["seq"], r["step"]) for r in views.first_reply(replies, F.lit(after)).collect()}
    want = {}
    for r in replies.where(F.col("ts") > F.lit(after)).collect():
        k = (r["ts"], r["seq"], r["step"])
        if r["customer"] not in want or k < want[r["customer"]][0]:
            want[r["customer"]] = (k, (r["seq"], r["step"]))
    assert got == {c: v for c, (_, v) in want.items()}


def test_record_ids_pack_topic_partition_and_offset(spark, folder):
    from shopflow.sources.topics import record_seq
    raw = inputs.messages(spark, folder, *TOPIC_TABLES)
    rebuilt = raw.where(record_seq(F.col("topic"), F.col("topic_partition"), F.col("topic_offset")) != F.col("seq"))
    assert raw.count() > 0 and rebuilt.count() == 0


def test_stockout_spans_match_a_plain_scan(spark, folder, ledger):
    items = inputs.items(spark, folder)
    spans = views.stockout_spans(ledger, items)
    got = sorted((r["item_id"], r["start_seq"], r["end_seq"]) for r in spans.where("start_seq IS NOT NULL").collect())
    rows_by_item = {}
    for r in ledger.where("outcome IN ('accepted', 'released', 'restocked')").collect():
        rows_by_item.setdefault(r["item_id"], []).append((r["ts"], r["seq"], r["step"], r["outcome"], r["stock_after"]))
    want = []
    for item_id, seq_rows in rows_by_item.items():
        seq_rows.sort()
        for i, (ts, seq, step, outcome, stock) in enumerate(seq_rows):
            if outcome != "restocked" and stock == 0:
                end = next((s for _, s, _, o, _ in seq_rows[i + 1:] if o == "restocked"), None)
                want.append((item_id, seq, end))
    assert len(got) > 0 and got == sorted(want)
    assert spans.where("zero_seconds < 0").count() == 0
    opening = rows(spans.where("start_seq IS NULL"), "item_id")
    assert opening == rows(items.where("stock = 0"), "item_id")


def test_reorder_fill_lag_matches_a_plain_scan(spark, folder):
    lags = L.reorder_fill_lag(spark, folder)
    got = sorted((r["seq"], r["reason"] or "", r["shipment_seq"]) for r in lags.collect())
    by_item = {}
    for r in inputs.shipments(spark, folder).collect():
        by_item.setdefault(r["item"], []).append((r["ts"], r["seq"]))
    for ships in by_item.values():
        ships.sort()
    want = []
    for r in L.all_reorders(spark, folder).collect():
        later = [s for t, s in by_item.get(r["item"], []) if (t, s) > (r["ts"], r["seq"])]
        want.append((r["seq"], r["reason"] or "", later[0] if later else None))
    assert len(got) > 0 and got == sorted(want, key=lambda w: (w[0], w[1], w[2] is None, w[2] or 0))
    assert lags.where("lag_seconds < 0").count() == 0


def test_encoded_records_decode_to_the_same_rows(spark, folder):
    from shopflow.operators import wire
    purchases, shipments, reorders = (inputs.purchases(spark, folder), inputs.shipments(spark, folder),
                                      inputs.owner_reorders(spark, folder))
    encoded = wire.encode_messages(purchases, shipments, reorders)
    again = encoded.select("seq", "topic", F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias(
        "topic_offset"), "ts", "key", "value")
    assert wire.malformed_messages(again).count() == 0
    for decode, original in ((wire.decode_purchases, purchases), (wire.decode_shipments, shipments),
                             (wire.decode_reorders, reorders)):
        cols = original.columns
        assert rows(decode(again), *cols) == rows(original, *cols)


def test_window_counts_add_up_to_all_time_counts(spark, folder):
    from shopflow.plans import reports as R
    per_window = R.sales_by_item_window(spark, folder).groupBy("item").agg(F.sum("n_sales").alias("n"))
    all_time = R.sales_by_item(spark, folder).select("item", F.col("n_sales").alias("n"))
    assert rows(per_window, "item", "n") == rows(all_time, "item", "n")


def test_report_4_over_all_reorders_adds_owner_and_automatic(spark, folder, ledger):
    from shopflow.operators import reports as rep
    every = L.avg_reorder_qty_all(spark, folder)
    owner = rep.avg_reorder_qty(inputs.owner_reorders(spark, folder))
    automatic = rep.avg_reorder_qty(views.ledger_reorders(ledger))
    both = owner.unionByName(automatic).groupBy("item").agg(F.sum("n_reorders").alias("n"),
                                                            F.sum("total_qty").alias("t"))
    assert rows(every, "item", "n_reorders", "total_qty") == rows(both, "item", "n", "t")
    assert every.where(F.expr("avg_qty != total_qty div n_reorders")).count() == 0
