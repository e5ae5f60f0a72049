"""Settled reorders and best prices against plain loops over made-up records."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

from shopflow.operators.best_price import best_price
from shopflow.operators.order_book import order_book
from tests.conftest import at

ORDER = "seq long, ts timestamp, item string, qty long, reason string"


def test_reorders_are_filled_like_a_plain_queue(spark):
    pick, orders, shipments = random.Random(4), [], []
    for n in range(900):
        item, second = pick.choice(["cup", "cup", "pan", "jar", None]), n * 300 + pick.choice([0, 300])
        if pick.random() < 0.6:
            orders.append((n, at(second), item, pick.choice([-2, 0, 1, 5, 9, 30]), "owner"))
        elif item:
            shipments.append((n, at(second), item, pick.choice([1, 4, 9, 25, 40])))
    orders += [orders[3]] * 2 + [(901, at(7), "never shipped", 4, "owner")]
    want, queues = [], defaultdict(list)
    for seq, ts, item, qty, kind in sorted(
            [(*o[:4], 1) for o in orders] + [(*s, 0) for s in shipments], key=lambda r: (r[1], r[0], r[4])):
        if kind and qty > 0:
            want.append([seq, item, qty, 0, 0, None, None])
            queues[item].append(want[-1])
        while not kind and qty and queues[item]:
            oldest = queues[item][0]
            taken = min(qty, oldest[2] - oldest[3])
            qty, oldest[3], oldest[4], oldest[5] = qty - taken, oldest[3] + taken, oldest[4] + 1, oldest[5] or ts
            if oldest[2] == oldest[3]:
                oldest[6] = ts
                queues[item].pop(0)
    got = order_book(spark.createDataFrame(orders, ORDER),
                     spark.createDataFrame(shipments, "seq long, ts timestamp, item string, qty long")).selectExpr(
        "seq", "item", "qty", "filled", "n_shipments", "unix_seconds(first_ts) first", "unix_seconds(done_ts) done",
        "open_qty").collect()
    assert all(r.open_qty == r.qty - r.filled for r in got)
    seconds = [(*w[:5], *(t and int(t.timestamp()) for t in w[5:])) for w in want]
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted(seconds, key=str)
    assert {w[4] for w in want} >= {0, 1, 2} and any(0 < w[3] < w[2] for w in want)


def test_no_reorders_give_an_empty_order_book(spark):
    assert order_book(spark.createDataFrame([], ORDER), spark.createDataFrame([], ORDER)).isEmpty()


def test_best_price_accepts_as_many_units_as_any(spark):
    pick = random.Random(9)
    offers = [(pick.choice([1, 1, 2, 3, 9]), Decimal(pick.choice([99_9000, 5_0000, 12_3400]) + pick.randint(-12, 12) * 250)
               / 10_000, pick.randint(1, 6)) for _ in range(400)]
    items = [(1, "cup", Decimal("5.0250")), (2, "pan", None), (3, "jar", Decimal("99.9")), (4, "lid", Decimal(3))]
    rows = best_price(spark.createDataFrame(offers, "item_id long, offered_price decimal(18,4), qty long"),
                      spark.createDataFrame(items, "item_id long, item string, price decimal(18,4)")).collect()
    assert sorted(r.item_id for r in rows) == [1, 2, 3]
    prices, limit = {i: p for i, _, p in items}, Decimal("0.1")
    for row in rows:
        own = [(p, q) for i, p, q in offers if i == row.item_id]
        units = {c: sum(q for p, q in own if abs(p - c) <= limit) for c in {p + limit for p, _ in own}}
        best = max(units, key=lambda c: (units[c], c))
        listed = prices[row.item_id]
        assert (row.best_price, row.best_units, row.n_offers, row.units_asked) == (
            best, units[best], len(own), sum(q for _, q in own))
        assert row.units_at_price == (0 if listed is None else sum(q for p, q in own if abs(p - listed) <= limit))
