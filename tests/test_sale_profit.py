"""Profit per sale and overtaken purchases against plain queues and loops on random small shops."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shopflow.operators import ledger_views
from shopflow.operators.profit import sale_profit
from shopflow.plans import inputs, ledger
from tests.conftest import write_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A made-up shop over some days, with large and small orders, a new item and items of unknown price or stock."""
    pick = random.Random(12)
    purchases, shipments = [], []
    for n in range(1500):
        second = n * 137 + pick.randint(0, 200)
        if pick.random() < 0.25:
            shipments.append((10_000 + n, second, f"{pick.choice(['cup', 'pan', 'pot', 'lid', 'jar'])}${pick.randint(1, 40)}$10"
                              if pick.random() < 0.7 else f"cup${pick.randint(1, 9)}$10.01"))
        else:
            purchases.append((50_000 + n, second, f"{pick.choice([1, 1, 1, 2, 3, 4, 5])}$13.0${pick.randint(1, 25)}$c"))
    folder = write_tables(str(tmp_path_factory.mktemp("shop")), purchases=purchases, shipments=shipments, items=[
        (1, "cup", 13.0, 30, 30), (2, "pan", None, 12, 12), (3, "lid", 13.0, None, 5), (4, "jar", 13.0, 0, 9)])
    items, _, stored = ledger.ledger_inputs(spark, folder)
    rows = sorted(stored.collect(), key=lambda r: (r.ts, r.seq, r.step))
    return items, inputs.shipments(spark, folder), stored, rows


def test_profit_equals_a_plain_queue_of_units(shop):
    items, shipments, stored, rows = shop
    paid = {r.seq: r.unit_cost for r in shipments.collect()}
    units, unusable = defaultdict(list), set()
    for r in items.collect():
        if r.stock is None:
            unusable.add(r.item_id)
        else:
            cost = None if r.price is None else (r.price / Decimal("1.3")).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            units[r.item_id] += [cost] * r.stock
    want = {}
    for r in rows:
        if r.outcome in ("created", "restocked"):
            units[r.item_id] += [paid[r.seq]] * r.qty
    for r in rows:
        if r.outcome in ("accepted", "released"):
            taken = [None] if r.item_id in unusable else units[r.item_id][:r.qty]
            units[r.item_id] = units[r.item_id][r.qty:]
            cost = None if None in taken else sum(taken)
            amount = None if r.unit_price is None else r.unit_price * r.qty
            want[r.seq, r.step] = (r.order_seq, amount, cost, None if cost is None or amount is None else amount - cost)
    got = {(r.seq, r.step): (r.order_seq, r.amount, r.cost, r.profit) for r in sale_profit(stored, shipments, items).collect()}
    assert got == want and len({v[2] is None for v in want.values()}) == 2


def test_overtaken_purchases_equal_a_double_loop(shop):
    _, _, stored, rows = shop
    released = {r.order_seq: (r.ts, r.seq) for r in rows if r.outcome == "released"}
    waiting = defaultdict(list)
    for r in rows:
        if r.outcome == "backordered":
            waiting[r.item_id].append(r)
    want = {}
    for item_id, queue in waiting.items():
        overtaking, passed = {}, {}
        for n, late in enumerate(queue):
            by = released.get(late.seq)
            for early in queue[:n] if by else ():
                if early.seq not in released or released[early.seq] > by:
                    assert early.qty > late.qty
                    overtaking[late.seq] = by
                    passed[early.seq] = min(by, passed.get(early.seq, by))
        if n_released := sum(r.seq in released for r in queue):
            want[item_id] = (n_released, len(overtaking), len(set(overtaking.values())), len(passed),
                             sum(r.qty for r in queue if r.seq in passed), len(passed.keys() - released.keys()),
                             sum((released[s][0] - by[0]).total_seconds() for s, by in passed.items() if s in released))
    result = ledger_views.release_fairness(stored)
    got = {r.item_id: tuple(r)[2:] for r in result.collect()}
    assert got.keys() == want.keys() and sum(w[1] for w in want.values()) > 5
    for item_id, row in want.items():
        assert got[item_id] == pytest.approx(row)
