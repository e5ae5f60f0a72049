"""The ledger rules with the fast waiting queue agree with a plain list scan.

The event sequences are generated for the test.
"""

from __future__ import annotations

import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.operators.ledger_rules import ItemState, Rules, WaitQueue


def plain_release(queue, stock):
    """Brute force: scan the whole queue in arrival order, release what fits."""
    released, waiting = [], []
    for row in queue:
        if row[2] <= stock:
            stock -= row[2]
            released.append(row)
        else:
            waiting.append(row)
    return released, waiting


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.tuples(st.just("wait"), st.integers(1, 30)),
                          st.tuples(st.just("restock"), st.integers(0, 60))), max_size=120))
def test_release_order_matches_a_plain_scan(ops):
    fast, plain, stock = WaitQueue(), [], 0
    for n, (op, value) in enumerate(ops):
        if op == "wait":
            row = (n, n, value, f"c{n}")
            fast.append(row)
            plain.append(row)
        else:
            stock += value
            want, plain = plain_release(plain, stock)
            got = []
            for row in fast.release_fitting(stock):
                stock -= row[2]
                got.append(row)
            assert got == want
            assert list(fast) == plain and len(fast) == len(plain)


def test_a_waiting_purchase_takes_little_memory():
    n = 200_000
    tracemalloc.start()
    try:
        queue = WaitQueue()
        for i in range(n):
            queue.append((2**56 + i, 2**50 + i, 1 + i % 9, "c"))
        assert tracemalloc.get_traced_memory()[0] < 80 * n
    finally:
        tracemalloc.stop()


def test_a_huge_stock_releases_each_purchase_once():
    queue = WaitQueue([(1, None, 2**63 - 1, "a"), (2, 5, 3, None)])
    assert list(queue.release_fitting(2**70)) == [(1, None, 2**63 - 1, "a"), (2, 5, 3, None)]
    assert not queue and list(queue.release_fitting(2**70)) == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["purchase", "shipment"]), st.integers(1, 25),
                          st.sampled_from([1300, 1250, 1350, 1500])), max_size=80))
def test_stock_never_negative_and_units_balance(events):
    rules, state, rows = Rules(), ItemState(), []

    def emit(*row):
        rows.append(row)

    for seq, (kind, qty, price) in enumerate(events):
        if kind == "purchase":
            rules.purchase(state, seq, seq, qty, price, "c", emit)
        else:
            rules.shipment(state, seq, seq, "prod A", qty, price, emit)
    stocks = [r[9] for r in rows if r[9] is not None]
    assert all(s >= 0 for s in stocks)
    shipped = sum(r[7] for r in rows if r[5] in ("created", "restocked"))
    sold = sum(r[7] for r in rows if r[5] in ("accepted", "released"))
    assert shipped - sold == (state.stock or 0)
    # Each purchase has one first outcome and at most one release.
    firsts = [r[0] for r in rows if r[1] == 0 and r[5] not in ("created", "restocked")]
    assert len(firsts) == len(set(firsts))
    released = [r[3] for r in rows if r[5] == "released"]
    assert len(released) == len(set(released))
