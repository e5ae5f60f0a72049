"""Savings at the lowest quote in force against a plain search, over made-up quotes."""

from __future__ import annotations

import random
from decimal import Decimal

from shopflow.operators.quote_savings import quote_savings, quotes_in_force
from tests.conftest import at


def test_savings_equal_a_search_of_all_quotes(spark):
    pick = random.Random(6)
    quotes = [(n, pick.choice(["S1", "S2", "s2", "S3"]), pick.choice(["cup", "cup", "pan"]),
               pick.choice([None, -1.0, 2.0, 2.5, 3.00005, 4.0]), at(pick.randint(0, 40) * 1800)) for n in range(250)]
    orders = [(n, at(pick.randint(-4, 50) * 1800), pick.choice(["cup", "pan", "jar", None]), pick.randint(-1, 9), "owner")
              for n in range(200)]
    want = {}
    for seq, ts, item, qty, _ in orders:
        known = {}
        for quote_id, supplier, name, cost, quoted in sorted(quotes, key=lambda q: (q[4], q[0])):
            if name == item and cost and cost > 0 and quoted <= ts:
                known[supplier] = (-Decimal(str(cost)).quantize(Decimal("0.0001"), "ROUND_HALF_UP"), quoted, quote_id, supplier)
        if qty > 0 and known:
            best, used = max(known.values()), max(known.values(), key=lambda q: q[1:3])
            want[seq] = (-used[0], *used[2:], len(known), -best[0], *best[2:], qty * (best[0] - used[0]))
    in_force = quotes_in_force(spark.createDataFrame(
        quotes, "quote_id long, supplier string, item string, unit_cost double, quoted_at timestamp"))
    got = quote_savings(spark.createDataFrame(orders, "seq long, ts timestamp, item string, qty long, reason string"), in_force)
    assert {r.seq: tuple(r)[4:] for r in got.collect()} == want
    assert len({w[-1] > 0 for w in want.values()}) == 2
