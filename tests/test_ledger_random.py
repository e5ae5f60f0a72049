"""The Spark ledger against a plain Python ledger on random small shops.

The scenarios are generated for the test: a few items (some in the opening
item table, some created by shipments), purchases of known and unknown ids,
redelivered copies and shared timestamps.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.plans import ledger as L
from tests.conftest import rows, write_tables

NAMES = ["prod A", "prod B", "prod C", "água"]


def plain_ledger(items, purchases, shipments):
    """Brute force: resolve names, sort all events, apply the rules one by one with list queues."""
    ids = {}
    for item_id, name, *_ in sorted(items):
        ids.setdefault(name, item_id)
    next_id = max([i[0] for i in items], default=0)
    for seq, sec, name, qty, cost in sorted(shipments, key=lambda s: (s[1], s[0])):
        if name not in ids:
            next_id += 1
            ids[name] = next_id
    state = {i[0]: dict(name=i[1], price=Decimal(str(i[2])).quantize(Decimal("0.0001")), stock=i[3],
                        initial=i[4], queue=[]) for i in items}
    events = [(sec, seq, "p", item_id, qty, Decimal(price)) for seq, sec, item_id, price, qty in purchases]
    events += [(sec, seq, "s", ids[name], qty, Decimal(str(cost))) for seq, sec, name, qty, cost in shipments]
    out, seen = [], set()
    for sec, seq, kind, item_id, qty, money in sorted(events, key=lambda e: (e[0], e[1])):
        if seq in seen:
            continue
        seen.add(seq)
        s = state.get(item_id)
        if kind == "p":
            if s is None:
                out.append((seq, 0, item_id, "unknown", None, None))
            elif abs(s["price"] - money) > Decimal("0.10"):
                out.append((seq, 0, item_id, "rejected", s["stock"], None))
            elif qty > s["stock"]:
                s["queue"].append((seq, qty))
                out.append((seq, 0, item_id, "backordered", s["stock"], s["initial"] - (qty - s["stock"])))
            else:
                s["stock"] -= qty
                low = s["initial"] and s["stock"] / s["initial"] < 0.25
                out.append((seq, 0, item_id, "accepted", s["stock"], s["initial"] - s["stock"] if low else None))
        else:
            price = (money * Decimal("1.30")).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
            if s is None:
                state[item_id] = dict(name=None, price=price, stock=qty, initial=qty, queue=[])
                out.append((seq, 0, item_id, "created", qty, None))
                continue
            s["stock"] += qty
            s["price"] = price
            out.append((seq, 0, item_id, "restocked", s["stock"], None))
            waiting, step = [], 0
            for order_seq, oqty in s["queue"]:
                if oqty <= s["stock"]:
                    s["stock"] -= oqty
                    step += 1
                    out.append((seq, step, item_id, "released", s["stock"], None))
                else:
                    waiting.append((order_seq, oqty))
            s["queue"] = waiting
    return sorted(out)


opening = st.lists(st.tuples(st.integers(1, 6), st.sampled_from(NAMES), st.sampled_from([1.0, 2.5, 13.0]),
                             st.integers(0, 8), st.integers(1, 10)), max_size=3, unique_by=lambda t: t[0])
purchase = st.tuples(st.integers(0, 30), st.integers(1, 9), st.sampled_from(["1.0", "1.3", "2.5", "3.25", "13.0"]),
                     st.integers(1, 6))
shipment = st.tuples(st.integers(0, 30), st.sampled_from(NAMES), st.integers(1, 9), st.sampled_from([1, 2.5, 10]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=opening, purchases=st.lists(purchase, max_size=14), shipments=st.lists(shipment, max_size=6),
       copies=st.integers(0, 2))
def test_spark_ledger_matches_a_plain_ledger(spark, tmp_path_factory, items, purchases, shipments, copies):
    p = [(100 + i, sec, item_id, price, qty) for i, (sec, item_id, price, qty) in enumerate(purchases)]
    s = [(200 + i, sec, name, qty, cost) for i, (sec, name, qty, cost) in enumerate(shipments)]
    p_rows = [(seq, sec, f"{item_id}${price}${qty}$c{seq % 3}") for seq, sec, item_id, price, qty in p]
    s_rows = [(seq, sec, f"{name}${qty}${cost}") for seq, sec, name, qty, cost in s]
    p_rows += p_rows[:copies]  # redelivered copies
    s_rows += s_rows[:copies]
    folder = write_tables(str(tmp_path_factory.mktemp("shop")), purchases=p_rows, shipments=s_rows, items=items)
    got = rows(L.inventory_ledger(spark, folder), "seq", "step", "item_id", "outcome", "stock_after", "reorder_qty")
    assert got == plain_ledger(items, p, s)
