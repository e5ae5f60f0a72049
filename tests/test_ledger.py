"""The inventory ledger on the golden scenario and on edge cases."""

from decimal import Decimal

from shopflow.plans import ledger as L
from tests.conftest import GOLDEN, rows

D = Decimal


def test_golden_ledger(spark, tables):
    folder = tables(**GOLDEN)
    got = rows(L.inventory_ledger(spark, folder), "seq", "step", "item_id", "outcome", "unit_price",
               "stock_after", "reorder_qty", "order_seq")
    assert got == [
        (101, 0, 1, "created", D("13.0000"), 20, None, None),
        (102, 0, 2, "created", D("3.2500"), 8, None, None),
        (103, 0, 1, "accepted", D("13.0000"), 15, None, 103),
        (104, 0, 1, "rejected", D("13.0000"), 15, None, 104),
        (105, 0, 9, "unknown", None, None, None, 105),
        (106, 0, 1, "accepted", D("13.0000"), 5, None, 106),
        (107, 0, 2, "accepted", D("3.2500"), 1, 7, 107),
        (108, 0, 1, "accepted", D("13.0000"), 4, 16, 108),
        (109, 0, 1, "backordered", D("13.0000"), 4, 18, 109),
        (110, 0, 2, "backordered", D("3.2500"), 1, -4, 110),
        (111, 0, 1, "restocked", D("15.6000"), 20, None, None),
        (111, 1, 1, "released", D("15.6000"), 14, None, 109),
        (112, 0, 2, "restocked", D("2.6000"), 8, None, None),
        (113, 0, 2, "accepted", D("2.6000"), 0, 8, 113),
    ]


def test_a_batch_of_the_ledger_is_cut_down_to_the_last_row_of_each_item():
    import pyarrow as pa

    from shopflow.operators.ledger_views import _last_of_each_item
    made = [(1, 5, 9, 0), (2, 1, 1, 0), (1, 5, 9, 2), (None, 3, 3, 0), (1, 5, 9, 1), (2, 1, 2, 0), (None, 2, 8, 0), (1, 4, 99, 7)]
    batch = pa.RecordBatch.from_pylist([dict(zip(("item_id", "ts", "seq", "step"), row)) for row in made])
    left = [tuple(r.values()) for found in _last_of_each_item([batch, batch.slice(0, 0)]) for r in found.to_pylist()]
    assert sorted(left, key=str) == [(1, 5, 9, 2), (2, 1, 2, 0), (None, 3, 3, 0)]
