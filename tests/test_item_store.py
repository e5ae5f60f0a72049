"""The item table round-trips through a relational store, read in parallel id ranges.

The item rows are made up for the test.
"""

from __future__ import annotations

import uuid

from shopflow.operators import catalog as cat
from shopflow.sources.catalog import read_items, read_items_jdbc, write_items_jdbc
from tests.conftest import rows


def test_items_round_trip_through_jdbc(spark, tables):
    folder = tables(items=[(1, "prod A", 15.600000381469727, 20, 20), (5, "Água Mineral 500ml", 1.5, 0, 12),
                           (9, "prod  B ", 3.25, None, 8)])
    stored = read_items(spark, f"{folder}/shop_items.parquet")
    # An embedded, in-memory database private to this process.
    url = f"jdbc:derby:memory:items{uuid.uuid4().hex[:8]};create=true"
    write_items_jdbc(stored, url)
    back = read_items_jdbc(spark, url, num_partitions=3)
    assert back.rdd.getNumPartitions() == 3
    assert rows(back, "item_id", "item", "price", "stock", "stock_initial") == rows(
        stored, "item_id", "item", "price", "stock", "stock_initial")
    in_stock = rows(cat.in_stock_items(cat.catalog_load(back)), "item_id")
    assert in_stock == [(1,)]
