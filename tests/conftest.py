"""Shared fixtures: one local Spark session and helpers that write small shop tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopflow.session import build_session

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

TOPICS = {
    "purchase_msgs": "purchases-topic",
    "shipment_msgs": "shipments-topic",
    "reorder_msgs": "reorder-topic",
}

MSG_SCHEMA = pa.schema([
    ("seq", pa.int64()), ("topic", pa.string()), ("topic_partition", pa.int32()),
    ("topic_offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
    ("value", pa.string()),
])
ITEMS_SCHEMA = pa.schema([("item_id", pa.int64()), ("item", pa.string()), ("price", pa.float64()),
                          ("stock", pa.int64()), ("stock_initial", pa.int64())])
QUOTES_SCHEMA = pa.schema([("quote_id", pa.int64()), ("supplier", pa.string()), ("item", pa.string()),
                           ("unit_cost", pa.float64()), ("quoted_at", pa.timestamp("us", tz="UTC"))])


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # The checkpoint folder is set only when the environment has none.
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[4]", "shopflow-tests", conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopflow-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(folder: str, purchases=(), shipments=(), reorders=(), feeds=(), items=(), quotes=()) -> str:
    """Write small shop tables; message rows are (seq, seconds, value) or (seq, seconds, key, value)."""
    def msgs(rows, topic, key_rule):
        out = []
        for i, r in enumerate(rows):
            if len(r) == 4:
                seq, sec, key, value = r
                top = topic
            elif len(r) == 5:
                seq, sec, top, key, value = r
            else:
                seq, sec, value = r
                key, top = key_rule(value), topic
            out.append({"seq": seq, "topic": top, "topic_partition": 0, "topic_offset": i, "ts": at(sec),
                        "key": key, "value": value})
        return pa.Table.from_pylist(out, schema=MSG_SCHEMA)

    pq.write_table(msgs(purchases, "purchases-topic", lambda v: "purchases"), f"{folder}/purchase_msgs.parquet")
    pq.write_table(msgs(shipments, "shipments-topic", lambda v: v), f"{folder}/shipment_msgs.parquet")
    pq.write_table(msgs(reorders, "reorder-topic", lambda v: v), f"{folder}/reorder_msgs.parquet")
    pq.write_table(msgs(feeds, "my-reply-topic", lambda v: v), f"{folder}/feed_msgs.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(ITEMS_SCHEMA.names, r)) for r in items], schema=ITEMS_SCHEMA),
                   f"{folder}/shop_items.parquet")
    pq.write_table(pa.Table.from_pylist([dict(zip(QUOTES_SCHEMA.names, r)) for r in quotes], schema=QUOTES_SCHEMA),
                   f"{folder}/supplier_quotes.parquet")
    return folder


@pytest.fixture()
def tables(tmp_path):
    def make(**kw):
        return write_tables(str(tmp_path), **kw)
    return make


# The golden scenario, made up for the tests: two items created by shipments, then purchases that reach
# every ledger outcome (times in seconds after T0).
GOLDEN = dict(
    reorders=[(1, -10, "prod A$20"), (2, -5, "prod B$8")],
    shipments=[(101, 0, "prod A$20$10"), (102, 5, "prod B$8$2.5"), (111, 200, "prod A$16$12"),
               (112, 250, "prod B$7$2")],
    purchases=[(103, 10, "1$13.0$5$c1"), (104, 20, "1$12.5$1$c2"), (105, 30, "9$1.0$1$c2"),
               (106, 60, "1$13.05$10$c1"), (107, 119.999, "2$3.25$7$c2"), (108, 120, "1$13.0$1$c2"),
               (109, 130, "1$13.0$6$c1"), (110, 140, "2$3.25$13$c3"), (113, 260, "2$2.6$8$c2")],
)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
