"""What each reorder would have saved at the lowest quote in force, in place of the latest one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shopflow.functions.asof import asof_latest
from shopflow.operators.catalog import usable_quotes
from shopflow.schemas import MONEY, MONEY_SUM


def quotes_in_force(quotes: DataFrame) -> DataFrame:
    """Each usable quote with the suppliers and the lowest quote in force for its item from then on.

    A supplier's quote is in force until its next one for the same item name.  Of quotes with the lowest cost, the
    latest is taken, then the one with the largest id.  One pass over an item's quotes in order keeps only each
    supplier's latest quote.
    """
    quotes = usable_quotes(quotes).select(
        "item", F.unix_micros("quoted_at").alias("quoted"), "quote_id", "supplier", F.col("unit_cost").cast(MONEY).alias("unit_cost"))
    out = quotes.select("*", F.lit(0).cast("bigint").alias("n_suppliers"), F.col("unit_cost").alias("best_cost"),
                        F.col("quote_id").alias("best_quote_id"), F.col("supplier").alias("best_supplier")).schema
    schema = pa.schema([field.with_nullable(True) for field in to_arrow_schema(out)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, latest, lowest = None, {}, []
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                if row["item"] != item:
                    item, latest, lowest = row["item"], {}, []
                quote = (row["unit_cost"], -row["quoted"], -row["quote_id"], row["supplier"])
                latest[row["supplier"]] = quote
                heappush(lowest, quote)
                if len(lowest) > 2 * len(latest) + 100:
                    lowest = list(latest.values())
                    heapify(lowest)
                while latest[lowest[0][3]] != lowest[0]:
                    heappop(lowest)
                cost, _, quote_id, supplier = lowest[0]
                row |= {"n_suppliers": len(latest), "best_cost": cost, "best_quote_id": -quote_id, "best_supplier": supplier}
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return quotes.repartition("item").sortWithinPartitions("item", "quoted", "quote_id").mapInArrow(run, out)


def quote_savings(reorders: DataFrame, in_force: DataFrame) -> DataFrame:
    """Positive reorders with the quote that prices them, the lowest one in force and the difference in total cost.

    `in_force` holds the rows of `quotes_in_force`.  The latest usable quote for the exact item name prices a reorder; reorders before any are left out.
    """
    told = ["unit_cost", "quote_id", "supplier", "n_suppliers", "best_cost", "best_quote_id", "best_supplier"]
    known = in_force.select("item", F.timestamp_micros("quoted").alias("_t"), F.col("quote_id").alias("_n"), *told)
    wanted = reorders.where("qty > 0").select("seq", "ts", "item", "qty", F.col("ts").alias("_t"), F.lit(2**63 - 1).alias("_n"))
    saving = F.col("qty") * (F.col("unit_cost") - F.col("best_cost"))
    return asof_latest(wanted, known, "item", told).where("quote_id is not null").select(
        "seq", "ts", "item", "qty", *told, saving.cast(MONEY_SUM).alias("saving"))
