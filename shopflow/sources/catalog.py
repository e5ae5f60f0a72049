"""The shop's item table and the suppliers' quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import ITEMS_STORED, SUPPLIER_QUOTES


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """The item table stored as parquet, with its declared schema."""
    return spark.read.schema(ITEMS_STORED).parquet(path)


def read_items_jdbc(spark: SparkSession, url: str, table: str = "items",
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The item table from a relational store, read in parallel id ranges.

    The id bounds come from the store itself: MIN and MAX are pushed down to
    the database (Spark writes the SQL in the store's dialect), so only one
    row comes back.  Every partition then reads a slice of ids, and filters
    reach the database.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.format("jdbc").options(url=url, dbtable=table, pushDownAggregate="true", **props).load()
        .agg(F.min("item_id").alias("lo"), F.max("item_id").alias("hi")).first()
    )
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if bounds is not None and bounds[0] is not None and bounds[1] > bounds[0]:
        reader = (reader.option("partitionColumn", "item_id")
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1] + 1))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ITEMS_STORED.fields])


def write_items_jdbc(items: DataFrame, url: str, table: str = "items", mode: str = "errorifexists",
                     properties: dict | None = None) -> None:
    """Write an item table to a relational store.

    By default an existing table is left alone and the write fails; pass
    ``mode="append"`` or ``mode="overwrite"`` to add to or replace it.
    """
    (items.write.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
     .option("createTableColumnTypes", "item VARCHAR(4000)")
     .mode(mode).save())


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The supplier quotes stored as parquet, with their declared schema."""
    return spark.read.schema(SUPPLIER_QUOTES).parquet(path)
