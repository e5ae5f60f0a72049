"""Items that stand twice in the item table because a shipment spelled their name another way."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode property White_Space.
BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def matching_name(name: str | None) -> str | None:
    """A name with composed accents, in lower case, with single blanks inside and none around; null if nothing is left."""
    return BLANKS.sub(" ", unicodedata.normalize("NFC", name or "").lower()).strip(" ") or None


def merge_map(items: DataFrame) -> DataFrame:
    """For each `item_id` of the item table the smallest id whose name matches (`merged_into`), which may be itself.

    Names match if they are equal but for case, white space and the form of their accents.  A null or blank name
    matches no other.
    """
    # Spark's column functions can't compose accents, so the names alone pass through Python.
    @F.pandas_udf("string")
    def matching(names: pd.Series) -> pd.Series:
        return names.map(matching_name)

    named = items.select("item_id", matching("item").alias("name"))
    smallest = named.where("name is not null").groupBy("name").agg(F.min("item_id").alias("merged_into"))
    return named.join(smallest, "name", "left").select("item_id", F.coalesce("merged_into", "item_id").alias("merged_into"))


def merged_items(items: DataFrame, merges: DataFrame) -> DataFrame:
    """The item table with the rows merged that `merges` sends to one id.

    Name, price and initial stock are those of the id that stays, and its stock is that of all.  `n_ids` counts the rows
    merged, and `stranded_units` is the stock that stood on the other ids.
    """
    own = F.when(F.col("item_id") == F.col("merged_into"), F.struct("item", "price", "stock", "stock_initial"))
    merged = items.join(merges, "item_id").groupBy("merged_into").agg(
        F.max(own).alias("own"), F.sum("stock").alias("stock"), F.count(F.lit(1)).alias("n_ids"))
    return merged.select(
        F.col("merged_into").alias("item_id"), "own.item", "own.price", "stock", "own.stock_initial", "n_ids",
        (F.coalesce("stock", F.lit(0)) - F.coalesce("own.stock", F.lit(0))).alias("stranded_units"))
