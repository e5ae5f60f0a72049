"""Connected components of a graph held as a table of links, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sources.sinks import save_table


def _pairs(links: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """One row (node, other) for each of the given pairs of columns of a row."""
    return links.select(F.explode(F.array(*(
        F.struct(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in columns))).alias("link")).select("link.*")


def _hang(links: DataFrame) -> DataFrame:
    """Add to each link (node, other) the smallest `other` of its node."""
    return links.join(links.groupBy("node").agg(F.min("other").alias("low")), "node")


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without links of its own."""
    ends = links.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        links.select(F.col("other").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where(
        "hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """One row per linked node with the smallest node of its component, as `node` and `component`.

    `links` holds two columns of one ordered type, in any direction; links of a
    node to itself and repeated links change nothing.  Each step hangs every
    node's larger neighbours, then its smaller ones, on the smallest node in
    reach, so distances halve; it ends when every node hangs on one that hangs on
    nothing.  A step's links are written below `folder`, so a lost executor
    repeats one step only.
    """
    a, b = (F.col(c) for c in links.columns)
    current = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node > other")
    step = 0
    while True:
        both = _pairs(current, ("node", "other"), ("other", "node"))
        larger = _hang(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct()
        smaller = _pairs(_hang(larger), ("node", "low"), ("other", "low")).where("node > other").distinct()
        current = save_table(smaller, f"{folder}/step-{step}")
        if _only_stars(current):
            break
        step += 1
    return (current.withColumnRenamed("other", "component")
            .unionByName(current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()))
