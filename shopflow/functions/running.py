"""Running totals, maxima and minima per key that share a hot key out over tasks.

A plain window puts all rows of a key into one task.  Here each key is cut into spans of time: the running
value within a span is combined with that of all spans before it, which are as few rows as the key has spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600

_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_running(rows: DataFrame, by: str, order: list[str], values: dict[str, tuple[str, str]],
                 backwards: bool = False, span: Column | None = None) -> DataFrame:
    """Add running values per `by`, taken over the rows before each row in `order` and not the row itself.

    `values` maps each new column to (`sum`, `max` or `min`, column).  The first of `order` is a timestamp.
    `backwards` takes the rows after each row instead.  Nulls are skipped; a sum over no rows is 0, a maximum or
    minimum null.  If the first of `order` is no timestamp, `span` gives the span of a row, in the same order.
    """
    def directed(c: str) -> Column:
        return F.desc(c) if backwards else F.asc(c)

    rows = rows.withColumn("_span", F.floor(F.unix_seconds(order[0]) / SPAN_SECONDS) if span is None else span)
    earlier = Window.unboundedPreceding, -1
    within = Window.partitionBy(by, "_span").orderBy(*map(directed, order)).rowsBetween(*earlier)
    across = Window.partitionBy(by).orderBy(directed("_span")).rowsBetween(*earlier)
    spans = rows.groupBy(by, "_span").agg(*(_COMBINE[kind][0](c).alias(f"_{name}") for name, (kind, c) in values.items()))
    spans = spans.select(F.col(by).alias("_by"), F.col("_span").alias("_in"), *(
        _COMBINE[kind][0](f"_{name}").over(across).alias(f"_{name}") for name, (kind, _) in values.items()))
    return (rows.select("*", *(_COMBINE[kind][0](c).over(within).alias(name) for name, (kind, c) in values.items()))
            .join(spans, (F.col(by) == F.col("_by")) & (F.col("_span") == F.col("_in")))
            .withColumns({name: _COMBINE[kind][1](F.col(name), F.col(f"_{name}")) for name, (kind, _) in values.items()})
            .drop("_by", "_span", "_in", *(f"_{name}" for name in values)))
