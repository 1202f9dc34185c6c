"""Running totals and medians over groups of any size.

A window over a whole group sorts it in one task.  Here values are first put
into buckets that keep their order.  Totals over the buckets, of which there is a
bounded number, say where each bucket begins, and only rows of one bucket are
ordered by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket(value: Column) -> Column:
    """A whole number that never falls as the value rises; each spans about 1 % of the value."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value) * 1000) * 100)


def running(rows: DataFrame, keys: Sequence[str], value: str, measures: dict[str, Column], ties: Sequence[Column] = ()) -> DataFrame:
    """Add running sums of ``measures`` over each group of ``keys``, from its largest ``value`` on.

    ``ties`` orders rows of equal value.  Each sum includes its own row.
    """
    rows = rows.withColumns({"_bucket": bucket(F.col(value).cast("double")), **{f"_{n}": m for n, m in measures.items()}})
    totals = rows.groupBy(*keys, "_bucket").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in measures))
    above = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(F.col(k).alias(f"_key_{k}") for k in keys), F.col("_bucket").alias("_start"),
                           *(F.coalesce(F.sum(f"_{n}").over(above), F.lit(0)).alias(f"_before_{n}") for n in measures))
    same = F.col("_bucket") == F.col("_start")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(value), *ties).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in rows.columns if not c.startswith("_")]
    return rows.join(starts, same).select(*kept, *((F.col(f"_before_{n}") + F.sum(f"_{n}").over(inside)).alias(n) for n in measures))


def medians(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` for each group of ``keys``: the mean of the middle two if their number is even."""
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("copies"))
    sizes = counted.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = running(counted, keys, value, {"through": F.col("copies")}).join(sizes, list(keys))
    first, second = F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1
    holds = lambda rank: (F.col("through") >= rank) & (F.col("through") - F.col("copies") < rank)
    middle = ranked.where(holds(first) | holds(second))
    return middle.groupBy(*keys).agg(((F.max(value) + F.min(value)) / 2).alias(name))
