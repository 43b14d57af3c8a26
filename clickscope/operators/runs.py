"""Runs of consecutive rows per key, also for a key that holds most rows.

A run is a stretch of a key's ordered rows that no break divides, such as a
visit to a shop or a series of failed logins. The rows of a key are cut into
time blocks; runs are found inside every block, and only a block's first and
last run are compared with their neighbours in other blocks. So one task sees
at most one block of a key's rows, and after that two runs a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
              breaks: Callable[[Column, Column], Column], carry: Sequence[str] = (),
              totals: dict[str, Column] | None = None) -> DataFrame:
    """One row per run: ``keys``, ``first``, ``last`` and the summed ``totals``.

    ``breaks(previous, row)`` says whether a new run begins at ``row``; both
    are structs of the ``order`` and ``carry`` columns, as are ``first`` and
    ``last``. A null answer counts as a break. ``block`` must not decrease
    along ``order``. Rows equal in ``order`` may come in any order.
    """
    totals = totals or {}
    sums = [F.sum(n).alias(n) for n in totals]
    columns = [*keys, "first", "last", *totals]

    def begins(previous: Column, row: Column) -> Column:
        return (previous.isNull() | F.coalesce(breaks(previous, row), F.lit(True))).cast("int")

    row = F.struct(*order, *carry)
    rows = df.select(*keys, block.alias("__block"), row.alias("__row"),
                     *[c.cast("long").alias(n) for n, c in totals.items()])
    inside = Window.partitionBy(*keys, "__block")
    in_order = inside.orderBy(*[F.col(f"__row.{c}") for c in order])
    runs = (rows.withColumn("__begins", begins(F.lag("__row").over(in_order), F.col("__row")))
            .withColumn("__run", F.sum("__begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "__block", "__run")
            .agg(F.min("__row").alias("first"), F.max("__row").alias("last"), *sums)
            .withColumn("__runs", F.max("__run").over(inside)))

    at_edge = (F.col("__run") == 1) | (F.col("__run") == F.col("__runs"))
    by_time = Window.partitionBy(*keys).orderBy("__block", "__run")
    apart = F.coalesce(F.lag("__block").over(by_time) == F.col("__block"), F.lit(False))
    joined = (runs.where(at_edge)
              .withColumn("__begins", F.when(apart, 1).otherwise(begins(F.lag("last").over(by_time), F.col("first"))))
              .withColumn("__joined", F.sum("__begins").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*keys, "__joined")
              .agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums))
    return runs.where(~at_edge).select(*columns).unionByName(joined.select(*columns))
