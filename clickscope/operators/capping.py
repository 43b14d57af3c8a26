"""Per-key caps: number events per key, or per key and day, and tag them by position.

Events of one key (and UTC day) are numbered from 1 in a given order. Numbers
up to ``cap`` are ``accepted``, ``cap + 1`` is the single ``warning`` and the
rest are ``blocked``.

A fraud burst can put a large share of all rows on one key, so rows are not
numbered one by one. Rows that are identical in every column are combined
first (a map-side partial aggregation). The distinct rows are then counted in
two levels: totals per time block give the number at which each block begins,
and a running sum inside the block gives every group its range of numbers
``[first, last]``. No task sorts more than one block of a key. Statuses are
counted from that range, and rows are only expanded back at the very end, in
bounded chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import utc_day
from clickscope.operators.sequences import time_block

ACCEPTED, WARNING, BLOCKED = "accepted", "warning", "blocked"

# Rows re-expanded per generated array; bounds the memory of one output row.
_EXPAND_CHUNK = 1024


def numbered_groups(events: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    columns: Sequence[str], ts: str = "ts",
                    per_day: bool = True, block_seconds: int = 3600) -> DataFrame:
    """Combine identical rows and give each group its range of numbers.

    ``columns`` are all the columns of a row (keys, ordering columns and
    ``ts``); ``order`` must begin with ``ts``. Numbers restart every UTC day,
    or never with ``per_day=False``. Returns ``columns, __day, __n, __first,
    __last``.
    """
    grouped = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    day = utc_day(ts) if per_day else F.lit(0).cast("long")
    grouped = grouped.withColumn("__day", day)
    grouped = grouped.withColumn("__block", time_block(ts, block_seconds)).withColumn("__rank", F.lit(1))
    totals = grouped.groupBy(*keys, "__day", "__block").agg(F.sum("__n").alias("__n"))
    earlier = (Window.partitionBy(*keys, "__day").orderBy("__block")
               .rowsBetween(Window.unboundedPreceding, -1))
    # What a block's numbers begin at goes before its rows as a row of its own.
    begins = totals.withColumn("__n", F.sum("__n").over(earlier)).where("__n IS NOT NULL")
    both = grouped.unionByName(begins.withColumn("__rank", F.lit(0)), allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "__day", "__block").orderBy("__rank", *order)
         .rowsBetween(Window.unboundedPreceding, 0))
    numbered = both.withColumn("__last", F.sum("__n").over(w)).where("__rank = 1")
    return numbered.select(*columns, "__day", "__n", "__last",
                           (F.col("__last") - F.col("__n") + 1).alias("__first"))


def status_counts(cap: int) -> dict[str, Column]:
    """How many rows of a numbered group fall in each status."""
    first, last = F.col("__first"), F.col("__last")
    return {
        ACCEPTED: F.greatest(F.least(last, F.lit(cap)) - first + 1, F.lit(0)),
        WARNING: F.when((first <= cap + 1) & (last >= cap + 1), 1).otherwise(0),
        BLOCKED: F.greatest(last - F.greatest(first, F.lit(cap + 2)) + 1, F.lit(0)),
    }


def accepted_rows(groups: DataFrame, columns: Sequence[str], cap: int) -> DataFrame:
    """The original rows numbered up to ``cap``."""
    accepted = status_counts(cap)[ACCEPTED].cast("int")
    return (groups.select(*columns, accepted.alias("__accepted")).where("__accepted > 0")
            .select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("__accepted"))).alias("__one"))
            .drop("__one"))


def expand_statuses(groups: DataFrame, columns: Sequence[str], cap: int,
                    status: str = "status") -> DataFrame:
    """One output row per original row, with its status."""
    counts = status_counts(cap)
    parts = F.array(*[F.struct(F.lit(s).alias("s"), c.cast("long").alias("c"))
                      for s, c in counts.items()])
    per_status = groups.select(*columns, F.explode(
        F.filter(parts, lambda x: x["c"] > 0)).alias("__p"))
    chunks = per_status.select(
        *columns, F.col("__p.s").alias(status), F.col("__p.c").alias("__c"),
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.ceil(F.col("__p.c") / _EXPAND_CHUNK).cast("long") - 1)
                  ).alias("__chunk"))
    size = F.least(F.lit(_EXPAND_CHUNK).cast("long"),
                   F.col("__c") - F.col("__chunk") * _EXPAND_CHUNK)
    return chunks.select(*columns, status, F.explode(
        F.array_repeat(F.lit(0), size.cast("int"))).alias("__one")).drop("__one")
