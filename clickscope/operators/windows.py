"""Event-time window aggregation and per-window top-n.

Sliding windows are computed from slide-sized panes with a sweep line rather
than by copying every row into each of its ``size / slide`` windows (which is
what ``F.window`` with a slide does: 720 copies per row for an hour sliding by
five seconds). The plan is:

1. Aggregate the rows into panes ``(key, pane)``, so a hot key shrinks to a few
   rows per pane.
2. Each pane ``p`` lies in the windows whose last pane is ``p .. p+k-1``. It
   becomes a ``+measure`` delta at window ``p`` and a ``-measure`` delta at
   window ``p+k``.
3. Deltas are summed per ``(key, window index)`` and a running sum over the
   window index gives every window's measure at each change point.
4. Each change point covers the windows up to the next one, so exploding that
   range emits every non-empty window exactly once.

Work is proportional to the number of panes plus the number of output rows.
To keep one key's sweep from landing in a single task, window indexes are cut
into blocks of ``block_windows`` windows, sorted independently; a pane is
copied into at most two blocks because blocks are at least ``k`` long.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.columns import bucket_of, col, interval_micros

ROWS_PER_TASK = 250_000  # input rows whose panes or windows one task makes
PANE_PARTS = 16  # places where the rows of one busy pane are added up
_COUNT = "__rows"


def _timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def tumbling_aggregate(df: DataFrame, ts: str, size: str,
                       keys: Sequence[str | Column] = (),
                       aggs: Mapping[str, Column] | None = None) -> DataFrame:
    """Aggregate per epoch-aligned ``[start, start + size)`` window and keys.

    Returns ``window_start, window_end, *keys, *aggs``; empty windows give no row.
    """
    size_us = interval_micros(size)
    bucket = bucket_of(ts, size_us)
    key_cols = [col(k) for k in keys]
    measures = [c.alias(n) for n, c in (aggs or {"rows": F.count(F.lit(1))}).items()]
    out = df.groupBy(bucket.alias("__bucket"), *key_cols).agg(*measures)
    return out.select(
        _timestamp(F.col("__bucket") * size_us).alias("window_start"),
        _timestamp((F.col("__bucket") + 1) * size_us).alias("window_end"),
        *[c for c in out.columns if c != "__bucket"])


def sliding_sums(df: DataFrame, ts: str, size: str, slide: str,
                 keys: Sequence[str] = (),
                 sums: Mapping[str, Column] | None = None,
                 count_name: str | None = "rows",
                 block_windows: int | None = None, few_keys: bool = False) -> DataFrame:
    """Row counts and additive sums per sliding window ``[start, start + size)``.

    Window starts are the multiples of ``slide`` since the epoch, so every row
    lies in ``size / slide`` windows. ``sums`` maps output names to per-row
    numeric expressions (exact when integral). Returns
    ``window_start, window_end, *keys, count_name, *sums`` with one row per
    window and key holding at least one row.

    The rows are counted first, so that more of them go to more tasks and not
    to larger ones. With ``few_keys`` they aren't: panes stay few then, however
    many rows there are.
    """
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole number of slides")
    k = size_us // slide_us
    block = max(block_windows or 8 * k, k)
    sums = dict(sums or {})
    names = [_COUNT, *sums]

    # 1. Panes. With many keys, adding up before the shuffle would hold about
    # as many panes as a task reads rows. So the rows are dealt out first, those
    # of one pane into a few parts by their times; step 3 adds up the parts.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pane = [*keys, "__pane"]
    rows = df.withColumn("__pane", bucket_of(ts, slide_us))
    if not few_keys:
        tasks = max(tasks, df.count() // ROWS_PER_TASK)
        pane.append("__part")
        rows = (rows.withColumn("__part", F.pmod(F.xxhash64(ts), F.lit(PANE_PARTS)))
                .repartition(tasks, *pane))
    panes = rows.groupBy(*pane).agg(
        F.count(F.lit(1)).alias(_COUNT),
        *[F.sum(c).alias(n) for n, c in sums.items()])

    # 2. Deltas: +m where the pane enters a block's windows, -m where it
    # leaves them (if that is still inside the block).
    p = F.col("__pane")
    first_block = F.floor(p / block).cast("long")
    last_block = F.floor((p + (k - 1)) / block).cast("long")

    def delta(blk: Column, idx: Column, sign: int, keep: Column) -> Column:
        return F.struct(
            keep.alias("keep"), blk.alias("blk"), idx.alias("idx"),
            *[(F.col(n) * sign).alias(n) for n in names])

    leave = p + k
    candidates = F.array(
        delta(first_block, p, 1, F.lit(True)),
        delta(first_block, leave, -1, leave < (first_block + 1) * block),
        delta(last_block, last_block * block, 1, last_block != first_block),
        delta(last_block, leave, -1,
              (last_block != first_block) & (leave < (last_block + 1) * block)),
    )
    deltas = panes.select(
        *keys, F.explode(F.filter(candidates, lambda d: d["keep"])).alias("d")
    ).select(*keys, "d.blk", "d.idx", *[F.col(f"d.{n}") for n in names])

    # 3. Change points and running sums per (key, block). A few rows become
    # many windows below, so blocks are dealt into a given number of tasks,
    # which Spark doesn't join by the size of what they read.
    points = deltas.repartition(tasks, *keys, "blk").groupBy(*keys, "blk", "idx").agg(
        *[F.sum(n).alias(n) for n in names])
    w = Window.partitionBy(*keys, "blk").orderBy("idx")
    running = points.select(
        *keys, "idx",
        F.coalesce(F.lead("idx").over(w), (F.col("blk") + 1) * block).alias("__next"),
        *[F.sum(n).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(n)
          for n in names])

    # 4. Every window from one change point to the next has the same measures.
    windows = running.where(F.col(_COUNT) > 0).select(
        *keys, F.explode(F.sequence("idx", F.col("__next") - 1)).alias("__w"),
        *names)
    out_cols = [
        _timestamp((F.col("__w") - (k - 1)) * slide_us).alias("window_start"),
        _timestamp((F.col("__w") + 1) * slide_us).alias("window_end"),
        *[F.col(c) for c in keys],
    ]
    if count_name:
        out_cols.append(F.col(_COUNT).alias(count_name))
    out_cols += [F.col(n) for n in sums]
    return windows.select(*out_cols)


def sliding_windows_by_copy(df: DataFrame, ts: str, size: str, slide: str,
                            keys: Sequence[str] = (), count_name: str = "rows"
                            ) -> DataFrame:
    """The same counts as :func:`sliding_sums` through ``F.window``.

    Kept for sizes that are not a whole number of slides, and as a cross-check.
    """
    w = F.window(ts, size, slide)
    out = df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return out.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *keys, count_name)


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
          n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in ``order``, numbered from 1.

    Ties never share a number, so ``order`` should end with a unique key.
    Spark plans this as a partial top-n before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= n)
