"""Event-time windows kept current over the increments of a stream.

Rows are counted into panes as wide as a window's slide; the panes of windows
that may still change are carried from one increment to the next. Each
increment computes its windows from panes with the same functions as a table
does, so a row is never copied into every window that holds it.

A late row is dropped before anything is counted, also while its window is
open. The end of the input needs no signal: windows still open then are read
from the carried panes, and a resumed run goes on counting them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import bucket_of, interval_micros
from clickscope.operators.windows import sliding_sums
from clickscope.streaming.increments import TOLERANCE_US, advance_watermark, carried, on_time
from clickscope.streaming.sinks import last_batch, read_batches, read_upserts, write_batch


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class WindowPlan:
    """What is counted, per which keys and in which windows.

    ``select`` picks the rows that count and makes the key columns. A pane
    holds one row per key with the measure ``n``: ``measure`` makes it from
    rows and ``merge`` from earlier values of ``n``. ``windows`` turns panes
    (``*keys, ts, n``, where ``ts`` is the pane's start) into rows with a
    ``window_end``, and ``finish`` works on whole windows, for example to rank
    them.

    Windows are written once, when they close. With ``upsert_keys``, every
    increment writes all windows that it may have changed, each replacing its
    earlier rows.
    """

    size: str
    slide: str
    windows: Callable[[DataFrame], DataFrame]
    keys: Sequence[str] = ()
    select: Callable[[DataFrame], DataFrame] = _unchanged
    finish: Callable[[DataFrame], DataFrame] = _unchanged
    measure: Column | None = None
    merge: Column | None = None
    upsert_keys: Sequence[str] = ()
    tolerance_us: int = TOLERANCE_US


def sliding_counts(size: str, slide: str, keys: Sequence[str], name: str
                   ) -> Callable[[DataFrame], DataFrame]:
    """Sliding windows from panes, with the count called ``name``."""
    return lambda panes: sliding_sums(panes, "ts", size, slide, keys=keys, count_name=None,
                                      sums={name: F.col("n")})


def tumbling_values(size: str, value: Column, name: str) -> Callable[[DataFrame], DataFrame]:
    """Tumbling windows from panes of the same width, aggregated by ``value``."""
    end = F.timestamp_micros(F.unix_micros("window_start") + interval_micros(size))
    return lambda panes: (panes.groupBy(F.col("ts").alias("window_start")).agg(value.alias(name))
                          .select("window_start", end.alias("window_end"), name))


class WindowStream:
    """The windows of one run, with their state and output under ``root``."""

    def __init__(self, spark: SparkSession, root: str, plan: WindowPlan):
        self.spark, self.plan = spark, plan
        self.output, self.panes, self.latest = (
            os.path.join(root, name) for name in ("output", "panes", "latest"))

    def _count(self, rows: DataFrame) -> DataFrame:
        width = interval_micros(self.plan.slide)
        start = F.timestamp_micros(bucket_of("ts", width) * width)
        measure = F.count(F.lit(1)) if self.plan.measure is None else self.plan.measure
        return self.plan.select(rows).groupBy(*self.plan.keys, start.alias("ts")).agg(
            measure.alias("n"))

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Count one increment; returns the rows written for it."""
        plan, time_us = self.plan, F.unix_micros("ts")
        now = advance_watermark(batch, time_us, self.latest, batch_id, plan.tolerance_us)
        new = self._count(on_time(batch, time_us, now))
        earlier = carried(self.spark, self.panes, batch_id, new.schema)
        merge = F.sum("n") if plan.merge is None else plan.merge
        panes = new.unionByName(earlier).groupBy(*plan.keys, "ts").agg(merge.alias("n")).persist()
        after = F.lit(now.after).cast("long")
        still_open = time_us + interval_micros(plan.size) > after
        write_batch(panes.where(F.coalesce(still_open, F.lit(True))), self.panes, batch_id)
        windows, end_us = plan.windows(panes), F.unix_micros("window_end")
        if now.before is not None:
            windows = windows.where(end_us > now.before)
        if not plan.upsert_keys:
            windows = windows.where(end_us <= after)
        written = plan.finish(windows)
        write_batch(written, self.output, batch_id)
        panes.unpersist()
        return self.spark.read.schema(written.schema).parquet(
            os.path.join(self.output, f"batch_id={batch_id}"))

    def result(self, source: DataFrame) -> DataFrame:
        """All windows so far, those still open included; ``source`` is the stream's schema."""
        plan, done = self.plan, last_batch(self.spark, self.panes) + 1
        shape = self._count(self.spark.createDataFrame([], source.schema)).schema
        windows = plan.windows(carried(self.spark, self.panes, done, shape))
        newest = carried(self.spark, self.latest, done, "latest long").first()
        if newest and newest.latest is not None:
            windows = windows.where(F.unix_micros("window_end") > newest.latest - plan.tolerance_us)
        still_open = plan.finish(windows)
        if plan.upsert_keys:
            return read_upserts(self.spark, self.output, plan.upsert_keys, still_open.schema)
        closed = read_batches(self.spark, self.output, still_open.schema)
        return closed.drop("batch_id").unionByName(still_open)
