"""Payments matched with provider receipts, both read as streams.

Each input judges its late rows by its own latest time. Payments and receipts
are carried from one increment to the next while a row still to come could
match them, or while a carried row of the other side needs them to know
whether it was matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import interval_micros
from clickscope.jobs.streams import StreamRun
from clickscope.plans import orders as plans
from clickscope.streaming.increments import advance_watermark, carried
from clickscope.streaming.replay import run_bounded, table_stream
from clickscope.streaming.sinks import last_batch, read_batches, start_foreach_batch, write_batch

TOLERANCE = "5 seconds"
_REACH_US = interval_micros(TOLERANCE)
_EVENTS = ("receipt boolean, tx_id string, order_id long, pay_channel string, ts timestamp, "
           "open boolean")


def _events(spark: SparkSession, folder: str, files_per_increment: int | None) -> DataFrame:
    """Order events and receipts as one stream, told apart by ``receipt``."""
    def source(name: str, receipt: bool) -> DataFrame:
        rows = table_stream(spark, folder, name, max_files_per_trigger=files_per_increment)
        return rows.withColumn("receipt", F.lit(receipt))

    pays = source("order_events", False).select(
        "receipt", "tx_id", "order_id", F.lit(None).cast("string").alias("pay_channel"), "ts")
    receipts = source("receipts", True).select(
        "receipt", "tx_id", F.lit(None).cast("long").alias("order_id"), "pay_channel", "ts")
    return pays.unionByName(receipts)


def _passed(time_us: Column, watermark: int | None) -> Column:
    """Whether no row still to come is within reach of ``time_us``; true without a time."""
    return F.coalesce(time_us + _REACH_US < F.lit(watermark).cast("long"), time_us.isNull())


def _sides(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments and receipts, each with a column that says which rows are to be reported."""
    pays = events.where(~F.col("receipt")).select(
        "tx_id", "order_id", F.col("ts").alias("pay_ts"), F.col("fresh").alias("fresh_pay"),
        F.col("due").alias("due_pay"))
    receipts = events.where("receipt").select(
        F.col("tx_id").alias("r_tx_id"), "pay_channel", F.col("ts").alias("receipt_ts"),
        F.col("fresh").alias("fresh_receipt"), F.col("due").alias("due_receipt"))
    return pays, receipts


def _unmatched(pays: DataFrame, receipts: DataFrame) -> DataFrame:
    """The due rows of either side that match nothing."""
    lone_pays = plans.near_receipts(pays.where("due_pay"), receipts, TOLERANCE, "left_anti")
    lone_receipts = plans.near_payments(receipts.where("due_receipt"), pays, TOLERANCE, "left_anti")
    return plans.reconciled(lone_pays, F.lit(plans.UNMATCHED_PAY)).unionByName(
        plans.reconciled(lone_receipts, F.lit(plans.UNMATCHED_RECEIPT)))


def _reconcile(spark: SparkSession, folder: str, run: StreamRun,
               files_per_increment: int | None, unmatched: bool) -> DataFrame:
    """Pairs as soon as both rows are read and, if wanted, rows that stay alone."""
    out, state = run.path("output"), run.path("open")
    time_us = F.unix_micros("ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        of_receipts = F.when(F.col("receipt"), time_us)
        of_orders = F.when(~F.col("receipt"), time_us)
        receipts_now = advance_watermark(batch, of_receipts, run.path("latest_receipt"), batch_id)
        orders_now = advance_watermark(batch, of_orders, run.path("latest_order"), batch_id)

        late = F.coalesce(of_receipts < F.lit(receipts_now.before).cast("long"),
                          of_orders < F.lit(orders_now.before).cast("long"), F.lit(False))
        new = batch.where(~late & (F.col("receipt") | (F.col("tx_id") != ""))).select(
            "*", F.lit(True).alias("open"), F.lit(True).alias("fresh"))
        earlier = carried(spark, state, batch_id, _EVENTS).withColumn("fresh", F.lit(False))
        by_other = (F.when(F.col("receipt"), _passed(time_us, orders_now.after))
                    .otherwise(_passed(time_us, receipts_now.after)))
        events = new.unionByName(earlier).withColumn("due", F.col("open") & by_other).persist()

        # A row's partners reach up to the tolerance past it, and theirs as far again.
        later = time_us + _REACH_US
        by_partners = (F.when(F.col("receipt"), _passed(later, receipts_now.after))
                       .otherwise(_passed(later, orders_now.after)))
        write_batch(events.where(~(by_other & by_partners)).select(
            "receipt", "tx_id", "order_id", "pay_channel", "ts",
            (F.col("open") & ~F.col("due")).alias("open")), state, batch_id)

        pays, receipts = _sides(events)
        pairs = plans.near_receipts(pays, receipts, TOLERANCE, "inner").where(
            "fresh_pay or fresh_receipt")
        rows = plans.reconciled(pairs, F.lit(plans.MATCHED))
        if unmatched:
            alone = _unmatched(pays, receipts).persist()
            for side in (plans.UNMATCHED_PAY, plans.UNMATCHED_RECEIPT):
                write_batch(alone.where(F.col("status") == side), run.path(side), batch_id)
            rows = rows.unionByName(alone)
        write_batch(rows, out, batch_id)
        if unmatched:
            alone.unpersist()
        events.unpersist()

    events = _events(spark, folder, files_per_increment)
    run_bounded(spark, lambda: start_foreach_batch(events, handle, run.checkpoint()))
    waiting = carried(spark, state, last_batch(spark, state) + 1, _EVENTS).select(
        "*", F.lit(False).alias("fresh"), F.col("open").alias("due"))
    alone = _unmatched(*_sides(waiting))
    rows = read_batches(spark, out, alone.schema).drop("batch_id")
    return rows.unionByName(alone) if unmatched else rows


def match_payments_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                          files_per_increment: int | None = None) -> DataFrame:
    """Payments and receipts of one transaction within five seconds, each pair once.

    Passing the ``run_id`` of an earlier run resumes it.
    """
    run = StreamRun(spark, "match_payments_stream", run_id)
    return _reconcile(spark, folder, run, files_per_increment, unmatched=False).drop("status")


def reconcile_payments_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                              files_per_increment: int | None = None) -> DataFrame:
    """Pairs, and rows left alone once the other input is five seconds past them.

    Unmatched rows also go to a side output each. Rows still waiting when the
    input ends are returned as unmatched; a resumed run may match them.
    """
    run = StreamRun(spark, "reconcile_payments_stream", run_id)
    return _reconcile(spark, folder, run, files_per_increment, unmatched=True)
