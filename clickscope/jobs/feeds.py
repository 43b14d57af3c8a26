"""Jobs over the mixed comma-separated feed (``csv_lines``)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import feeds
from clickscope.session import scratch_folder
from clickscope.sources.csv_lines import decode_layout, rejected_lines
from clickscope.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_lines")


def parse_behavior_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behavior records decoded from the feed."""
    return decode_layout(_lines(spark, folder), "behavior")


def parse_ad_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ad-click records decoded from the feed."""
    return decode_layout(_lines(spark, folder), "ad_click")


def parse_login_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed login records decoded from the feed."""
    return decode_layout(_lines(spark, folder), "login")


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order-event records decoded from the feed."""
    return decode_layout(_lines(spark, folder), "order")


def parse_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payment-receipt records decoded from the feed."""
    return decode_layout(_lines(spark, folder), "receipt")


def csv_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines of any layout that do not decode, unchanged."""
    return rejected_lines(_lines(spark, folder))


def ingest_csv_feed(spark: SparkSession, folder: str,
                    output: str | None = None) -> DataFrame:
    """Route the feed into one typed table per layout plus a quarantine table.

    Lines are decoded once into a tagged staging table; the typed tables, the
    quarantine and the returned per-layout counts all read that table, so
    every line lands in exactly one place. Each run writes a new folder under
    ``output`` (by default under the session's checkpoint root); a rerun
    after a failure starts a new folder, so no line is written twice into one.
    """
    run = os.path.join(output or scratch_folder(spark, "ingest_csv_feed"), uuid.uuid4().hex)
    staged = os.path.join(run, "tagged")
    feeds.tag_lines(_lines(spark, folder)).write.parquet(staged)
    tagged = spark.read.parquet(staged)
    for layout, table in feeds.typed_tables(tagged).items():
        table.write.parquet(os.path.join(run, layout))
    feeds.quarantine(tagged).write.parquet(os.path.join(run, "rejected"))
    return feeds.feed_counts(tagged)
