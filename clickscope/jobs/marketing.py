"""Marketing jobs over the ``marketing_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import marketing
from clickscope.sources.tables import read_table


def marketing_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Events per channel and behavior per hour sliding by ten seconds."""
    return marketing.marketing_by_channel(read_table(spark, folder, "marketing_events"))


def marketing_total(spark: SparkSession, folder: str) -> DataFrame:
    """All events but uninstalls per hour sliding by ten seconds."""
    return marketing.marketing_total(read_table(spark, folder, "marketing_events"))
