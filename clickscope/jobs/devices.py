"""Jobs over the device topic (``device_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import devices
from clickscope.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_messages")


def extract_device_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Host, device object and tid of every device message."""
    return devices.extract_device_fields(_messages(spark, folder))


def latest_message(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent device message."""
    return devices.latest_message(_messages(spark, folder))


def latest_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent message per device tid."""
    return devices.latest_device_state(_messages(spark, folder))


def publish_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feed lines as unkeyed topic messages (one per line, unchanged)."""
    from clickscope.plans.publish import as_messages
    return as_messages(read_table(spark, folder, "csv_lines"), "line")
