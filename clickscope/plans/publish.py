"""Publish table rows to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, column: str) -> DataFrame:
    """One unkeyed message per row: ``value`` is ``column`` unchanged."""
    return df.select(F.col(column).alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``value`` messages to a Kafka topic (needs the Kafka connector)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
