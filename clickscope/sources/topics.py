"""Message-topic and socket sources for live feeds.

These readers need the Kafka connector on the classpath (for topics) or a
line server to connect to (for sockets); the jobs read tables the same way
through :mod:`clickscope.sources.tables`, so nothing else changes when a feed
is switched from a table to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest", group_id: str | None = None) -> DataFrame:
    """String messages of a Kafka topic as ``msg_offset, value``.

    A restarted query resumes from its checkpoint; ``starting_offsets`` only
    applies to the first start.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select(F.col("offset").alias("msg_offset"),
                      F.col("value").cast("string").alias("value"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP line server as ``line`` (for hand-fed tests and demos)."""
    raw = (spark.readStream.format("socket").option("host", host)
           .option("port", port).load())
    return raw.select(F.col("value").alias("line"))


def lines_as_topic(lines: DataFrame, column: str = "line") -> DataFrame:
    """Give raw lines the ``msg_offset, value`` shape of topic messages."""
    return lines.select(F.monotonically_increasing_id().alias("msg_offset"),
                        F.col(column).alias("value"))
