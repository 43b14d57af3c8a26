"""Jobs over the app-usage topic (``usage_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import usage
from clickscope.sources.json_messages import decode_usage, usage_rejects
from clickscope.sources.tables import read_table

USAGE_VIEW = "userlog"


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "usage_messages")


def app_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decoded usage messages, also registered as the view ``userlog``."""
    decode_usage(_messages(spark, folder)).createOrReplaceTempView(USAGE_VIEW)
    return spark.sql(f"SELECT * FROM {USAGE_VIEW}")


def app_usage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Usage messages strict decoding rejects, unchanged."""
    return usage_rejects(_messages(spark, folder))


def app_usage_by_package(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct users and active seconds per package."""
    return usage.app_usage_by_package(decode_usage(_messages(spark, folder)))


def usage_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded usage messages as a changelog of additions."""
    return usage.usage_changelog(decode_usage(_messages(spark, folder)))
