"""App-usage messages: strict decoding and daily usage per package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def app_usage_by_package(usage: DataFrame) -> DataFrame:
    """Distinct users and total active seconds per day and package.

    ``usage`` holds decoded messages (``userId, day, data``); each element of
    ``data`` is one record. Records without a day or package are left out.
    """
    records = usage.select("userId", "day", F.explode("data").alias("r")).select(
        "userId", "day", F.col("r.package").alias("package"),
        F.col("r.activetime").alias("activetime"))
    kept = records.where(F.col("day").isNotNull() & F.col("package").isNotNull())
    return kept.groupBy("day", "package").agg(
        F.count_distinct("userId").alias("users"),
        F.sum("activetime").alias("active_seconds"))


def usage_changelog(usage: DataFrame) -> DataFrame:
    """Decoded messages as a changelog of additions (``is_add`` always true).

    A select-all over an append-only input never retracts a row.
    """
    return usage.select(F.lit(True).alias("is_add"), *usage.columns)
