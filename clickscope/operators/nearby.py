"""Joins of rows that share a key and lie close together in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import floor_div, interval_micros

# Width of a time bucket in tolerances: wide enough that few rows need a copy
# in a second bucket, narrow enough that one busy key fills many buckets.
BUCKET_TOLERANCES = 12


def join_nearby(left: DataFrame, right: DataFrame, keys: tuple[str, str], times: tuple[str, str],
                tolerance: str, how: str = "inner") -> DataFrame:
    """Join rows with equal ``keys`` whose ``times`` are at most ``tolerance`` apart.

    ``keys`` and ``times`` name a column of each side; the sides share no
    column name. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``. Rows meet on the key and a time bucket, so a key that holds
    most rows still spreads over many tasks. A left row stands in its own
    bucket only, a right row in every bucket that its tolerance reaches, so
    each pair meets exactly once.
    """
    reach = interval_micros(tolerance)
    width = max(reach, 1) * BUCKET_TOLERANCES
    left_us, right_us = F.unix_micros(times[0]), F.unix_micros(times[1])

    def bucket(micros: Column) -> Column:
        return floor_div(micros, width).cast("long")

    placed = left.withColumn("__bucket", bucket(left_us))
    copies = right.withColumn("__near", F.explode(
        F.sequence(bucket(right_us - reach), bucket(right_us + reach))))
    near = ((F.col(keys[0]) == F.col(keys[1])) & (F.col("__bucket") == F.col("__near"))
            & (F.abs(left_us - right_us) <= reach))
    return placed.join(copies, near, how).drop("__bucket", "__near")
