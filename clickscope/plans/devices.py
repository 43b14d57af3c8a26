"""Device messages: field extraction and latest state per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources.json_messages import parse_whole, device_fields


def extract_device_fields(messages: DataFrame) -> DataFrame:
    """``msg_offset, host, device, tid`` of every device message."""
    return device_fields(messages)


def latest_message(messages: DataFrame) -> DataFrame:
    """The message with the greatest offset, as ``msg_offset, value``.

    A global ``max_by``: each task keeps one candidate, so only one row per
    task is shuffled.
    """
    latest = messages.agg(F.max_by(F.struct("msg_offset", "value"), "msg_offset").alias("m"))
    return latest.where(F.col("m").isNotNull()).select("m.msg_offset", "m.value")


def latest_device_state(messages: DataFrame) -> DataFrame:
    """Per device tid, its most recent message with host, os and sdk.

    Messages without a readable tid are left out. ``max_by`` is merged
    map-side, so a chatty device costs one row per task before the shuffle.
    """
    v = parse_whole(F.col("value"))
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)
    state = messages.select(
        F.try_variant_get(obj, "$.device.tid", "string").alias("tid"),
        F.struct("msg_offset",
                 F.try_variant_get(obj, "$.host", "string").alias("host"),
                 F.try_variant_get(obj, "$.device.os", "string").alias("os"),
                 F.try_variant_get(obj, "$.device.sdk", "string").alias("sdk"),
                 "value").alias("m"))
    latest = (state.where(F.col("tid").isNotNull())
              .groupBy("tid").agg(F.max_by("m", "m.msg_offset").alias("m")))
    return latest.select("tid", "m.msg_offset", "m.host", "m.os", "m.sdk", "m.value")
