"""Decode JSON topic messages: strict app-usage records and device fields.

Messages are parsed once into Spark's VARIANT type, which records each
value's JSON type, so type errors (such as a number sent as text) can be told
apart from explicit nulls and from missing keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.schemas import APP_USAGE, DEVICE

USAGE_KEYS = ("userId", "day", "data")


def _type(v: Column) -> Column:
    """JSON type of a variant value (``BIGINT``, ``STRING``, ``VOID`` for null, ...)."""
    return F.schema_of_variant(v)


def parse_whole(text: Column) -> Column:
    """The JSON value that makes up all of ``text``, or null.

    The parser stops after the first value. What follows it shows when the
    text stands inside an array and inside an object: no remainder fits both.
    """
    inside = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))) for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.when(inside[0].isNotNull() & inside[1].isNotNull(), F.try_parse_json(text))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    return _type(v).startswith("OBJECT<")


def _null_or(v: Column, *types: str) -> Column:
    """Missing, JSON null, or one of ``types``."""
    return v.isNull() | _type(v).isin("VOID", *types)


def usage_is_valid(value: str | Column = "value") -> Column:
    """Whether an app-usage message passes strict decoding.

    It must be one complete JSON object holding the keys ``userId``, ``day``
    and ``data`` (extra keys are ignored); ``userId`` an integer that fits a
    long or null, ``day`` a string or null, ``data`` an array or null whose
    elements are objects with ``package`` a string or null and ``activetime``
    an integer or null (missing element keys read as null).
    """
    v = parse_whole(F.col(value) if isinstance(value, str) else value)
    present = [_field(v, f"$.{k}").isNotNull() for k in USAGE_KEYS]
    user, day, data = (_field(v, f"$.{k}") for k in USAGE_KEYS)
    elements = F.try_variant_get(v, "$.data", "array<variant>")
    element_ok = F.forall(elements, lambda e: _is_object(e)
                          & _null_or(_field(e, "$.package"), "STRING")
                          & _null_or(_field(e, "$.activetime"), "BIGINT"))
    ok = (v.isNotNull() & _is_object(v) & present[0] & present[1] & present[2]
          & _type(user).isin("VOID", "BIGINT") & _type(day).isin("VOID", "STRING")
          & (_type(data).isin("VOID") | (_type(data).startswith("ARRAY<") & element_ok)))
    return F.coalesce(ok, F.lit(False))


def usage_record(value: str | Column = "value") -> Column:
    """The typed ``struct<userId, day, data>`` of a message (valid messages only)."""
    v = parse_whole(F.col(value) if isinstance(value, str) else value)
    return F.try_variant_get(v, "$", APP_USAGE.simpleString())


def decode_usage(messages: DataFrame) -> DataFrame:
    """Strictly accepted messages as ``msg_offset, userId, day, data``."""
    return (messages.where(usage_is_valid("value"))
            .select("msg_offset", usage_record("value").alias("r"))
            .select("msg_offset", "r.userId", "r.day", "r.data"))


def usage_rejects(messages: DataFrame) -> DataFrame:
    """Messages strict decoding rejects, unchanged."""
    return messages.where(~usage_is_valid("value")).select("msg_offset", "value")


def device_fields(messages: DataFrame) -> DataFrame:
    """``msg_offset, host, device, tid`` of every device message.

    A missing or null path gives null; a value that is not one complete JSON
    object gives null in all three.
    """
    v = parse_whole(F.col("value"))
    obj = F.when(_is_object(v), v)
    return messages.select(
        "msg_offset",
        F.try_variant_get(obj, "$.host", "string").alias("host"),
        F.try_variant_get(obj, "$.device", DEVICE.simpleString()).alias("device"),
        F.try_variant_get(obj, "$.device.tid", "string").alias("tid"))
