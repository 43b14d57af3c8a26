"""Decode raw web access-log lines into typed requests.

A line is split on every single space (runs are not merged) and each field is
stripped. Fields 0, 1, 3, 5 and 6 are the client address, the user token
(``-`` when anonymous), the request time, the method and the URL; field 2,
field 4 (the zone) and anything after field 6 are ignored. The time reads as
``dd/MM/yyyy:HH:mm:ss`` or, failing that, ``dd/MM/yy:HH:mm:ss`` (20yy),
always in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import strip

# Request-time layouts, tried in this order.
TIME_PATTERNS = ("dd/MM/yyyy:HH:mm:ss", "dd/MM/yy:HH:mm:ss")


def parse_utc(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall-clock time, or null.

    The parsed wall clock is taken as zone-less first, so the session time
    zone never shifts it.
    """
    wall = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall))


def _decoded(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), " ", -1)

    def field(i: int) -> Column:
        return strip(F.get(fields, i))

    ts = F.coalesce(*[parse_utc(field(3), p) for p in TIME_PATTERNS])
    return lines.select(
        "line_id", "line",
        F.size(fields).alias("__n"),
        field(0).alias("ip"), field(1).alias("user_id"), ts.alias("ts"),
        field(5).alias("method"), field(6).alias("url"))


def _accepted(d: DataFrame) -> Column:
    return ((F.col("__n") >= 7) & F.col("ts").isNotNull()
            & (F.length("ip") > 0) & (F.length("method") > 0) & (F.length("url") > 0))


def decode_access_lines(lines: DataFrame) -> DataFrame:
    """Decode ``line_id, line`` rows and tag each as accepted or not.

    Returns ``line_id, line, ip, user_id, ts, method, url, accepted``. Callers
    split the result in two; decoding once keeps both halves consistent.
    """
    d = _decoded(lines)
    return d.select("line_id", "line", "ip", "user_id", "ts", "method", "url",
                    F.coalesce(_accepted(d), F.lit(False)).alias("accepted"))


def access_requests(lines: DataFrame) -> DataFrame:
    """The accepted lines as ``line_id, ip, user_id, ts, method, url``."""
    d = _decoded(lines)
    return d.where(_accepted(d)).select("line_id", "ip", "user_id", "ts", "method", "url")


def access_rejects(lines: DataFrame) -> DataFrame:
    """The lines that do not decode, unchanged, as ``line_id, line``."""
    d = _decoded(lines)
    return d.where(~F.coalesce(_accepted(d), F.lit(False))).select("line_id", "line")
