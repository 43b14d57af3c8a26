"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: space, tab, line feed, vertical tab,
# form feed and carriage return.
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, including tabs and carriage returns.

    Spark's ``trim`` removes only the space character, so a regular
    expression is used instead.
    """
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def equals_stripped(c: str | Column, value: str) -> Column:
    """``strip(c) == value``, testing the exact value first to keep it cheap.

    The leading ``contains`` is a predicate Parquet can evaluate in the scan.
    """
    c = col(c)
    return c.contains(value) & ((c == value) | (strip(c) == value))


def is_page_view(behavior: str | Column = "behavior") -> Column:
    """A behavior row is a page view when its stripped text is exactly ``pv``."""
    return equals_stripped(behavior, "pv")


def interval_micros(duration: str | int) -> int:
    """Microseconds in a duration such as ``'5 minutes'`` or a number of seconds."""
    if isinstance(duration, (int, float)):
        return int(duration * 1_000_000)
    amount, unit = duration.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
        "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
        "week": 7 * 86_400_000_000,
    }[unit]
    return int(float(amount) * scale)


def floor_div(c: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return (c - F.pmod(c, F.lit(divisor))) / F.lit(divisor)


def bucket_of(ts: str | Column, width_micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_micros`` holding ``ts``."""
    m = F.unix_micros(col(ts))
    return ((m - F.pmod(m, F.lit(width_micros))) / F.lit(width_micros)).cast("long")


def utc_day(ts: str | Column) -> Column:
    """Days since the epoch of the UTC calendar day of ``ts``."""
    return bucket_of(ts, 86_400_000_000)


def utc_wallclock(ts: str | Column) -> Column:
    """``ts`` as a zone-less timestamp holding its UTC wall-clock time.

    Formatting a zone-less value never applies the session time zone, so text
    made from it is UTC whatever the session says.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), epoch)


def utc_text(ts: str | Column, pattern: str) -> Column:
    """Format ``ts`` in UTC with a datetime pattern."""
    return F.date_format(utc_wallclock(ts), pattern)


def strict_long(text: str | Column) -> Column:
    """A plain base-10 integer (optional sign, digits only) as a long, else null."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))


def strict_int(text: str | Column) -> Column:
    """A plain base-10 integer that fits 32 bits, else null."""
    t = col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
