"""Decode the mixed comma-separated feed into typed records.

Each feed line carries a ``layout`` naming its record type. A line is split
on every comma (there is no quoting) and every field is stripped of
surrounding white space, tabs and carriage returns. Integer fields must be
plain base-10 integers that fit their type; the last field is whole epoch
seconds read as a UTC timestamp. Text fields are kept as stripped, possibly
empty. Extra fields are ignored; missing fields reject the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import strict_int, strict_long, strip

# Field names and types of each layout, in wire order. "epoch" is whole
# epoch seconds, decoded as a timestamp.
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "long"), ("item_id", "long"), ("category_id", "int"),
                 ("behavior", "string"), ("ts", "epoch")],
    "ad_click": [("user_id", "long"), ("ad_id", "long"), ("province", "string"),
                 ("city", "string"), ("ts", "epoch")],
    "login": [("user_id", "long"), ("ip", "string"), ("event_type", "string"),
              ("ts", "epoch")],
    "order": [("order_id", "long"), ("event_type", "string"), ("tx_id", "string"),
              ("ts", "epoch")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("ts", "epoch")],
}

# Epoch seconds whose microseconds still fit a long.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _epoch(text: Column) -> Column:
    s = strict_long(text)
    return F.when(s.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


_DECODERS = {"long": strict_long, "int": strict_int, "string": lambda c: c,
             "epoch": _epoch}


def layout_fields(layout: str, line: str | Column = "line") -> tuple[list[Column], Column]:
    """Typed field columns of ``layout`` and the column telling if the line decodes."""
    spec = LAYOUTS[layout]
    parts = F.split(F.col(line) if isinstance(line, str) else line, ",", -1)
    cols, checks = [], [F.size(parts) >= len(spec)]
    for i, (name, kind) in enumerate(spec):
        raw = strip(F.get(parts, i))
        value = _DECODERS[kind](raw)
        cols.append(value.alias(name))
        if kind != "string":
            checks.append(value.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return cols, F.coalesce(ok, F.lit(False))


def decode_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Accepted lines of one layout as ``msg_offset`` and the typed fields."""
    cols, ok = layout_fields(layout)
    names = [n for n, _ in LAYOUTS[layout]]
    return (lines.where(F.col("layout") == layout)
            .select("msg_offset", *cols, ok.alias("__ok"))
            .where("__ok").select("msg_offset", *names))


def line_accepted(layout: str | Column = "layout", line: str | Column = "line") -> Column:
    """Whether a feed line decodes under the layout it names (false for unknown layouts)."""
    lay = F.col(layout) if isinstance(layout, str) else layout
    expr = F.lit(False)
    for name in LAYOUTS:
        _, ok = layout_fields(name, line)
        expr = F.when(lay == name, ok).otherwise(expr)
    return expr


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines of every layout that do not decode, unchanged."""
    return lines.where(~line_accepted()).select("msg_offset", "layout", "line")
