"""Positions of pattern matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def find_spans(text: Column, pattern: str, group: int = 0,
               keep: Callable[[Column], Column] | None = None) -> Column:
    """All matches of ``pattern`` in ``text``, leftmost first, not overlapping.

    An array of ``start``, ``end`` (in characters, end exclusive) and
    ``value`` (the given group). Splitting at the pattern gives the text
    between the matches; lengths added up from the left give the positions.
    The pattern must not match the empty string. With ``keep``, only spans
    whose value fulfils it are returned.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(found: Column, part: Column) -> Column:
        start = found["upto"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        spans = F.concat(found["spans"], F.array(span))
        if keep:
            spans = F.when(keep(part["value"]), spans).otherwise(found["spans"])
        return F.when(part["match"].isNull(), found).otherwise(
            F.struct(end.alias("upto"), spans.alias("spans")))

    none = F.struct(F.lit(0).cast("long").alias("upto"), F.array().cast(NO_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, none, add, lambda x: x["spans"])) \
        .otherwise(F.array().cast(NO_SPANS))


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span of a sorted array replaced by its ``mark``.

    Overlapping spans are replaced together.
    """
    def cut(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["upto"] + 1, span["start"] - done["upto"])
        return (F.when(span["start"] >= done["upto"],
                       F.struct(span["end"].cast("long").alias("upto"),
                                F.concat(done["text"], kept, mark(span)).alias("text")))
                .otherwise(F.struct(F.greatest(done["upto"], span["end"]).alias("upto"),
                                    done["text"].alias("text"))))

    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit("").alias("text"))
    return F.aggregate(spans, start, cut,
                       lambda x: F.concat(x["text"], F.substring(text, x["upto"] + 1, F.length(text))))
