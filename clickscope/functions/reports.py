"""Printable ranking reports, one text block per window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import utc_text


def ranking_report(ranked: DataFrame, line: Column, rule_width: int,
                   window_end: str = "window_end", rank: str = "rank") -> DataFrame:
    """Fold a ranked table into one report per window.

    The report starts with ``time: `` and the last millisecond of the window
    in UTC, lists one ``line`` per rank in rank order, and ends with a rule of
    ``rule_width`` equal signs. Each window holds at most n ranks, so the lines
    gathered per window are bounded by n.
    """
    lines = ranked.groupBy(window_end).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("text"))))
        .alias("__lines"))
    header = F.concat(F.lit("time: "),
                      utc_text(F.col(window_end) - F.expr("INTERVAL 1 MILLISECOND"),
                               "yyyy-MM-dd HH:mm:ss.SSS"))
    body = F.array_join(F.transform("__lines", lambda x: x["text"]), "\n")
    report = F.concat_ws("\n", header, body, F.lit("=" * rule_width))
    return lines.select(F.col(window_end).alias("window_end"), report.alias("report"))
