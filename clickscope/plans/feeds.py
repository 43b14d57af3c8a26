"""The mixed comma-separated feed: typed tables per layout and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources.csv_lines import LAYOUTS, decode_layout, line_accepted


def tag_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with whether it decodes under its layout."""
    return lines.select("msg_offset", "layout", "line",
                        line_accepted("layout", "line").alias("accepted"))


def feed_counts(tagged: DataFrame) -> DataFrame:
    """Accepted and rejected line counts per layout present in the feed."""
    return tagged.groupBy("layout").agg(
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"))


def typed_tables(tagged: DataFrame) -> dict[str, DataFrame]:
    """One typed DataFrame per layout, from the accepted lines."""
    accepted = tagged.where("accepted").select("msg_offset", "layout", "line")
    return {layout: decode_layout(accepted, layout) for layout in LAYOUTS}


def quarantine(tagged: DataFrame) -> DataFrame:
    return tagged.where(~F.col("accepted")).select("msg_offset", "layout", "line")
