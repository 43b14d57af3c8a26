"""App-marketing funnel counts per channel and behavior over sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.operators.windows import sliding_sums

EXCLUDED_BEHAVIOR = "UNINSTALL"


def not_uninstall(behavior: str | Column = "behavior") -> Column:
    """Keeps every event except exact ``UNINSTALL`` (case and spaces matter)."""
    b = F.col(behavior) if isinstance(behavior, str) else behavior
    return b != EXCLUDED_BEHAVIOR


def marketing_by_channel(events: DataFrame, size: str = "1 hour",
                         slide: str = "10 seconds") -> DataFrame:
    """Events per channel and behavior per sliding window, uninstalls excluded."""
    kept = events.where(not_uninstall()).select("channel", "behavior", "ts")
    return sliding_sums(kept, "ts", size, slide, keys=["channel", "behavior"],
                        count_name="events", few_keys=True)


def marketing_total(events: DataFrame, size: str = "1 hour",
                    slide: str = "10 seconds") -> DataFrame:
    """All events except uninstalls per sliding window, labelled as a total."""
    kept = events.where(not_uninstall()).select("ts")
    counts = sliding_sums(kept, "ts", size, slide, count_name="events", few_keys=True)
    return counts.select("window_start", "window_end",
                         F.lit("app marketing").alias("channel"),
                         F.lit("total").alias("behavior"), "events")
