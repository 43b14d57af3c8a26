"""Ad-click fraud capping, blacklist warnings and regional click statistics.

Clicks follow ``schemas.AD_CLICKS``. A (user, ad) pair may click ``max_clicks``
times per UTC day; the next click raises one blacklist warning and later
ones are blocked. Clicks of a pair and day are numbered by time, then
province, then city (nulls first); repeated rows are separate clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import equals_stripped, interval_micros, strip
from clickscope.operators.capping import (ACCEPTED, accepted_rows, expand_statuses,
                                          numbered_groups, status_counts)
from clickscope.operators.sequences import fill_forward, time_block
from clickscope.operators.windows import sliding_sums

CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts"]
BLACKLIST_MESSAGE = "Click Over 100 times today."


def _click_order():
    return [F.asc("ts"), F.asc_nulls_first("province"), F.asc_nulls_first("city")]


def numbered_clicks(clicks: DataFrame, per_day: bool = True) -> DataFrame:
    """Identical clicks combined, with each group's range of numbers in its pair.

    Numbers restart every UTC day, or never with ``per_day=False``.
    """
    return numbered_groups(clicks.select(*CLICK_COLUMNS), ["user_id", "ad_id"],
                           _click_order(), CLICK_COLUMNS, per_day=per_day)


def cap_ad_clicks(clicks: DataFrame, max_clicks: int = 100) -> DataFrame:
    """Every click with its status: ``accepted``, ``warning`` or ``blocked``."""
    return expand_statuses(numbered_clicks(clicks), CLICK_COLUMNS, max_clicks)


def blacklist_from_groups(groups: DataFrame, max_clicks: int = 100,
                          message: str = BLACKLIST_MESSAGE) -> DataFrame:
    warn = (F.col("__first") <= max_clicks + 1) & (F.col("__last") >= max_clicks + 1)
    return groups.where(warn).select("user_id", "ad_id", "ts",
                                     F.lit(message).alias("message"))


def ad_blacklist(clicks: DataFrame, max_clicks: int = 100) -> DataFrame:
    """One warning per pair and day that goes over the cap, at the first click over it."""
    return blacklist_from_groups(numbered_clicks(clicks), max_clicks)


def province_counts_from_groups(groups: DataFrame, max_clicks: int = 100,
                                size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    accepted = status_counts(max_clicks)[ACCEPTED]
    weighted = groups.select(strip("province").alias("province"), "ts",
                             accepted.alias("__accepted")).where("__accepted > 0")
    return sliding_sums(weighted, "ts", size, slide, keys=["province"], count_name=None,
                        sums={"clicks": F.col("__accepted")}, few_keys=True)


def ad_clicks_by_province(clicks: DataFrame, max_clicks: int = 100,
                          size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Accepted clicks per stripped province and sliding window.

    Accepted clicks are weighted by their group size instead of being
    expanded, so a fraud burst costs one row per distinct click.
    """
    return province_counts_from_groups(numbered_clicks(clicks), max_clicks, size, slide)


def accepted_clicks(groups: DataFrame, max_clicks: int = 100) -> DataFrame:
    """Every click numbered up to ``max_clicks``, repeated rows included."""
    return accepted_rows(groups, CLICK_COLUMNS, max_clicks)


def lifetime_blacklist(groups: DataFrame, max_clicks: int = 100,
                       message: str = BLACKLIST_MESSAGE) -> DataFrame:
    """The pairs over a cap that never restarts, with the clicks dropped.

    ``groups`` are clicks numbered with ``per_day=False``. ``warned_ts`` is the
    time of the first click over the cap; that click and all later ones are
    dropped.
    """
    over = F.min(F.when(F.col("__last") > max_clicks, F.col("ts")))
    return (groups.groupBy("user_id", "ad_id")
            .agg(over.alias("warned_ts"), (F.max("__last") - max_clicks).alias("dropped_clicks"))
            .where("dropped_clicks > 0").withColumn("message", F.lit(message)))


def ad_purchase_attribution(clicks: DataFrame, behavior: DataFrame, max_clicks: int = 100,
                            within: str = "24 hours") -> DataFrame:
    """Clicks, purchases and buyers credited to each ad.

    A purchase goes to the user's latest accepted click at or before it, less
    than ``within`` earlier; of clicks at one time, to the smallest ``ad_id``.
    Clicks over the daily cap count nowhere. Clicks and purchases of a user
    are put in one order and the last click is carried forward, so no purchase
    is paired with every click, and an active user's rows spread over tasks.
    """
    accepted = status_counts(max_clicks)[ACCEPTED].alias("clicks")
    counted = numbered_clicks(clicks).select("user_id", "ad_id", "ts", accepted).where("clicks > 0")
    marks = (counted.groupBy("user_id", "ts").agg(F.min("ad_id").alias("ad_id"))
             .withColumn("kind", F.lit(0)))
    bought = (behavior.where(equals_stripped("behavior", "buy")).groupBy("user_id", "ts")
              .agg(F.count("*").alias("purchases")).withColumn("kind", F.lit(1)))
    both = marks.unionByName(bought, allowMissingColumns=True)
    click = F.when(F.col("kind") == 0, F.struct("ts", "ad_id"))
    carried = fill_forward(both, ["user_id"], ["ts", "kind"], time_block("ts"), click, "click")
    recent = F.unix_micros("ts") < F.unix_micros("click.ts") + interval_micros(within)
    credited = (carried.where((F.col("kind") == 1) & recent)
                .groupBy(F.col("click.ad_id").alias("ad_id"), "user_id")
                .agg(F.sum("purchases").alias("purchases"))
                .withColumn("clicks", F.lit(0).cast("long")).withColumn("buyers", F.lit(1)))
    shown = (counted.groupBy("ad_id").agg(F.sum("clicks").alias("clicks"))
             .withColumn("purchases", F.lit(0)).withColumn("buyers", F.lit(0)))
    return (shown.unionByName(credited.drop("user_id")).groupBy("ad_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("clicks", "purchases", "buyers")]))
