"""Ad-click jobs over the ``ad_clicks`` table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import ads
from clickscope.session import scratch_folder
from clickscope.sources.tables import read_table


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ad_clicks")


def cap_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every click tagged accepted, warning or blocked under the daily cap."""
    return ads.cap_ad_clicks(_clicks(spark, folder))


def ad_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """One blacklist warning per user, ad and day over the cap."""
    return ads.ad_blacklist(_clicks(spark, folder))


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks per province per hour sliding by five seconds."""
    return ads.ad_clicks_by_province(_clicks(spark, folder))


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted clicks of each ad, and the purchases credited to its last click."""
    return ads.ad_purchase_attribution(_clicks(spark, folder), read_table(spark, folder, "user_behavior"))


def lifetime_click_cap(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The click cap over the whole log, without a daily restart.

    Numbers the clicks once, writes the accepted ones to a table and returns
    the pairs over the cap. Each run writes a new folder under ``output`` (by
    default under the session's checkpoint root).
    """
    run = os.path.join(output or scratch_folder(spark, "lifetime_click_cap"), uuid.uuid4().hex)
    ads.numbered_clicks(_clicks(spark, folder), per_day=False).write.parquet(os.path.join(run, "numbered_clicks"))
    groups = spark.read.parquet(os.path.join(run, "numbered_clicks"))
    ads.accepted_clicks(groups).write.parquet(os.path.join(run, "accepted_clicks"))
    return ads.lifetime_blacklist(groups)


def ad_geo_statistics(spark: SparkSession, folder: str,
                      output: str | None = None) -> DataFrame:
    """The ad-statistics job end to end.

    Numbers the clicks once and writes that table, then writes the blacklist
    warnings (the side output) and the province counts from it. Returns the
    province counts as written. Each run writes a new folder under
    ``output`` (by default under the session's checkpoint root) and never
    replaces existing files.
    """
    run = os.path.join(output or scratch_folder(spark, "ad_geo_statistics"), uuid.uuid4().hex)
    numbered = os.path.join(run, "numbered_clicks")
    ads.numbered_clicks(_clicks(spark, folder)).write.parquet(numbered)
    groups = spark.read.parquet(numbered)
    ads.blacklist_from_groups(groups).write.parquet(os.path.join(run, "blacklist"))
    counts_path = os.path.join(run, "province_counts")
    ads.province_counts_from_groups(groups).write.parquet(counts_path)
    return spark.read.parquet(counts_path)
