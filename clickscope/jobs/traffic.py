"""Traffic jobs over the ``user_behavior`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import traffic
from clickscope.sources.tables import read_table


def _behavior(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_behavior")


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top three items per hour sliding by five minutes."""
    return traffic.hot_items(_behavior(spark, folder))


def item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item per hour sliding by five minutes."""
    return traffic.item_view_counts(_behavior(spark, folder))


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """Printable top-three report per sliding window."""
    return traffic.hot_items_report(_behavior(spark, folder))


def hot_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Top three categories per hour sliding by five minutes."""
    return traffic.hot_categories(_behavior(spark, folder))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page views."""
    return traffic.page_views(_behavior(spark, folder))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact hourly distinct visitors."""
    return traffic.unique_visitors(_behavior(spark, folder))


def unique_visitors_bloom(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly distinct bitmap offsets of visitors."""
    return traffic.unique_visitors_bloom(_behavior(spark, folder))


def unique_visitors_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running hourly bitmap visitor count per distinct page-view time."""
    return traffic.unique_visitors_running(_behavior(spark, folder))


def unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hourly distinct visitors."""
    return traffic.unique_visitors_approx(_behavior(spark, folder))


def mean_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean page-view time per item per sliding hour."""
    return traffic.mean_event_time(_behavior(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly views, visitors and bitmap visitors side by side."""
    return traffic.hourly_traffic(_behavior(spark, folder))


def visitor_count_per_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each page view with its window's running bitmap visitor count."""
    return traffic.visitor_count_per_event(_behavior(spark, folder))
