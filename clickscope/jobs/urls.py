"""URL traffic jobs over the ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import urls
from clickscope.sources.access_log import access_rejects, access_requests
from clickscope.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines")


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed requests decoded from the raw access log."""
    return access_requests(_lines(spark, folder))


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log lines that cannot be decoded, unchanged."""
    return access_rejects(_lines(spark, folder))


def url_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL per ten minutes sliding by five seconds."""
    return urls.url_view_counts(access_requests(_lines(spark, folder)))


def hot_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top five URLs per ten minutes sliding by five seconds."""
    return urls.hot_urls(access_requests(_lines(spark, folder)))


def hot_urls_report(spark: SparkSession, folder: str) -> DataFrame:
    """Printable top-five URL report per sliding window."""
    return urls.hot_urls_report(access_requests(_lines(spark, folder)))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What visitors search the shop for, per UTC day."""
    return urls.search_terms(access_requests(_lines(spark, folder)))
