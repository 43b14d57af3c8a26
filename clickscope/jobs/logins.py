"""Login-failure jobs over the ``login_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.plans import logins
from clickscope.sources.tables import read_table


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "login_events")


def login_fail_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival-order alerts for quick repeated failures."""
    return logins.login_fail_alerts(_logins(spark, folder))


def login_fail_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time pairs of quick consecutive failures per user."""
    return logins.login_fail_pattern(_logins(spark, folder))


def login_fail_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Uninterrupted bursts of failures within two seconds."""
    return logins.login_fail_bursts(_logins(spark, folder))


def login_fail_pattern_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time pairs of quick consecutive failures per client address."""
    return logins.login_fail_pattern_by_ip(_logins(spark, folder))


def account_takeovers(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins that directly end a rapid run of failures."""
    return logins.account_takeovers(_logins(spark, folder))
