"""URL traffic over the web access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.columns import strip, utc_day
from clickscope.functions.reports import ranking_report
from clickscope.operators.windows import sliding_sums, top_n


def url_view_counts(requests: DataFrame, size: str = "10 minutes",
                    slide: str = "5 seconds") -> DataFrame:
    """Requests per URL and sliding window (no filter on method or URL)."""
    return sliding_sums(requests.select("url", "ts"), "ts", size, slide,
                        keys=["url"], count_name="views")


def hot_urls(requests: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
             n: int = 5) -> DataFrame:
    """The ``n`` most requested URLs per sliding window, ties by URL."""
    counts = url_view_counts(requests, size, slide)
    ranked = top_n(counts, ["window_start"], [F.desc("views"), F.asc("url")], n)
    return ranked.select("window_start", "window_end",
                         F.col("rank").cast("int").alias("rank"), "url", "views")


def hot_urls_report(requests: DataFrame, size: str = "10 minutes",
                    slide: str = "5 seconds", n: int = 5) -> DataFrame:
    """One printable report per window listing its top URLs."""
    ranked = hot_urls(requests, size, slide, n)
    line = F.format_string("NO%d: URL=%s views=%d", "rank", "url", "views")
    return ranking_report(ranked, line, 31)


def search_term(url: Column) -> Column:
    """What a shop search looks for: the first parameter ``q`` of ``/search``.

    ``+`` and percent escapes are decoded. A value with a malformed escape, or
    whose bytes aren't UTF-8, stays as it is. Trimmed and lower-cased; empty
    if the URL is no search or has no term.
    """
    query = F.regexp_extract(url, r"^/search\?([^#]*)", 1)
    value = F.regexp_extract(query, r"(?:^|&)q(?:=([^&]*))?(?:&|$)", 1)
    decoded = F.try_url_decode(value)
    # Decoding puts U+FFFD where bytes aren't UTF-8; more of them than were sent mean damage.
    sent = F.regexp_count(value, F.lit("(?i)\ufffd|%EF%BF%BD"))
    readable = ~value.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("\ufffd")) == sent)
    return F.lower(strip(F.when(readable, decoded).otherwise(value)))


def search_terms(requests: DataFrame) -> DataFrame:
    """Searches and distinct clients per UTC day and search term."""
    searches = requests.where(F.col("url").startswith("/search?")).select(
        F.date_from_unix_date(utc_day("ts").cast("int")).alias("day"), search_term(F.col("url")).alias("term"), "ip")
    return searches.where("term != ''").groupBy("day", "term").agg(
        F.count("*").alias("searches"), F.count_distinct("ip").alias("clients"))
