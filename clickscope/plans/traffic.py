"""Shop traffic: trending items, page views and visitors over the behavior log.

Input rows follow ``schemas.USER_BEHAVIOR``. A page view is a row whose
behavior, stripped of surrounding white space, is exactly ``pv``; repeated
rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.bitmap import DEFAULT_BITS, DEFAULT_SEED, bitmap_offset
from clickscope.functions.columns import bucket_of, interval_micros, is_page_view
from clickscope.functions.reports import ranking_report
from clickscope.operators.windows import sliding_sums, top_n, tumbling_aggregate


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.where(is_page_view("behavior"))


def item_view_counts(behavior: DataFrame, size: str = "1 hour",
                     slide: str = "5 minutes") -> DataFrame:
    """Page views per item and sliding window."""
    pv = page_view_rows(behavior).select("item_id", "ts")
    return sliding_sums(pv, "ts", size, slide, keys=["item_id"], count_name="views")


def hot_items(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
              n: int = 3) -> DataFrame:
    """The ``n`` most viewed items per sliding window.

    Ordered by views descending, then item id; ranks start at 1 and ties never
    share a rank.
    """
    counts = item_view_counts(behavior, size, slide)
    ranked = top_n(counts, ["window_start"], [F.desc("views"), F.asc("item_id")], n)
    return ranked.select("window_start", "window_end",
                         F.col("rank").cast("int").alias("rank"), "item_id", "views")


def hot_items_report(behavior: DataFrame, size: str = "1 hour",
                     slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """One printable report per window listing its top items."""
    ranked = hot_items(behavior, size, slide, n)
    line = F.format_string("No%d: item=%d views=%d", "rank", "item_id", "views")
    return ranking_report(ranked, line, 36)


def hot_categories(behavior: DataFrame, size: str = "1 hour",
                   slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """The ``n`` most viewed categories per sliding window (null categories left out)."""
    pv = (page_view_rows(behavior).where(F.col("category_id").isNotNull())
          .select("category_id", "ts"))
    counts = sliding_sums(pv, "ts", size, slide, keys=["category_id"], count_name="views")
    ranked = top_n(counts, ["window_start"], [F.desc("views"), F.asc("category_id")], n)
    return ranked.select("window_start", "window_end",
                         F.col("rank").cast("int").alias("rank"), "category_id", "views")


def page_views(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Number of page views per tumbling window."""
    pv = page_view_rows(behavior).select("ts")
    return tumbling_aggregate(pv, "ts", size, aggs={"views": F.count(F.lit(1))})


def _visitor_views(behavior: DataFrame, size: str) -> DataFrame:
    """Page views per (tumbling window, user): the distinct visitors of each window."""
    pv = page_view_rows(behavior)
    return pv.groupBy(bucket_of("ts", interval_micros(size)).alias("__bucket"),
                      "user_id").agg(F.count(F.lit(1)).alias("__views"),
                                     F.min("ts").alias("__first_ts"))


def _window_cols(size: str):
    size_us = interval_micros(size)
    return (F.timestamp_micros(F.col("__bucket") * size_us).alias("window_start"),
            F.timestamp_micros((F.col("__bucket") + 1) * size_us).alias("window_end"))


def unique_visitors(behavior: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact number of distinct page-viewing users per tumbling window."""
    visitors = _visitor_views(behavior, size)
    out = visitors.groupBy("__bucket").agg(F.count(F.lit(1)).alias("visitors"))
    return out.select(*_window_cols(size), "visitors")


def unique_visitors_bloom(behavior: DataFrame, size: str = "1 hour",
                          bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct bitmap offsets of the page-viewing users per tumbling window.

    The offsets are computed once per (window, user), after duplicate views of
    a user have been combined.
    """
    visitors = _visitor_views(behavior, size)
    offsets = visitors.select("__bucket", bitmap_offset("user_id", bits, seed).alias("__off"))
    out = offsets.groupBy("__bucket").agg(F.count_distinct("__off").alias("visitors"))
    return out.select(*_window_cols(size), "visitors")


def unique_visitors_running(behavior: DataFrame, size: str = "1 hour",
                            bits: int = DEFAULT_BITS,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Bitmap visitor count as it stands after each distinct page-view time of a window.

    An offset is counted from the first time any of its users views a page in
    the window. The running sum is sorted per window over distinct times only,
    so a window holds at most one row per distinct timestamp.
    """
    pv = page_view_rows(behavior).select(
        bucket_of("ts", interval_micros(size)).alias("__bucket"), "user_id", "ts")
    first_per_user = pv.groupBy("__bucket", "user_id").agg(F.min("ts").alias("ts"))
    first_per_offset = (first_per_user
                        .select("__bucket", "ts", bitmap_offset("user_id", bits, seed).alias("__off"))
                        .groupBy("__bucket", "__off").agg(F.min("ts").alias("ts")))
    new_offsets = first_per_offset.groupBy("__bucket", "ts").agg(
        F.count(F.lit(1)).alias("__new"))
    times = pv.select("__bucket", "ts", F.lit(0).cast("long").alias("__new"))
    per_time = times.unionByName(new_offsets).groupBy("__bucket", "ts").agg(
        F.sum("__new").alias("__new"))
    w = Window.partitionBy("__bucket").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0)
    return per_time.select(*_window_cols(size), "ts",
                           F.sum("__new").over(w).alias("visitors"))


def unique_visitors_approx(behavior: DataFrame, size: str = "1 hour",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-viewing users per tumbling window.

    With a relative standard deviation of 1% the estimate stays well inside a
    5% error bound; the sketch is merged map-side, so no user list is shuffled.
    """
    pv = page_view_rows(behavior).select("user_id", "ts")
    return tumbling_aggregate(pv, "ts", size,
                              aggs={"visitors": F.approx_count_distinct("user_id", rsd)})


def mean_event_time(behavior: DataFrame, size: str = "1 hour",
                    slide: str = "5 minutes", truncate: bool = False) -> DataFrame:
    """Mean page-view time per item and sliding window, in epoch seconds.

    Whole seconds and the sub-second remainder are summed as exact integers.
    ``truncate=True`` divides the whole seconds as integers instead.
    """
    pv = page_view_rows(behavior).select("item_id", "ts")
    micros = F.unix_micros("ts")
    sums = sliding_sums(pv, "ts", size, slide, keys=["item_id"], count_name="__n",
                        sums={"__s": F.floor(micros / 1_000_000).cast("long"),
                              "__us": F.pmod(micros, F.lit(1_000_000))})
    if truncate:
        mean = F.floor(F.col("__s") / F.col("__n")).cast("double")
    else:
        mean = (F.col("__s") + F.col("__us") / 1_000_000.0) / F.col("__n")
    return sums.select("window_start", "window_end", "item_id", mean.alias("mean_ts"))


def hourly_traffic(behavior: DataFrame, size: str = "1 hour",
                   bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Page views, exact visitors and bitmap visitors per tumbling window."""
    visitors = _visitor_views(behavior, size)
    out = visitors.groupBy("__bucket").agg(
        F.sum("__views").alias("views"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_distinct(bitmap_offset("user_id", bits, seed)).alias("bloom_visitors"))
    return out.select(*_window_cols(size), "views", "visitors", "bloom_visitors")


def visitor_count_per_event(behavior: DataFrame, size: str = "1 hour",
                            bits: int = DEFAULT_BITS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every page view with the window's bitmap visitor count as it stands after it.

    Page views at the same time share the count after all of them. Tumbling
    windows never share a time, so the running counts per distinct time join
    back to the page views on the time alone, and no window is gathered in
    one place.
    """
    pv = page_view_rows(behavior).select("user_id", "item_id", "ts")
    running = unique_visitors_running(behavior, size, bits, seed)
    return pv.join(running, "ts").select("window_start", "window_end", "ts", "user_id",
                                         "item_id", "visitors")
