"""Stream jobs: each replays its tables as streams through the stream form of
an analytic, writes a sink table, and returns that table.

Every run gets its own folder under the session's checkpoint root, holding
the checkpoint, the carried state and the sink tables. Jobs that take a
``run_id`` can be stopped and resumed without losing or repeating output.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.bitmap import bitmap_offset
from clickscope.functions.columns import interval_micros, strip, utc_day
from clickscope.functions.reports import ranking_report
from clickscope.operators.windows import top_n
from clickscope.plans.ads import BLACKLIST_MESSAGE
from clickscope.plans.logins import login_fail_alerts, login_fail_bursts, login_fail_pattern
from clickscope.plans.marketing import not_uninstall
from clickscope.plans.traffic import page_view_rows
from clickscope.schemas import TABLES
from clickscope.session import scratch_folder
from clickscope.sources.access_log import access_rejects, access_requests
from clickscope.sources.csv_lines import LAYOUTS, layout_fields
from clickscope.sources.json_messages import decode_usage, usage_rejects
from clickscope.streaming.increments import Watermark, advance_watermark, carried, on_time
from clickscope.streaming.replay import run_bounded, table_stream
from clickscope.streaming.sinks import (last_batch, publish_key_values, read_batches, start_append,
                                        start_foreach_batch, write_batch)
from clickscope.streaming.windows import (WindowPlan, WindowStream, sliding_counts,
                                         tumbling_values)


class StreamRun:
    """Folders of one run of a stream job."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None):
        self.root = scratch_folder(spark, "streams", job, run_id or uuid.uuid4().hex)

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def checkpoint(self, name: str = "main") -> str:
        return self.path("checkpoints", name)


def _append_and_read(spark: SparkSession, run: StreamRun, result: DataFrame) -> DataFrame:
    out = run.path("output")
    run_bounded(spark, lambda: start_append(result, out, run.checkpoint()))
    return spark.read.schema(result.schema).parquet(out)


def _run_windows(spark: SparkSession, run: StreamRun, source: DataFrame,
                 plan: WindowPlan) -> DataFrame:
    """Count the windows of ``source`` (rows with ``ts``) increment by increment."""
    windows = WindowStream(spark, run.root, plan)
    run_bounded(spark, lambda: start_foreach_batch(source, lambda b, i: windows.add(b, i),
                                                   run.checkpoint()))
    return windows.result(source)


def _page_views(spark: SparkSession, folder: str, files_per_increment: int | None) -> DataFrame:
    behavior = table_stream(spark, folder, "user_behavior",
                            max_files_per_trigger=files_per_increment)
    return behavior.select("user_id", "item_id", "behavior", "ts")


def page_views_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                      files_per_increment: int | None = None) -> DataFrame:
    """Hourly page views, each window appended once when it closes.

    ``files_per_increment`` reads a table stored as a folder of files a few
    files per micro-batch, as a feed delivers them. Passing the ``run_id`` of
    an earlier run resumes it. Both work alike in all jobs over windows.
    """
    plan = WindowPlan("1 hour", "1 hour", tumbling_values("1 hour", F.sum("n"), "views"),
                      select=page_view_rows)
    return _run_windows(spark, StreamRun(spark, "page_views_stream", run_id),
                        _page_views(spark, folder, files_per_increment), plan)


def unique_visitors_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                           files_per_increment: int | None = None) -> DataFrame:
    """Exact hourly distinct visitors; a window's visitors are kept until it closes."""
    plan = WindowPlan("1 hour", "1 hour", tumbling_values("1 hour", F.count(F.lit(1)), "visitors"),
                      keys=["user_id"], select=page_view_rows)
    return _run_windows(spark, StreamRun(spark, "unique_visitors_stream", run_id),
                        _page_views(spark, folder, files_per_increment), plan)


def _marketing_stream(spark: SparkSession, folder: str,
                      files_per_increment: int | None) -> DataFrame:
    events = table_stream(spark, folder, "marketing_events",
                          max_files_per_trigger=files_per_increment)
    return events.select("channel", "behavior", "ts")


def marketing_by_channel_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                                files_per_increment: int | None = None) -> DataFrame:
    """Events per channel and behavior per sliding hour, appended as windows close."""
    keys = ["channel", "behavior"]
    plan = WindowPlan("1 hour", "10 seconds", sliding_counts("1 hour", "10 seconds", keys, "events"),
                      keys=keys, select=lambda events: events.where(not_uninstall()))
    return _run_windows(spark, StreamRun(spark, "marketing_by_channel_stream", run_id),
                        _marketing_stream(spark, folder, files_per_increment), plan)


def marketing_total_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                           files_per_increment: int | None = None) -> DataFrame:
    """All events but uninstalls per sliding hour, appended as windows close."""
    plan = WindowPlan(
        "1 hour", "10 seconds", sliding_counts("1 hour", "10 seconds", [], "events"),
        select=lambda events: events.where(not_uninstall()),
        finish=lambda counts: counts.select(
            "window_start", "window_end", F.lit("app marketing").alias("channel"),
            F.lit("total").alias("behavior"), "events"))
    return _run_windows(spark, StreamRun(spark, "marketing_total_stream", run_id),
                        _marketing_stream(spark, folder, files_per_increment), plan)


def _ranked(key: str, n: int) -> Callable[[DataFrame], DataFrame]:
    """The ``n`` largest view counts per window, ties by ``key``."""
    def rank(counts: DataFrame) -> DataFrame:
        ranked = top_n(counts, ["window_start"], [F.desc("views"), F.asc(key)], n)
        return ranked.select("window_start", "window_end",
                             F.col("rank").cast("int").alias("rank"), key, "views")
    return rank


def _hot_items_plan(finish: Callable[[DataFrame], DataFrame]) -> WindowPlan:
    return WindowPlan("1 hour", "5 minutes",
                      sliding_counts("1 hour", "5 minutes", ["item_id"], "views"),
                      keys=["item_id"], select=page_view_rows, finish=finish)


def hot_items_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                     files_per_increment: int | None = None) -> DataFrame:
    """Top three items per sliding hour, each window ranked once when it closes."""
    return _run_windows(spark, StreamRun(spark, "hot_items_stream", run_id),
                        _page_views(spark, folder, files_per_increment),
                        _hot_items_plan(_ranked("item_id", 3)))


def hot_items_feed(spark: SparkSession, folder: str, run_id: str | None = None,
                   files_per_increment: int | None = None) -> DataFrame:
    """Decode behavior lines from the feed topic, rank items per sliding hour, report.

    Rejected lines go to a quarantine table of the run.
    """
    run = StreamRun(spark, "hot_items_feed", run_id)
    lines = table_stream(spark, folder, "csv_lines", max_files_per_trigger=files_per_increment)
    cols, ok = layout_fields("behavior")
    names = [n for n, _ in LAYOUTS["behavior"]]
    behavior = lines.where(F.col("layout") == "behavior")
    decoded = behavior.select("msg_offset", "layout", "line", *cols, ok.alias("__ok"))
    rejects = decoded.where(~F.col("__ok")).select("msg_offset", "layout", "line")
    start_append(rejects, run.path("rejected"), run.checkpoint("rejected")).awaitTermination()
    line = F.format_string("No%d: item=%d views=%d", "rank", "item_id", "views")
    rank = _ranked("item_id", 3)
    return _run_windows(spark, run, decoded.where("__ok").select(*names),
                        _hot_items_plan(lambda counts: ranking_report(rank(counts), line, 36)))


def app_usage_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly decode the usage topic, query it through the view ``userlog``, append rows."""
    run = StreamRun(spark, "app_usage_stream")
    messages = table_stream(spark, folder, "usage_messages")
    decode_usage(messages).createOrReplaceTempView("userlog")
    rows = spark.sql("SELECT * FROM userlog")
    quarantine = start_append(usage_rejects(messages), run.path("rejected"),
                              run.checkpoint("rejected"))
    quarantine.awaitTermination()
    return _append_and_read(spark, run, rows)


def usage_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The select-all over the ``userlog`` stream as a changelog: only additions."""
    run = StreamRun(spark, "usage_changelog")
    decode_usage(table_stream(spark, folder, "usage_messages")).createOrReplaceTempView("userlog")
    changes = spark.sql("SELECT true AS is_add, * FROM userlog")
    return _append_and_read(spark, run, changes)


def unique_visitors_approx_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                                  files_per_increment: int | None = None) -> DataFrame:
    """Approximate hourly visitors, upserted after every increment.

    Each open window carries one sketch of fixed size.
    """
    estimate = F.hll_sketch_estimate(F.hll_union_agg("n"))
    plan = WindowPlan("1 hour", "1 hour", tumbling_values("1 hour", estimate, "visitors"),
                      select=page_view_rows, measure=F.hll_sketch_agg("user_id", 14),
                      merge=F.hll_union_agg("n"), upsert_keys=["window_start"])
    return _run_windows(spark, StreamRun(spark, "unique_visitors_approx_stream", run_id),
                        _page_views(spark, folder, files_per_increment), plan)


def _with_micros(df: DataFrame, *columns) -> DataFrame:
    return df.select(*columns, F.unix_micros("ts").alias("t"))


def login_fail_alerts_stream(spark: SparkSession, folder: str,
                             files_per_increment: int | None = None,
                             run_id: str | None = None) -> DataFrame:
    """Arrival-order login alerts; each user's last event is carried between increments.

    The carried events join the next increment as the first of their users.
    Passing the ``run_id`` of an earlier run resumes it.
    """
    run = StreamRun(spark, "login_fail_alerts_stream", run_id)
    out, last_events, schema = run.path("output"), run.path("last_events"), TABLES["login_events"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.unionByName(carried(spark, last_events, batch_id, schema)).persist()
        last = events.groupBy("user_id").agg(F.max_by(F.struct(*events.columns), "seq").alias("event"))
        write_batch(last.select("event.*"), last_events, batch_id)
        write_batch(login_fail_alerts(events), out, batch_id)
        events.unpersist()

    logins = table_stream(spark, folder, "login_events", max_files_per_trigger=files_per_increment)
    run_bounded(spark, lambda: start_foreach_batch(logins, handle, run.checkpoint()))
    shape = login_fail_alerts(spark.createDataFrame([], schema)).schema
    return read_batches(spark, out, shape).drop("batch_id")


def _settle_logins(spark: SparkSession, folder: str, run: StreamRun, files_per_increment: int | None,
                   tolerance: str, find: Callable[[DataFrame], DataFrame],
                   settle: Callable[[DataFrame, DataFrame, Watermark], tuple[DataFrame, DataFrame]]
                   ) -> DataFrame:
    """What ``find`` finds over the login stream, written once no later login can change it.

    ``find`` gets an increment's logins with those kept from earlier ones.
    ``settle(events, found, now)`` returns the results that became final and
    the logins to keep. Without ``now.after`` the input has ended and everything
    is final; such results are returned but not written, so a resumed run goes on.
    """
    out, kept, latest = run.path("output"), run.path("kept"), run.path("latest")
    schema, time_us, tolerance_us = TABLES["login_events"], F.unix_micros("ts"), interval_micros(tolerance)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        now = advance_watermark(batch, time_us, latest, batch_id, tolerance_us)
        events = on_time(batch, time_us, now).unionByName(carried(spark, kept, batch_id, schema))
        found = find(events).persist()
        final, keep = settle(events, found, now)
        write_batch(keep, kept, batch_id)
        write_batch(final, out, batch_id)
        found.unpersist()
        batch.unpersist()

    logins = table_stream(spark, folder, "login_events", max_files_per_trigger=files_per_increment)
    run_bounded(spark, lambda: start_foreach_batch(logins, handle, run.checkpoint()))
    done = last_batch(spark, kept) + 1
    newest = carried(spark, latest, done, "latest long").first()
    before = None if newest is None or newest.latest is None else newest.latest - tolerance_us
    events = carried(spark, kept, done, schema)
    rest, _ = settle(events, find(events), Watermark(before, None))
    return read_batches(spark, out, rest.schema).drop("batch_id").unionByName(rest)


def login_fail_pattern_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                              files_per_increment: int | None = None) -> DataFrame:
    """Event-time failure pairs, rows held until a 3 s watermark passes them.

    A login can pair with later ones for two seconds, so only those of the
    last seconds are kept.
    """
    def settle(events: DataFrame, pairs: DataFrame, now: Watermark) -> tuple[DataFrame, DataFrame]:
        second = F.unix_micros("last_fail_ts")
        if now.before is not None:
            pairs = pairs.where(second >= now.before)
        if now.after is None:
            return pairs, events.limit(0)
        recent = F.unix_micros("ts") >= now.after - interval_micros("2 seconds")
        return pairs.where(second < now.after), events.where(recent)

    run = StreamRun(spark, "login_fail_pattern_stream", run_id)
    return _settle_logins(spark, folder, run, files_per_increment, "3 seconds", login_fail_pattern, settle)


def login_fail_bursts_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                             files_per_increment: int | None = None) -> DataFrame:
    """Failure bursts, each reported when the watermark passes its two-second period.

    A user's logins are kept from the first failure of a burst still open, so
    the next increment finds the same burst again.
    """
    period = interval_micros("2 seconds")

    def settle(events: DataFrame, bursts: DataFrame, now: Watermark) -> tuple[DataFrame, DataFrame]:
        start, final = F.unix_micros("first_fail_ts"), bursts.where("fails >= 2")
        if now.after is None:
            return final, events.limit(0)
        recent = events.where(F.unix_micros("ts") > now.after - period)
        begun = (bursts.where((start > now.after - period) & (start < now.after))
                 .groupBy("user_id").agg(F.min(F.struct("first_fail_ts", "seq")).alias("open")))
        keep = recent.join(begun, "user_id", "left").where(
            (F.unix_micros("ts") >= now.after)
            | (F.struct(F.col("ts").alias("first_fail_ts"), "seq") >= F.col("open")))
        return final.where(start <= now.after - period), keep.select(*events.columns)

    run = StreamRun(spark, "login_fail_bursts_stream", run_id)
    return _settle_logins(spark, folder, run, files_per_increment, "5 seconds",
                          lambda events: login_fail_bursts(events, min_fails=1), settle)


_CAPPED = "user_id long, ad_id long, province string, city string, t long, status string"
# Hash buckets per day for the streaming click counters.
CAP_BUCKETS = 256


def _capped_clicks(spark: SparkSession, folder: str, files_per_increment: int | None) -> DataFrame:
    """Clicks with their status, numbered as they are read; none is too late to count."""
    from clickscope.streaming.processors import CAP_BUCKET_STATE, bucketed_click_cap
    clicks = table_stream(spark, folder, "ad_clicks", max_files_per_trigger=files_per_increment)
    rows = _with_micros(clicks, "user_id", "ad_id", "province", "city", utc_day("ts").alias("day"))
    bucket = F.pmod(F.xxhash64("user_id", "ad_id"), F.lit(CAP_BUCKETS))
    return rows.withColumn("bucket", bucket).groupBy("day", "bucket").applyInPandasWithState(
        bucketed_click_cap(100), _CAPPED, CAP_BUCKET_STATE, "append", "ProcessingTimeTimeout")


def cap_ad_clicks_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                         files_per_increment: int | None = None) -> DataFrame:
    """Clicks tagged as they arrive; warnings also go to a side-output table."""
    run = StreamRun(spark, "cap_ad_clicks_stream", run_id)
    tagged = _capped_clicks(spark, folder, files_per_increment)
    out_rows = tagged.select("user_id", "ad_id", "province", "city",
                             F.timestamp_micros("t").alias("ts"), "status")
    out = run.path("output")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        warnings = batch.where(F.col("status") == "warning").select(
            "user_id", "ad_id", "ts", F.lit(BLACKLIST_MESSAGE).alias("message"))
        write_batch(warnings, run.path("blacklist"), batch_id)
        write_batch(batch, out, batch_id)
        batch.unpersist()

    run_bounded(spark, lambda: start_foreach_batch(out_rows, handle, run.checkpoint(),
                                                   idle_batches=False))
    return read_batches(spark, out, out_rows.schema).drop("batch_id")


def unique_visitors_bloom_upsert(spark: SparkSession, folder: str, client_factory=None,
                                 run_id: str | None = None,
                                 files_per_increment: int | None = None) -> DataFrame:
    """Hourly bitmap visitor counts, upserted per window end after every increment.

    The distinct offsets of a window are carried until it closes. The totals
    that an increment may have changed also go to ``client_factory()`` clients
    (a key-value store) when one is given. Replaying an increment sends the
    same values, so the store stays right.
    """
    run = StreamRun(spark, "unique_visitors_bloom_upsert", run_id)
    totals = tumbling_values("1 hour", F.count("offset"), "visitors")
    windows = WindowStream(spark, run.root, WindowPlan(
        "1 hour", "1 hour", lambda panes: totals(panes).drop("window_start"), keys=["offset"],
        select=lambda rows: page_view_rows(rows).withColumn("offset", bitmap_offset("user_id")),
        upsert_keys=["window_end"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = windows.add(batch, batch_id)
        if client_factory is not None:
            publish_key_values(changed, client_factory, "window_end", "visitors")

    views = _page_views(spark, folder, files_per_increment)
    run_bounded(spark, lambda: start_foreach_batch(views, handle, run.checkpoint()))
    return windows.result(views)


def _url_rankings(spark: SparkSession, folder: str, run: StreamRun,
                  files_per_increment: int | None) -> DataFrame:
    """The last top five of each window; every increment ranks the windows still open.

    A row counts up to 61 seconds behind the latest one: a delay of one second
    and a minute in which closed windows are revised.
    """
    lines = table_stream(spark, folder, "access_lines", max_files_per_trigger=files_per_increment)
    start_append(access_rejects(lines), run.path("rejected"),
                 run.checkpoint("rejected")).awaitTermination()
    plan = WindowPlan("10 minutes", "5 seconds",
                      sliding_counts("10 minutes", "5 seconds", ["url"], "views"), keys=["url"],
                      finish=_ranked("url", 5), upsert_keys=["window_start", "rank"],
                      tolerance_us=interval_micros("61 seconds"))
    return _run_windows(spark, run, access_requests(lines).select("url", "ts"), plan)


def hot_urls_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                    files_per_increment: int | None = None) -> DataFrame:
    """Top five URLs per sliding ten minutes, revised for late rows; the final rankings."""
    run = StreamRun(spark, "hot_urls_stream", run_id)
    return _url_rankings(spark, folder, run, files_per_increment)


def hot_urls_early_results(spark: SparkSession, folder: str, run_id: str | None = None,
                           files_per_increment: int | None = None) -> DataFrame:
    """Every ranking written while windows were open, with the increment that wrote it."""
    run = StreamRun(spark, "hot_urls_early_results", run_id)
    final = _url_rankings(spark, folder, run, files_per_increment)
    revisions = read_batches(spark, run.path("output"), final.schema)
    return revisions.withColumnRenamed("batch_id", "revision")


def ad_clicks_by_province_stream(spark: SparkSession, folder: str, run_id: str | None = None,
                                 files_per_increment: int | None = None) -> DataFrame:
    """Accepted clicks per province and sliding hour, after the streaming click cap.

    Blacklist warnings go to a side output. Late clicks are numbered by the
    cap but count in no window.
    """
    run = StreamRun(spark, "ad_clicks_by_province_stream", run_id)
    tagged = _capped_clicks(spark, folder, files_per_increment).withColumn(
        "ts", F.timestamp_micros("t"))
    windows = WindowStream(spark, run.root, WindowPlan(
        "1 hour", "5 seconds", sliding_counts("1 hour", "5 seconds", ["province"], "clicks"),
        keys=["province"],
        select=lambda clicks: clicks.where(F.col("status") == "accepted").withColumn(
            "province", strip("province"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        windows.add(batch, batch_id)
        warnings = batch.where(F.col("status") == "warning").select(
            "user_id", "ad_id", "ts", F.lit(BLACKLIST_MESSAGE).alias("message"))
        write_batch(warnings, run.path("blacklist"), batch_id)
        batch.unpersist()

    run_bounded(spark, lambda: start_foreach_batch(tagged, handle, run.checkpoint(),
                                                   idle_batches=False))
    return windows.result(tagged)
