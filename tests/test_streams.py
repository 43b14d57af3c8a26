"""Stream jobs: late rows across increments, and resuming from a checkpoint."""

from __future__ import annotations

import os
import random
import tempfile
import time
from collections import Counter

import pytest

from clickscope.jobs import streams
from clickscope.plans import logins
from helpers import at, secs

BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
LOGINS = "seq long, user_id long, ip string, event_type string, ts timestamp"


def _write_increments(spark, folder, name, schema, increments):
    """Write each increment as its own file of table ``name``, oldest first."""
    path = os.path.join(folder, f"{name}.parquet")
    for rows in increments:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        time.sleep(1.1)  # distinct file times keep the increments in order


# The second increment holds a row that comes too late although its window is
# open (3000 s, by user 2), and one exactly a second behind (3499 s), which counts.
TIMES = [[(1, 0), (1, 10), (1, 3500)], [(1, 3499), (2, 3000)], [(1, 7300)]]
ON_TIME = [0, 10, 3500, 3499, 7300]


def _in_two_runs(spark, job, name, schema, increments):
    """The job's rows after it was stopped and resumed with the last increment."""
    folder = tempfile.mkdtemp(prefix="feed-")
    for part in (increments[:-1], increments[-1:]):
        _write_increments(spark, folder, name, schema, part)
        out = job(spark, folder, run_id=os.path.basename(folder), files_per_increment=1)
        rows = out.collect()
    return rows


def _behavior():
    return [[(user, user, 1, "pv", at(t)) for user, t in part] for part in TIMES]


@pytest.mark.parametrize("job,value", [
    (streams.page_views_stream, [4, 1]), (streams.unique_visitors_stream, [1, 1]),
    (streams.unique_visitors_approx_stream, [1, 1]), (streams.unique_visitors_bloom_upsert, [1, 1])])
def test_late_rows_count_in_no_open_hour(spark, job, value):
    got = _in_two_runs(spark, job, "user_behavior", BEHAVIOR, _behavior())
    assert [r[-1] for r in sorted(got)] == value


def _sliding(times, size, slide):
    """Rows per window end, counted one by one."""
    ends = Counter()
    for t in times:
        first = int(t // slide) * slide + slide
        ends.update(range(first, first + size, slide))
    return dict(ends)


def test_late_rows_count_in_no_sliding_window(spark):
    items = _in_two_runs(spark, streams.hot_items_stream, "user_behavior", BEHAVIOR, _behavior())
    assert {secs(r.window_end): r.views for r in items} == _sliding(ON_TIME, 3600, 300)
    assert {r.item_id for r in items} == {1}
    events = [[(str(user), "CLICK", None, at(t)) for user, t in part] for part in TIMES]
    schema = "user_id string, behavior string, channel string, ts timestamp"
    for job in (streams.marketing_total_stream, streams.marketing_by_channel_stream):
        counts = _in_two_runs(spark, job, "marketing_events", schema, events)
        assert len(counts) == len({r.window_end for r in counts})
        assert {secs(r.window_end): r.events for r in counts} == _sliding(ON_TIME, 3600, 10)


def test_late_lines_count_in_no_report(spark):
    lines = [[(n, "behavior", f"{user},{user},1,pv,{int(at(t).timestamp())}")
              for n, (user, t) in enumerate(part)] for part in TIMES]
    reports = _in_two_runs(spark, streams.hot_items_feed, "csv_lines",
                           "msg_offset long, layout string, line string", lines)
    assert {secs(r.window_end) for r in reports} == set(_sliding(ON_TIME, 3600, 300))
    assert not any("item=2" in r.report for r in reports)


def test_url_rankings_are_revised_for_a_minute(spark):
    line = lambda url, t: f"192.0.2.1 - - {at(t):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"
    parts = [[("/a", 100), ("/a", 400)], [("/b", 339), ("/late", 338)], [("/a", 2000)]]
    lines = [[(n, line(url, t)) for n, (url, t) in enumerate(part)] for part in parts]
    got = _in_two_runs(spark, streams.hot_urls_stream, "access_lines",
                       "line_id long, line string", lines)
    views = lambda url: {secs(r.window_end): r.views for r in got if r.url == url}
    assert views("/a") == _sliding([100, 400, 2000], 600, 5)
    assert views("/b") == _sliding([339], 600, 5)
    assert {r.url for r in got} == {"/a", "/b"}


def test_alert_stream_resumes_without_repeating(spark):
    folder = tempfile.mkdtemp(prefix="logins-")
    first = [(0, 7, "192.0.2.1", "fail", at(0)), (1, 7, "192.0.2.1", "fail", at(1))]
    second = [(2, 7, "192.0.2.1", "fail", at(1.5)), (3, 8, "192.0.2.9", "fail", at(3))]
    _write_increments(spark, folder, "login_events", LOGINS, [first])
    run_id = "resume-test"
    part = streams.login_fail_alerts_stream(spark, folder, run_id=run_id)
    assert [r.seq for r in part.collect()] == [1]
    _write_increments(spark, folder, "login_events", LOGINS, [second])
    full = streams.login_fail_alerts_stream(spark, folder, run_id=run_id)
    assert sorted(r.seq for r in full.collect()) == [1, 2]


def _random_logins(n, disorder):
    """Made-up logins of three users, each at most ``disorder`` seconds behind the latest."""
    rng, t, out = random.Random(5), 3000.0, []
    for seq in range(n):
        t += rng.choice([0, 0.5, 0.5, 1, 1.5])
        kind = rng.choice(["fail", "fail ", "fail", "success", "logout"])
        out.append((seq, rng.randrange(3), None, kind, at(t - rng.choice([0, 0, disorder]))))
    return out


@pytest.mark.parametrize("job,table_query,disorder", [
    (streams.login_fail_alerts_stream, logins.login_fail_alerts, 60),
    (streams.login_fail_pattern_stream, logins.login_fail_pattern, 3),
    (streams.login_fail_bursts_stream, logins.login_fail_bursts, 5)])
def test_login_streams_find_the_same_in_any_increments(spark, job, table_query, disorder):
    events = _random_logins(400, disorder)
    got = _in_two_runs(spark, job, "login_events", LOGINS, [events[:7], events[7:90], events[90:93], events[93:]])
    want = table_query(spark.createDataFrame(events, LOGINS)).collect()
    assert len(want) > 20 and sorted(got) == sorted(want)


@pytest.mark.parametrize("job,tolerance", [
    (streams.login_fail_pattern_stream, 3), (streams.login_fail_bursts_stream, 5)])
def test_late_logins_are_ignored(spark, job, tolerance):
    fail = lambda seq, t: (seq, 1, None, "fail", at(t))
    got = _in_two_runs(spark, job, "login_events", LOGINS, [
        [fail(0, 80), fail(1, 100)], [fail(2, 81), fail(3, 100 - tolerance), fail(4, 101 - tolerance)]])
    assert [secs(r.first_fail_ts) for r in got] == [100 - tolerance]


ORDERS = "seq long, order_id long, event_type string, tx_id string, ts timestamp"


def _events(*rows):
    return [(seq, order, kind, None, at(t)) for seq, order, kind, t in rows]


# Order 1 is created again hours later, order 2 is paid hours late, order 3 is
# paid before its create, order 4 stays open; event 7 comes too late to count.
ORDER_INCREMENTS = [
    _events((0, 1, "create", 0), (1, 2, "create", 10), (2, 3, "pay", 20), (3, 1, "pay", 30)),
    _events((4, 3, "create", 5000), (5, 9, "create", 5001)),
    _events((6, 1, "create", 20000), (8, 2, "pay", 20001)),
    _events((7, 9, "pay", 5002), (9, 4, "create", 30000)),
]


def _order_rows(spark, job, columns):
    """The job's rows, one increment at a time, stopped halfway and resumed."""
    folder = tempfile.mkdtemp(prefix="orders-")
    for part in (ORDER_INCREMENTS[:2], ORDER_INCREMENTS[2:]):
        _write_increments(spark, folder, "order_events", ORDERS, part)
        out = job(spark, folder, run_id=os.path.basename(folder), files_per_increment=1)
        rows = sorted(tuple(r) for r in out.select(columns).collect())
    return rows


def test_late_clicks_are_capped_but_count_in_no_window(spark):
    folder = tempfile.mkdtemp(prefix="clicks-")
    clicks = lambda *times: [(1, 5, "north", "x", at(t)) for t in times]
    schema = "user_id long, ad_id long, province string, city string, ts timestamp"
    _write_increments(spark, folder, "ad_clicks", schema, [clicks(*range(98), 4000),
                                                        clicks(50, 4001, 4002)])
    tagged = streams.cap_ad_clicks_stream(spark, folder, files_per_increment=1)
    counts = {r.status: r["count"] for r in tagged.groupBy("status").count().collect()}
    assert counts == {"accepted": 100, "warning": 1, "blocked": 1}
    windows = streams.ad_clicks_by_province_stream(spark, folder, files_per_increment=1)
    assert max(r.clicks for r in windows.collect()) == 98
