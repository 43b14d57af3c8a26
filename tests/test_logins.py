"""Login-failure detection: boundary cases and a brute-force check of bursts."""

from __future__ import annotations

from clickscope.plans import logins
from clickscope.sources.tables import read_table
from helpers import at, secs

SCHEMA = "seq long, user_id long, ip string, event_type string, ts timestamp"


def _logins(spark, events):
    """``events``: (seconds, type) in arrival order, all for user 7."""
    return spark.createDataFrame(
        [(i, 7, "192.0.2.1", e, at(t)) for i, (t, e) in enumerate(events)], SCHEMA)


def _pairs(df):
    return sorted((secs(r.first_fail_ts),
                   secs(r.last_fail_ts)) for r in df.collect())


def test_three_quick_failures_give_two_alerts(spark):
    df = _logins(spark, [(0, "fail"), (1, "fail"), (2, " fail")])
    assert _pairs(logins.login_fail_alerts(df)) == [(0, 1), (1, 2)]
    assert _pairs(logins.login_fail_pattern(df)) == [(0, 1), (1, 2)]


def test_gap_of_exactly_two_seconds_does_not_match(spark):
    df = _logins(spark, [(0, "fail"), (2, "fail")])
    assert _pairs(logins.login_fail_alerts(df)) == []
    assert _pairs(logins.login_fail_pattern(df)) == []


def test_arrival_order_and_event_time_order_differ(spark):
    df = _logins(spark, [(0, "fail"), (2, "success"), (1, "fail")])
    assert _pairs(logins.login_fail_alerts(df)) == []
    assert _pairs(logins.login_fail_pattern(df)) == [(0, 1)]
    late = _logins(spark, [(10, "fail"), (0, "fail")])
    assert _pairs(logins.login_fail_alerts(late)) == [(10, 0)]
    assert _pairs(logins.login_fail_pattern(late)) == []


def test_burst_of_three(spark):
    df = _logins(spark, [(0, "fail"), (1, "fail"), (1, "fail"), (2, "fail")])
    out = [(r.fails, secs(r.first_fail_ts),
            secs(r.last_fail_ts), r.message)
           for r in logins.login_fail_bursts(df).collect()]
    assert out == [(3, 0, 1, "login fail in 2 seconds for 3 times")]


def test_success_cancels_open_burst(spark):
    df = _logins(spark, [(0, "fail"), (0.5, "fail"), (1, "success"), (1.5, "fail"), (1.8, "fail")])
    out = [(r.fails, secs(r.first_fail_ts)) for r in
           logins.login_fail_bursts(df).collect()]
    assert out == [(2, 1.5)]


def brute_force_bursts(events, within=2.0, min_fails=2):
    """Direct reading of the burst rule over (user, ts, seq, type) tuples."""
    out = []
    by_user = {}
    for e in events:
        by_user.setdefault(e[0], []).append(e)
    for user, evs in by_user.items():
        evs.sort(key=lambda e: (e[1], e[2]))
        burst = None
        for _, t, seq, etype in evs:
            inside = burst is not None and t < burst[0] + within
            if etype == "fail":
                if inside:
                    burst[2], burst[3] = t, burst[3] + 1
                    continue
                if burst is not None and burst[3] >= min_fails:
                    out.append((user, burst[0], burst[2], burst[1], burst[3]))
                burst = [t, seq, t, 1]
            elif etype == "success" and burst is not None:
                if not inside and burst[3] >= min_fails:
                    out.append((user, burst[0], burst[2], burst[1], burst[3]))
                burst = None
        if burst is not None and burst[3] >= min_fails:
            out.append((user, burst[0], burst[2], burst[1], burst[3]))
    return sorted(out)


def test_bursts_match_brute_force_on_odd_table(spark, odd_folder):
    table = read_table(spark, odd_folder, "login_events")
    events = [(r.user_id, secs(r.ts), r.seq, r.event_type.strip())
              for r in table.collect()]
    want = brute_force_bursts([e for e in events if e[3] in ("fail", "success")])
    got = sorted((r.user_id, secs(r.first_fail_ts), secs(r.last_fail_ts), r.seq, r.fails)
                 for r in logins.login_fail_bursts(table).collect())
    assert got == want
    assert len(want) > 0
