"""Each stream job, replayed in one increment, returns what its table query returns."""

from __future__ import annotations

import pytest

from clickscope.jobs import logins, streams
from frames import normalize, sort_all


def test_burst_stream_equals_table_query(spark, sf_small):
    got = sort_all(normalize(streams.login_fail_bursts_stream(spark, sf_small).toPandas()))
    want = sort_all(normalize(logins.login_fail_bursts(spark, sf_small).toPandas()))
    assert got.equals(want)


def test_approx_stream_within_bound(spark, sf_small):
    from clickscope.jobs import traffic
    exact = {r.window_start: r.visitors for r in traffic.unique_visitors(spark, sf_small).collect()}
    approx = {r.window_start: r.visitors
              for r in streams.unique_visitors_approx_stream(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_feed_report_equals_report_over_decoded_lines(spark, sf_small):
    from clickscope.plans.traffic import hot_items_report
    from clickscope.sources.csv_lines import decode_layout
    from clickscope.sources.tables import read_table
    decoded = decode_layout(read_table(spark, sf_small, "csv_lines"), "behavior")
    want = sort_all(normalize(hot_items_report(decoded).toPandas()))
    got = sort_all(normalize(streams.hot_items_feed(spark, sf_small).toPandas()))
    assert got.equals(want)
