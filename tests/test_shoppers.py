"""Visits, funnels, attribution, takeovers and recommendations on rows made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F
from clickscope.operators.pairs import count_together, pairs_in_groups
from clickscope.functions.columns import utc_day
from clickscope.plans import ads, buyers, logins, urls
from clickscope.session import shuffle_files_removed
from helpers import at, rows, secs

BEHAVIOR = "user_id long, item_id long, category_id int, behavior string, ts timestamp"
CLICKS = "user_id long, ad_id long, province string, city string, ts timestamp"
LOGINS = "seq long, user_id long, ip string, event_type string, ts timestamp"


def _behavior(spark, events):
    return spark.createDataFrame([(u, i, c, b, at(t)) for u, i, c, b, t in events], BEHAVIOR)


def test_takeovers_match_a_plain_scan(spark):
    rng = random.Random(2)
    events, t = [], 3000.0
    for seq in range(3000):  # an account under attack for an hour and more
        t += rng.choice([0, 0.5, 1.9, 1.9, 2])
        events.append((seq, 1, None, rng.choice(["fail", " fail", "fail", "success", "logout"]), at(t)))
    wanted, run = [], []
    for seq, _, _, kind, ts in events:
        near = run and (ts - run[-1]).total_seconds() < 2
        if kind.strip() == "fail":
            run = [*run, ts] if near else [ts]
        else:
            if kind == "success" and near and len(run) >= 2:
                wanted.append((seq, run[0], ts, len(run)))
            run = []
    out = logins.account_takeovers(spark.createDataFrame(events, LOGINS))
    found = sorted((r.seq, secs(r.first_fail_ts), secs(r.success_ts), r.fails) for r in out.collect())
    assert len(wanted) > 100
    assert found == [(s, secs(a), secs(b), n) for s, a, b, n in wanted]


def test_every_pair_of_a_large_group_meets_once(spark):
    df = spark.createDataFrame([(g, v) for g, n in ((1, 60), (2, 1), (None, 3)) for v in range(n)], "g int, v long")
    pairs = Counter(rows(pairs_in_groups(df.where("g IS NOT NULL"), ["g"], "v", part_rows=7), "g", "a", "b"))
    assert pairs == Counter((1, a, b) for b in range(60) for a in range(b))


def test_purchases_go_to_the_last_accepted_click(spark):
    clicks = [(1, 9, 0), (1, 8, 10), (1, 7, 10), (2, 9, 0)] + [(3, 5, t) for t in range(101)]
    clicks = spark.createDataFrame([(u, a, None, None, at(t)) for u, a, t in clicks], CLICKS)
    bought = _behavior(spark, [(1, 1, 1, "buy", 10), (1, 1, 1, "buy", 10), (1, 1, 1, "buy", 9), (1, 1, 1, "pv", 9),
                               (2, 1, 1, "buy", 86400), (3, 1, 1, "buy", 99 + 86399), (3, 1, 1, "buy", 100 + 86399)])
    out = ads.ad_purchase_attribution(clicks, bought)
    assert sorted(rows(out, "ad_id", "clicks", "purchases", "buyers")) == [
        (5, 100, 1, 1), (7, 1, 2, 1), (8, 1, 0, 0), (9, 2, 1, 1)]


def test_lifetime_cap_counts_on_over_days(spark):
    times = [t * 3000 for t in range(150)]  # one pair clicking over five days
    df = spark.createDataFrame([(1, 2, None, None, at(t)) for t in times] + [(1, 3, None, None, at(0))] * 100, CLICKS)
    groups = ads.numbered_clicks(df, per_day=False)
    (row,) = ads.lifetime_blacklist(groups).collect()
    assert (row.ad_id, secs(row.warned_ts), row.dropped_clicks) == (2, times[100], 50)
    assert ads.accepted_clicks(groups).count() == df.count() - row.dropped_clicks


def test_written_queries_leave_no_shuffle_files(spark, tmp_path):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {f.name for folder in disk.localDirsString() for f in Path(folder).rglob("shuffle_*")}

    before = shuffled()
    with shuffle_files_removed(spark):
        spark.range(100).groupBy("id").count().write.parquet(str(tmp_path / "out"))
    for _ in range(100):  # Spark removes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


DAY = 86400


def test_buyers_are_learned_from_what_comes_before_a_purchase(spark):
    rng = random.Random(4)
    events, liked = [], {}
    for user in range(1000):  # users buy on exactly the days after they marked a favourite
        for day in range(6):
            if liked.get((user, day - 1)):
                events.append((user, 1, 1, "buy", day * DAY + 9))
            liked[user, day] = rng.random() < 0.2
            events += [(user, 1, 1, "fav", day * DAY + 5)] * liked[user, day]
            events += [(user, 1, 1, "pv", day * DAY + 7)] * rng.randrange(4)
    df = _behavior(spark, events)
    last = df.where(F.col("ts") >= F.lit(at(5 * DAY))).select(utc_day("ts")).first()[0]
    scores = {r.user_id: r.score for r in buyers.score_buyers(buyers.shopper_histories(df, last), last).collect()}
    assert set(scores) == {u for u, *_, t in events if t < 5 * DAY}
    bought = [s for u, s in scores.items() if liked[u, 4]]
    others = [s for u, s in scores.items() if not liked[u, 4]]
    above = sum((b > o) + (b == o) / 2 for b in bought for o in others)
    assert above >= 0.9 * len(bought) * len(others)


def test_without_purchases_busier_shoppers_score_higher(spark):
    df = _behavior(spark, [(1, 1, 1, "pv", 0), (2, 1, 1, "pv", 0), (2, 1, 1, "pv", 1), (3, 1, 1, "pv", DAY)])
    last = df.agg(F.max(utc_day("ts"))).first()[0]
    scores = dict(rows(buyers.score_buyers(buyers.shopper_histories(df, last), last), "user_id", "score"))
    assert set(scores) == {1, 2} and scores[2] > scores[1]


def test_search_terms_are_decoded(spark):
    cases = {
        "/search?q=phone+case": "phone case", "/search?page=2&q=Phone%20Case&x=1": "phone case", "/search?q=CAF%C3%A9": "café",
        "/search?q=a&q=b": "a", "/search?q&q=b": "", "/search?xq=1": "", "/search?q=%20a%2Bb%09#&q=c": "a+b", "/search#?q=a": "",
        "/search?page=1#&q=a": "", "/searches?q=a": "", "/search?q=50%+Off": "50%+off", "/search?q=A+%E9": "a+%e9",
        "/search?q=%+1": "%+1", "/search?q=%EF%BF%BD": "\ufffd", "/search?q=%ED%A0%80": "%ed%a0%80", "/search?q=a=b": "a=b", "/": ""}
    df = spark.createDataFrame([(u, w, at(0), ip) for u, w in cases.items() for ip in "aab"], "url string, wanted string, ts timestamp, ip string")
    out = df.select("url", "wanted", urls.search_term(F.col("url")).alias("term")).distinct().collect()
    assert {r.url: r.term for r in out} == cases
    found = {r.term: (r.searches, r.clients) for r in urls.search_terms(df).collect()}
    assert found["phone case"] == (6, 2) and "" not in found


def test_members_of_pairs_are_counted_once_however_lists_are_dealt(spark):
    rng = random.Random(8)
    held = [(rng.randrange(12), rng.randrange(3), min(rng.randrange(40), rng.randrange(40))) for _ in range(600)]
    wanted = Counter()
    for user in range(12):
        days = [{v for u, d, v in held if (u, d) == (user, day)} for day in range(3)]
        wanted.update({(a, b) for day in days for a in day for b in day if a != b})
    df = spark.createDataFrame(held, "user long, day int, item long")
    for limits in ({}, {"part_values": 4, "busy_rows": 7}):
        out = count_together(df, "user", "item", ["day"], **limits)
        assert {(r.value, r.other): r.members for r in out.collect()} == wanted
        assert out.count() == len(wanted)
