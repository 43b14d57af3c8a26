"""Order outcomes, payment matching and the daily click cap on hand-made rows."""

from __future__ import annotations

from clickscope.plans import ads
from helpers import at, secs

ORDER_SCHEMA = "seq long, order_id long, event_type string, tx_id string, ts timestamp"
RECEIPT_SCHEMA = "tx_id string, pay_channel string, ts timestamp"


def _orders(spark, events):
    return spark.createDataFrame([(i, *e[:3], at(e[3])) for i, e in enumerate(events)], ORDER_SCHEMA)


CLICK_SCHEMA = "user_id long, ad_id long, province string, city string, ts timestamp"


def test_daily_cap_resets_each_day(spark):
    df = spark.createDataFrame([(7, 3, "p", "c", at(t)) for t in (1, 2, 3, 4, 86400)], CLICK_SCHEMA)
    out = sorted((secs(r.ts), r.status)
                 for r in ads.cap_ad_clicks(df, max_clicks=2).collect())
    assert [s for _, s in out] == ["accepted", "accepted", "warning", "blocked", "accepted"]


def test_identical_burst_keeps_every_row(spark):
    # 5000 identical clicks in one second, a made-up click-fraud burst
    df = spark.createDataFrame([(7, 3, "p", None, at(1))] * 5000 + [(7, 3, None, "x", at(1))],
                               CLICK_SCHEMA)
    counts = {r.status: r["count"] for r in ads.cap_ad_clicks(df).groupBy("status").count().collect()}
    assert counts == {"accepted": 100, "warning": 1, "blocked": 4900}
    # the null province sorts first, so it is click number 1
    first = ads.cap_ad_clicks(df).where("province IS NULL").first()
    assert first.status == "accepted"
    (warning,) = ads.ad_blacklist(df).collect()
    assert warning.message == "Click Over 100 times today."
