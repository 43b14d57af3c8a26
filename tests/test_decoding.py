"""Decoding of feed lines, access-log lines and JSON messages.

All lines and messages below are made up for the tests.
"""

from __future__ import annotations

from clickscope.sources.access_log import access_rejects, access_requests
from clickscope.sources.csv_lines import decode_layout, rejected_lines
from clickscope.sources.json_messages import decode_usage, device_fields, usage_rejects
from helpers import secs


def test_csv_lines(spark):
    lines = spark.createDataFrame([
        (1, "behavior", "7, 42 ,2,pv ,1717372800\r"),
        (2, "behavior", "7,42,2,pv"),
        (3, "behavior", "n/a,42,2,pv,1717372800"),
        (4, "behavior", "7,42,2,pv,1717372800.5"),
        (5, "behavior", "7,42,99999999999,pv,1717372800"),
        (6, "behavior", ""),
        (7, "receipt", "tx1, walletx ,1717372801,extra"),
        (8, "order", "9,create,,1717372800"),
        (9, "mystery", "1,2,3"),
    ], "msg_offset long, layout string, line string")
    (b,) = decode_layout(lines, "behavior").collect()
    assert (b.msg_offset, b.user_id, b.item_id, b.category_id, b.behavior) == (1, 7, 42, 2, "pv")
    assert secs(b.ts) == 0
    (r,) = decode_layout(lines, "receipt").collect()
    assert (r.tx_id, r.pay_channel) == ("tx1", "walletx")
    (o,) = decode_layout(lines, "order").collect()
    assert o.tx_id == ""
    assert sorted(x.msg_offset for x in rejected_lines(lines).collect()) == [2, 3, 4, 5, 6, 9]


def test_access_lines(spark):
    lines = spark.createDataFrame([
        (1, "192.0.2.1 - - 03/06/2024:00:00:07 +0000 GET /p/42"),
        (2, "192.0.2.1 u7 - 03/06/24:00:00:08 +0000 POST /a?b=c HTTP/1.1 200 5"),
        (3, "192.0.2.1  -  - 03/06/2024:00:00:07 +0000 GET /p/42"),
        (4, "192.0.2.1 - - 31/02/2024:00:00:07 +0000 GET /p/42"),
        (5, "192.0.2.1 - - [03/06/2024:00:00:07 +0000] \"GET /p HTTP/1.0\""),
        (6, ""),
        (7, "192.0.2.1 - - 03/06/2024:00:00:07 +0000 GET /søk/書籍"),
    ], "line_id long, line string")
    ok = {r.line_id: r for r in access_requests(lines).collect()}
    assert sorted(ok) == [1, 2, 7]
    assert secs(ok[2].ts) == 8 and ok[2].user_id == "u7" and ok[2].url == "/a?b=c"
    assert ok[7].url == "/søk/書籍"
    assert sorted(r.line_id for r in access_rejects(lines).collect()) == [3, 4, 5, 6]


def test_strict_usage_decoding(spark):
    messages = spark.createDataFrame([
        (1, '{"userId": 7, "day": "2024-06-03", "data": [{"package": "a.b", "activetime": 30}]}'),
        (2, '{"data": [], "day": null, "userId": 7, "extra": 1}'),
        (3, '{"userId": 7, "data": []}'),
        (4, '{"userId": 7, "day": "d", "data": [{"package": "a", "activetime": "30"}]}'),
        (5, '{"userId": 7, "day": "d", "data": [{"package": "a"'),
        (6, 'not json'),
        (7, '{"userId": 7, "day": "d", "data": [{"package": "a"}]}'),
        (8, '{"userId": "7", "day": "d", "data": null}'),
    ], "msg_offset long, value string")
    ok = {r.msg_offset: r for r in decode_usage(messages).collect()}
    assert sorted(ok) == [1, 2, 7]
    assert ok[1].data[0].activetime == 30 and ok[2].day is None
    assert ok[7].data[0].activetime is None
    assert sorted(r.msg_offset for r in usage_rejects(messages).collect()) == [3, 4, 5, 6, 8]


def test_device_fields(spark):
    messages = spark.createDataFrame([
        (1, '{"host": "h1", "ts": 1, "device": {"tid": "t1", "os": "ios", "sdk": "2", "model": "x"}, "time": 2}'),
        (2, '{"host": "h2", "device": null}'),
        (3, '{"device": {"tid": null}}'),
        (4, '{"host": "h4", "device": {"tid": "t4"'),
    ], "msg_offset long, value string")
    got = {r.msg_offset: (r.host, r.device and tuple(r.device), r.tid)
           for r in device_fields(messages).collect()}
    assert got == {1: ("h1", ("t1", "ios", "2"), "t1"), 2: ("h2", None, None),
                   3: (None, (None, None, None), None), 4: (None, None, None)}


def test_text_after_an_object_is_rejected(spark):
    from clickscope.sources.json_messages import usage_is_valid

    good = '{"userId": 1, "day": null, "data": []}'
    rows = spark.createDataFrame([(good + end,) for end in ("", " x", good, "]", "}", ',"a":1')], "value string")
    assert [r[0] for r in rows.select(usage_is_valid("value")).collect()] == [True] + [False] * 5
