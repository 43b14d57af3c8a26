"""Sliding-window sums by panes and a sweep line equal the row-copying windows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from clickscope.functions.bitmap import bitmap_offset
from clickscope.operators import windows
from clickscope.operators.windows import sliding_sums, sliding_windows_by_copy, top_n
from clickscope.plans import traffic
from helpers import at


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for _ in range(n):
        key = rnd.choice(["a", "b", None, "c"])
        # Times cluster on pane edges and repeat, including exact duplicates.
        t = rnd.choice([0, 5, 9.999, 10, 59.5, 60, 61, 3599, 3600, 7201]) + rnd.randint(0, 40) * 10
        data.append((key, at(t)))
    data += [("a", at(0))] * 5
    return spark.createDataFrame(data, "k string, ts timestamp")


def _collect(df):
    return sorted(((r.window_start, r.window_end, r.k or "", r.k is None, r.rows)
                   for r in df.collect()))


def test_sweep_equals_window_copies(spark):
    df = _events(spark)
    for size, slide, block in [("1 minute", "10 seconds", None), ("1 minute", "10 seconds", 6),
                               ("10 minutes", "1 minute", 10), ("30 seconds", "30 seconds", None)]:
        got = sliding_sums(df, "ts", size, slide, keys=["k"], block_windows=block)
        want = sliding_windows_by_copy(df, "ts", size, slide, keys=["k"])
        assert _collect(got) == _collect(want), (size, slide, block)


def test_sweep_sums_and_no_empty_windows(spark):
    df = _events(spark).withColumn("v", F.lit(2))
    got = sliding_sums(df, "ts", "1 minute", "20 seconds", keys=["k"], sums={"s": F.col("v")})
    assert got.where("rows = 0 OR s <> 2 * rows").count() == 0
    # every row lies in size / slide windows
    assert got.agg(F.sum("rows")).first()[0] == 3 * df.count()


def test_four_items_rank_in_each_of_twelve_windows(spark):
    df = spark.createDataFrame([(1, i, 1, "pv", at(0)) for i in (4, 3, 2, 1)],
                               "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    out = traffic.hot_items(df).collect()
    assert len({r.window_start for r in out}) == 12
    for w in {r.window_start for r in out}:
        ranked = sorted((r.rank, r.item_id) for r in out if r.window_start == w)
        assert ranked == [(1, 1), (2, 2), (3, 3)]


def test_top_n_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("w", "b", 2), ("w", "a", 2), ("w", "c", 3)], "w string, k string, n long")
    out = top_n(df, ["w"], [F.desc("n"), F.asc("k")], 2).collect()
    assert sorted((r["rank"], r.k) for r in out) == [(1, "c"), (2, "a")]


def test_bitmap_offsets(spark):
    df = spark.createDataFrame([(8,), (543462,)], "user_id long")
    got = [r.o for r in df.select(bitmap_offset("user_id").alias("o")).collect()]
    assert got == [56, 162037552]
    small = spark.createDataFrame([(1,), (9,)], "user_id long")
    assert {r.o for r in small.select(bitmap_offset("user_id", bits=8).alias("o")).collect()} == {1}


def test_hourly_counts_and_visitors(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "pv", at(0)), (1, 2, 1, " pv", at(3599)), (2, 3, 1, "pv ", at(3600)),
         (3, 3, 1, "PV", at(10)), (4, 3, None, "cart", at(20))],
        "user_id long, item_id long, category_id int, behavior string, ts timestamp")
    views = sorted((r.window_start, r.views) for r in traffic.page_views(df).collect())
    visitors = sorted((r.window_start, r.visitors) for r in traffic.unique_visitors(df).collect())
    assert [v for _, v in views] == [2, 1]
    assert [v for _, v in visitors] == [1, 1]


def test_approx_visitors_within_five_percent(spark, sf_medium):
    from clickscope.sources.tables import read_table
    behavior = read_table(spark, sf_medium, "user_behavior")
    exact = {r.window_start: r.visitors for r in traffic.unique_visitors(behavior).collect()}
    approx = {r.window_start: r.visitors for r in traffic.unique_visitors_approx(behavior).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[w] - exact[w]) <= 0.05 * exact[w] for w in exact)


def test_running_visitors_never_fall_and_end_at_bitmap_count(spark, sf_small):
    from clickscope.sources.tables import read_table
    behavior = read_table(spark, sf_small, "user_behavior")
    running = traffic.unique_visitors_running(behavior).toPandas().sort_values(["window_start", "ts"])
    assert (running.groupby("window_start")["visitors"].diff().fillna(0) >= 0).all()
    last = running.groupby("window_start")["visitors"].last().to_dict()
    bloom = {r.window_start: r.visitors for r in traffic.unique_visitors_bloom(behavior).collect()}
    assert {k.to_pydatetime() if hasattr(k, "to_pydatetime") else k: v for k, v in last.items()} \
        == {k: v for k, v in bloom.items()}


def test_closed_form_offsets_equal_the_fold(spark):
    from clickscope.functions.bitmap import bitmap_offset_by_fold
    ids = [0, 1, 9, 10, 99, 12345, 543462, 1000001, 2 ** 40 + 7, 9223372036854775807,
           -5, -9223372036854775808]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    for bits in (1 << 29, 8, 1000):
        got = df.select(bitmap_offset("user_id", bits).alias("a"),
                        bitmap_offset_by_fold("user_id", bits).alias("b")).collect()
        assert all(r.a == r.b for r in got), bits


def test_windows_of_few_rows_are_dealt_over_all_tasks(spark):
    df = spark.createDataFrame([(i, at(i * 60)) for i in range(500)], "item_id long, ts timestamp")
    out = sliding_sums(df, "ts", "1 hour", "5 minutes", keys=["item_id"])
    assert out.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert out.count() == 500 * 12


def test_more_rows_make_more_window_tasks(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 25)
    df = spark.range(500).select(F.col("id").alias("item_id"), F.timestamp_seconds("id").alias("ts"))
    out = sliding_sums(df, "ts", "1 hour", "5 minutes", keys=["item_id"])
    assert out.rdd.getNumPartitions() == 20
    assert out.count() == 500 * 12


def test_more_rows_make_more_pane_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 25)
    df = spark.range(500).select(F.col("id").alias("item_id"), F.timestamp_seconds("id").alias("ts"))
    sliding_sums(df, "ts", "1 hour", "5 minutes", keys=["item_id"]).explain()
    shuffles = re.findall(r"hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out)
    assert shuffles and set(shuffles) == {"20"}


def test_parts_of_a_busy_pane_are_added_up(spark):
    df = spark.range(1000).select(F.lit(1).alias("item_id"), F.timestamp_seconds(F.col("id") % 250).alias("ts"))
    out = sliding_sums(df, "ts", "1 hour", "5 minutes", keys=["item_id"]).collect()
    assert [r.rows for r in out] == [1000] * 12
