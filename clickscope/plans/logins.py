"""Repeated login-failure detection over the login log.

Rows follow ``schemas.LOGIN_EVENTS``; ``event_type`` is compared after
stripping surrounding white space (``fail`` or ``success``) and ``seq`` is
the arrival position.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.functions.columns import interval_micros, strip
from clickscope.operators.runs import find_runs
from clickscope.operators.sequences import (adjacent_pairs, arrival_block, fill_forward,
                                            next_row, previous_row, time_block)

ALERT_MESSAGE = "login fail in 2 seconds."
PATTERN_MESSAGE = "login fail"

ALERT_COLUMNS = ["user_id", "first_fail_ts", "last_fail_ts", "seq", "message"]


def _typed(logins: DataFrame) -> DataFrame:
    return logins.select("seq", "user_id", "ip", strip("event_type").alias("etype"), "ts")


def _within(later: str, earlier: str, within_us: int):
    return F.unix_micros(F.col(later)) < F.unix_micros(F.col(earlier)) + F.lit(within_us)


def login_fail_alerts(logins: DataFrame, within: str = "2 seconds",
                      message: str = ALERT_MESSAGE) -> DataFrame:
    """Failures arriving right after a failure of the same user less than ``within`` later.

    Events of a user are taken in arrival (``seq``) order. There is no lower
    bound on the gap, so an older failure arriving later alerts too.
    """
    is_fail = F.col("etype") == "fail"
    pairs = adjacent_pairs(_typed(logins), ["user_id"], ["seq"], arrival_block("seq"),
                           is_fail, is_fail, "ts", interval_micros(within))
    return pairs.select("user_id", F.col("prev.ts").alias("first_fail_ts"),
                        F.col("ts").alias("last_fail_ts"), "seq",
                        F.lit(message).alias("message"))


def adjacent_failures(events: DataFrame, key: str, within: str,
                      carry: list[str]) -> DataFrame:
    """Pairs of consecutive failures of one key less than ``within`` apart.

    Events are ordered by ``ts`` then ``seq``; matches overlap. Returns the
    second failure's row with a ``prev`` struct of ``ts`` and ``carry`` for
    the first.
    """
    is_fail = F.col("etype") == "fail"
    return adjacent_pairs(events, [key], ["ts", "seq"], time_block("ts"), is_fail, is_fail,
                          "ts", interval_micros(within), carry)


def login_fail_pattern(logins: DataFrame, within: str = "2 seconds",
                       message: str = PATTERN_MESSAGE) -> DataFrame:
    """Two consecutive failures of a user, in event-time order, less than ``within`` apart."""
    pairs = adjacent_failures(_typed(logins), "user_id", within, [])
    return pairs.select("user_id", F.col("prev.ts").alias("first_fail_ts"),
                        F.col("ts").alias("last_fail_ts"), "seq",
                        F.lit(message).alias("message"))


def login_fail_pattern_by_ip(logins: DataFrame, within: str = "2 seconds") -> DataFrame:
    """As :func:`login_fail_pattern`, keyed by client address across accounts."""
    events = _typed(logins).where(F.col("ip").isNotNull())
    pairs = adjacent_failures(events, "ip", within, ["user_id"])
    return pairs.select("ip", F.col("prev.user_id").alias("first_user_id"),
                        F.col("user_id").alias("last_user_id"),
                        F.col("prev.ts").alias("first_fail_ts"),
                        F.col("ts").alias("last_fail_ts"), "seq")


_BURST_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("t0", T.LongType()),
    T.StructField("t_last", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("fails", T.LongType()),
])


def _burst_scanner(within_us: int, min_fails: int):
    """A ``mapInPandas`` function turning sorted failure runs into bursts.

    Input rows are failures sorted by user, run, ts and seq; ``next_success``
    is the time of the success right after a failure (or -1). A burst opens
    at a failure ``t0`` and takes the failures before ``t0 + within``; the
    next failure of the run opens the next burst. Only a run's last burst can
    be cancelled, by the success that ends the run.
    """

    def scan(batches):
        cur = None  # [user, run, t0, seq0, t_last, fails, next_success]
        out = {k: [] for k in ("user_id", "t0", "t_last", "seq", "fails")}

        def emit(b, cancelled):
            if not cancelled and b[5] >= min_fails:
                for k, v in zip(("user_id", "t0", "t_last", "seq", "fails"),
                                (b[0], b[2], b[4], b[3], b[5])):
                    out[k].append(int(v))

        for pdf in batches:
            users, runs = pdf["user_id"].to_numpy(), pdf["run"].to_numpy()
            times, seqs = pdf["t"].to_numpy(), pdf["seq"].to_numpy()
            succ = pdf["next_success"].to_numpy()
            for i in range(len(pdf)):
                u, r, t = users[i], runs[i], times[i]
                if cur is not None and cur[0] == u and cur[1] == r:
                    if t < cur[2] + within_us:
                        cur[4], cur[5], cur[6] = t, cur[5] + 1, succ[i]
                        continue
                    emit(cur, False)
                elif cur is not None:
                    emit(cur, 0 <= cur[6] < cur[2] + within_us)
                cur = [u, r, t, seqs[i], t, 1, succ[i]]
            if out["user_id"]:
                yield pd.DataFrame(out)
                out = {k: [] for k in out}
        if cur is not None:
            emit(cur, 0 <= cur[6] < cur[2] + within_us)
        if out["user_id"]:
            yield pd.DataFrame(out)

    return scan


def login_fail_bursts(logins: DataFrame, min_fails: int = 2,
                      within: str = "2 seconds") -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``within`` that no success interrupts.

    Events of a user are ordered by ts, then seq. Failures split into runs at
    every success and at every gap of ``within`` or more: no burst can span
    either, so runs are independent. Runs are found with parallel scans; each
    run is then walked in order by one task (runs of one user go to many
    tasks), keeping only the open burst in memory.
    """
    within_us = interval_micros(within)
    events = _typed(logins).where(F.col("etype").isin("fail", "success")).withColumn(
        "is_fail", F.col("etype") == "fail")
    blk = time_block("ts")
    with_prev = previous_row(events, ["user_id"], ["ts", "seq"], blk, ["is_fail", "ts"])
    with_next = next_row(with_prev, ["user_id"], ["ts", "seq"], blk, ["is_fail", "ts"])
    starts = (F.col("prev").isNull() | ~F.col("prev.is_fail")
              | ~_within("ts", "prev.ts", within_us))
    failures = with_next.where("is_fail").select(
        "user_id", "seq", "ts",
        F.when(starts, F.col("seq")).alias("__start"),
        F.coalesce(F.when(~F.col("next.is_fail"), F.unix_micros("next.ts")),
                   F.lit(-1)).alias("next_success"))
    runs = fill_forward(failures, ["user_id"], ["ts", "seq"], blk, F.col("__start"), "run")
    ordered = (runs.select("user_id", "run", F.unix_micros("ts").alias("t"), "seq",
                           "next_success")
               .repartition("user_id", "run")
               .sortWithinPartitions("user_id", "run", "t", "seq"))
    bursts = ordered.mapInPandas(_burst_scanner(within_us, min_fails), _BURST_SCHEMA)
    return bursts.select(
        "user_id", F.timestamp_micros("t0").alias("first_fail_ts"),
        F.timestamp_micros("t_last").alias("last_fail_ts"), "seq",
        F.format_string("login fail in 2 seconds for %d times", "fails").alias("message"),
        "fails")


def account_takeovers(logins: DataFrame, min_fails: int = 2, within: str = "2 seconds") -> DataFrame:
    """Successes that directly end a rapid run of at least ``min_fails`` failures.

    Events of a user are ordered by ``ts``, then ``seq``; a run goes on while a
    failure is followed less than ``within`` later. ``seq``, ``ip`` and
    ``success_ts`` are the success's own.
    """
    def breaks(previous, row):
        return ((previous["etype"] != "fail")
                | (F.unix_micros(row["ts"]) >= F.unix_micros(previous["ts"]) + interval_micros(within)))

    runs = find_runs(_typed(logins), ["user_id"], ["ts", "seq"], time_block("ts"), breaks,
                     carry=["etype", "ip"], totals={"fails": F.col("etype") == "fail"})
    taken = runs.where((F.col("last.etype") == "success") & (F.col("fails") >= min_fails))
    return taken.select("last.seq", "user_id", "last.ip", F.col("first.ts").alias("first_fail_ts"),
                        F.col("last.ts").alias("success_ts"), "fails")
