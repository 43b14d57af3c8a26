"""Block-parallel ordered scans equal a plain per-key scan, whatever the blocks."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from clickscope.operators.sequences import fill_backward, fill_forward, next_row, previous_row


def _frame(spark, seed=3, n=300):
    rnd = random.Random(seed)
    data = [(rnd.choice([1, 2, 3, None]), i, rnd.choice([None, None, rnd.randint(0, 99)]))
            for i in range(n)]
    return spark.createDataFrame(data, "k long, seq long, v long")


def _brute(pdf, forward, inclusive):
    out = {}
    for _, g in pdf.groupby(pdf["k"].fillna(-1)):
        g = g.sort_values("seq")
        vals = g["v"].tolist()
        seqs = g["seq"].tolist()
        for i, s in enumerate(seqs):
            idx = range(i if inclusive else i - 1, -1, -1) if forward else \
                range(i if inclusive else i + 1, len(vals))
            out[s] = next((vals[j] for j in idx if not pd.isna(vals[j])), None)
    return out


def test_fill_forward_and_backward_match_brute_force(spark):
    df = _frame(spark)
    pdf = df.toPandas()
    for rows_per_block in (7, 50, 1000):
        block = F.floor(F.col("seq") / rows_per_block).cast("long")
        for forward in (True, False):
            for inclusive in (True, False):
                scan = fill_forward if forward else fill_backward
                got = scan(df, ["k"], ["seq"], block, F.col("v"), "out", inclusive=inclusive)
                got = {r.seq: r.out for r in got.collect()}
                want = _brute(pdf, forward, inclusive)
                assert got == {s: (None if w is None else int(w)) for s, w in want.items()}, \
                    (rows_per_block, forward, inclusive)


def test_previous_and_next_rows(spark):
    df = _frame(spark, seed=11, n=120)
    block = F.floor(F.col("seq") / 9).cast("long")
    prev = previous_row(df, ["k"], ["seq"], block, ["seq", "v"])
    both = next_row(prev, ["k"], ["seq"], block, ["seq"])
    pdf = df.toPandas()
    for r in both.collect():
        same = pdf[(pdf["k"] == r.k) if r.k is not None else pdf["k"].isna()].sort_values("seq")
        seqs = same["seq"].tolist()
        i = seqs.index(r.seq)
        assert (r.prev.seq if r.prev else None) == (seqs[i - 1] if i else None)
        assert (r.next.seq if r.next else None) == (seqs[i + 1] if i + 1 < len(seqs) else None)
