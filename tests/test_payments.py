"""Payments matched with receipts: tables, and streams with late rows."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

from clickscope.jobs import payment_streams
from helpers import at
from test_streams import ORDERS, _write_increments

RECEIPTS = "tx_id string, pay_channel string, ts timestamp"


def _time(seconds):
    return None if seconds is None else at(seconds).replace(tzinfo=None)


def _expected(pays, receipts):
    """Compare every payment with every receipt."""
    rows, matched = [], set()
    for i, (order, tx, paid) in enumerate(pays):
        if not tx:
            continue
        near = [j for j, (r_tx, _, got) in enumerate(receipts)
                if r_tx == tx and None not in (paid, got) and abs(got - paid) <= 5]
        matched.update(near)
        rows += [(tx, order, _time(paid), receipts[j][1], _time(receipts[j][2]), "matched")
                 for j in near]
        if not near:
            rows.append((tx, order, _time(paid), None, None, "unmatched_pay"))
    rows += [(tx, None, None, channel, _time(got), "unmatched_receipt")
             for j, (tx, channel, got) in enumerate(receipts) if j not in matched]
    return Counter(rows)


def _order_rows(pays):
    return [(n, order, "pay", tx, None if t is None else at(t))
            for n, (order, tx, t) in enumerate(pays)]


def _receipt_rows(receipts):
    return [(tx, channel, None if t is None else at(t)) for tx, channel, t in receipts]


def _made_up(rng, times):
    """Payments and receipts made up for the test; half belong to one transaction."""
    tx = lambda: rng.choice(["hot", "hot", "hot", "a", "b", "", None])
    pays = [(n, tx(), rng.choice(times)) for n in range(60)]
    return pays, [(tx(), "walletx", rng.choice(times)) for _ in range(60)]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_streams_judge_each_input_by_its_own_time(spark):
    rng = random.Random(1)
    folder = tempfile.mkdtemp(prefix="payments-")
    kept_pays, kept_receipts, latest = [], [], [None, None]
    # receipts run a minute behind payments, so their watermarks differ
    for base in (0, 30, 60, 200):
        pays, receipts = _made_up(rng, [base + t for t in (0, 3, 8, 15, 29, 31, 36)])
        receipts = [(tx, channel, max(t - 60, 0)) for tx, channel, t in receipts]
        for side, (rows, kept) in enumerate(((pays, kept_pays), (receipts, kept_receipts))):
            before = latest[side]
            kept += [r for r in rows if before is None or r[2] >= before - 1]
            latest[side] = max([r[2] for r in rows] + ([] if before is None else [before]))
        _write_increments(spark, folder, "order_events", ORDERS, [_order_rows(pays)])
        _write_increments(spark, folder, "receipts", RECEIPTS, [_receipt_rows(receipts)])
        run = {"run_id": os.path.basename(folder), "files_per_increment": 1}
        got = _rows(payment_streams.reconcile_payments_stream(spark, folder, **run))
        want = _expected(kept_pays, kept_receipts)
        assert got == want
    pairs = _rows(payment_streams.match_payments_stream(spark, folder, files_per_increment=1))
    assert pairs == Counter({row[:5]: n for row, n in want.items() if row[5] == "matched"})
