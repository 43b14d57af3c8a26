"""The stateful processor of the click cap.

Input rows carry event times as epoch microseconds in a ``t`` column.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = list(rows)
    return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]


CAP_BUCKET_STATE = "users array<long>, ads array<long>, counts array<long>"


def bucketed_click_cap(cap: int, keep_days: int = 7):
    """``applyInPandasWithState`` function numbering clicks per (day, bucket) key.

    A bucket holds many (user, ad) pairs of one UTC day; their counters live
    in the bucket's state and all its clicks of a micro-batch are numbered in
    one vectorised pass (sorted by pair, then time, province and city with
    nulls first), so the cost per micro-batch is a few calls per bucket
    rather than one per pair. A day's counters expire once no click of that day
    has come for ``keep_days`` days of running time.
    """
    columns = ["user_id", "ad_id", "province", "city", "t"]

    def number(key, batches, state):
        import numpy as np
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _concat(batches)
        pdf = pdf.sort_values(["user_id", "ad_id", "t", "province", "city"],
                              na_position="first", kind="mergesort")
        pairs = pdf[["user_id", "ad_id"]].reset_index(drop=True)
        position = pairs.groupby(["user_id", "ad_id"], sort=False).cumcount().to_numpy() + 1
        if state.exists:
            users, ads, counts = state.get
            prior = pd.DataFrame({"user_id": users, "ad_id": ads, "prior": counts})
            base = pairs.merge(prior, how="left", on=["user_id", "ad_id"])["prior"]
            position = position + base.fillna(0).to_numpy(dtype=np.int64)
        else:
            prior = pd.DataFrame({"user_id": [], "ad_id": [], "prior": []})
        status = np.where(position <= cap, "accepted",
                          np.where(position == cap + 1, "warning", "blocked"))
        out = pdf[columns].assign(status=status)
        added = pairs.groupby(["user_id", "ad_id"]).size().rename("added").reset_index()
        merged = prior.merge(added, how="outer", on=["user_id", "ad_id"]).fillna(0)
        state.update((merged["user_id"].astype("int64").tolist(),
                      merged["ad_id"].astype("int64").tolist(),
                      (merged["prior"] + merged["added"]).astype("int64").tolist()))
        state.setTimeoutDuration(keep_days * 86_400_000)
        yield out

    return number


# The process that sets up keyed state imports nothing of this package, so the
# processors travel with their code.
register_pickle_by_value(sys.modules[__name__])
