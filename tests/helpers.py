"""Small builders for hand-made test rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

BASE = datetime(2024, 6, 3, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """A UTC time ``seconds`` after midnight of 2024-06-03."""
    return BASE + timedelta(seconds=seconds)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def secs(ts: datetime) -> float:
    """Seconds after midnight of 2024-06-03 of a collected (zone-less, UTC) time."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - BASE).total_seconds()
