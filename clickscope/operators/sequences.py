"""Ordered per-key scans that stay parallel when one key holds most rows.

``lag`` or ``last(..., ignorenulls)`` over ``Window.partitionBy(key)`` sorts
all rows of a key in one task, which stalls when one account or order holds
a third of the data. These scans cut each key's ordered rows into blocks (a
time bucket, or a range of arrival numbers) and run the window per
``(key, block)``. What a block needs from the rows before or after it is one
value per block, found from a small per-block summary and fed into the block
as a "ghost" row that sorts first (forward scans) or last (backward scans).
Ghost rows are dropped afterwards.

The block column must not decrease along the scan order within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK, _RANK, _GHOST, _VAL = "__blk", "__rank", "__ghost", "__val"


def _carry(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
           value: Column, out: str, forward: bool, inclusive: bool) -> DataFrame:
    d = df.withColumn(_BLK, block).withColumn(_VAL, value)
    order_key = F.struct(*[F.col(c) for c in order])
    # One summary row per (key, block) holding rows: the block's last (or
    # first) non-null value; ordering keys of null values are ignored.
    ranked_by = F.when(F.col(_VAL).isNotNull(), order_key)
    if forward:
        summary = d.groupBy(*keys, _BLK).agg(F.max_by(_VAL, ranked_by).alias("__s"))
        frame = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(
            Window.unboundedPreceding, -1)
        carried = F.last("__s", ignorenulls=True).over(frame)
    else:
        summary = d.groupBy(*keys, _BLK).agg(F.min_by(_VAL, ranked_by).alias("__s"))
        frame = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(
            1, Window.unboundedFollowing)
        carried = F.first("__s", ignorenulls=True).over(frame)
    reach = summary.select(*keys, _BLK, carried.alias(_VAL))
    ghosts = reach.where(F.col(_VAL).isNotNull()).select(
        *keys, _BLK, _VAL, F.lit(0 if forward else 2).alias(_RANK),
        F.lit(True).alias(_GHOST))
    rows = d.withColumn(_RANK, F.lit(1)).withColumn(_GHOST, F.lit(False))
    both = rows.unionByName(ghosts, allowMissingColumns=True)
    w = Window.partitionBy(*keys, _BLK).orderBy(_RANK, *order)
    if forward:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        result = F.last(_VAL, ignorenulls=True).over(frame)
    else:
        frame = w.rowsBetween(0 if inclusive else 1, Window.unboundedFollowing)
        result = F.first(_VAL, ignorenulls=True).over(frame)
    scanned = both.withColumn(out, result)
    return scanned.where(~F.col(_GHOST)).drop(_BLK, _RANK, _GHOST, _VAL)


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 block: Column, value: Column, out: str,
                 inclusive: bool = True) -> DataFrame:
    """Add ``out``: the last non-null ``value`` of the key at or before each row.

    With ``inclusive=False`` the row itself is not considered, so passing a
    never-null struct as ``value`` gives the previous row of the key.
    """
    return _carry(df, keys, order, block, value, out, True, inclusive)


def fill_backward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  block: Column, value: Column, out: str,
                  inclusive: bool = False) -> DataFrame:
    """Add ``out``: the first non-null ``value`` of the key after each row."""
    return _carry(df, keys, order, block, value, out, False, inclusive)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 block: Column, columns: Sequence[str], out: str = "prev") -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the key's previous row in ``order``."""
    packed = F.struct(*[F.col(c) for c in columns])
    return fill_forward(df, keys, order, block, packed, out, inclusive=False)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             block: Column, columns: Sequence[str], out: str = "next") -> DataFrame:
    """Add ``out``: a struct of ``columns`` of the key's next row in ``order``."""
    packed = F.struct(*[F.col(c) for c in columns])
    return fill_backward(df, keys, order, block, packed, out, inclusive=False)


def arrival_block(seq: str, rows_per_block: int = 1 << 20) -> Column:
    """Block of an arrival number: consecutive ranges of ``rows_per_block``."""
    return F.floor(F.col(seq) / rows_per_block).cast("long")


def time_block(ts: str, seconds: int = 3600) -> Column:
    """Block of an event time: epoch-aligned buckets of ``seconds``."""
    m = F.unix_micros(F.col(ts))
    width = seconds * 1_000_000
    return ((m - F.pmod(m, F.lit(width))) / width).cast("long")


def adjacent_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                   first: Column, second: Column, ts: str, within_us: int,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Rows matching ``second`` right after a row of their key matching ``first``.

    "Right after" means the previous row in ``order``, with nothing in
    between, less than ``within_us`` microseconds earlier. Returns the
    matching rows with a ``prev`` struct holding the earlier row's ``ts`` and
    ``carry`` columns.
    """
    flagged = df.withColumn("__first", first)
    with_prev = previous_row(flagged, keys, order, block, ["__first", ts, *carry])
    hit = (second & F.col("prev.__first")
           & (F.unix_micros(F.col(ts)) < F.unix_micros(F.col(f"prev.{ts}")) + F.lit(within_us)))
    return with_prev.where(F.coalesce(hit, F.lit(False))).drop("__first")


def followed_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: Column,
                first: Column, second: Column, ts: str, within_us: int) -> DataFrame:
    """Each row matching ``first`` with the first later row of its key matching ``second``.

    Adds ``next_ts`` (null when none follows) and ``within`` (the follower
    came less than ``within_us`` microseconds later). Found by one backward
    scan, so no row is paired with every later row of its key.
    """
    scanned = fill_backward(df, keys, order, block, F.when(second, F.col(ts)), "next_ts")
    firsts = scanned.where(first)
    within = F.col("next_ts").isNotNull() & (
        F.unix_micros("next_ts") < F.unix_micros(F.col(ts)) + F.lit(within_us))
    return firsts.withColumn("within", within)
