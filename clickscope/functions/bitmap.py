"""Bitmap offsets for bounded-memory visitor counting.

A visitor is mapped to one bit of a ``bits``-wide bitmap: take the decimal
text ``s`` of the user id, repeat it ``len(s)`` times and fold its characters
from ``h = 0`` as ``h = (h * seed + code(c)) mod bits``. Counting the distinct
offsets of a window counts its visitors, merging users that share a bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickscope.functions.columns import col

# Bitmap width (2^29 bits) and hash seed of the visitor bitmap.
DEFAULT_BITS = 1 << 29
DEFAULT_SEED = 61


# Longest decimal text of a 64-bit id ("-9223372036854775808").
_MAX_DIGITS = 20


def bitmap_offset_by_fold(user_id: str | Column, bits: int = DEFAULT_BITS,
                          seed: int = DEFAULT_SEED) -> Column:
    """The offset by folding every character of the repeated text (any text length)."""
    if bits <= 0:
        bits = 1 << 27
    text = col(user_id).cast("string")
    codes = F.transform(F.split(F.repeat(text, F.length(text)), ""), F.ascii)
    return F.aggregate(codes, F.lit(0).cast("long"),
                       lambda h, c: (h * seed + c) % bits)


def bitmap_offset(user_id: str | Column, bits: int = DEFAULT_BITS,
                  seed: int = DEFAULT_SEED) -> Column:
    """The bitmap offset of a user id (see the module docstring), in closed form.

    Folding a text ``s`` of length ``L`` from ``h`` gives ``h * seed^L + f(s)``,
    where ``f(s)`` is the fold from 0. Repeating ``s`` ``L`` times therefore
    gives ``f(s) * (1 + P + ... + P^(L-1))`` with ``P = seed^L``, all modulo
    ``bits``. ``f(s)`` is a weighted sum of at most 20 character codes, so the
    whole offset is plain integer arithmetic that Spark compiles, with no
    per-character loop. Texts longer than 20 characters fall back to the fold.
    """
    if bits <= 0:
        bits = 1 << 27
    if bits > 1 << 31:
        # products of two offsets would no longer fit a long
        return bitmap_offset_by_fold(user_id, bits, seed)
    text = col(user_id).cast("string")
    backwards = F.reverse(text)
    once = F.lit(0).cast("long")
    for k in range(_MAX_DIGITS):
        weight = pow(seed, k, bits)
        once = once + F.ascii(F.substring(backwards, k + 1, 1)).cast("long") * weight
    once = F.pmod(once, F.lit(bits))
    length = F.length(text)
    repeat_factor = F.lit(None).cast("long")
    for n in range(_MAX_DIGITS, 0, -1):
        p = pow(seed, n, bits)
        factor = sum(pow(p, i, bits) for i in range(n)) % bits
        repeat_factor = F.when(length == n, F.lit(factor)).otherwise(repeat_factor)
    closed = F.pmod(once * repeat_factor, F.lit(bits))
    return F.when(length <= _MAX_DIGITS, closed).otherwise(
        bitmap_offset_by_fold(user_id, bits, seed))
