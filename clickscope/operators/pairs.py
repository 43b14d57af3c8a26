"""Pairs of different values that stand together in a group, and how often they do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 50_000  # input rows whose pairs one task counts


def pairs_in_groups(df: DataFrame, keys: Sequence[str], value: str, part_rows: int = 1000) -> DataFrame:
    """Every pair ``a < b`` of a group's values, with the group's ``keys``.

    ``df`` holds each value of a group once, and no nulls. A group is dealt
    into parts of about ``part_rows`` values, and each pair of parts meets on
    a key of its own: a group of n values makes its n * (n - 1) / 2 pairs in
    about (n / part_rows) ** 2 / 2 places instead of one.
    """
    sizes = df.groupBy(*keys).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("__parts"))
    rows = df.join(sizes, list(keys)).withColumn("__part", F.pmod(F.xxhash64(value), F.col("__parts")).cast("int"))
    # A value of part p meets those of part q where (p, q) is in ascending order.
    everyone = F.sequence(F.lit(0), F.col("__parts") - 1)
    meets = rows.select(*keys, F.col(value).alias("__v"), "__part", F.explode(everyone).alias("__other"))
    low, high = F.least("__part", "__other"), F.greatest("__part", "__other")
    placed = meets.select(*keys, low.alias("__p"), high.alias("__q"), "__part", "__v")
    left = placed.where("__part = __p").withColumnRenamed("__v", "a").drop("__part")
    right = placed.where("__part = __q").withColumnRenamed("__v", "b").drop("__part")
    apart = (F.col("a") != F.col("b")) & ((F.col("__p") != F.col("__q")) | (F.col("a") < F.col("b")))
    pairs = left.join(right, [*keys, "__p", "__q"]).where(apart)
    return pairs.select(*keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def in_share(value: str, share: tuple[int, int]) -> Column:
    """Whether a value lies in share i of n, given as (i, n)."""
    return F.pmod(F.xxhash64(value), F.lit(share[1])) == share[0]


def count_together(df: DataFrame, member: str, value: str, groups: Sequence[str] = (),
                   part_values: int = 1000, busy_rows: int = 10_000,
                   share: tuple[int, int] = (0, 1)) -> DataFrame:
    """How many members hold two different values together: ``value, other, members``.

    Values are together if a member has both in one of their ``groups`` (without
    ``groups``, if they have both at all); a member counts once for them. Each
    pair is returned in both directions. ``df`` holds no nulls and may repeat rows.

    What moves between tasks is a list of the other values for each value of a
    member, and the lists of a value meet in one place. So single pairs are
    only made where they are counted. A value with more than ``busy_rows`` rows
    has several places, among which its other values are dealt, and a member's
    lists are made from ``part_values`` values at a time.

    The lists are much larger than ``df``. To bound the disk they take, count
    for one share of the values after the other: ``share`` is (i, n) for share
    i of n, counted from 0. A value's row lies in one share, with all its others.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_TASK)
    sets = (df.select(member, *groups, value).repartition(tasks, member)
            .groupBy(member, *groups).agg(F.collect_set(value).alias("set"))
            .groupBy(member).agg(F.collect_list("set").alias("sets")))
    known = sets.select("sets", F.array_distinct(F.flatten("sets")).alias("known"))
    parts = known.select("sets", "known", F.explode(
        F.sequence(F.lit(1), F.size("known"), F.lit(part_values))).alias("first"))
    lists = parts.select("sets", F.explode(F.slice("known", F.col("first"), F.lit(part_values))).alias("value"))
    if share[1] > 1:
        lists = lists.where(in_share("value", share))
    around = F.filter("sets", lambda s: F.array_contains(s, F.col("value")))
    lists = lists.select("value", F.array_remove(F.array_distinct(F.flatten(around)), F.col("value")).alias("others"))

    busy = (df.groupBy(F.col(value).alias("value")).agg(F.ceil(F.count("*") / busy_rows).cast("int").alias("places"))
            .where("places > 1"))
    whole = F.array(F.struct(F.lit(0).alias("place"), "others"))
    dealt = F.transform("others", lambda o: F.struct(
        F.pmod(F.xxhash64(o), F.col("places")).cast("int").alias("place"), F.array(o).alias("others")))
    placed = lists.where("size(others) > 0").join(F.broadcast(busy), "value", "left").select(
        "value", F.explode(F.when(F.col("places").isNull(), whole).otherwise(dealt)).alias("list"))
    return (placed.select("value", "list.place", "list.others").repartition(max(1, tasks // share[1]), "value", "place")
            .select("value", "place", F.explode("others").alias("other"))
            .groupBy("value", "place", "other").agg(F.count("*").alias("members")).drop("place"))
