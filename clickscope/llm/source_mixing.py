"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3),
                   max_repeats: int = 3) -> DataFrame:
    """Target size per source: its weighted share of all words.

    Sources in code-point order (null last) take ``weights`` in turn. No
    target exceeds ``max_repeats`` times its source's size; what that leaves
    over goes to the other sources by weight. A level L with
    ``sum(min(cap, L * weight)) = total`` states the same: sources sorted by
    cap / weight are capped up to the first one whose cap holds its share.

    The windows here run over one row per source.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(turn))
               .withColumn("weight", F.get(cycle, (F.col("source_no") - 1) % len(weights)))
               .withColumn("cap", F.col("source_size") * F.lit(max_repeats))
               .withColumn("total", F.sum("source_size").over(whole)))
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) \
        / F.sum("weight").over(rest)
    return (sources.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("cap") >= F.col("level") * F.col("weight"),
                                              F.struct(F.col("cap") / F.col("weight"),
                                                       "source_no", "level"))).over(whole)["level"])
            .select("source", "source_no", "source_size", "total",
                    F.least(F.col("cap").cast("double"),
                            F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                slots: int = 4096) -> DataFrame:
    """How many words of each document a mix with target weights takes.

    Every source queues its documents in a fixed shuffled order, the whole
    queue up to ``max_repeats`` times. A copy's virtual finish time is the
    source's words up to and including it, divided by the source's target, so
    each source advances at the speed of its target. All copies are sorted by
    finish time and taken until the budget (the size of the whole input) is
    used up.

    Both running totals are split: a total per slot of the order first, then
    a running sum inside each slot, so a source that holds most rows is
    summed by many tasks.

    Input: ``doc_id``, ``source``, ``text``; other columns are ignored.
    Output: ``doc_id, source, size, source_size, target, taken``, one row per
    input row. A null or blank text has size 0 and is never taken; a null
    source is a source of its own, the last; repeated rows queue separately;
    an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size"),
                               F.monotonically_increasing_id().alias("row_no")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")

    place = F.xxhash64("doc_id")
    queue = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
             .select("d.*", "source_no", "source_size", "target", "total", place.alias("place"))
             .withColumn("slot", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * slots)))
    slot_sums = queue.groupBy("source_no", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source_no").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_sums = slot_sums.select("source_no", "slot", F.coalesce(F.sum("slot_size").over(earlier),
                                                                 F.lit(0)).alias("before"))
    inside = (Window.partitionBy("source_no", "slot").orderBy("place", "doc_id", "row_no")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queue = (queue.join(slot_sums, ["source_no", "slot"])
             .withColumn("upto", F.col("before") + F.sum("size").over(inside))
             .drop("slot", "before"))
    copies = (queue.filter("size > 0")
              .select("row_no", "size", "total", "source_no",
                      F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"),
                      "upto", "source_size", "target")
              .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("upto")) / F.col("target"))
              # Small targets give very late times; from time 2 on, slots grow with the time.
              .withColumn("slot", F.when(F.col("finish") < 2, F.floor(F.col("finish") * slots)).otherwise(
                  F.lit(2 * slots) + F.floor(F.log(F.col("finish") / 2) * slots)))
              .select("row_no", "size", "total", "source_no", "turn", "finish", "slot"))
    copies = stored(copies, "mix-copies")
    past = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_sums = (copies.groupBy("slot").agg(F.sum("size").alias("slot_size"))
                 .select("slot", F.coalesce(F.sum("slot_size").over(past), F.lit(0)).alias("before")))
    order = (Window.partitionBy("slot").orderBy("finish", "source_no", "turn", "row_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    taken = (copies.join(slot_sums, "slot").filter("before < total")
             .withColumn("running", F.col("before") + F.sum("size").over(order))
             .filter("running <= total")
             .groupBy("row_no").agg(F.sum("size").alias("taken")))
    return (queue.join(taken, "row_no", "left")
            .select("doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                    F.coalesce("taken", F.lit(0)).alias("taken")))
