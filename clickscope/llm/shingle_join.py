"""Join documents whose sets of word n-grams overlap, by relations between sets.

The index lists sets under their rarest n-grams. Two similar sets share one of
these, and its position in both bounds how much else they can share: lists are
cut into blocks of similar set sizes, and a set skips the next larger block
where its position leaves no room for sets of that size.

In short lists every pair is looked at, but most of them fail on parity marks,
about a bit for each n-gram: sets can't differ in fewer n-grams than their marks
do in bits. Only pairs that pass have their whole sets compared. The sets of a
long list are not compared with each other but with one of them, the pivot.
What that comparison finds is used for all others: two sets that are both
similar to the pivot belong together already, and any other similar pair must
differ from the pivot in the same n-grams. Only sets that share one of their
rarest such differences, and pass by their marks, are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import split_words, text_slices
from clickscope.llm.components import connected_components
from clickscope.llm.storage import stored
from clickscope.operators.pairs import pairs_in_groups

COUNTERS = 1 << 18
SHORT_LIST = 16
MARK_BITS = 256  # at least
SENT_ROWS = 1_000_000  # rows of two numbers that may be sent to every task
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The hashes of each text's distinct word n-grams, in ascending order.

    A-Z count as lower case; fewer words than ``width`` form one n-gram.
    """
    words = split_words(texts)
    lower = pc.ascii_lower(words.distinct).to_pylist()
    codes = np.array([xxhash.xxh64_intdigest(w) for w in lower], np.uint64)[words.codes]
    sets = []
    for first, last in zip(words.starts[:-1], words.starts[1:]):
        size = min(width, int(last - first))
        total = np.zeros(last - first - size + 1 if size else 0, np.uint64)
        for i in range(size):
            total = (total + codes[first + i:last - size + 1 + i]) * _STEP
        total = (total ^ (total >> np.uint64(32))) * _MIX
        sets.append(np.unique(total ^ (total >> np.uint64(29))))
    return sets


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(46)).astype(np.int64)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many sets hold the n-grams of each counter, over all documents.

    The number of counters is fixed, so n-grams share them. They only put
    n-grams in an order, common ones last, and any order gives the same links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], width)
            total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"counter": found, "n": total[found]})

    found = (docs.select("text").mapInArrow(count, "counter long, n long")
             .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _size_blocks(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First size of each block; similar sets are in the same or the next one.

    A block spans four times the sizes that one set can be similar to, so few
    sets have to enter a second one.
    """
    edges = [1, 2]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    return np.array(edges[::4])


def _index_blocks(hashes: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """The blocks of index lists that a set, its rarest n-grams first, enters."""
    size = len(hashes)
    rarest = hashes[:size - -(-percent * size // 100) + 1]
    own = int(np.searchsorted(edges, size, "right"))
    # With i n-grams passed over, a similar set has at most this many.
    room = (size - np.arange(len(rarest))) * (100 + percent) // percent - size
    goes_on = rarest[room >= edges[own]]
    marks = np.array([own, own + 1], np.uint64) * _MIX
    mixed = np.concatenate([rarest ^ marks[0], goes_on ^ marks[1]])
    return mixed.view(np.int64)


def _parity_marks(hashes: np.ndarray) -> np.ndarray:
    """For each of some classes of n-grams, whether the set holds an odd number.

    There are as many classes as n-grams, rounded up to a power of two. Half as
    many classes join two each, so the halves' exclusive or gives their marks.
    """
    bits = max(MARK_BITS, 1 << len(hashes).bit_length())
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def link_sets(docs: DataFrame, width: int = 3, percent: int = 90) -> tuple[DataFrame, DataFrame]:
    """The set of every document, and links that join all similar sets.

    Returns ``doc_id, set_id, n_shingles`` (``set_id`` is null without words)
    and the links ``a, b`` between set ids.
    """
    docs = docs.select("doc_id", "text")
    edges = _size_blocks(percent)
    sent = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def in_order(hashes: np.ndarray) -> np.ndarray:
        return hashes[np.argsort(sent.value[_counter(hashes)], kind="stable")]

    def name(hashes: np.ndarray) -> int | None:
        return xxhash.xxh64_intdigest(hashes.tobytes()) - 2 ** 63 if len(hashes) else None

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_key": batch["text_key"], "set_id": pa.array(map(name, sets), pa.int64()),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "marks": pa.array([_parity_marks(s) for s in sets], pa.list_(pa.int64())),
                "blocks": pa.array([_index_blocks(in_order(s), percent, edges) if len(s) else [] for s in sets],
                                   pa.list_(pa.int64()))})

    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    members = stored(keyed.mapInArrow(
        index, "doc_id long, text_key long, set_id long, n_shingles long, marks array<long>, blocks array<long>"),
        "shingle-sets")

    entries = members.select("set_id", F.explode("blocks").alias("block"))
    lists = (entries.groupBy("block").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("other"),
                                          (F.count("*") <= SHORT_LIST).alias("short"))
             .where("pivot != other").drop("other"))
    listed = stored(entries.join(lists, "block"), "shared-blocks")
    pairs = stored(listed.where("NOT short AND set_id != pivot").select("set_id", "pivot").distinct(), "pivot-pairs")
    short = listed.where("short").groupBy("block").agg(F.sort_array(F.collect_set("set_id")).alias("ids"))
    in_list = F.flatten(F.transform("ids", lambda a, i: F.transform(
        F.slice("ids", i + 2, F.lit(SHORT_LIST)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    short = short.select(F.explode(in_list).alias("pair")).select("pair.*").distinct()
    close = stored(_close_marks(short, members, percent), "close-marks")

    # Read the sets of these pairs from one text each. The texts themselves move
    # only if the list is too long to be sent to them.
    ids = [pairs.select("set_id"), pairs.select("pivot"), close.select("a"), close.select("b")]
    wanted = reduce(DataFrame.union, ids).distinct()
    texts = stored(members.join(wanted, "set_id").groupBy("set_id")
                   .agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
                   .select(F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key")), "compared-texts")
    if texts.count() <= SENT_ROWS:
        texts = F.broadcast(texts)
    chosen = keyed.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], width)
            yield pa.RecordBatch.from_pydict({
                "set_id": pa.array(map(name, sets), pa.int64()),
                "hashes": pa.array([in_order(s).view(np.int64) for s in sets], pa.list_(pa.int64()))})

    sets = stored(chosen.select("text").mapInArrow(read, "set_id long, hashes array<long>"), "compared-sets")
    sets = sets.dropDuplicates(["set_id"])  # the joins below need the same shuffle
    compared = _compare_with_pivots(pairs, sets, percent)
    links = compared.where("similar").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    rest = close.union(_close_marks(_open_pairs(compared).distinct(), members, percent)).distinct()
    return members.select("doc_id", "set_id", "n_shingles"), links.union(_similar_pairs(rest, sets, percent))


def _close_marks(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and parity marks differ no more than those of similar sets may."""
    marks = members.where("set_id IS NOT NULL").select("set_id", "n_shingles", "marks").dropDuplicates(["set_id"])
    side = lambda name: marks.select(F.col("set_id").alias(name), F.struct("n_shingles", "marks").alias(f"{name}_set"))
    words = F.least(F.size("a_set.marks"), F.size("b_set.marks"))

    def halved(marks: Column) -> Column:  # similar sizes are at most one doubling apart
        halves = F.transform(F.slice(marks, F.lit(1), words), lambda w, i: w.bitwiseXOR(F.get(marks, i + words)))
        return F.when(F.size(marks) == words, marks).otherwise(halves)

    differ = F.zip_with(halved(F.col("a_set.marks")), halved(F.col("b_set.marks")),
                        lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    bits = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    size = F.col("a_set.n_shingles") + F.col("b_set.n_shingles")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 * F.least("a_set.n_shingles", "b_set.n_shingles")
                    >= percent * F.greatest("a_set.n_shingles", "b_set.n_shingles"))
                   & ((100 + percent) * bits <= (100 - percent) * size)).select("a", "b"))


def _compare_with_pivots(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether each set is similar to its pivot, and its rarest differences.

    With T the percentage, sets x and y are similar if at most
    (100 - T) / (100 + T) of their joint size differs. A set that is similar to
    another one, but not both to the pivot, shares a least number of its
    differences with that one; so one of the rarest, ``near``, is shared. With
    sets that are similar to the pivot, a set that isn't may share fewer, and
    ``far`` holds those it needs besides.
    """
    x = sets.select("set_id", F.col("hashes").alias("x"))
    p = sets.select(F.col("set_id").alias("pivot"), F.col("hashes").alias("p"))
    both = pairs.join(x, "set_id").join(p, "pivot").select(
        "set_id", "pivot", F.size("x").cast("long").alias("nx"), F.size("p").cast("long").alias("np"),
        F.concat(F.array_except("x", "p"), F.array_except("p", "x")).alias("differ"))
    low, high, n = 100 - percent, 100 + percent, F.size("differ").cast("long")
    both = both.withColumn("similar", high * n <= low * (F.col("nx") + F.col("np")))
    shared = F.floor((high * n + low * (F.col("np") - F.col("nx"))) / (2 * high)) + 1
    always = F.greatest(F.lit(1), n - F.floor(low * F.col("nx") / percent))
    near = F.greatest(n - F.greatest(shared, always) + 1, F.lit(0)).cast("int")
    far = F.when(F.col("similar"), near).otherwise(n - always + 1).cast("int")
    return stored(both.select("set_id", "pivot", "similar", F.slice("differ", F.lit(1), near).alias("near"),
                              F.slice("differ", near + 1, F.greatest(far - near, F.lit(0))).alias("far")),
                  "pivot-differences")


def _open_pairs(compared: DataFrame) -> DataFrame:
    """Pairs of sets that differ from a pivot in the same n-grams."""
    kind = F.when(F.col("similar"), "similar").otherwise("near")
    entries = compared.select("set_id", "pivot", F.explode("near").alias("hash"), kind.alias("kind")).union(
        compared.select("set_id", "pivot", F.explode("far").alias("hash"), F.lit("far")))
    n = lambda *kinds: F.count(F.when(F.col("kind").isin(*kinds), 1))
    shared = (entries.groupBy("pivot", "hash")
              .agg(n("similar").alias("s"), n("near").alias("n"), n("near", "far").alias("d"))
              .where("n > 1 OR s > 0 AND d > 0").select("pivot", "hash"))
    entries = entries.join(shared, ["pivot", "hash"]).withColumn("member", F.struct("set_id", "kind"))
    pairs = pairs_in_groups(entries, ["pivot", "hash"], "member")
    one, other = F.col("a.kind"), F.col("b.kind")
    open_ = ((one != "similar") | (other != "similar")) & ~(
        ((one == "far") & (other != "similar")) | ((other == "far") & (one != "similar")))
    return pairs.where(open_).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""
    left = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def shingle_groups(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if the distinct ``width``-word n-grams that both hold
    are at least ``percent`` percent of those that either holds. Words are
    divided by ASCII white space, with A-Z in lower case. ``component_id`` is
    the smallest ``doc_id`` that links lead to, the document's own included. A
    text without words (or null) is linked with nothing. A null ``doc_id``
    belongs to the group of its text; repeated rows are returned each.
    """
    members, links = link_sets(docs, width, percent)
    groups = connected_components(links)
    named = (members.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
             .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.select("set_id", "component").join(first, "component").drop("component")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
