"""Phrases whose words stand together more often than their own counts explain.

Each task indexes its texts shard by shard: an FM-index over word ids, with
the Burrows-Wheeler transform of the words read forwards and backwards. A
phrase is an interval in both; extending it by a word on either side takes the
transform's entries in the interval and leads to the longer phrases' intervals
and counts. Spark adds the counts of all shards.

Phrases are counted one length after the other. A phrase can only be frequent
if the phrases inside it are, so each length's frequent phrases are marked in
a bitmap of fixed size, and shards leave out extensions that it rules out. A
bit shared by chance lets a rare phrase through to the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import from_bytes, text_slices, utf8_bytes
from clickscope.llm.storage import stored
from clickscope.operators.windows import top_n

SHARD_BYTES = 2 << 20
BITMAP_BITS = 24
_STEP = np.uint64(0x9E3779B97F4A7C15)

# What each byte is: 0 part of a word (A-Z in lower case), 1 white space, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_ids(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as ids from 1, with 0 between pieces, and the words."""
    data, offsets = utf8_bytes(texts)
    kind = _KIND[data]
    in_word = kind == 0
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    ends_text = offsets[(offsets > 0) & (offsets < len(data))]
    begins[ends_text] = in_word[ends_text]
    starts = np.flatnonzero(begins)
    letters = np.concatenate([[0], np.cumsum(in_word)])
    coded = from_bytes(_LOWER[data[in_word]], np.append(letters[starts], letters[-1])).dictionary_encode()
    piece = np.cumsum(kind == 2)[starts] + np.searchsorted(offsets, starts, "right")
    new_piece = np.ones(len(starts), np.int64)
    new_piece[1:] = piece[1:] != piece[:-1]
    ids = np.zeros(len(starts) + int(new_piece.sum()) + 1, np.int64)
    ids[np.arange(len(starts)) + np.cumsum(new_piece)] = coded.indices.to_numpy() + 1
    return ids, coded.dictionary


class Transform:
    """The Burrows-Wheeler transform of a text, its suffixes sorted by ``depth`` words.

    ``before[i]`` is the word before the i-th suffix and ``leads_to[i]`` the
    place of the suffix that begins there.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        following = [np.roll(ids, -i) for i in range(depth)]
        bits = int(ids.max(initial=0)).bit_length()
        if bits * depth < 64:
            key = np.zeros(len(ids), np.int64)
            for word in following:
                key = (key << bits) | word
            order = np.argsort(key, kind="stable")
        else:
            order = np.lexsort(following[::-1])
        self.before = ids[order - 1]
        self.leads_to = np.empty(len(ids), np.int64)
        self.leads_to[np.argsort(self.before, kind="stable")] = np.arange(len(ids))


class PhraseIndex:
    """Both transforms of a shard. A phrase is (place forwards, place backwards, count)."""

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth = ids, depth

    @cached_property
    def forwards(self) -> Transform:
        return Transform(self.ids, self.depth)

    @cached_property
    def backwards(self) -> Transform:
        return Transform(self.ids[::-1], self.depth)

    def words(self) -> np.ndarray:
        """The interval of each word id, the same in both transforms."""
        counts = np.bincount(self.ids)
        first = np.cumsum(counts) - counts
        return np.stack([first, first, counts])

    def extend(self, phrases: np.ndarray, left: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All one-word extensions: number of the phrase, new word, new interval."""
        transform = self.forwards if left else self.backwards
        own, other, counts = phrases if left else phrases[[1, 0, 2]]
        ends = np.cumsum(counts)
        parent = np.repeat(np.arange(len(own)), counts)
        at = np.arange(int(counts.sum())) + np.repeat(own - ends + counts, counts)
        word = transform.before[at]
        order = np.argsort(parent * (int(self.ids.max()) + 1) + word, kind="stable")
        parent, word, at = parent[order], word[order], at[order]
        first = np.flatnonzero(np.append(True, (parent[1:] != parent[:-1]) | (word[1:] != word[:-1]))[:len(parent)])
        size = np.diff(np.append(first, len(parent)))
        parent, word = parent[first], word[first]
        # On the other side the interval is sorted by the new word.
        found = np.stack([transform.leads_to[at[first]], other[parent] + first - (ends - counts)[parent], size])
        real = word > 0
        return parent[real], word[real], (found if left else found[[1, 0, 2]])[:, real]


def _slots(hashes: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """The bit of each phrase, a row of word ids."""
    total = np.zeros(len(phrases), np.uint64)
    for column in phrases.T:
        total = (total + hashes[column]) * _STEP
    return (total >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def count_in_shard(texts: pa.Array, length: int, allowed: list[np.ndarray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The phrases of ``length`` words in a shard, their bits and counts.

    ``allowed[i]`` is the bitmap of frequent phrases of i + 1 words.
    """
    ids, words = word_ids(texts)
    hashes = np.array([0, *map(xxhash.xxh64_intdigest, words.to_pylist())], np.uint64)
    index = PhraseIndex(ids, length)
    phrases, places = np.arange(1, len(words) + 1)[:, None], index.words()[:, 1:]
    for done in range(1, length):
        keep = allowed[done - 1][_slots(hashes, phrases)]
        phrases, places = phrases[keep], places[:, keep]
        left = done % 2 == 1
        parent, word, places = index.extend(places, left)
        longer = [word[:, None], phrases[parent]]
        phrases = np.concatenate(longer if left else longer[::-1], 1)
        rest = phrases[:, :-1] if left else phrases[:, 1:]
        keep = allowed[done - 1][_slots(hashes, rest)]
        phrases, places = phrases[keep], places[:, keep]
    text = pc.binary_join_element_wise(*[words.take(pa.array(c - 1)) for c in phrases.T], pa.scalar(" ", words.type))
    return text, _slots(hashes, phrases), places[2]


def count_phrases(docs: DataFrame, length: int, allowed: list[np.ndarray]) -> DataFrame:
    """``lang, phrase, slot, f`` of all phrases of ``length`` words that ``allowed`` admits."""
    sent = docs.sparkSession.sparkContext.broadcast([np.packbits(a) for a in allowed])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [np.unpackbits(a).view(bool) for a in sent.value]
        for batch in text_slices(batches, max_bytes=SHARD_BYTES):
            for lang in pc.unique(batch["lang"]):
                own = batch.filter(pc.equal(batch["lang"], lang))
                phrases, slots, counts = count_in_shard(own["text"], length, bitmaps)
                for at in range(0, len(phrases), 1 << 17):
                    part = phrases.slice(at, 1 << 17).cast(pa.string())
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang.as_py()] * len(part), pa.string()), "phrase": part,
                        "slot": slots[at:at + (1 << 17)], "f": counts[at:at + (1 << 17)]})

    found = (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
             .mapInArrow(count, "lang string, phrase string, slot long, f long"))
    return found.groupBy("lang", "phrase").agg(F.any_value("slot").alias("slot"), F.sum("f").alias("f"))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The bits of all phrases; its size doesn't depend on their number."""
    per_row = 1 << 15
    rows = (frequent.groupBy(F.expr(f"slot div {per_row}").alias("part"))
            .agg(F.expr(f"bitmap_construct_agg(slot % {per_row})").alias("bits")).collect())
    bits = np.zeros(1 << BITMAP_BITS, bool)
    for row in rows:
        part = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        bits[row.part * per_row:(row.part + 1) * per_row] = part
    return bits


def mine_collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50,
                      best: int = 2000) -> DataFrame:
    """The highest-scoring phrases of 2 to ``longest`` words of each language.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; words are what spaces and tabs divide, and phrases stay within a
    piece. A phrase with count ``a`` of at least ``least``, cut in two parts
    with counts ``l`` and ``r``, scores ``1000000 * a * a / (l * r)``, rounded
    down; its lowest-scoring cut counts, the earliest if several. A phrase that
    lies inside a longer one with ``inside_percent`` of its count is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by score and ``a``
    descending, then phrase; ``n`` is the language's number of words. A null
    ``lang`` is ``und``, a null text is empty; repeated rows count each time.
    """
    docs = docs.select("lang", "text")
    words = stored(count_phrases(docs, 1, []), "words")
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    levels, allowed = [words.where(F.col("f") >= least)], []
    for length in range(2, longest + 1):
        allowed.append(_bitmap(levels[-1]))
        found = count_phrases(docs, length, allowed).where(F.col("f") >= least)
        levels.append(stored(found, "phrases"))
    counted = levels[0]
    for level in levels[1:]:
        counted = counted.unionByName(level)
    counted = counted.select("lang", "phrase", "f")

    split = F.split("phrase", " ")
    phrases = (counted.withColumn("words", split).where(F.size("words") > 1)
               .select("lang", "phrase", "words", F.col("f").alias("a")))
    join = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("first"),
                       join(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumn("above", exact("a") * exact("a") * F.lit(1000000).cast("decimal(7,0)"))
    cuts = cuts.withColumn("below", exact("l") * exact("r")).withColumn("score", F.expr("above div below"))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    sizes = F.sequence(F.lit(2), F.size("words") - 1)
    inner = (phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(sizes).alias("size"))
             .select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
             .groupBy("lang", join(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    ranked = top_n(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
