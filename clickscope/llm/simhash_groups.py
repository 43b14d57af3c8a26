"""Near-duplicates by SimHash: fingerprints, links and their groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import text_slices
from clickscope.llm.components import connected_components
from clickscope.llm.storage import stored

SEED = 42


def simhash(text: str | None, width: int = 3) -> int:
    """The 64-bit fingerprint of a text: each bit is set if it is set in more
    than half of the shingles' hashes. Shingles are ``width`` words, joined by
    a space, A-Z in lower case; fewer words form one shingle, none give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size, digest = min(width, len(words)), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in zip(*[words[i:] for i in range(size)])),
                         "<u8", len(words) - size + 1)
    total = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[first:first + (1 << 16), None].view(np.uint8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every whole text."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = [simhash(t, width) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "fingerprint": np.array(values, np.uint64).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _key_bytes(differing: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any close pair shares in full.

    Fingerprints that differ in d bits share at least 8 - d of their 8 bytes.
    The positions fall into two halves; the shared bytes of one half number
    (8 - d) / 2 or more, rounded up.
    """
    size = max(1, -(-(8 - differing) // 2))
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, size)]


def _link_runs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by key: the first row of each row's group, where rows of
    one key are grouped by the links between them.

    Pairs of a key are compared one distance apart, then two, and so on. A
    pair is tallied by the bytes it shares in the same position; only one with
    the guaranteed number of matches has its bits counted.
    """
    group = np.arange(len(keys))
    live = np.arange(len(keys))
    for step in range(1, len(keys)):
        live = live[live + step < len(keys)]
        live = live[keys[live] == keys[live + step]]
        if not len(live):
            break
        differ = prints[live] ^ prints[live + step]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        a, differ = live[shared >= 8 - max_bits], differ[shared >= 8 - max_bits]
        a = a[np.bitwise_count(differ) <= max_bits]
        b = a + step
        while len(a):  # join the groups of linked rows
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(group, high[apart], low[apart])
            while (group[group] != group).any():
                group = group[group]
    return group


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links that join all fingerprints with ``max_bits`` or fewer differing bits.

    ``prints`` has one row per distinct fingerprint: ``fingerprint`` and
    ``node``. The index lists each fingerprint under the values of a few sets
    of byte positions. The lists are sorted by Spark and compared run by run;
    each run gives one link per member at most, so a large group of copies
    makes no more links than it has rows.
    """
    keys = _key_bytes(max_bits)
    masks = [sum(255 << (8 * i) for i in key) for key in keys]
    signed = lambda v: v - 2 ** 64 if v >= 2 ** 63 else v
    entries = prints.select("node", "fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("key_no", "value"))
    listed = entries.repartition("key_no", "value").sortWithinPartitions("key_no", "value", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                table = np.stack([batch[c].to_numpy() for c in ("key_no", "value", "fingerprint", "node")])
                rest = table if rest is None else np.concatenate([rest, table], 1)
            if rest is None or not rest.shape[1]:
                continue
            # The last key may go on in the next batch.
            whole = rest.shape[1]
            if batch is not None:
                same = (rest[:2] == rest[:2, -1:]).all(0)
                whole = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            now, rest = rest[:, :whole], rest[:, whole:]
            new_key = np.ones(whole, bool)
            new_key[1:] = (now[:2, 1:] != now[:2, :-1]).any(0)
            group = _link_runs(np.cumsum(new_key), np.ascontiguousarray(now[2]).view(np.uint64), max_bits)
            linked = np.flatnonzero(group != np.arange(whole))
            yield pa.RecordBatch.from_pydict({"a": now[3][linked], "b": now[3][group[linked]]})

    return listed.mapInArrow(link, "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in ``max_bits`` or fewer bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Documents with equal fingerprints are combined
    before anything is compared. A text without words (or null) has
    fingerprint 0 and is linked like any other; a null ``doc_id`` belongs to
    its fingerprint's group; repeated rows are returned each.
    """
    prints = stored(fingerprints(docs, width), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.filter("node is not null"), max_bits))
    component = F.coalesce("component", "node")
    named = (distinct.join(groups, "node", "left")
             .select("fingerprint", component.alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
