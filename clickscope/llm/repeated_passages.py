"""Remove passages that an earlier document already holds.

A passage is repeated if a string of ``LENGTH`` bytes occurs in a document
with a smaller id. Suffixes are sorted only where that can happen:

1. Every string of that length has an anchor, the smallest hash of the short
   strings inside it. Neighbouring strings with one anchor form a fragment.
   Equal strings have equal anchors, so an anchor that only one text holds
   rules out all strings of its fragments.
2. The remaining fragments meet by anchor, and are trimmed to the strings whose
   hashes repeat. Each shard of them has its own Burrows-Wheeler transform; the
   transforms are merged by refining how their suffixes interleave, two
   characters per round. Suffixes not told apart by ``LENGTH`` characters form a
   repeated interval, owned by its smallest document.
3. The strings owned by another document are cut out of each text.

Fragments with the anchor of a phrase that very many texts hold don't meet in
one place. They are divided into their strings, and each string meets its equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickscope.llm.arrays import text_slices
from clickscope.llm.storage import stored

LENGTH = 50
GRAM = 18  # bytes hashed for an anchor
MERGED = 1 << 18  # bytes of fragments merged at once, unless one anchor has more
BUSY_TEXTS = 50_000  # texts with one anchor, from which its fragments are divided
_BUSY = 1 << 62  # marks the codes of such anchors and of the strings they have
_BYTE = np.random.default_rng(3).integers(0, 2 ** 63, 256, np.uint64)
_P = np.uint64(0x9E3779B97F4A7C15)


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position on."""
    power = lambda n: np.uint64(pow(int(_P), n, 2 ** 64))
    part, size, total, done = _BYTE[data], 1, None, 0
    while True:
        if length & size:
            total = part if total is None else total * power(size) + _shifted(part, done)
            done += size
        if done == length:
            return total
        part, size = part * power(size) + _shifted(part, size), 2 * size


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, last string and anchor of every fragment of the texts."""
    grams = _string_hashes(data, GRAM)
    grams = (grams ^ (grams >> np.uint64(32))) * _P
    window, size = grams, 1
    while size < 32:
        window, size = np.minimum(window, _shifted(window, size)), 2 * size
    anchor = np.minimum(window, _shifted(window, LENGTH - GRAM + 1 - size))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(np.arange(len(data)) + LENGTH <= offsets[1:][text])
    new = np.ones(len(at), bool)
    new[1:] = (anchor[at][1:] != anchor[at][:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return at[first], at[last], anchor[at[first]]


def _codes(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors as 32 bits within a bucket, the bucket above them."""
    n = np.uint64(buckets)
    return (((anchors % n) << np.uint64(32)) | ((anchors // n) & np.uint64(0xFFFFFFFF))).astype(np.int64)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(texts), np.uint8),
            np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def _shared_anchors(texts: DataFrame, buckets: int, busy_texts: int) -> DataFrame:
    """``text_hash`` and ``codes``: the anchors that other texts hold too.

    Codes of anchors with more than ``busy_texts`` texts are marked.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, offsets = _joined([t.encode() for t in batch["text"].to_pylist()])
            first, _, anchor = fragments(data, offsets)
            codes = _codes(anchor, buckets)
            owner = batch["text_hash"].to_numpy()[np.searchsorted(offsets, first, "right") - 1]
            bucket = codes >> 32
            order = np.argsort(bucket, kind="stable")
            found = np.unique(bucket)
            cuts = np.searchsorted(bucket[order], found[1:])
            yield pa.RecordBatch.from_pydict({
                "bucket": found,
                "codes": pa.array([c.astype("<u4").tobytes() for c in np.split(codes[order], cuts)][:len(found)],
                                  pa.binary()),
                "owners": pa.array([o.tobytes() for o in np.split(owner[order], cuts)][:len(found)], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        code = np.frombuffer(b"".join(table["codes"].to_pylist()), "<u4")
        owner = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.lexsort((owner, code))
        code, owner = code[order], owner[order]
        start = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
        size = np.diff(np.append(start, len(code)))
        several = np.repeat(owner[start] != owner[start + size - 1], size)
        several[1:] &= (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
        code, owner = code[several], owner[several]
        full = (table["bucket"][0].as_py() << 32) | code.astype(np.int64)
        _, which, texts_with = np.unique(code, return_inverse=True, return_counts=True)
        full[texts_with[which] > busy_texts] |= _BUSY
        order = np.argsort(owner, kind="stable")
        full, owner = full[order], owner[order]
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else np.zeros(0, int)
        return pa.table({"text_hash": owner[start], "codes": pa.ListArray.from_arrays(
            pa.array(np.append(start, len(owner)), pa.int32()), pa.array(full))})

    return (texts.select("text_hash", "text").mapInArrow(anchors, "bucket long, codes binary, owners binary")
            .groupBy("bucket").applyInArrow(shared, "text_hash long, codes array<long>")
            .groupBy("text_hash").agg(F.flatten(F.collect_list("codes")).alias("codes")))


def _order_by_prefix(data: np.ndarray) -> np.ndarray:
    """Positions of a shard, read as a ring, sorted by their first LENGTH bytes."""
    ring = np.concatenate([data, np.resize(data, 8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | ring[i:i + len(data)]
    size = 8
    while True:
        order = np.argsort(key)
        if size == LENGTH:
            return order
        rank = np.zeros(len(data), np.uint64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        step = min(size, LENGTH - size)
        key, size = (rank << np.uint64(32)) | np.roll(rank, -step), size + step


def merge_transforms(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the Burrows-Wheeler transforms of two shards of text.

    Only the interleaving (whether each merged suffix comes from the right
    shard) is refined: each round sorts it by the two characters before the
    suffixes, so after n rounds suffixes stand in the order of their first 2n
    characters. Returns the suffixes' positions in the joined shards in merged
    order, and a number for each that equal prefixes of LENGTH characters share.
    """
    orders = _order_by_prefix(left), _order_by_prefix(right)
    before = [(shard.take(order - 2, mode="wrap").astype(np.uint16) << np.uint16(8)) | shard[order - 1]
              for shard, order in zip((left, right), orders)]
    is_right = np.repeat([False, True], [len(left), len(right)])
    prefix = np.zeros(len(is_right), np.int32)
    pair = np.empty(len(is_right), np.uint16)
    new = np.zeros(len(is_right), bool)
    for _ in range(LENGTH // 2):
        pair[~is_right], pair[is_right] = before
        order = np.argsort(pair, kind="stable")
        is_right, sorted_, old = is_right[order], pair[order], prefix[order]
        np.not_equal(sorted_[1:], sorted_[:-1], out=new[1:])
        new[1:] |= old[1:] != old[:-1]
        np.cumsum(new, dtype=np.int32, out=prefix)
    at = np.empty(len(is_right), np.int64)
    at[~is_right], at[is_right] = orders[0], orders[1] + len(left)
    return at, prefix


def _repeated_spans(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Where each content's strings with a repeated hash begin and end (0, 0: none)."""
    data, offsets = _joined(contents)
    content = np.repeat(np.arange(len(contents)), np.diff(offsets))
    at = np.flatnonzero(np.arange(len(data)) + LENGTH <= offsets[1:][content])
    hashes = _string_hashes(data, LENGTH)[at]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    repeated = np.zeros(len(at), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    at = at[repeated]
    found, start = np.unique(content[at], return_index=True)
    first, end = np.zeros((2, len(contents)), np.int64)
    if len(found):
        first[found] = at[start] - offsets[found]
        end[found] = at[np.append(start[1:], len(at)) - 1] + LENGTH - offsets[found]
    return first, end


def _cuts(contents: list[bytes], owners: np.ndarray) -> list[list[int]]:
    """For each content, the byte ranges whose strings a smaller document has."""
    first, end = _repeated_spans(contents)
    spans = [c[a:b] for c, a, b in zip(contents, first.tolist(), end.tolist())]
    least: dict[bytes, int] = {}
    for span, owner in zip(spans, owners.tolist()):
        if span:
            least[span] = min(owner, least.get(span, owner))
    merged = _merged_cuts([*least], np.array([*least.values()])) if len(least) > 1 else [[]] * len(least)
    cuts = dict(zip(least, merged))
    return [[] if not span else [a, b] if owner > least[span] else [a + x for x in cuts[span]]
            for span, owner, a, b in zip(spans, owners.tolist(), first.tolist(), end.tolist())]


def _merged_cuts(contents: list[bytes], owners: np.ndarray) -> list[list[int]]:
    """The same for different contents, by merging their transforms."""
    data, offsets = _joined([c + b"\0" for c in contents])
    middle = offsets[np.searchsorted(offsets, len(data) // 2)]
    at, prefix = merge_transforms(*np.split(data, [middle if middle < len(data) else offsets[-2]]))
    content = np.searchsorted(offsets, at, "right") - 1
    whole = at + LENGTH < offsets[1:][content]
    at, prefix, content = at[whole], prefix[whole], content[whole]
    start = np.flatnonzero(np.append(True, prefix[1:] != prefix[:-1])) if len(at) else np.zeros(0, int)
    least = np.minimum.reduceat(owners[content], start) if len(at) else owners[:0]
    taken = np.zeros(len(data) + 1, np.int64)
    lost = at[np.repeat(least, np.diff(np.append(start, len(at)))) < owners[content]]
    np.add.at(taken, lost, 1)
    np.add.at(taken, lost + LENGTH, -1)
    taken = np.cumsum(taken) > 0
    edge = np.flatnonzero(np.diff(taken.astype(np.int8), prepend=0))
    which = np.searchsorted(offsets, edge, "right") - 1
    which[1::2] = which[0::2]  # a range may end where the next content begins
    local = edge - offsets[which]
    return [x.tolist() for x in np.split(local, np.searchsorted(which, np.arange(1, len(contents))))]


def _owned(contents: DataFrame) -> DataFrame:
    """``code, content_hash, owner`` and ``cuts`` of every distinct fragment."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(chain.from_iterable(_rows(b, 2_000) for b in batches), [None]):
            if batch is not None:
                new = pa.Table.from_batches([batch])
                rest = new if rest is None else pa.concat_tables([rest, new])
                if rest.nbytes < MERGED or rest["code"][0] == rest["code"][-1]:
                    continue
            if rest is None or not rest.num_rows:
                continue
            code = rest["code"].to_numpy()
            # The last anchor may go on in the next batch.
            end = len(code) if batch is None else int(np.searchsorted(code, code[-1]))
            now, rest = rest.slice(0, end), rest.slice(end)
            code, owner = code[:end], now["owner"].to_numpy()
            several = np.zeros(end, bool)
            several[1:] |= code[1:] == code[:-1]
            several[:-1] |= code[1:] == code[:-1]
            cuts = [[]] * end
            if several.any():
                at = np.flatnonzero(several)
                for i, cut in zip(at, _cuts(now["content"].take(pa.array(at)).to_pylist(), owner[at])):
                    cuts[i] = cut
            if end:
                yield from pa.table({"code": now["code"], "content_hash": now["content_hash"],
                                     "owner": now["owner"],
                                     "cuts": pa.array(cuts, pa.list_(pa.int64()))}).combine_chunks().to_batches()

    return (contents.sortWithinPartitions("code")  # already dealt by code
            .mapInArrow(merge, "code long, content_hash long, owner long, cuts array<long>"))


def remove_repeated_passages(docs: DataFrame, bucket_chars: int = 1 << 26, keep_text: bool = False,
                             busy_texts: int = BUSY_TEXTS) -> DataFrame:
    """Remove every byte inside a string of 50 bytes that a document with a
    smaller ``doc_id`` also holds.

    Strings are judged on the input, as UTF-8 bytes, and never cross
    documents. Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed
    bytes) and ``kept_sha256``; with ``keep_text`` also the remaining ``text``,
    where bytes that no longer form a character become U+FFFD. A null text
    counts as empty; of equal texts the one with the smallest id is compared
    and the others go whole; rows with the same id don't count as repeats of
    each other. Where more than ``busy_texts`` texts share a phrase, the strings
    around it are compared one by one.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.withColumn("text_hash", F.xxhash64("text"))
    long = plain.filter(F.octet_length("text") >= LENGTH)
    size = long.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(16, size // bucket_chars)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3)
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "packed": pa.array([packer.compress(t.encode()) for t in batch["text"].to_pylist()], pa.binary())})

    texts = (long.mapInArrow(pack, "doc_id long, text_hash long, packed binary")
             .groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"), F.first("packed").alias("packed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in chain.from_iterable(_rows(b, 500) for b in batches):
            data, offsets = _joined([unpacker.decompress(p) for p in batch["packed"].to_pylist()])
            first, last, anchor = fragments(data, offsets)
            code = _codes(anchor, buckets)
            known = np.unique(batch["codes"].flatten().to_numpy())
            busy = np.isin(code, known[known >= _BUSY] - _BUSY)
            at = np.flatnonzero(busy | np.isin(code, known))
            # Fragments of a busy anchor are divided into their strings.
            parts = np.where(busy, last - first + 1, 1)[at]
            at = np.repeat(at, parts)
            first = first[at] + np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
            busy, code = busy[at], code[at]
            last = np.where(busy, first, last[at])
            text = np.searchsorted(offsets, first, "right") - 1
            raw, doc_id = data.tobytes(), batch["doc_id"].to_numpy()[text]
            # Equal fragments of these texts send their content once, for the smallest of them.
            order = np.argsort(doc_id, kind="stable")
            content = [raw[a:b] for a, b in zip(first[order], last[order] + LENGTH)]
            hashes: dict[bytes, int] = {}
            sent = []
            for c, alone in zip(content, busy[order].tolist()):
                # A string that meets only its equals is known by its hash.
                sent.append(None if (c, alone) in hashes else b"" if alone else c)
                hashes[c, alone] = hashes.get((c, alone)) or xxh3_64_intdigest(c)
            content_hash = np.array([hashes[c] for c in zip(content, busy[order].tolist())], np.uint64)
            code = np.where(busy[order], (content_hash >> np.uint64(2)).astype(np.int64) | _BUSY, code[order])
            yield pa.RecordBatch.from_pydict({
                "text_hash": batch["text_hash"].to_numpy()[text][order], "doc_id": doc_id[order],
                "start": (first - offsets[text])[order], "code": code,
                "size": np.fromiter(map(len, content), np.int64, len(content)),
                "content_hash": content_hash.view(np.int64),
                "content": pa.array(sent, pa.binary())})

    shared = _shared_anchors(long, buckets, busy_texts)
    found = texts.join(shared, "text_hash").mapInArrow(
        cut, "text_hash long, doc_id long, start long, code long, size long, content_hash long, content binary")
    found = stored(found, "shared-fragments")
    contents = (found.filter("content is not null").select("code", "content_hash", "doc_id", "content")
                .repartition("code").groupBy("code", "content_hash")
                .agg(F.min("doc_id").alias("owner"), F.first("content").alias("content")))
    whole = F.array(F.lit(0).cast("long"), F.col("size"))
    removed = (found.drop("content").join(_owned(contents), ["code", "content_hash"])
               .withColumn("cuts", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(F.col("cuts")))
               .filter(F.size("cuts") > 0)
               .groupBy("text_hash").agg(F.flatten(F.collect_list(
                   F.transform("cuts", lambda c: c + F.col("start")))).alias("cuts")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in chain.from_iterable(_rows(b, 500) for b in batches):
            out = {"text_hash": batch["text_hash"], "n_removed": [], "n_spans": [], "kept_sha256": []}
            out |= {"kept": []} if keep_text else {}
            for packed, cuts in zip(batch["packed"].to_pylist(), batch["cuts"]):
                raw = np.frombuffer(unpacker.decompress(packed), np.uint8)
                edges = np.reshape(cuts.values.to_numpy() if cuts.is_valid else [], (-1, 2)).astype(int)
                depth = np.zeros(len(raw) + 1, np.int64)
                np.add.at(depth, edges[:, 0], 1)
                np.add.at(depth, edges[:, 1], -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept = raw[~gone].tobytes()
                out["n_removed"].append(int(gone.sum()))
                out["n_spans"].append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                if keep_text:
                    out["kept"].append(kept.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict(out)

    schema = "text_hash long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * keep_text
    first = (texts.join(removed, "text_hash").mapInArrow(apply, schema)
             .withColumnRenamed("text_hash", "_hash"))
    ids = long.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    n_bytes = F.octet_length("text").cast("long")
    rows = (plain.select("doc_id", "text_hash", n_bytes.alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("own_sha256"),
                         *([F.col("text")] if keep_text else []))
            .join(ids.withColumnRenamed("text_hash", "_long"), F.col("text_hash") == F.col("_long"), "left")
            .join(first, F.col("text_hash") == F.col("_hash"), "left"))
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)) & (F.col("n_bytes") >= LENGTH)
    pick = lambda whole, part, none: F.when(copy, whole).otherwise(F.coalesce(F.col(part), none))
    return rows.select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), "n_removed", F.lit(0)).alias("n_removed"),
        pick(F.lit(1), "n_spans", F.lit(0)).cast("long").alias("n_spans"),
        pick(F.lit(hashlib.sha256(b"").hexdigest()), "kept_sha256", F.col("own_sha256")).alias("kept_sha256"),
        *([pick(F.lit(""), "kept", F.col("text")).alias("text")] if keep_text else []))


def _rows(batch: pa.RecordBatch, n: int) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, n):
        yield batch.slice(first, n)
