"""Align the tokens of two tokenizers, and count which ids stand for each other.

Equal texts are found by a shuffle on the full text, and each distinct text is
tokenised and aligned once. Counts over the corpus weigh it by its number of
copies, and its measures are joined back to all documents that hold it.

Tokenizer A is a byte-level BPE file of the tokenizers library, B a
SentencePiece model. A reads a space before the text, as B puts one there.
Both end a token wherever a space follows a character that isn't white space,
so a text is aligned piece by piece and each distinct piece only once a batch.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import text_slices
from clickscope.llm.storage import stored

_CUT = re.compile(r"(?<=\S)(?= )")
_SPACED = re.compile(r"\s ")
LONG_PIECE = 64  # characters; longer pieces aren't kept for later batches
ROWS = 500  # texts whose links are handled together
MET = 1 << 22  # marks of pieces met before; only those that come again are kept
PIECES = 1000  # new pieces tokenised together; the library keeps much about each


class TokenAligner:
    """Groups and links of the pieces of texts, each a space and what follows it.

    A piece's entry holds its groups as text, its numbers of A and B ids, and
    its links, each ``a * width + b``; None if the tokens of either side don't
    spell the piece.
    """

    def __init__(self, path_a: str, path_b: str, cached: int = 100_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        self.width = self.b.get_piece_size()
        letters = _byte_letters()
        self.raw_a = [bytes(letters[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.raw_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self.b.id_to_piece, range(self.width)))]
        self.size_a, self.size_b = list(map(len, self.raw_a)), list(map(len, self.raw_b))
        self.text_a, self.text_b = list(map(str, range(len(self.raw_a)))), list(map(str, range(self.width)))
        self.met = bytearray(MET)
        # A space that ends a text; by itself B would drop an empty piece.
        space = self.a.encode(" ", add_special_tokens=False).ids, [self.b.piece_to_id("▁")]
        self.cached, self.cache = cached, {"": self._align("", *space)}

    def _align(self, piece: str, a: list[int], b: list[int]) -> tuple | None:
        raw_a, raw_b = [self.raw_a[i] for i in a], [self.raw_b[i] for i in b]
        spelled = b"".join(raw_b)
        if spelled != b"".join(raw_a) or spelled[1:] != piece.encode():
            return None
        text_a, text_b, size_a, size_b = self.text_a, self.text_b, self.size_a, self.size_b
        groups, links, width = [], [], self.width
        i = j = first_a = first_b = 0
        end_a, end_b = size_a[a[0]], size_b[b[0]]
        while True:  # the side that is behind takes its next token
            if end_a < end_b:
                i += 1
                end_a += size_a[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += size_b[b[j]]
            else:
                links.append(a[i] * width + b[j])
                left, right = text_a[a[i]], text_b[b[j]]
                if i > first_a:
                    left = ",".join([text_a[t] for t in a[first_a:i + 1]])
                if j > first_b:
                    right = ",".join([text_b[t] for t in b[first_b:j + 1]])
                groups.append(f"{left}|{right}")
                i, j = i + 1, j + 1
                if i == len(a):
                    return ";".join(groups), len(a), len(b), tuple(links)
                first_a, first_b = i, j
                end_a, end_b = end_a + size_a[a[i]], end_b + size_b[b[j]]

    def pieces(self, texts: list[str]) -> list[list[tuple | None]]:
        """The entries of each text's pieces, in order. An empty text has none."""
        split = [[] if not t else t.split(" ") if t[0] != " " and not _SPACED.search(t)
                 else [p[1:] for p in _CUT.split(" " + t)] for t in texts]
        known = {p: self.cache.get(p, 0) for p in set(chain.from_iterable(split))}
        new = [p for p, entry in known.items() if entry == 0]
        # Entries don't refer to each other, so looking for cycles among them is wasted time.
        collecting = gc.isenabled()
        gc.disable()
        try:
            for first in range(0, len(new), PIECES):
                part = new[first:first + PIECES]
                encoded = self.a.encode_batch_fast([" " + p for p in part], add_special_tokens=False)
                for piece, a, b in zip(part, encoded, self.b.encode(part, num_threads=1)):
                    known[piece] = entry = self._align(piece, a.ids, b)
                    if len(self.cache) < self.cached and len(piece) <= LONG_PIECE:
                        slot = hash(piece) % MET
                        if self.met[slot]:
                            self.cache[piece] = entry
                        self.met[slot] = 1
        finally:
            if collecting:
                gc.enable()
        return [[known[p] for p in parts] for parts in split]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others in ascending
    order for U+0100 and up.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> TokenAligner:
    """One aligner per Python worker."""
    return TokenAligner(path_a, path_b)


def align_texts(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align each row's ``text``; ``key`` and ``copies`` are handed on.

    Returns ``key, copies, n_a, n_b, n_groups, groups_sha256, links``. A group
    is a shortest run of A and B tokens that span the same bytes, written
    ``a1,a2|b1``; groups are joined by ``;`` and hashed. Each group has one
    link, the A and B tokens at its end, held as ``a * size of B + b``. Texts
    that are null, empty, or not spelled by their tokens have no groups.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        for batch in text_slices(batches, max_bytes=2 << 20):
            counts, digests, links = [], [], []
            for entries in aligner.pieces([t or "" for t in batch["text"].to_pylist()]):
                if not entries or None in entries:
                    entries, digest = [], ""
                else:
                    digest = hashlib.sha256(";".join([e[0] for e in entries]).encode()).hexdigest()
                own = np.fromiter(chain.from_iterable([e[3] for e in entries]), np.int64)
                counts.append((sum([e[1] for e in entries]), sum([e[2] for e in entries]), len(own)))
                digests.append(digest)
                links.append(own)
            n_a, n_b, n_groups = np.array(counts, np.int64).reshape(-1, 3).T
            bounds = pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "key": batch["key"], "copies": batch["copies"], "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "groups_sha256": digests,
                "links": pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(links)))})

    return texts.select("key", "copies", "text").mapInArrow(
        align, "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``link, count``.

    Each task adds up its own rows first.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _few_rows(batches):
            copies = np.repeat(batch["copies"].to_numpy(), batch["n_groups"].to_numpy())
            found, at = np.unique(np.concatenate([links, batch["links"].flatten().to_numpy()]), return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, at, np.concatenate([counts, copies]))
            links, counts = found, total
        yield pa.RecordBatch.from_pydict({"link": links, "count": counts})

    return (aligned.select("copies", "n_groups", "links").mapInArrow(add, "link long, count long")
            .groupBy("link").agg(F.sum("count").alias("count")))


def alignment_measures(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How well the tokens of A and B agree in each document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``: tokens, groups and links as in :func:`align_texts`, the
    links whose count is the highest of their B id (ties included), and the sum
    of the links' counts. Null, empty and misspelled texts give zeros and an
    empty hash. Every row is returned, also repeated ones and those with a null
    ``doc_id``.

    The counts are sent to all tasks. Of two tokens that end together, the
    shorter is the end of the longer, so the vocabularies alone bound the
    number of different links, whatever the size of the corpus.
    """
    keyed = docs.select("doc_id", "text", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("key"))
    distinct = (docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
                .withColumn("key", F.unhex(F.sha2(F.col("text").cast("binary"), 256))))
    aligned = stored(align_texts(distinct, path_a, path_b), "aligned-texts")
    counted = count_links(aligned).toArrow().sort_by("link")
    links, counts = counted["link"].to_numpy(), counted["count"].to_numpy()
    best = _is_best(links, counts, path_b)
    sent = docs.sparkSession.sparkContext.broadcast((links, counts, best))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = sent.value
        for batch in _few_rows(batches):
            at = np.searchsorted(links, batch["links"].flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(batch["n_groups"].to_numpy())])
            columns = {c: batch[c] for c in ("key", "n_a", "n_b", "n_groups")} | {"n_links": batch["n_groups"]}
            for name, values in (("n_best", best), ("count_sum", counts)):
                columns[name] = np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends])
            yield pa.RecordBatch.from_pydict(columns | {"groups_sha256": batch["groups_sha256"]})

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measured = aligned.drop("copies").mapInArrow(
        measure, f"key binary, {', '.join(f'{n} long' for n in numbers)}, groups_sha256 string")
    return keyed.drop("text").join(measured, "key", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in numbers],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _is_best(links: np.ndarray, counts: np.ndarray, path_b: str) -> np.ndarray:
    """Whether each link's count is the highest of its B id."""
    from sentencepiece import SentencePieceProcessor

    b = links % SentencePieceProcessor(model_file=path_b).get_piece_size()
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return counts == highest[b]
