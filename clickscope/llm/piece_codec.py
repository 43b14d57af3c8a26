"""Encode texts with a SentencePiece BPE model, and decode them, in batches.

A batch's distinct words are segmented together. Words of one length advance
character by character as the rows of a matrix: every substring that ends at
the current character is looked up by its hash in the sorted piece keys, and
the best one that may follow the best segmentation before it becomes the
back-pointer. For a merge-based model "may follow" is exact: two adjacent
pieces may stand side by side if no earlier merge would have crossed the
border between them. One candidate passes at each character, so the result is
what the merges give.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickscope.llm.arrays import from_bytes, ragged, text_slices, utf8_bytes

SPACE = "▁"
_P = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(44)  # leaves the first 20 bits of a hash


class PieceCodec:
    """The pieces of a model, ranked in the order in which they merge.

    Single characters come first, then pieces from the first merge to the last.
    """

    def __init__(self, path: str, cached: int = 200_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.cached, self.cache = cached, {}
        self.bytes_from = model.piece_to_id("<0x00>")
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        text = {i: model.id_to_piece(i) for i in plain}
        # Runs of spaces merge last, from the left; see _join_spaces.
        self.space_runs = {len(p): i for i, p in text.items() if set(p) == {SPACE}}
        merged = sorted((i for i in plain if len(text[i]) > 1 and set(text[i]) != {SPACE}),
                        key=lambda i: (-model.get_score(i), i))
        self.ids = np.array([i for i in plain if len(text[i]) == 1] + merged, np.int32)
        pieces = [text[i] for i in self.ids]
        self.singles = len(pieces) - len(merged)
        self.longest = max(map(len, pieces))
        self.pairs = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}

        self.length = np.array([len(p) for p in pieces])
        self.power = np.ones(self.longest + 1, np.uint64)
        self.power[1:] = np.cumprod(np.full(self.longest, _P))
        self.hash = np.array([_hash(p) for p in pieces], np.uint64)
        self.order = np.argsort(self.hash)
        self.keys = self.hash[self.order]
        self.begins = np.zeros(1 << 20, bool)
        self.begins[self.keys >> _TOP] = True
        # What a piece was merged from; a single character stays itself.
        self.left = np.arange(len(pieces))
        self.right = np.arange(len(pieces))
        for n in range(2, self.longest + 1):
            whole = np.flatnonzero(self.length == n)
            for cut in range(1, n):
                left = self.find(np.array([_hash(pieces[i][:cut]) for i in whole], np.uint64))
                right = self.find(np.array([_hash(pieces[i][cut:]) for i in whole], np.uint64))
                ok = (left >= 0) & (right >= 0)
                ok[ok] = self.may_follow(left[ok], right[ok], whole[ok])
                self.left[whole[ok]], self.right[whole[ok]] = left[ok], right[ok]
        self.raw = [bytes([i - self.bytes_from]) if model.is_byte(i)
                    else text.get(i, "").replace(SPACE, " ").encode() for i in range(size)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of the piece with each hash, or -1."""
        rank = np.full(len(hashes), -1)
        maybe = np.flatnonzero(self.begins[hashes >> _TOP])  # most substrings end here
        hashes = hashes[maybe]
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        rank[maybe] = np.where(self.keys[at] == hashes, self.order[at], -1)
        return rank

    def may_follow(self, left: np.ndarray, right: np.ndarray, below: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each pair of pieces side by side.

        Merges are undone from the last to the first. Whenever the two parts
        that touch the border form a piece that merges before the step just
        undone, merging would have crossed the border. At equal rank the left
        pair merges first. ``below``: only merges before this rank count.
        """
        result = np.ones(len(left), bool)
        at = np.arange(len(left))
        limit = np.full(len(left), len(self.ids)) if below is None else below.copy()
        left, right = left.copy(), right.copy()
        while len(at):
            joined = self.find(self.hash[left] * self.power[np.minimum(self.length[right], self.longest)]
                               + self.hash[right])
            joined[self.length[left] + self.length[right] > self.longest] = -1
            crossed = (joined >= 0) & (joined < limit)
            result[at[crossed]] = False
            undo_left = (left >= self.singles) & (left > right)
            undo_right = (right >= self.singles) & ~undo_left
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_right, self.left[right], right)
            live = ~crossed & (undo_left | undo_right)
            at, left, right, limit = at[live], left[live], right[live], limit[live]
        return result

    def _segment(self, chars: np.ndarray) -> np.ndarray:
        """Segment words of one length, the rows of ``chars`` (code points).

        Returns the chosen piece for each character that ends one (else -1),
        and marks characters that no piece covers with -2.
        """
        n, length = chars.shape
        best = np.full((length + 1, n), -1)  # the last piece of each prefix
        hashes = np.zeros((0, n), np.uint64)  # of the substrings that end here, shortest first
        for end in range(1, length + 1):
            char = chars[:, end - 1].astype(np.uint64) + np.uint64(1)
            hashes = np.concatenate([char[None], char + _P * hashes[:self.longest - 1]])
            piece = self.find(hashes.ravel()).reshape(hashes.shape)
            size, row = np.nonzero(piece >= 0)
            piece = piece[size, row]
            before = best[end - 1 - size, row]
            ok = before < 0  # the start of the word, or a character that no piece has
            ok[~ok] = self.may_follow(before[~ok], piece[~ok])
            back = np.full(n, -1)
            np.maximum.at(back, row[ok], size[ok])
            best[end] = -2
            chosen = ok & (size == back[row])
            best[end, row[chosen]] = piece[chosen]
        picked = np.full((length, n), -1)
        at = np.full(n, length)
        rows = np.arange(n)
        while len(rows):
            piece = best[at, rows]
            picked[at - 1, rows] = piece
            at = at - np.where(piece >= 0, self.length[piece], 1)
            rows, at = rows[at > 0], at[at > 0]
        return picked.T

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without inner spaces, and the offsets of each word's ids."""
        parts, owner = [], []
        for i, word in enumerate(words):
            # No piece crosses a pair of characters that no piece holds.
            start = 0
            if len(word) > 2 * self.longest:
                for j in range(1, len(word)):
                    if word[j - 1:j + 1] not in self.pairs:
                        parts.append(word[start:j])
                        owner.append(i)
                        start = j
            parts.append(word[start:])
            owner.append(i)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(lengths, kind="stable")
        keys, values = [], []
        sizes = np.unique(lengths)
        for size, rows in zip(sizes, np.split(order, np.searchsorted(lengths[order], sizes[1:]))):
            if not size:
                continue
            text = "".join([parts[i] for i in rows])
            chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(rows), size)
            picked = self._segment(chars)
            row, at = np.nonzero(picked >= 0)
            keys.append(np.stack([rows[row], at, at * 0]))
            values.append(self.ids[picked[row, at]])
            for row, at in zip(*np.nonzero(picked == -2)):  # byte by byte
                raw = chr(chars[row, at]).encode("utf-8", "replace")
                keys.append(np.array([[rows[row]] * len(raw), [at] * len(raw), range(len(raw))]))
                values.append(np.frombuffer(raw, np.uint8).astype(np.int32) + self.bytes_from)
        if not keys:
            return np.zeros(0, np.int32), np.zeros(len(words) + 1, np.int64)
        part, at, byte = np.concatenate(keys, 1)
        order = np.lexsort((byte, at, part))
        counts = np.bincount(np.array(owner)[part], minlength=len(words))
        return np.concatenate(values)[order], np.concatenate([[0], np.cumsum(counts)])

    def _cached_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_words``, remembering the first words met."""
        found = [self.cache.get(w) for w in words]
        new = [w for w, known in zip(words, found) if known is None]
        ids, bounds = self.encode_words(new)
        ids, bounds = ids.tolist(), bounds.tolist()
        fresh = iter([ids[a:b] for a, b in zip(bounds, bounds[1:])])
        found = [next(fresh) if known is None else known for known in found]
        if len(self.cache) < self.cached:
            self.cache.update(zip(words, found))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1])), ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets at which each text's ids begin."""
        data, offsets = utf8_bytes(texts)
        plain = pc.replace_substring(from_bytes(data, offsets), SPACE, " ")
        parts = pc.split_pattern(plain, " ")
        coded = parts.flatten().dictionary_encode()
        ids, bounds = self._cached_words([SPACE + w for w in coded.dictionary.to_pylist()])
        ids, ends = ragged(ids, bounds, coded.indices.to_numpy())
        first = parts.offsets.to_numpy().astype(np.int64)
        bounds = ends[first - first[0]]
        ids, bounds = self._join_spaces(ids, bounds)
        filled = np.repeat(np.diff(offsets) > 0, np.diff(bounds))  # an empty text has no ids
        return ids[filled], np.concatenate([[0], np.cumsum(np.where(np.diff(offsets) > 0, np.diff(bounds), 0))])

    def _join_spaces(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join neighbouring single spaces of a text from the left to runs."""
        space, longest = self.space_runs[1], max(self.space_runs)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        is_space = ids == space
        follows = np.zeros(len(ids), bool)
        follows[1:] = is_space[1:] & is_space[:-1] & (text[1:] == text[:-1])
        if not follows.any():
            return ids, bounds
        starts = np.flatnonzero(is_space & ~follows)
        run = np.searchsorted(starts, np.arange(len(ids)), "right") - 1
        place = np.where(is_space, np.arange(len(ids)) - starts[np.maximum(run, 0)], 0)
        last = is_space & (np.append(~follows[1:], True) | (place % longest == longest - 1))
        by_length = np.array([self.space_runs.get(n, space) for n in range(longest + 1)], np.int32)
        joined = np.where(last, by_length[place % longest + 1], ids)
        keep = ~is_space | last
        before = np.concatenate([[0], np.cumsum(keep)])
        return joined[keep], before[bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of encoded documents; bytes that form no character become U+FFFD."""
        raw = self.raw
        return [b"".join([raw[i] for i in ids[a:b].tolist()])[1:].decode("utf-8", "replace")
                if b > a else "" for a, b in zip(bounds[:-1], bounds[1:])]


def _hash(text: str) -> int:
    value = 0
    for char in text:
        value = (value * int(_P) + ord(char) + 1) % 2 ** 64
    return value


@lru_cache(maxsize=1)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, built once per Python worker."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode ``text`` of every document: ``doc_id, n_tokens, ids``.

    A null or empty text has no ids; repeated rows are encoded each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in text_slices(batches):
            ids, bounds = codec.encode(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(bounds)),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of ``encode_pieces``' rows: ``doc_id, text``. Null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            ids = batch["ids"]
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
            texts = codec.decode(ids.flatten().to_numpy(), bounds)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encode_and_verify(docs: DataFrame, model: str) -> DataFrame:
    """Like :func:`encode_pieces`, with ``round_trip``: whether the ids decode
    to the text (a null text counts as empty)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in text_slices(batches):
            texts = pc.fill_null(batch["text"], "")
            ids, bounds = codec.encode(texts)
            same = pc.equal(pa.array(codec.decode(ids, bounds), texts.type), texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(np.diff(bounds)),
                "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                "round_trip": same})

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")
