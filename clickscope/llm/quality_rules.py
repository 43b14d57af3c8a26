"""Quality rules: counts over words and lines, and a line labeller.

A linear-chain conditional random field marks every line as content or
boilerplate from the line's make-up and its neighbours; a document is kept if
enough of its text is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import split_words, text_slices, utf8_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
_FACTORS = np.random.default_rng(11).integers(1, 2 ** 63, WINDOW, np.uint64) | np.uint64(1)


def _of(chars: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_BLANK, _SYMBOL, _UPPER, _DIGIT = (_of(c) for c in (b" \t\n\v\f\r", SYMBOLS, range(65, 91), range(48, 58)))
_MARK, _CHAR = _of(b".,;:!?"), ~_of(range(0x80, 0xC0))  # not a continuation byte


class Lines(NamedTuple):
    """The lines of a run of texts; ``starts`` says where each text's lines begin."""

    starts: np.ndarray
    chars: np.ndarray  # characters in words
    repeated: np.ndarray  # has a word, and equals an earlier line of its text
    features: np.ndarray


def describe_lines(texts: pa.Array) -> Lines:
    data, offsets = utf8_bytes(texts)
    parts = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    first = parts.offsets.to_numpy().astype(np.int64)
    first = first - first[0]
    codes = parts.flatten().dictionary_encode().indices.to_numpy()
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[end] - total[begin]

    blank = _BLANK[data]
    chars = count(_CHAR[data] & ~blank)
    # A word begins where a blank, a line break or a text ends.
    opens = ~blank
    opens[1:] &= blank[:-1]
    starts_text = begin[begin < len(data)]
    opens[starts_text] = ~blank[starts_text]
    words = count(opens)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((codes, text))
    same = (codes[order][1:] == codes[order][:-1]) & (text[order][1:] == text[order][:-1])
    repeated = np.zeros(len(codes), bool)
    repeated[order[1:][same]] = True
    repeated &= words > 0
    per_char = np.maximum(chars, 1)
    features = np.stack([
        np.ones(len(chars)), np.log1p(words) / 3, np.minimum(chars / np.maximum(words, 1), 20) / 10,
        4 * count(_SYMBOL[data]) / per_char, 2 * count(_UPPER[data]) / per_char,
        2 * count(_DIGIT[data]) / per_char, 4 * count(_MARK[data]) / per_char,
        repeated, words == 0], 1)
    return Lines(first, chars, repeated, features)


class LineModel(NamedTuple):
    """Scores of the states boilerplate (0) and content (1) per feature, and of
    a step from one state to the next."""

    emit: np.ndarray
    step: np.ndarray


def _chained(steps: np.ndarray, longest: int) -> np.ndarray:
    """Products of each 2 x 2 matrix (last axis: lines) with at least the
    ``longest`` - 1 before it, up to a factor, by doubling."""
    size = 1
    while size < longest:
        left, right = steps[..., :-size], steps[..., size:]
        joined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        steps = np.concatenate([steps[..., :size], joined / joined.max((0, 1))], 2)
        size *= 2
    return steps


def _gradient(model: LineModel, x: np.ndarray, y: np.ndarray, first: np.ndarray, longest: int) -> LineModel:
    """Observed minus expected counts over the lines of all texts in a row.

    The step into a text's ``first`` line doesn't depend on the line before, so
    texts don't influence each other.
    """
    steps = (x @ model.emit).T[None] + np.where(first, 0, model.step[..., None])
    steps = np.exp(steps - steps.max((0, 1)))
    forward = _chained(steps, longest).sum(0)
    after = _chained(steps.transpose(1, 0, 2)[..., ::-1], longest)[..., ::-1].sum(0)
    backward = np.concatenate([after[:, 1:], np.ones((2, 1))], 1)
    state = forward * backward
    seen = np.eye(2)[:, y]
    emit = x.T @ (seen - state / state.sum(0)).T
    pair = forward[:, None, :-1] * steps[..., 1:] * backward[None, :, 1:]
    pair = seen[:, None, :-1] * seen[None, :, 1:] - pair / pair.sum((0, 1))
    return LineModel(emit, pair[..., ~first[1:]].sum(2))


def train_lines(docs: DataFrame, labels: DataFrame, sample: int = 2000,
                rounds: int = 120) -> LineModel:
    """Fit the labeller on ``sample`` labelled documents at most.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). The sample is fixed
    by a hash of the id; all lines of a sampled text take the document's label. Without labels of both kinds, every line is content.
    """
    chosen = (labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = describe_lines(batch["text"])
            rows = [found.features[a:b].ravel()
                    for a, b in zip(found.starts[:-1], found.starts[1:])]
            yield pa.RecordBatch.from_pydict({"quality": batch["quality"],
                                              "features": pa.array(rows, pa.list_(pa.float64()))})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` ids
            .select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(describe, "quality int, features array<double>").toPandas())
    width = describe_lines(pa.array([""])).features.shape[1]
    model = LineModel(np.zeros((width, 2)), np.zeros((2, 2)))
    if rows["quality"].nunique() < 2:
        return model
    x = np.concatenate(rows["features"].to_list()).reshape(-1, width)
    count = rows["features"].map(len).to_numpy() // width
    y = np.repeat((rows["quality"].to_numpy() > 0).astype(int), count)
    first = np.zeros(len(x), bool)
    first[np.cumsum(count) - count] = True
    size = [np.full_like(p, 1e-8) for p in model]
    for _ in range(rounds):
        slope = [g / len(x) - 1e-4 * p for g, p in zip(_gradient(model, x, y, first, count.max()), model)]
        size = [s + g * g for s, g in zip(size, slope)]
        model = LineModel(*[p + 0.5 * g / np.sqrt(s) for p, g, s in zip(model, slope, size)])
    return model


def label_lines(model: LineModel, lines: Lines) -> np.ndarray:
    """The most likely states of all lines (True: content), by Viterbi decoding.

    All texts advance together, line by line; a text drops out at its end.
    """
    score = lines.features @ model.emit
    count = np.diff(lines.starts)
    order = np.argsort(-count, kind="stable")
    first, count = lines.starts[:-1][order], count[order]
    back = np.zeros((len(score), 2), np.int8)
    live = lambda t: slice(0, int(np.searchsorted(-count, -t, "left")))  # texts with more than t lines
    for t in range(1, int(count.max(initial=0))):
        at = first[live(t)] + t
        options = score[at - 1][:, :, None] + model.step
        back[at] = options.argmax(1)
        score[at] += options.max(1)
    state = np.zeros(len(score), np.int8)
    last = first + count - 1
    state[last] = score[last, 1] >= score[last, 0]
    for t in range(int(count.max(initial=0)) - 1, 0, -1):
        at = first[live(t)] + t
        state[at - 1] = back[at, state[at]]
    return state == 1


def _repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text inside windows of eight that occur twice or more in it."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    n = len(codes) - WINDOW + 1
    covered = np.zeros(len(codes) + 1, np.int64)
    if n > 0:
        value = text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for i, factor in enumerate(_FACTORS):
            value += (codes[i:n + i].astype(np.uint64) + np.uint64(1)) * factor
        at = np.flatnonzero(text[:n] == text[WINDOW - 1:])
        at = at[np.argsort(value[at], kind="stable")]
        same = value[at][1:] == value[at][:-1]
        twice = np.zeros(len(at), bool)
        twice[1:] |= same
        twice[:-1] |= same
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return inside[starts[1:]] - inside[starts[:-1]]


def judge_quality(docs: DataFrame, model: LineModel, least_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``content_share``, ``base_failed``
    (fewer than 20 words, or over 30% of them in repeated windows) and
    ``kept``: not failed, and at least ``least_content`` of the characters
    stand in content lines. A null text counts as empty and fails; repeated
    rows are judged each.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, lines = split_words(batch["text"]), describe_lines(batch["text"])
            data, offsets = utf8_bytes(batch["text"])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
            add = lambda v: np.add.reduceat(np.append(v, 0), lines.starts[:-1])
            n_words, chars = np.diff(words.starts), add(lines.chars)
            repeats = _repeated_words(words.codes, words.starts)
            share = add(lines.chars * label_lines(model, lines)) / np.maximum(chars, 1)
            failed = (n_words < 20) | (100 * repeats > 30 * n_words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": n_words, "word_chars": chars,
                "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
                "n_dup_lines": add(lines.repeated.astype(np.int64)), "n_repeat_words": repeats,
                "content_share": share, "base_failed": failed, "kept": ~failed & (share >= least_content)})

    return docs.select("doc_id", "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, content_share double, base_failed boolean, kept boolean")
