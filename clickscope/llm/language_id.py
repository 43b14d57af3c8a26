"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import text_slices, utf8_bytes

UNDETERMINED = "und"
FEATURES = 1 << 15


def ngram_features(data: np.ndarray) -> np.ndarray:
    """The hashed three-byte sequence that begins at each byte.

    Letters A-Z count as lower case and digits as one, so that shouting and
    numbers don't look like a language.
    """
    byte = np.arange(256, dtype=np.uint32)
    byte[65:91] += 32
    byte[48:58] = 48
    plain = byte[data]
    plain = np.concatenate([plain, np.full(2, 32, np.uint32)])
    mixed = (plain[:-2] * 65599 + plain[1:-1]) * 65599 + plain[2:]
    return (mixed * np.uint32(2654435761)) >> np.uint32(17)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages.

    Up to six languages get every distinct split of the languages into two;
    more get random splits, of which the set with the largest least distance
    between two rows is kept.
    """
    if n <= 6:
        splits = (np.arange(1, 2 ** max(n - 1, 0))[:, None] >> np.arange(n)) & 1
        return splits.T * 2 - 1 if n > 1 else np.ones((n, 1), int)
    rng = np.random.default_rng(seed)
    width = 10 * int(np.ceil(np.log2(n)))
    tries = [rng.integers(0, 2, (n, width)) * 2 - 1 for _ in range(50)]
    apart = [np.max(t @ t.T - 2 * width * np.eye(n)) for t in tries]
    return tries[int(np.argmin(apart))]


class LanguageModel(NamedTuple):
    """``weights[f]`` holds what feature f says about each bit of the codewords."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def train_languages(labelled: DataFrame, min_share: float = 1e-6) -> LanguageModel:
    """Fit one binary n-gram classifier per codeword bit on ``text``, ``lang``.

    All labelled rows count: every task adds up its rows' features per
    language, and only those sums (one row per language and feature) are
    shuffled. A bit's classifier holds the logarithm of how much likelier each
    feature is in the languages with +1 than in those with -1, each language
    weighing the same however many documents it has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches, max_bytes=1 << 20):
            data, offsets = utf8_bytes(batch["text"])
            names = batch["lang"].dictionary_encode()
            language = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            found = np.bincount(language * FEATURES + ngram_features(data),
                                minlength=len(names.dictionary) * FEATURES).reshape(-1, FEATURES)
            for name, row in zip(names.dictionary.to_pylist(), found):
                totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "feature": used, "n": row[used]})

    counts = (labelled.filter("lang is not null and text is not null").select("text", "lang")
              .mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n"))
              .toPandas())  # at most FEATURES rows per language
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), FEATURES))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["feature"]] = counts["n"]
    shares = table / np.maximum(table.sum(1, keepdims=True), 1) + min_share
    codes = codewords(len(languages))
    positive, negative = codes.T > 0, codes.T < 0
    mean = lambda side: side @ shares / np.maximum(side.sum(1, keepdims=True), 1) + min_share
    weights = np.log(mean(positive) / mean(negative)).T if languages else np.zeros((FEATURES, 1))
    return LanguageModel(languages, codes, np.ascontiguousarray(weights, np.float32))


def text_sums(weights: np.ndarray, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 17) -> np.ndarray:
    """The sum of ``weights`` over each text's features.

    Bytes are looked up a block at a time, so that memory doesn't grow with
    the longest text.
    """
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    features = ngram_features(data)
    for first in range(0, len(data), block):
        last = min(first + block, len(data))
        texts = np.arange(np.searchsorted(offsets, first, "right") - 1, np.searchsorted(offsets, last))
        texts = texts[offsets[texts + 1] > offsets[texts]]
        begins = np.maximum(offsets[texts], first) - first
        sums[texts] += np.add.reduceat(weights[features[first:last]], begins, 0, dtype=np.float64)
    return sums


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6,
                       keep_text: bool = False) -> DataFrame:
    """Predict the language of every whole text.

    Each classifier's verdict is its mean weight over the text's features; the
    language whose codeword has the least exponential loss against all
    verdicts wins. ``score`` is the winner's share among all languages (0 to
    1), ``ambiguous`` marks a score below ``ambiguous_below``.

    Returns the columns of ``docs``, the text only if ``keep_text``, with
    ``lang_pred``, ``score`` and ``ambiguous``. A null text or one without a letter is
    ``und`` with score 0 and not ambiguous, and so is every text if nothing
    could be learned; repeated rows are predicted each.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES rows of fixed width

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, codes, weights = sent.value
        for batch in text_slices(batches, "_text", 1 << 19):
            n = batch.num_rows
            known = batch["_letters"].to_numpy(zero_copy_only=False).astype(bool)
            if languages:
                data, offsets = utf8_bytes(batch["_text"])
                verdict = text_sums(weights, data, offsets) / np.maximum(np.diff(offsets), 1)[:, None]
                loss = np.exp(-4 * verdict[:, None, :] * codes).sum(2)
                odds = np.exp(loss.min(1, keepdims=True) - loss)
                best, score = np.argmin(loss, 1), odds.max(1) / odds.sum(1)
            else:
                known[:], best, score = False, np.zeros(n, int), np.zeros(n)
            names = np.array([*languages, UNDETERMINED], object)[np.where(known, best, -1)]
            own = ["_text" if c == "text" else c for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in own], pa.array(names, pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(known & (score < ambiguous_below))],
                [*kept, "lang_pred", "score", "ambiguous"])

    made = {"lang_pred", "score", "ambiguous"} | (set() if keep_text else {"text"})
    kept = [c for c in docs.columns if c not in made]
    rows = docs.select(*[c for c in kept if c != "text"], F.col("text").alias("_text"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = docs.select(kept).schema.add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    return rows.mapInArrow(predict, schema)
