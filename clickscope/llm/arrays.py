"""Helpers for Arrow batches of texts inside ``mapInArrow`` functions."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

# ASCII white space: the space and U+0009 to U+000D.
_TO_SPACE = np.arange(256, dtype=np.uint8)
_TO_SPACE[9:14] = 32


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text each.

    A longer single text forms a run of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: empty) and the offsets where each begins."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts whose UTF-8 bytes and offsets are given."""
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))])


class Words(NamedTuple):
    """The words of a run of texts, in order.

    ``codes[starts[i]:starts[i + 1]]`` are the words of text i as positions
    in ``distinct``.
    """

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; a null text has no words."""
    data, offsets = utf8_bytes(texts)
    parts = pc.split_pattern(from_bytes(_TO_SPACE[data], offsets), " ")
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    bounds = parts.offsets.to_numpy().astype(np.int64)
    empty = pc.index(coded.dictionary, "").as_py()
    is_word = codes != empty
    before = np.concatenate([[0], np.cumsum(is_word)])
    return Words(codes[is_word], before[bounds - bounds[0]], coded.dictionary)


def ragged(values: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists ``picks`` of a ragged array.

    Returns the joined values and the offsets at which each picked list begins.
    """
    lengths = (starts[1:] - starts[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(ends[-1]) + np.repeat(starts[:-1][picks] - ends[:-1], lengths)
    return values[at], ends
