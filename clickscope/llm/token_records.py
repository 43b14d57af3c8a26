"""Write token ids as length-delimited binary records with an offset index.

A record file is a sequence of frames, each holding one tokenised document::

    uint64  length of the payload
    uint32  masked CRC-32C of the length
    bytes   payload: int64 document key, uint32 number of ids, uint32 bytes
            per id (2 for vocabularies of up to 65,536 ids, else 4), then the
            ids, filled up with zeros to a multiple of four bytes
    uint32  masked CRC-32C of the payload

all little-endian: the framing that common training input readers expect. The
index beside it has three int64 per document (key, offset of its frame, number
of ids), so a reader can visit documents in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.arrays import ragged, split_words, text_slices
from clickscope.llm.storage import stored

BLOCK = 64  # words of a checksum block
NULL_KEY = -2 ** 63
HEADER = 12


def _advance_tables(levels: int) -> list[np.ndarray]:
    """Tables that move a CRC-32C state on by 1, 2, 4, ... words of zeros.

    Entry [i, b] is the new state for value b in byte i of the old one.
    """
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, np.uint32(0x82F63B78) ^ (byte >> 1), byte >> 1)
    state = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(4):
        state = byte[state & 255] ^ (state >> 8)
    tables = [state]
    for _ in range(levels):
        tables.append(_advance(tables[-1], tables[-1]))
    return tables


def _advance(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][state & 255] ^ table[1][(state >> 8) & 255]
            ^ table[2][(state >> 16) & 255] ^ table[3][state >> 24])


_TABLES = _advance_tables(BLOCK.bit_length() - 1)


def masked_crc32c(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of many ranges of little-endian words, none of them empty.

    A CRC is linear: the state after two halves is the first half's state moved
    on by the second's length, exclusive-or the second's. Ranges are padded
    with zeros on the left, which change nothing, to whole blocks; all blocks
    are halved together, then each range's blocks are joined from the left.
    """
    n_blocks = -(-lengths // BLOCK)
    ends = np.cumsum(n_blocks) * BLOCK
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint32)
    before = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum()))
    padded[at + np.repeat(ends - lengths - before, lengths)] = words[at + np.repeat(starts - before, lengths)]
    padded[ends - lengths] ^= np.uint32(0xFFFFFFFF)
    for table in _TABLES[:-1]:
        padded = _advance(padded[0::2], table) ^ padded[1::2]
    state = np.zeros(len(starts), np.uint32)
    order = np.argsort(-n_blocks, kind="stable")
    first = np.cumsum(n_blocks) - n_blocks
    for step in range(int(n_blocks.max(initial=0))):
        live = order[:np.searchsorted(-n_blocks[order], -step, "left")]
        state[live] = _advance(state[live], _TABLES[-1]) ^ padded[first[live] + step]
    crc = ~_advance(state, _TABLES[0])
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word of a batch once.

    For tokenizers whose pre-tokenizer never joins text across white space,
    so that a text's ids are those of its words in order.
    """

    def __init__(self, path: str, cached: int = 200_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.cached, self.cache = cached, {}
        # Lower-case Latin letters as the byte-level pre-tokenizer spells them.
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {i: spell(chr(i))[0][0] for i in range(0x80, 0x180) if chr(i).islower()}

    def _ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word.

        A word of lower-case Latin letters needs no normalising and no
        splitting, so the model takes it directly.
        """
        cache, tokenize, letters = self.cache, self.tokenizer.model.tokenize, self.letters
        found = [cache.get(w) for w in words]
        for i, ids in enumerate(found):
            if ids is None:
                w = words[i]
                if w.isalpha() and w.islower() and max(w) < "\u0180":
                    ids = [t.id for t in tokenize(w if w.isascii() else w.translate(letters))]
                else:
                    ids = self.tokenizer.encode(w, add_special_tokens=False).ids
                found[i] = ids
                if len(cache) < self.cached:
                    cache[w] = ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the offsets at which each text's ids begin."""
        words = split_words(texts)
        # Letters and the mark that closes them are tokens apart, and case doesn't count.
        whole = words.distinct
        letters = pc.match_substring_regex(whole, "^[A-Za-zß-öø-ÿ]+[.,]?$")
        stems = pc.if_else(letters, pc.ascii_lower(pc.utf8_rtrim(whole, ".,")), whole)
        marks = pc.if_else(pc.ends_with(whole, "."), ".", pc.if_else(pc.ends_with(whole, ","), ",", ""))
        tails = pc.if_else(letters, marks, "").cast(whole.type)
        coded = pa.concat_arrays([stems, tails]).dictionary_encode()
        encoded = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids, bounds = ragged(ids, bounds, coded.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, ends = ragged(ids, bounds[::2], words.codes)
        return ids, ends[words.starts]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, whose cache lasts over its tasks."""
    return WordEncoder(path)


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise ``docs`` and write record files in ascending order of ``key``.

    Returns the manifest, one row per file: ``part, name, records, tokens``.
    File names follow the order of the keys. Each document ends with
    ``end_id``; a null or empty text is that id alone; a null key comes first;
    rows with the same key stand together, ordered by text. Every file is
    written under a name of its attempt and then renamed, so a task that runs
    again replaces its own file only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = task.partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}"
        width = 2 if max(end_id, _encoder(tokenizer).tokenizer.get_vocab_size() - 1) < 1 << 16 else 4
        draft = f"{root}/_{name}-{task.taskAttemptId()}"
        encoder, place, records, tokens = _encoder(tokenizer), 0, 0, 0
        with store.open_output_stream(draft + ".records") as out, \
                store.open_output_stream(draft + ".index") as index:
            for batch in text_slices(batches, max_bytes=16 << 20):
                keys = pc.fill_null(batch["key"], NULL_KEY).to_numpy().astype("<i8")
                ids, bounds = encoder.encode(batch["text"])
                frames, sizes = frame(keys, ids, bounds, end_id, width)
                starts = place + np.cumsum(sizes) - sizes
                out.write(frames)
                index.write(np.stack([keys, starts, np.diff(bounds) + 1], 1).astype("<i8").tobytes())
                place += int(sizes.sum())
                records += len(keys)
                tokens += len(ids) + len(keys)
        for end in (".records", ".index"):
            store.move(draft + end, f"{root}/{name}{end}")
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "records": [records],
                                          "tokens": [tokens]}, schema=_MANIFEST)

    rows = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .repartitionByRange("key").sortWithinPartitions("key", "text"))
    return stored(rows.mapInArrow(write, "part long, name string, records long, tokens long"),
                  "record-manifest")


_MANIFEST = pa.schema([("part", pa.int64()), ("name", pa.string()), ("records", pa.int64()),
                       ("tokens", pa.int64())])


def frame(keys: np.ndarray, ids: np.ndarray, bounds: np.ndarray, end_id: int,
          width: int = 4) -> tuple[bytes, np.ndarray]:
    """The frames of some documents as bytes, and each frame's size.

    Every part of a frame is a whole number of four-byte words.
    """
    n, count = len(keys), np.diff(bounds) + 1
    payload = 4 + -(-count * width // 4)  # in words
    first = np.cumsum(payload + 4) - payload - 4
    words = np.zeros(int((payload + 4).sum()), "<u4")
    words[first] = 4 * payload
    words[first[:, None] + [3, 4]] = keys.astype("<i8").view("<u4").reshape(n, 2)
    words[first + 5], words[first + 6] = count, width
    units = words.view(f"<u{width}")
    start = (first + 7) * (4 // width)
    units[np.arange(len(ids)) + np.repeat(start - bounds[:-1], count - 1)] = ids
    units[start + count - 1] = end_id
    words[first + 2] = masked_crc32c(words, first, np.full(n, 2))
    words[first + 3 + payload] = masked_crc32c(words, first + 3, payload)
    return words.tobytes(), 4 * (payload + 4)


def read_frames(stream, chunk: int = 8 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Read a record file in chunks of whole frames, verifying every checksum.

    Yields keys, ids and the offsets at which each document's ids begin.
    """
    rest = b""
    while more := stream.read(chunk):
        data = rest + more
        starts, at = [], 0
        while at + HEADER <= len(data):
            size = struct.unpack_from("<Q", data, at)[0] + HEADER + 4
            if at + size > len(data):
                break
            starts.append(at)
            at += size
        rest = data[at:]
        if starts:
            yield _unframe(np.frombuffer(data, np.uint8, at), np.array(starts))
    if rest:
        raise ValueError("the file ends within a record")


def _unframe(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = data.view("<u4")
    first = starts // 4
    payload = words[first].astype(np.int64) // 4
    if (words[first + 2] != masked_crc32c(words, first, np.full(len(first), 2))).any() or (
            words[first + 3 + payload] != masked_crc32c(words, first + 3, payload)).any():
        raise ValueError("a record fails its checksum")
    keys = words[first[:, None] + [3, 4]].copy().view("<i8").ravel()
    width = int(words[first[0] + 6])  # one per file
    bounds = np.concatenate([[0], np.cumsum(words[first + 5].astype(np.int64))])
    start = (first + 7) * (4 // width)
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], np.diff(bounds))
    return keys, words.view(f"<u{width}")[at].astype("<u4"), bounds


def read_token_records(spark: SparkSession, folder: str, manifest: DataFrame,
                       ids: bool = True) -> DataFrame:
    """Read record files back, one task per file.

    Returns per document ``key``, ``start`` (ids of all documents before it in
    the order of the files), ``n_tokens``, ``ids_crc32`` (of the ids as
    little-endian uint32) and, if ``ids``, the ids themselves.
    """
    schema = "part long, key long, place long, n_tokens long, ids_crc32 long" + ", ids array<int>" * ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for part, name in zip(batch["part"].to_pylist(), batch["name"].to_pylist()):
                place = 0
                with store.open_input_stream(f"{root}/{name}.records") as stream:
                    for keys, values, bounds in read_frames(stream):
                        raw = memoryview(np.ascontiguousarray(values, "<u4")).cast("B")
                        sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
                        columns = {"part": pa.array(np.full(len(keys), part)),
                                   "key": pa.array(keys, mask=keys == NULL_KEY),
                                   "place": pa.array(place + bounds[:-1]),
                                   "n_tokens": pa.array(np.diff(bounds)),
                                   "ids_crc32": pa.array(sums, pa.int64())}
                        if ids:
                            columns["ids"] = pa.ListArray.from_arrays(
                                pa.array(bounds, pa.int32()), pa.array(values.astype(np.int32)))
                        yield pa.RecordBatch.from_pydict(columns)
                        place += int(bounds[-1])

    files = manifest.count()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = manifest.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    rows = manifest.select("part", "name").repartitionByRange(max(files, 1), "part").mapInArrow(read, schema)
    return (rows.join(F.broadcast(before), "part")  # one row per file
            .select("key", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32",
                    *["ids"] * ids))
