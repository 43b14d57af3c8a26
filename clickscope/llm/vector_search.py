"""Approximate nearest neighbours with a forest of hash prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.arrays import ragged

BITS = 24


class PrefixForest:
    """Sorted arrays of long hash strings, one per tree.

    Each bit of a hash says on which side of a plane through the mean a vector
    lies; planes stand at right angles as far as the dimensions allow.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 5):
        rng, size = np.random.default_rng(seed), vectors.shape[1]
        rounds = -(-trees * BITS // size)
        planes = np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0].T for _ in range(rounds)])
        self.planes = planes[:trees * BITS].reshape(trees, BITS, size)
        self.mean = vectors.mean(0)
        keys = self._hash(vectors)
        self.order = np.argsort(keys, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(keys, self.order, 1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """The hashes of all vectors in each tree."""
        weights = 2.0 ** np.arange(BITS)[::-1]
        centred = vectors - self.mean
        return np.stack([((centred @ plane.T > 0) @ weights).astype(np.int32) for plane in self.planes])

    def candidates(self, queries: np.ndarray, compared: int, entries: int) -> Iterator[np.ndarray]:
        """Row numbers of the ``compared`` best candidates of each query.

        Every tree is entered at the longest prefix; all trees go up together,
        a bit at a time, until the matching ranges hold ``entries`` entries.
        Candidates rank by the lengths of their matches, added over all trees.
        """
        hashes = self._hash(queries)
        low = np.zeros(hashes.shape, np.int64)
        high = low.copy()
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):
            for t, keys in enumerate(self.sorted):
                prefix = hashes[t][open_] >> free
                low[t, open_] = np.searchsorted(keys, prefix << free)
                high[t, open_] = np.searchsorted(keys, (prefix + 1) << free)
            open_ = open_[(high - low).sum(0)[open_] < entries]
        for q in range(len(queries)):
            ranges = [slice(a, b) for a, b in zip(low[:, q], high[:, q])]
            rows = np.concatenate([order[r] for order, r in zip(self.order, ranges)])
            differ = np.concatenate([keys[r] ^ h for keys, r, h in zip(self.sorted, ranges, hashes[:, q])])
            matched = BITS - np.frexp(differ.astype(np.float32))[1]
            tally = np.bincount(rows, matched, self.order.shape[1])
            yield np.argpartition(-tally, compared - 1)[:compared] if compared < len(tally) else np.arange(len(tally))


def _distinct(ids: np.ndarray, points: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different vector once, and its ``copies`` smallest ids.

    Returns the vectors, all ids kept and the offsets at which each vector's begin.
    """
    raw = np.ascontiguousarray(points + 0.0).view(f"V{points.shape[1] * 8}").ravel()  # -0.0 becomes 0.0
    _, first, group = np.unique(raw, return_index=True, return_inverse=True)
    order = np.lexsort((ids, group))
    group = group[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    kept = place < copies
    return points[first], ids[order][kept], np.searchsorted(group[kept], np.arange(len(first) + 1))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = 200,
                    compared: float = 0.1, entries: float = 25.0, block_rows: int = 20_000,
                    query_rows: int = 5_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. All rows are indexed: they are
    spread over blocks of about ``block_rows`` by a hash of their id, each
    block builds its own forest, and the best of all blocks are merged. So no
    task grows with the table or with a group of equal vectors, which count as
    one. A query is compared with the share ``compared`` of a block's different
    vectors (with ``20 * k`` at least); ``trees`` and ``entries`` (looked at in
    all trees, in multiples of a block) set how well they are chosen.

    Returns ``query_id, rank, vec_id, score``, nearest first; ``score`` is the
    Euclidean distance of the original vectors in double precision, ties go to
    the smaller id, a query never finds its own id. Vectors that are null,
    zero, or hold a null or non-finite component take no part; vectors are only
    compared with others of their length; repeated rows are found once. No valid row, no result.
    """
    def usable(df: DataFrame) -> DataFrame:
        value = F.col("embedding")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select("vec_id", value.cast("array<double>").alias("embedding"))
                .filter(finite & F.exists(value, lambda x: x != 0))
                .dropDuplicates(["vec_id", "embedding"]))

    rows, asked = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    chunks = max(1, -(-queries.count() // query_rows))
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", number(blocks, 1)).withColumn("chunk", every(chunks))
    asked = asked.withColumn("chunk", number(chunks, 2)).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for size, own in wanted.groupby(wanted["embedding"].map(len)):
            same = block[block["embedding"].map(len) == size]
            if same.empty:
                continue
            points, ids, starts = _distinct(same["vec_id"].to_numpy(), np.stack(same["embedding"].to_numpy()), k + 1)
            targets = np.stack(own["embedding"].to_numpy())
            near = PrefixForest(points, trees).candidates(
                targets, max(20 * k, int(compared * len(points))), int(entries * len(points)))
            for query_id, target, rows_ in zip(own["vec_id"].to_numpy(), targets, near):
                distance = np.sqrt(((points[rows_] - target) ** 2).sum(1))
                if len(rows_) > k + 1:  # the query itself may be among them
                    closest = distance <= np.partition(distance, k)[k]
                    rows_, distance = rows_[closest], distance[closest]
                hits, bounds = ragged(ids, starts, rows_)
                distance = np.repeat(distance, np.diff(bounds))
                others = hits != query_id
                hits, distance = hits[others], distance[others]
                best = np.lexsort((hits, distance))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": hits[best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (rows.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    ranked = (found.groupBy("query_id")  # k rows from each block
              .agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
              .select("query_id", F.posexplode("best").alias("rank", "hit")))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                         F.col("hit.score").alias("score"))
