"""Similarity digests of texts from their most improbable stretches of bytes.

Every window of 32 bytes has an entropy, and the rarer its level is in the corpus, the less likely two
texts share such a window by chance.  Windows that are the rarest of their surroundings go into Bloom
filters, each chained to the next once it is full, and filters are compared by the bits they have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.blocks import byte_blocks, text_array
from actuaria.llm.words import mix

WINDOW = 32
# A level is the sum of c * log2(c) over the counts c of a window's bytes: 0 if all differ, 160 if all are equal.
LEVELS = WINDOW * 5 + 1
# Windows of less than one bit a byte, such as ruled lines, say little about a text.
LAST_LEVEL = WINDOW * 4
# A window is taken if it is the rarest in this many of the 32 runs of 32 windows that hold it.
LEAST_WINS = 8
FILTER_BITS, FILTER_FEATURES, BITS_EACH = 2048, 160, 5
FILTER_BYTES = FILTER_BITS // 8
# Blocks small enough for the processor's cache.
BLOCK_BYTES = 1 << 18

_weights = np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))
_GAIN = np.rint(256 * np.diff(_weights, prepend=0)).astype(np.int32)
_NEVER = np.int64(2**62)


def window_levels(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Level of the window that starts at each byte; -1 where it would reach beyond its text."""
    n = len(data) - WINDOW + 1
    levels = np.full(len(data), -1, np.int32)
    if n <= 0:
        return levels
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += equal
        after[:-lag] += equal
    # A window gains by each byte that enters it and loses by each that leaves.
    entered, left = np.cumsum(_GAIN[before], dtype=np.int64), np.cumsum(_GAIN[after], dtype=np.int64)
    levels[:n] = (entered[WINDOW - 1:] - np.concatenate([[0], left[:n - 1]])) >> 8
    cut = np.zeros(len(data) + 1, np.int32)
    np.add.at(cut, np.maximum(edges[:-1], edges[1:] - WINDOW + 1), 1)
    np.add.at(cut, edges[1:], -1)
    levels[np.cumsum(cut[:-1]) > 0] = -1
    return levels


def _chosen(levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest, and the first of equally rare ones, in enough runs."""
    keys = np.full(len(levels) + 2 * (WINDOW - 1), _NEVER)
    usable = np.flatnonzero((levels >= 0) & (levels <= LAST_LEVEL))
    keys[usable + WINDOW - 1] = ranks[levels[usable]] << 40 | usable
    width = 1
    while width < WINDOW:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    wins = np.bincount(keys[keys < _NEVER] & (2**40 - 1), minlength=1)
    return np.flatnonzero(wins >= LEAST_WINS)


def digests(data: np.ndarray, edges: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filters of all texts of a block as bytes, and the edges between the texts' filters."""
    at = _chosen(window_levels(data, edges), ranks)
    text = np.searchsorted(edges, at, "right") - 1
    features = np.zeros(len(at), np.uint64)
    for part in data[at[:, None] + np.arange(WINDOW)].view(np.uint64).T:
        features = mix(features * np.uint64(31) ^ part)
    counts = np.bincount(text, minlength=len(edges) - 1)
    # A text without such a window, being short or uniform, counts as one feature by itself.
    plain = np.flatnonzero((counts == 0) & (np.diff(edges) > 0))
    whole = [int.from_bytes(hashlib.blake2b(data[edges[i]:edges[i + 1]].tobytes(), digest_size=8).digest(), "little") for i in plain]
    text, features = np.concatenate([text, plain]), np.concatenate([features, np.array(whole, np.uint64)])
    order = np.argsort(text, kind="stable")
    text, features = text[order], features[order]
    counts[plain] = 1

    filters = np.concatenate([[0], np.cumsum(-(-counts // FILTER_FEATURES))])
    nth = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    place = filters[text] + nth // FILTER_FEATURES
    bits = np.zeros(filters[-1] * FILTER_BITS, bool)
    for i in range(BITS_EACH):
        bits[place * FILTER_BITS + (features >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits), filters * FILTER_BYTES


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, from 0 to 1: the mean best overlap of the filters of the one with fewer.

    An overlap is the share of common bits beyond those expected by chance, and 0 within three standard
    deviations of that.  Two empty digests are alike, an empty and a filled one are not.
    """
    if a == b:
        return 1.0
    few, many = sorted((np.frombuffer(d, np.uint64).reshape(-1, FILTER_BYTES // 8) for d in (a, b)), key=len)
    if not len(few):
        return 0.0
    sizes, total = np.bitwise_count(many).sum(axis=1, dtype=np.int64), 0.0
    for one in few:
        size = int(np.bitwise_count(one).sum())
        common = np.bitwise_count(many & one).sum(axis=1, dtype=np.int64)
        chance, most = size * sizes / FILTER_BITS, np.minimum(size, sizes)
        total += float(np.where(common > chance + 3 * np.sqrt(chance), (common - chance) / (most - chance), 0.0).max())
    return total / len(few)


def fit_rarity(docs: DataFrame) -> list[int]:
    """Rank of each entropy level by how few windows of all texts have it; the rarest is 0.

    Digests can be compared only if they were made with the same ranks.  Without texts, lower levels come first.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, data, edges in byte_blocks(batch["text"], BLOCK_BYTES):
                seen += np.bincount(window_levels(data, edges) + 1, minlength=LEVELS + 1)[1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(seen)], ["level", "windows"])

    seen = np.zeros(LEVELS, np.int64)
    for row in docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("n")).collect():
        seen[row["level"]] = row["n"]
    return np.argsort(np.argsort(seen, kind="stable")).tolist()


def digest_of(ranks: list[int]) -> Callable[[Column], Column]:
    """A function of a text column that returns its digest (binary); null texts count as empty."""
    table = np.array(ranks, np.int64)

    @F.arrow_udf(T.BinaryType())
    def digest(texts: pa.Array) -> pa.Array:
        parts = [text_array(*digests(data, edges, table), pa.binary()) for _, data, edges in byte_blocks(texts, BLOCK_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return digest


@F.arrow_udf(T.DoubleType())
def digest_likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """`likeness` of two columns of digests."""
    return pa.array([likeness(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)], pa.float64())


def fingerprint_documents(docs: DataFrame, ranks: list[int] | None = None) -> DataFrame:
    """Every document's digest: doc_id and fingerprint (binary, 256 bytes for each filter).

    Equal texts have equal digests.  A null or empty text has an empty one.  Rows are taken one by one, so
    repeated and null ids are fine; other columns are ignored.  Without `ranks`, they are fitted on `docs`.
    """
    return docs.select("doc_id", digest_of(ranks or fit_rarity(docs))("text").alias("fingerprint"))
