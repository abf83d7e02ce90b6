"""Near-copy documents by the Jaccard similarity of their word shingles, found without loss.

Short sets: the universe of shingle hashes is cut into segments.  Two sets that are similar enough
differ in so few shingles that some segment holds the same subset of both, or subsets one deletion
apart.  Long sets: two similar ones share one of their rarest shingles, as many as they may differ in
and one more.  Documents that share such a subset or shingle are candidates, and their whole sets decide.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import blake2b
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.components import connected_components
from actuaria.llm.key_filter import possible, split_by_keys, summarize
from actuaria.llm.storage import saved
from actuaria.llm.words import mix, shingle_set

# Set sizes of a band differ by this factor at most.
BAND = 1.4
# Words of 64 bits that hold the parities of a set.
PARITIES = tuple(f"odd{i}" for i in range(8))
# Texts whose signatures are held at once.
ROWS_AT_ONCE = 256
# Parts of the universe in which the shingles of large sets are counted.
PARTS = 512
# Cost of meeting an unrelated document at a signature, measured by that of storing a signature; sizes and
# parities tell most of them apart.
STRANGER = 0.01
# Sets of bands that reach beyond this size are indexed by their rarest shingles, not by segments.
SHORT = 30
# Counters of shingles, and slices in which they are added up; shingles with the same last bits share a counter.
COUNTERS, SLICES = 1 << 22, 64
# Shingles below this hash are counted over all documents to learn how common shingles are.
COUNTED = 1 << 54


@dataclass(frozen=True)
class Allocation:
    """How a band's sets are indexed: segments, whether one deletion is allowed, and spare segments.

    Similar sets agree on more than `spare` segments, where agreeing means being equal or, with
    deletions, one shingle apart.
    """

    segments: int
    deletions: bool
    spare: int


def band_top(band: int) -> int:
    """Largest set size of a band; sizes below 7 have a band each."""
    return band if band < 7 else int(6 * BAND ** (band - 6))


def band_of(size: int) -> int:
    band = min(size, 6)
    while band_top(band) < size:
        band += 1
    return band


@dataclass(frozen=True)
class Frequencies:
    """What the cost of an index depends on: documents of each band, and how likely an unrelated one holds a shingle.

    `counters` tells rare shingles from common ones.  Any values there, or none, give an index without loss.
    """

    bands: tuple[int, ...]
    common: float
    counters: Broadcast | None = field(default=None, compare=False)

    def in_band(self, band: int) -> int:
        return self.bands[band] if band < len(self.bands) else 0


@lru_cache(4096)
def allocate(band: int, percent: int, frequencies: Frequencies) -> Allocation:
    """The cheapest index of a band: signatures to store plus unrelated candidates expected to meet."""
    top = band_top(band)
    smallest = max(1, -(-(band_top(band - 1) + 1) * percent // 100)) if band > 1 else 1
    differ = (100 - percent) * 2 * top // (100 + percent)
    best = None
    for deletions in (False, True):
        needed = (differ // 2 if deletions else differ) + 1
        for spare in [*range(60), *range(60, needed, 20)]:
            segments = needed + spare
            mean = smallest / segments
            thin = min(1.0, math.exp(-mean) * (1 + mean if deletions else 1)) if segments > 1 else 0.0
            # Logarithm of how many subsets of thin segments a set is expected to have; none are with spare ones to be sure.
            expected = segments * thin
            subsets = (math.lgamma(segments + 1) - math.lgamma(spare + 2) - math.lgamma(segments - spare)
                       + (spare + 1) * math.log(thin)) if thin and spare < expected + 7 * expected ** 0.5 else -math.inf
            rows = segments + (smallest if deletions else 0) + math.exp(min(subsets, 99))
            strangers = frequencies.in_band(band) * (
                segments * frequencies.common ** max(0.0, mean - deletions) * (mean + 1 if deletions else 1)
                + math.exp(min(99, subsets + (spare + 1) * math.log(thin))) if thin else 0.0)
            cost = rows + STRANGER * strangers
            if best is None or cost < best[0]:
                best = cost, Allocation(segments, deletions, spare)
    return best[1]


def rarest(shingles: np.ndarray, percent: int, frequencies: Frequencies) -> np.ndarray:
    """The rarest shingles of a set, so many that no similar set can lack them all.

    Shingles are ordered by their counters, then by hash.  The first one that two similar sets share
    stands among these in both.
    """
    order = shingles >> np.uint64(16)
    if frequencies.counters is not None:
        order |= frequencies.counters.value[shingles & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(48)
    last = len(shingles) * (100 - percent) // 100
    return shingles[order <= np.partition(order, last)[last]]


def signatures(shingles: np.ndarray, percent: int, frequencies: Frequencies) -> np.ndarray:
    """Hashes of the segment subsets or rarest shingles under which a set is indexed, in every band where it may have a partner.

    A pair belongs to the band of its larger set.  Segments that agree only in being empty say
    nothing; sets with more of them than there are spare ones are indexed by which these are.
    """
    n = len(shingles)
    values = mix(shingles + np.uint64(0x5851F42D4C957F2D))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    out, last = [], band_of(max(n, 100 * n // percent))
    if band_top(last) > SHORT:
        out.append(mix(rarest(shingles, percent, frequencies)))
    for band in range(band_of(n), last + 1):
        if band_top(band) > SHORT:
            break
        plan = allocate(band, percent, frequencies)
        edges = (np.arange(1, plan.segments, dtype=float) * (2.0 ** 64 / plan.segments)).astype(np.uint64)
        bounds = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
        sizes = np.diff(bounds)
        sums = total[bounds[1:]] - total[bounds[:-1]]
        seeds = mix(np.arange(plan.segments, dtype=np.uint64) + np.uint64(band << 32))
        out.append(mix(sums + seeds)[sizes > 0])
        if plan.deletions:
            segment = np.repeat(np.arange(plan.segments), sizes)
            out.append(mix(sums[segment] - values + seeds[segment])[sizes[segment] > 1])
        thin = np.flatnonzero(sizes <= plan.deletions)
        if len(thin) > plan.spare:
            chosen = np.array(list(combinations(thin.tolist(), plan.spare + 1)))
            out.append(mix(seeds[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(1)))
    return np.unique(np.concatenate(out))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the shared part of two sets is `percent` of their union or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each part of the universe holds an odd number of a set's shingles, as bits."""
    counts = np.bincount((shingles & np.uint64(64 * len(PARITIES) - 1)).astype(np.int64), minlength=64 * len(PARITIES))
    return np.packbits(counts & 1 > 0).view(np.int64)


def _within_reach(percent: int) -> Column:
    """Whether two sets can be similar: they differ in at least as many shingles as in parities, and as their sizes do."""
    differ = reduce(add, (F.bit_count(F.col(p).bitwiseXOR(F.col(f"{p}_v"))) for p in PARITIES))
    differ = F.greatest(differ, F.abs(F.col("n_shingles") - F.col("n_shingles_v")))
    return differ * (100 + percent) <= (100 - percent) * (F.col("n_shingles") + F.col("n_shingles_v"))


def _describe(size: int):
    """A task that returns each text's number of shingles, a 128-bit checksum of the set, its parities and the shingles to count."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counted = np.zeros((len(batch), 3 + len(PARITIES)), np.int64), []
            for row, text in enumerate(batch["text"].cast(pa.binary())):
                shingles = shingle_set(text.as_py(), size)
                sums = np.array([mix(shingles ^ np.uint64(seed)).sum(dtype=np.uint64) for seed in (1, 2)], np.uint64)
                found[row] = [len(shingles), *sums.view(np.int64), *parities(shingles)]
                counted.append(shingles[:np.searchsorted(shingles, np.uint64(COUNTED))].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(column) for column in found.T.copy()), pa.array(
                counted, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key_a", "key_b", *PARITIES, "counted"])

    return describe


def _count(size: int):
    """A task that counts the sets that hold each shingle, and returns its counters in compressed slices."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                found = [shingle_set(text.as_py(), size) for text in batch["text"].slice(at, ROWS_AT_ONCE).cast(pa.binary())]
                kinds, times = np.unique(np.concatenate(found) & np.uint64(COUNTERS - 1), return_counts=True)
                counters[kinds] += times.astype(np.uint32)
        if counters.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(
                [zlib.compress(part.tobytes(), 1) for part in np.split(counters, SLICES)])], ["slice", "counters"])

    return count


def _add_up(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of each slice's counters, up to 65535; rows of the same slice follow each other."""
    def summed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.int32()), pa.array(
            [np.minimum(total, 65535).astype(np.uint16).tobytes()])], ["slice", "counters"])

    last, total = None, None
    for batch in slices:
        for part, counters in zip(batch["slice"].to_pylist(), batch["counters"], strict=True):
            if part != last:
                if last is not None:
                    yield summed()
                last, total = part, np.zeros(COUNTERS // SLICES, np.uint64)
            total += np.frombuffer(zlib.decompress(counters.as_py()), np.uint32)
    if last is not None:
        yield summed()


def _counters(texts: DataFrame, size: int) -> Broadcast:
    """How many texts hold each shingle, or one that shares its counter; of the same size for any number of texts."""
    kind = "slice int, counters binary"
    slices = texts.mapInArrow(_count(size), kind).repartition(SLICES, "slice").sortWithinPartitions("slice").mapInArrow(_add_up, kind)
    found = {r["slice"]: np.frombuffer(r["counters"], np.uint16) for r in slices.collect()}
    nothing = np.zeros(COUNTERS // SLICES, np.uint16)
    return texts.sparkSession.sparkContext.broadcast(np.concatenate([found.get(i, nothing) for i in range(SLICES)]))


def _frequencies(classes: DataFrame, counters: Broadcast) -> Frequencies:
    """Measured over all distinct sets: how many each band has, and in what share of them a set's shingle stands."""
    tops = F.lit([band_top(band) for band in range(1, 90)])
    bands = {r["band"]: r["n"] for r in classes.groupBy((F.size(F.filter(tops, lambda top: top < F.col("n_shingles"))) + 1).alias("band"))
             .agg(F.count("*").alias("n")).collect()}
    counts = classes.select(F.explode("counted").alias("shingle")).groupBy("shingle").agg(F.count("*").cast("double").alias("n"))
    pairs = counts.agg(F.sum(F.expr("n * (n - 1)")), F.sum("n")).first()
    share = (pairs[0] or 0.0) / ((pairs[1] or 1.0) * max(1, sum(bands.values())))
    return Frequencies(tuple(bands.get(band, 0) for band in range(max(bands, default=0) + 1)), max(share, 1e-9), counters)


def _index(size: int, percent: int, frequencies: Frequencies):
    """A task that returns the signatures of each text; of copies within a task's rows, only the first has them."""
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part, rows, found = batch.slice(at, ROWS_AT_ONCE), [], []
                for row, text in enumerate(part["text"].cast(pa.binary())):
                    shingles = shingle_set(text.as_py(), size)
                    digest = blake2b(shingles.tobytes(), digest_size=16).digest()
                    if len(shingles) and digest not in seen:
                        seen.add(digest)
                        found.append(signatures(shingles, percent, frequencies))
                        rows.append(np.full(len(found[-1]), row))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), part["doc_id"].take(
                        pa.array(np.concatenate(rows)))], ["signature", "doc_id"])

    return index


def _outline(size: int, wanted: Broadcast):
    """A task that returns a wanted text's number of shingles in every part of the universe, up to 255."""
    def outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(possible(wanted.value, batch["hash"].to_numpy().view(np.uint64)))
            counts = []
            for text in batch["text"].take(rows).cast(pa.binary()):
                parts = (shingle_set(text.as_py(), size) & np.uint64(PARTS - 1)).astype(np.int64)
                counts.append(np.minimum(np.bincount(parts, minlength=PARTS), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), pa.array(counts, pa.binary())], ["doc_id", "counts"])

    return outline


def _near(percent: int):
    """A task that keeps the pairs whose counts differ by no more than similar sets can."""
    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            u, v = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int16)
                    for c in ("counts_u", "counts_v"))
            total = np.asarray(batch["n_u"]) + np.asarray(batch["n_v"])
            keep = np.abs(u - v).sum(axis=1, dtype=np.int64) * (100 + percent) <= (100 - percent) * total
            yield batch.select(["u", "v"]).filter(pa.array(keep))

    return near


def _verify(size: int, percent: int):
    """A task that keeps the pairs whose sets are similar; rows with the same first text follow each other."""
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shingles = None, None
        for batch in batches:
            keep = []
            for u, text_u, text_v in zip(batch["u"].to_pylist(), *(batch[c].cast(pa.binary()) for c in ("text_u", "text_v")), strict=True):
                if u != last:
                    last, shingles = u, shingle_set(text_u.as_py(), size)
                keep.append(similar(shingles, shingle_set(text_v.as_py(), size), percent))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return verify


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Every document's number of distinct shingles and the group of near copies it is in.

    A text's set holds its distinct runs of `size` words (white space separates words, A-Z counts
    as a-z); with fewer words, the whole sequence.  Two documents link when the shared part of
    their sets is `percent` of the union or more.  Returns doc_id, n_shingles and component_id, the
    smallest doc_id that links reach, itself included; one row for each input row.  Texts that are
    null or without words link with nothing, nor do rows with a null id.  Ids must not be shared by
    different texts; repeated rows are fine.  Other columns are ignored.

    Copies with equal sets are compared once.  Each of the others is first compared with the smallest id that it
    shares a signature with, then with the smallest id of each of its signatures, and at last with all ids there;
    each time, only pairs that are still in different groups follow.
    """
    texts = docs.select("doc_id", "text")
    number = docs.schema["doc_id"].dataType
    sets = saved(texts.mapInArrow(_describe(size), T.StructType([docs.schema["doc_id"], *(
        T.StructField(c, T.LongType()) for c in ("n_shingles", "key_a", "key_b", *PARITIES)), T.StructField("counted", T.ArrayType(T.LongType()))])))
    same_set = ["n_shingles", "key_a", "key_b"]
    classes = saved(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set, *PARITIES).agg(
        F.min("doc_id").alias("id"), F.any_value("counted").alias("counted")))
    first = sets.join(classes.select(*same_set, "id"), same_set).select("doc_id", "id").distinct()
    outlines = classes.select("id", "n_shingles", *PARITIES)
    outlines_v = outlines.select(*(F.col(c).alias("v" if c == "id" else f"{c}_v") for c in outlines.columns))

    index = texts.where("doc_id is not null").mapInArrow(_index(size, percent, _frequencies(classes, _counters(texts, size))), T.StructType(
        [T.StructField("signature", T.LongType()), T.StructField("doc_id", number)]))
    alike = Window.partitionBy("signature")
    members = (index.select("*", F.min("doc_id").over(alike).alias("least"), F.max("doc_id").over(alike).alias("most"))
               .where("least <> most").select("signature", "doc_id"))
    members = saved(members.join(first, "doc_id").select("signature", "id").distinct())
    centres = members.groupBy("signature").agg(F.min("id").alias("u"))

    def within_reach(pairs: DataFrame) -> DataFrame:
        return pairs.join(outlines.withColumnRenamed("id", "u"), "u").join(outlines_v, "v").where(_within_reach(percent)).select("u", "v")

    def verified(pairs: DataFrame) -> DataFrame:
        """Counts sort out most pairs of large sets; only texts of the others travel."""
        ids = lambda rows: rows.select(F.explode(F.array("u", "v")).alias("doc_id"))
        end = lambda rows, name: rows.select(*(F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in rows.columns))
        ends = T.StructType([T.StructField("u", number), T.StructField("v", number)])
        counts = saved(texts.withColumn("hash", F.xxhash64("doc_id")).mapInArrow(
            _outline(size, summarize(ids(pairs).select(F.xxhash64("doc_id")))), T.StructType([docs.schema["doc_id"], T.StructField("counts", T.BinaryType())]))
            .dropDuplicates(["doc_id"]).join(outlines.select(F.col("id").alias("doc_id"), F.col("n_shingles").alias("n")), "doc_id"))
        near = saved(pairs.join(end(counts, "v"), "v").join(end(counts, "u"), "u").mapInArrow(_near(percent), ends))
        whole = saved(split_by_keys(texts, "doc_id", ids(near))[1].dropDuplicates(["doc_id"]))
        return saved(near.join(end(whole, "v"), "v").join(end(whole, "u"), "u").mapInArrow(_verify(size, percent), ends))

    def still_open(links: DataFrame) -> DataFrame:
        """Members of the signatures that groups still share, with their groups."""
        groups = connected_components(links).withColumnRenamed("node", "id")
        placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        shared = placed.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b")
        return saved(placed.join(shared.select("signature"), "signature"))

    pairs = saved(within_reach(members.join(centres, "signature").groupBy(F.col("id").alias("v")).agg(F.min("u").alias("u")).where("u <> v")))
    links = verified(pairs)
    placed = still_open(links)
    first_there = placed.groupBy("signature").agg(F.min(F.struct(F.col("id").alias("u"), F.col("component").alias("component_u"))).alias("f"))
    more = placed.join(first_there, "signature").where("component <> f.component_u").select("f.u", F.col("id").alias("v")).distinct()
    more = saved(within_reach(more).join(pairs, ["u", "v"], "left_anti"))
    pairs, links = pairs.union(more), saved(links.union(verified(more)))
    placed = still_open(links).join(outlines, "id")
    other = placed.select("signature", *(F.col(c).alias("v" if c == "id" else f"{c}_v") for c in placed.columns if c != "signature"))
    left = (placed.join(other, "signature").where((F.col("id") < F.col("v")) & (F.col("component") != F.col("component_v")))
            .where(_within_reach(percent)).select(F.col("id").alias("u"), "v").distinct())
    left = saved(left.join(pairs, ["u", "v"], "left_anti"))
    groups = connected_components(links.union(verified(left)))
    by_set = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id"))
    return sets.join(by_set, same_set, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
