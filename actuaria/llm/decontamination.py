"""Benchmark passages in training text, found through spaced seeds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.key_filter import possible, summarize
from actuaria.llm.storage import saved
from actuaria.llm.words import sequence_hashes, word_hashes

# Word positions that a seed compares; the ones between may have been substituted.  Wherever a quarter of a
# passage's words are substituted, one of these fits as long as eight words stay equal.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 3, 4, 5, 6), (0, 1, 3, 6, 7), (0, 1, 6, 8, 9))


def _seeds(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word position of every seed of a text."""
    words, _, _ = word_hashes(text, alnum=True)
    hashes = [sequence_hashes(words, mask) ^ np.uint64(i) for i, mask in enumerate(MASKS)]
    return np.concatenate(hashes), np.concatenate([np.arange(len(h)) for h in hashes])


def overlap(doc: np.ndarray, item: np.ndarray, shifts: Iterable[int], equal_for_each: int = 3) -> tuple[int, int, int]:
    """Stretch with the most equal words along the given alignments: their number, first and last doc word.

    A stretch begins and ends with equal words and has `equal_for_each` of them at least for each substituted one.
    """
    best = (0, 0, 0)
    for shift in shifts:
        low, high = max(0, shift), min(len(doc), len(item) + shift)
        equal = doc[low:high] == item[low - shift:high - shift]
        total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -equal_for_each))])
        # The earliest start from which the balance up to each end isn't negative.
        starts = np.searchsorted(-np.minimum.accumulate(total), -total)
        count = np.concatenate([[0], np.cumsum(equal)])
        words = count - count[starts]
        end = int(words.argmax())
        if words[end]:
            inside = np.flatnonzero(equal[starts[end]:end]) + low + int(starts[end])
            best = max(best, (len(inside), int(inside[0]), int(inside[-1])))
    return best


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with a quarter of its words substituted at most.

    Returns doc_id, item_id, words (equal words in the passage), start and end (code points of
    the document's text, end exclusive): the best passage for each document and item.  Words are
    runs of letters and digits; A-Z counts as a-z.  Null and empty texts and items of fewer than
    `least_words` words match nothing.  Documents with equal ids are compared each on their own,
    and repeated items are reported once.  Other columns are ignored.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).where("item_text is not null").distinct()
    seed = T.StructType([T.StructField("hash", T.LongType()), T.StructField("at", T.IntegerType())])
    arrow_seed = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))

    def seeds_of(texts: pa.Array, wanted: np.ndarray | None) -> pa.Array:
        counts, hashes, places = [0], [], []
        for text in texts.cast(pa.binary()):
            h, at = _seeds(text.as_py())
            if wanted is not None:
                keep = possible(wanted, h)
                h, at = h[keep], at[keep]
            counts.append(counts[-1] + len(h))
            hashes.append(h.view(np.int64))
            places.append(at.astype(np.int32))
        flat = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))], ["hash", "at"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), flat).cast(arrow_seed)

    def of_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("seeds", seeds_of(batch["item_text"], None))

    item_seeds = (items.mapInArrow(of_items, T.StructType([*items.schema, T.StructField("seeds", T.ArrayType(seed))]))
                  .select("item_id", "item_text", F.inline("seeds")).withColumnRenamed("at", "item_at"))
    of_benchmark = summarize(item_seeds.select("hash"))

    def of_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                seeds = seeds_of(batch["text"], of_benchmark.value)
                hit = pa.array(np.diff(seeds.offsets) > 0)
                yield batch.append_column("seeds", seeds).filter(hit)

    texts = docs.select("doc_id", "text")
    near = saved(texts.mapInArrow(of_docs, T.StructType([*texts.schema, T.StructField("seeds", T.ArrayType(seed))]))
                 .withColumn("row", F.monotonically_increasing_id()))
    aligned = (near.select("row", F.inline("seeds")).join(item_seeds, "hash")
               .groupBy("row", "item_id", "item_text").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, (text, item, shifts) in enumerate(zip(*(batch[c].to_pylist() for c in ("text", "item_text", "shifts")),
                                                           strict=True)):
                data = text.encode()
                doc, starts, ends = word_hashes(data, alnum=True)
                words, first, last = overlap(doc, word_hashes(item.encode(), alnum=True)[0], shifts)
                if words >= least_words:
                    start = len(data[:starts[first]].decode())
                    out.append((row, words, start, start + len(data[starts[first]:ends[last]].decode())))
            rows = pa.array([o[0] for o in out], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(rows), batch["item_id"].take(rows),
                                              *(pa.array([o[i] for o in out], pa.int64()) for i in (1, 2, 3))],
                                             ["doc_id", "item_id", "words", "start", "end"])

    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                           *(T.StructField(c, T.LongType()) for c in ("words", "start", "end"))])
    return aligned.join(near.drop("seeds"), "row").select("doc_id", "item_id", "text", "item_text", "shifts").mapInArrow(verify, schema)
