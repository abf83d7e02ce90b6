"""A summary of keys, of fixed size, that tells rows without any of them apart before they travel (a Bloom filter)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a summary, whatever the number of keys, and how many of them each key sets.
BITS, PROBES = 1 << 24, 4


def summarize(hashes: DataFrame) -> Broadcast:
    """Summary of the 64-bit hashes in a frame's only column."""
    h = F.col(hashes.columns[0])
    low, step = h.bitwiseAND(BITS - 1), F.shiftrightunsigned(h, 40).bitwiseOR(F.lit(1))
    places = hashes.select(F.explode(F.array(*((low + step * i).bitwiseAND(BITS - 1) for i in range(PROBES)))).alias("place"))
    found = (places.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
    words = np.zeros(BITS // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def possible(summary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that may be in a summary: all that are, and few others."""
    kept = np.arange(len(hashes))
    for i in range(PROBES):
        h = hashes[kept]
        place = (h & np.uint64(BITS - 1)) + (h >> np.uint64(40) | np.uint64(1)) * np.uint64(i) & np.uint64(BITS - 1)
        kept = kept[summary[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0]
    return kept


def split_by_keys(frame: DataFrame, name: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose value in a column is surely none of the keys, and all others, without a shuffle.

    `keys` has a column of the same name and type.  The second part holds every row with one of the keys and
    a few more, so a join with the keys has to follow where that matters.
    """
    summary = summarize(keys.select(F.xxhash64(name)))

    @F.arrow_udf("boolean")
    def may_be_key(hashes: pa.Array) -> pa.Array:
        found = np.zeros(len(hashes), bool)
        found[possible(summary.value, hashes.to_numpy().view(np.uint64))] = True
        return pa.array(found)

    wanted = may_be_key(F.xxhash64(name))
    return frame.where(~wanted), frame.where(wanted)
