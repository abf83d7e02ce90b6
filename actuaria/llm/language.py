"""Language identification with one Bloom filter whose cells hold a bit for each language."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.samples import hashed_sample
from actuaria.llm.words import mix

UNKNOWN = "und"
CELLS, PROBES = 1 << 21, 3
_TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _grams(text: str) -> np.ndarray:
    """Every four bytes in a row of the lower-cased text, with signs and digits as spaces."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_TO_SPACE) + b"  ", np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def _probes(grams: np.ndarray) -> Iterator[np.ndarray]:
    h = mix(grams.astype(np.uint64))
    for i in range(PROBES):
        yield (h >> np.uint64(21 * i) & np.uint64(CELLS - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """`cells[i]` has bit l set when an n-gram of language l falls into cell i."""

    languages: list[str]
    cells: np.ndarray

    def false_hits(self) -> np.ndarray:
        """Share of unseen n-grams that each language's slice of the filter claims to hold."""
        return np.array([np.mean(self.cells >> i & 1) ** PROBES for i in range(len(self.languages))])

    def shares(self, text: str, false_hits: np.ndarray) -> np.ndarray:
        """Share of a text's n-grams that each language has, without the expected false hits."""
        held = None
        for probe in _probes(_grams(text)):
            held = self.cells[probe] if held is None else held & self.cells[probe]
        hits = np.array([np.count_nonzero(held >> i & 1) for i in range(len(self.languages))]) / len(held)
        return np.maximum(0, (hits - false_hits) / (1 - false_hits))


def fit_language_filters(docs: DataFrame, per_language: int = 3000, least_rate: float = 2e-6, relative: float = 0.2) -> LanguageFilters:
    """Learn the n-grams of each `lang` from documents that state it.

    Counts come from about `per_language` documents of each language.  An n-gram belongs to a
    language when it makes up `least_rate` of that language's n-grams, which bounds their number,
    and is there at least `relative` times as frequent as where it is most frequent, so that
    foreign passages and wrong labels don't count.  Rows with null text or lang teach nothing; without
    any language all texts are `und`.
    """
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    languages = sorted(row["lang"] for row in known.select("lang").distinct().collect())
    if len(languages) > 64:
        raise ValueError("at most 64 languages can be told apart")
    if not languages:
        return LanguageFilters([], np.zeros(CELLS, np.uint8))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in sorted(set(langs)):
                grams = [_grams(t.as_py()) for t, own in zip(batch["text"], langs, strict=True) if own == lang]
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)],
                                                 ["lang", "gram", "n"])

    sample = None
    for lang in languages:
        part = hashed_sample(known.where(F.col("lang") == lang), "doc_id", per_language)
        sample = part if sample is None else sample.union(part)
    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    chosen = (rates.withColumn("most", F.max("rate").over(Window.partitionBy("gram")))
              .where((F.col("rate") >= least_rate) & (F.col("rate") >= relative * F.col("most"))).select("lang", "gram").toPandas())
    cells = np.zeros(CELLS, np.min_scalar_type(2 ** len(languages) - 1))
    for i, lang in enumerate(languages):
        for probe in _probes(chosen["gram"][chosen["lang"] == lang].to_numpy()):
            cells[probe] |= cells.dtype.type(1 << i)
    return LanguageFilters(languages, cells)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The documents with lang_pred, score and known appended; all rows and columns stay.

    lang_pred is the language with the largest share of the text's n-grams (the first by name
    among equals) and score its part of all languages' shares.  known is that largest share
    itself: low for text in none of the languages.  A text that is null or has no letter gets
    `und` with both at 0.  Columns of the documents that have these names are replaced.
    """
    added = ("lang_pred", "score", "known")
    docs = docs.drop(*added)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        false_hits = filters.false_hits()
        for batch in batches:
            out = []
            for text in batch["text"]:
                text = text.as_py()
                if not filters.languages or text is None or not any(map(str.isalpha, text)):
                    out.append((UNKNOWN, 0.0, 0.0))
                    continue
                shares = filters.shares(text, false_hits)
                best = int(shares.argmax())
                out.append((filters.languages[best], float(shares[best] / (shares.sum() or 1)), float(shares[best])))
            for i, name in enumerate(added):
                batch = batch.append_column(name, pa.array([row[i] for row in out], pa.float64() if i else pa.string()))
            yield batch

    return docs.mapInArrow(identify, T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                                                   T.StructField("score", T.DoubleType()), T.StructField("known", T.DoubleType())]))
