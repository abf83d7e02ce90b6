"""Text quality from trusted good documents and unlabelled ones only."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.samples import hashed_sample
from actuaria.llm.words import word_hashes


def features(text: str | None) -> np.ndarray:
    """Shares that describe a text's make-up: of every ASCII sign, of capitals, repeats and odd words."""
    data = (text or "").encode()
    raw = np.frombuffer(data, np.uint8)
    share = np.bincount(np.minimum(raw, 128), minlength=129) / max(1, len(raw))
    words, starts, ends = word_hashes(data)
    n, length = max(1, len(words)), ends - starts
    upper = (raw >= 65) & (raw <= 90)
    capitals = np.concatenate([[0], np.cumsum(upper)])
    last = raw[ends - 1] if len(words) else raw
    shape = [
        share[65:91].sum(), share[97:123].sum(), share[48:58].sum(), share[128],
        np.count_nonzero(words[1:] == words[:-1]) / n, len(np.unique(words)) / n,
        np.count_nonzero((capitals[ends] - capitals[starts] > 1)) / n,
        np.count_nonzero((last < 48) & (last != 44) & (last != 46)) / n,
        np.count_nonzero(length == 1) / n, np.count_nonzero(length > 12) / n,
        length.mean() / 20 if len(words) else 0, np.log1p(len(words)) / 10, not len(words)]
    signs = np.concatenate([share[:48], share[58:65], share[91:97], share[123:128]])
    return np.sqrt(np.concatenate([signs, shape])).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A small network over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        z = np.maximum(0, (x - self.mean) / self.scale @ a + b) @ c + d
        return np.where(np.isneginf(z), 0.0, 1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_non_negative_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 32, steps: int = 3000,
                          rate: float = 3e-3, decay: float = 1e-4, seed: int = 5) -> QualityModel:
    """Minimise the non-negative unbiased risk of positive-unlabelled learning.

    The risk of calling bad text good can't be seen directly: it is that of all unlabelled text
    less the good part's, prior * R(good as bad).  Where a batch makes the difference negative,
    the network has begun to memorise, and the step goes the other way.
    """
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(0), unlabelled.std(0) + 0.01
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = [random.normal(0, (2 / good.shape[1]) ** 0.5, (good.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        g, u = good[random.integers(0, len(good), 256)], unlabelled[random.integers(0, len(unlabelled), 512)]
        x = np.concatenate([g, u])
        inner = x @ weights[0] + weights[1]
        active = np.maximum(0, inner)
        z = np.clip(active @ weights[2] + weights[3], -30, 30)
        p = 1 / (1 + np.exp(-z))
        as_bad = np.logaddexp(0, z)
        hidden_risk = as_bad[len(g):].mean() - prior * as_bad[:len(g)].mean()
        bad_slope = np.concatenate([-prior * p[:len(g)] / len(g), p[len(g):] / len(u)])
        good_slope = np.concatenate([prior * (p[:len(g)] - 1) / len(g), np.zeros(len(u))])
        slope = good_slope + bad_slope if hidden_risk >= 0 else -bad_slope
        back = np.outer(slope, weights[2]) * (inner > 0)
        for i, grad in enumerate((x.T @ back, back.sum(0), active.T @ slope, slope.sum(keepdims=True))):
            grad = grad + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad ** 2
            weights[i] = weights[i] - rate * (1 - step / (steps + 1)) * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, tuple(weights))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> QualityModel:
    """Fit from documents that `labels.quality` marks 1, and from documents without regard to labels.

    About `sample` documents of each kind are used.  The share of good text, the class prior, is
    estimated from all labels.  Rows with a null label teach nothing; without any good documents, every text scores 0.
    """
    marked = labels.select("doc_id", "quality").where("quality is not null")
    prior = marked.agg(F.avg("quality")).first()[0] or 0.0
    good = hashed_sample(marked.where("quality = 1"), "doc_id", sample).select("doc_id").distinct()
    texts = docs.select("doc_id", "text")

    def matrix(rows: DataFrame) -> np.ndarray:
        return np.array([r[0] for r in rows.mapInArrow(_describe, "x array<float>").collect()])

    known, unlabelled = matrix(texts.join(good, "doc_id", "left_semi").select("text")), matrix(hashed_sample(texts, "doc_id", sample).select("text"))
    if not len(known) or not len(unlabelled):
        width = len(features(None))
        return QualityModel(np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.full(1, -np.inf)))
    return fit_non_negative_risk(known, unlabelled, min(prior, 0.99))


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.float32()))], ["x"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score: how likely a document is good text, from 0 to 1.

    Null and empty texts are scored as texts without words.  One row for each input row; other columns are ignored.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = model.score(np.array([features(t.as_py()) for t in batch["text"]]))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())]))
