"""Toxic documents, by a support vector machine over gapped letter sequences of their sentences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.samples import hashed_sample
from actuaria.llm.storage import saved

SYMBOLS = 32
# The last symbol stands before every word, so that beginnings differ from the same letters further on.
WORD_START = 31
# The other three letters of a sequence lie so far behind its first one; each letter skipped weakens the sequence.
GAPS = [(*g, b) for b in range(3, 6) for g in combinations(range(1, b), 2)]
DECAY = 0.6
WEIGHTS = [DECAY ** (gap[-1] - 3) for gap in GAPS]
# Longer sentences are judged in pieces of so many words.
LONGEST_SENTENCE = 16
# Signs that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_SKIP, _SPACE = 255, 254
_PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64)
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _symbol(byte: int) -> int:
    char = LOOKALIKES.get(chr(byte), chr(byte)).lower()
    if byte < 128:
        return ord(char) - 97 if char.isalpha() else _SPACE if char.isspace() else _SKIP
    return 26 + byte % 5 if byte < 192 else _SKIP


_SYMBOLS = np.array([_symbol(b) for b in range(256)], np.uint8)


def spelled_sentences(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of a text, where each word begins in them (with the end at last), and each sentence's first word.

    Signs within a word are left out, signs that look like letters count as these, and
    letters that stand alone in a row form one word.  A word repeated at once counts once.  A sentence
    ends at a stop before white space, at a line's end or after LONGEST_SENTENCE words.  A text
    without letters has no words.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    symbols = _SYMBOLS[data]
    space = symbols == _SPACE
    stop = space & (np.concatenate([[False], _STOPS[data[:-1]]]) | (data == 10)) if len(data) else space
    letter = symbols < SYMBOLS
    letters, word, sentence = symbols[letter], np.cumsum(space)[letter], np.cumsum(stop)[letter]
    if not len(letters):
        return letters, np.zeros(1, np.int64), np.zeros(0, np.int64)
    starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1, [len(letters)]])
    alone = np.diff(starts) == 1
    starts = np.delete(starts, np.flatnonzero(alone[1:] & alone[:-1]) + 1)
    sizes = np.diff(starts)
    place = np.arange(len(letters)) - np.repeat(starts[:-1], sizes)
    spelling = np.add.reduceat(_PLACES[place % len(_PLACES)] * (letters + np.uint64(1)), starts[:-1])
    fresh = np.concatenate([[True], spelling[1:] != spelling[:-1]])
    letters, sentence = letters[np.repeat(fresh, sizes)], sentence[starts[:-1]][fresh]
    starts = np.concatenate([[0], np.cumsum(sizes[fresh])])
    new = np.concatenate([[True], sentence[1:] != sentence[:-1]])
    place = np.arange(len(new))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % LONGEST_SENTENCE == 0
    return np.insert(letters, starts[:-1], WORD_START), starts + np.arange(len(starts)), np.flatnonzero(new)


def sequences(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first letters' positions, codes of the four letters, and the weight."""
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(letters))
    wide = letters.astype(np.int32)
    for (a, b, c), weight in zip(GAPS, WEIGHTS, strict=True):
        at = np.flatnonzero(left > c)
        yield at, (wide[at] << 15) + (wide[at + a] << 10) + (wide[at + b] << 5) + wide[at + c], weight


def sentence_margins(letters: np.ndarray, starts: np.ndarray, sentences: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For every sentence, the sum of what `table` holds for the letter sequences of its words."""
    total = np.zeros(len(letters), np.float32)
    for at, codes, weight in sequences(letters, starts):
        total[at] += weight * table[codes]
    return np.add.reduceat(total, starts[sentences]) if len(sentences) else total


def sequence_counts(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all letter sequences of some words, and their weights."""
    found = [(codes, np.full(len(codes), weight)) for _, codes, weight in sequences(letters, starts)]
    return np.concatenate([c for c, _ in found]), np.concatenate([w for _, w in found])


@dataclass(frozen=True)
class ToxicityModel:
    """`table` is the machine's weight of each letter sequence; slope and shift turn margins into probabilities."""

    table: np.ndarray
    slope: float
    shift: float

    def margin(self, text: str | None) -> float:
        """Margin of the most toxic sentence, or 0, which is that of a text without known sequences."""
        return float(sentence_margins(*spelled_sentences(text), self.table).max(initial=0.0))


@dataclass(frozen=True)
class Landmarks:
    """Short strings with which every sentence is compared.

    `rows` numbers the letter sequences that landmarks hold (0: in none), `maps` has each one's
    weight in every landmark, and `whiten` turns kernels with landmarks into coordinates.
    """

    rows: np.ndarray
    maps: np.ndarray
    whiten: np.ndarray

    @classmethod
    def of(cls, marks: list[bytes]) -> Landmarks:
        spelled = [sequence_counts(np.frombuffer(m, np.uint8), np.array([0, len(m)])) for m in marks]
        known = np.unique(np.concatenate([codes for codes, _ in spelled]))
        rows = np.zeros(SYMBOLS ** 4, np.int32)
        rows[known] = np.arange(1, len(known) + 1)
        maps = np.zeros((len(known) + 1, len(marks)))
        for j, (codes, weights) in enumerate(spelled):
            np.add.at(maps[:, j], rows[codes], weights)
        maps /= np.maximum(1e-9, np.linalg.norm(maps, axis=0))
        values, vectors = np.linalg.eigh(maps.T @ maps)
        keep = values > 1e-4 * values.max()
        return cls(rows, maps.astype(np.float32), vectors[:, keep] / np.sqrt(values[keep]))

    def kernels(self, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Kernel of one sentence, given by its words, with every landmark."""
        codes, weights = sequence_counts(letters, starts)
        return (weights[:, None] * self.maps[self.rows[codes]]).sum(axis=0)

    def table(self, weights: np.ndarray) -> np.ndarray:
        """Weight of each letter sequence in a machine that weighs the coordinates."""
        return (self.maps @ (self.whiten @ weights))[self.rows].astype(np.float32)


def fit_squared_hinge(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps; the last is the shift."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w)) / cost
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        hessian = x[inside].T @ x[inside] + ridge
        new = np.linalg.solve(hessian, x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit_margins(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make a logistic curve of margins match the labels."""
    x, w = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    target = np.where(toxic > 0, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        w = w - step * min(1, 2 / (np.abs(step).max() + 1e-9))
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 16000, landmarks: int = 200, rounds: int = 3, cost: float = 0.1) -> ToxicityModel:
    """Train the machine on labelled sentences of about `sample` documents with a label in `labels.toxic`.

    The kernel of two sentences counts the gapped sequences of four letters that their words share.
    Nyström's method expresses every sentence by its kernels with `landmarks` short strings: word
    beginnings that stand in toxic documents far more often than chance allows, and a quarter that are
    common in others.  A label speaks of a whole document, so each document is an example by one
    sentence: the first machine takes the one most like the toxic landmarks, and every later round the
    one that the last machine found most toxic.  Examples of clean documents add up over the rounds.
    As the kernels are linear in the letter sequences, the machine folds into one weight for each.
    Rows with a null label teach nothing; without toxic or clean examples every score is the share of toxic labels.
    """
    marked = hashed_sample(labels.select("doc_id", "toxic").where("toxic is not null"), "doc_id", sample)
    texts = saved(docs.select("doc_id", "text").join(marked, "doc_id").select("text", F.col("toxic").cast("long").alias("toxic")))
    base = marked.agg(F.avg("toxic")).first()[0] or 0.0
    n, hits = F.col("n"), F.col("hits")
    counted = texts.mapInArrow(_beginnings, "mark binary, toxic long").groupBy("mark").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    gain = F.when(hits > n * base, hits * F.log(hits / (n * F.lit(max(base, 1e-9))))).otherwise(0.0)
    clean = F.when(hits <= n * base, n - hits).otherwise(0)
    counted = counted.select("mark", gain.alias("gain"), clean.alias("clean")).where("gain > 3 or clean > 3").persist()
    bad, fine = ([r["mark"] for r in counted.where(F.col(by) > 3).orderBy(F.desc(by), "mark").limit(most).collect()]
                 for by, most in (("gain", landmarks - landmarks // 4), ("clean", landmarks // 4)))
    counted.unpersist()
    if not bad or not 0 < base < 1:
        odds = np.log(max(base, 1e-3) / max(1 - base, 1e-3))
        return ToxicityModel(np.zeros(SYMBOLS ** 4, np.float32), 0.0, float(odds))

    marks = Landmarks.of(bad + fine)
    table = marks.maps[:, :len(bad)].sum(axis=1)[marks.rows]
    clean_x = np.zeros((0, marks.whiten.shape[1]))
    for _ in range(rounds):
        rows = texts.mapInArrow(_examples(table, marks), "toxic long, kernels binary").toPandas()
        x = np.frombuffer(b"".join(rows["kernels"]), np.float32).reshape(len(rows), -1) @ marks.whiten
        toxic = rows["toxic"].to_numpy() > 0
        clean_x = np.concatenate([clean_x, x[~toxic]])
        y = np.repeat([1.0, -1.0], [toxic.sum(), len(clean_x)])
        w = fit_squared_hinge(np.concatenate([x[toxic], clean_x]), y, cost)
        table = marks.table(w[:-1])
    machine = ToxicityModel(table, 1.0, 0.0)
    rows = texts.mapInArrow(_margins(machine, "toxic"), "toxic long, margin double").toPandas()
    return ToxicityModel(table, *fit_margins(rows["margin"].to_numpy(), rows["toxic"].to_numpy()))


def _beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct first four and five letters of each text's words, with the text's label."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
            letters, starts, _ = spelled_sentences(text.as_py())
            data, bounds = letters.tobytes(), starts.tolist()
            found = {data[a:min(b, a + size)] for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a > 3 for size in (5, 6)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.binary()), pa.array([toxic] * len(found), pa.int64())], ["mark", "toxic"])


def _examples(table: np.ndarray, marks: Landmarks):
    """A task that returns each text's label and the kernels of its most toxic sentence with all landmarks."""
    def examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                letters, starts, sentences = spelled_sentences(text.as_py())
                if len(sentences):
                    worst = int(sentence_margins(letters, starts, sentences, table).argmax())
                    own = starts[sentences[worst]:(np.append(sentences, len(starts) - 1))[worst + 1] + 1]
                    letters, starts = letters[own[0]:own[-1]], own - own[0]
                found.append(marks.kernels(letters, starts).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "kernels"])

    return examples


def _margins(model: ToxicityModel, kept: str):
    """A task that returns each text's margin beside the column `kept`."""
    def margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.margin(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch[kept], found], [kept, "margin"])

    return margins


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score: how likely a document is toxic, from 0 to 1.

    The most toxic sentence decides, so length doesn't dilute it.  Null and empty texts have
    the lowest margin.  One row for each input row; other columns are ignored.
    """
    margins = docs.select("doc_id", "text").mapInArrow(
        _margins(model, "doc_id"), T.StructType([docs.schema["doc_id"], T.StructField("margin", T.DoubleType())]))
    curve = F.lit(model.slope) * F.col("margin") + F.lit(model.shift)
    return margins.select("doc_id", (1 / (1 + F.exp(-curve))).alias("score"))
