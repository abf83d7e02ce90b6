"""Secrets in texts: one automaton finds every rule in a single byte pass."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.automaton import BLOCK_BYTES, Automaton

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


@dataclass(frozen=True)
class Rule:
    """A secret is a head followed by a run of at least `least` bytes of a set, and by what `tail` matches after it.

    Matches of head and run are the leftmost non-overlapping ones with a run of any length; those
    whose run is too short are then dropped.  Unlike them, a tail may go on over several lines.
    """

    kind: str
    head: bytes
    run: bytes
    least: int
    tail: bytes = b""

    @property
    def searched(self) -> bytes:
        """What the automaton looks for.

        A head is rare enough by itself; counting the runs of all rules at once would multiply the states.
        """
        return self.head + self.run if self.head else self.run + b"{%d}" % self.least

    @cached_property
    def any_length(self) -> re.Pattern[bytes]:
        return re.compile(self.head + b"(?P<run>" + self.run + b"+)")

    @cached_property
    def rest(self) -> re.Pattern[bytes]:
        return re.compile(self.tail)


# What follows the first line of a private key: all up to its last line, which stands before any other
# first line.  If that is missing, as in a text cut short: header fields, then long runs of base64, each with
# at most one short run that ends its line.  Line breaks may be written as \n, and lines quoted or indented.
_GAP = rb"""[\x20\t"'`,;>#*|-]*"""
_BREAK = rb"(?:\r?\n|(?:\\+r)?\\+n)"
KEY_BODY = (
    rb"(?:(?!-----BEGIN )(?s:.))*?-----END [A-Z ]*PRIVATE KEY-*"
    rb"|(?:" + _GAP + _BREAK + _GAP + rb"[A-Za-z-]+: [^\r\n\\]*)*"
    rb"(?:(?:" + _GAP + _BREAK + rb")*" + _GAP + rb"[A-Za-z0-9+/=]{16,}"
    rb"(?:(?:" + _GAP + _BREAK + rb")?" + _GAP + rb"[A-Za-z0-9+/]+(?:=+|(?=" + _GAP + rb"(?:[\r\n\\]|\Z))))?)*"
)

BASE_RULES = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", rb"[A-Za-z0-9+/_.=-]", 12),
    Rule("access", rb"AKIA", rb"[A-Z0-9]", 14),
    Rule("hex", rb"", rb"[0-9a-f]", 16),
)
RULES = (
    *BASE_RULES,
    Rule("repository", rb"gh[pousr]_", rb"[A-Za-z0-9]", 36),
    Rule("chat", rb"xox[abprs]-", rb"[A-Za-z0-9-]", 20),
    Rule("payment", rb"[rs]k_live_", rb"[A-Za-z0-9]", 24),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", rb"[A-Za-z0-9_-]", 16),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY", rb"-", 5, KEY_BODY),
)


@lru_cache(8)
def _compiled(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([rule.searched for rule in rules])


def secret_spans(texts: list[bytes], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """Kind, start and end (bytes, end exclusive) of every secret in each text, by start and then rule."""
    automaton = _compiled(rules)
    reset = np.flatnonzero(automaton.resets)
    if not len(reset):
        raise ValueError("the rules leave no byte that separates texts")
    data = np.frombuffer(bytes([reset[0]]).join([*texts, b""]), np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)
    found: list[set[tuple[int, int, int]]] = [set() for _ in texts]
    at, masks = automaton.scan(data)
    if len(at):
        # The bytes between two resets hold all of a match: its exact bounds are found there.
        walls = np.flatnonzero(automaton.resets[data])
        stretch = np.searchsorted(walls, at)
        for i, rule in enumerate(rules):
            for s in np.unique(stretch[masks >> np.uint64(i) & np.uint64(1) > 0]):
                left, right = walls[s - 1] + 1 if s else 0, walls[s]
                doc = int(np.searchsorted(begins, left, "right")) - 1
                for m in rule.any_length.finditer(data[left:right].tobytes()):
                    if len(m["run"]) >= rule.least:
                        shift = int(left - begins[doc])
                        rest = rule.rest.match(texts[doc], shift + m.end()) if rule.tail else None
                        found[doc].add((shift + m.start(), i, rest.end() if rest else shift + m.end()))
    return [[(rules[i].kind, start, end) for start, i, end in sorted(spans)] for spans in found]


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about a block's bytes, with the first row of each."""
    first, texts, size = 0, [], 0
    for row, text in enumerate(column.cast(pa.binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield first, texts
            first, texts, size = row + 1, [], 0
    if texts:
        yield first, texts


def _characters(text: bytes, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Byte spans as spans of code points."""
    at = chars = 0
    out = []
    for kind, start, end in spans:
        chars += len(text[at:start].decode())
        at = start
        out.append({"kind": kind, "start": chars, "end": chars + len(text[start:end].decode())})
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets as `secrets`: kind, start and end in code points, end exclusive.

    They are ordered by start, then in the order of the rules.  A null or empty text has
    none.  Each row is scanned on its own, whatever its id; other columns are ignored.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _blocks(batch["text"]):
                spans = [_characters(t, s) for t, s in zip(texts, secret_spans(texts, rules), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(texts)),
                     pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                    ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, T.StructType([docs.schema["doc_id"], T.StructField("secrets", SPANS)]))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in `text` replaced by a mask; all columns and rows stay.

    Secrets that overlap are replaced together.  Null and empty texts stay as they are.
    """
    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            for first, texts in _blocks(batch["text"]):
                part = batch.slice(first, len(texts))
                clean = []
                for text, spans, given in zip(texts, secret_spans(texts, rules), part["text"], strict=True):
                    kept, at = [], 0
                    for _, start, end in spans:
                        if start >= at:
                            kept += [text[at:start], mask.encode()]
                        at = max(at, end)
                    clean.append(b"".join([*kept, text[at:]]) if given.is_valid else None)
                yield part.set_column(column, part.schema.field(column), pa.array(clean, pa.binary()).cast(part["text"].type))

    return docs.mapInArrow(replace, docs.schema)


def with_digests(found: DataFrame) -> DataFrame:
    """Counts per base kind, a checksum of the base spans and all spans as one string."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kinds(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = of_kinds(*(rule.kind for rule in BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
