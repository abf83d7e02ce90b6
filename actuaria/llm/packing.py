"""Training sequences by power-of-two decomposition: no sequence crosses documents."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Splits text into words, numbers, signs and white space before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ROWS_AT_ONCE = 256


@lru_cache(1)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, ranks_file: str) -> list[int]:
    """Byte-pair ids of a whole text; a null text has none."""
    encoding = _encoding(ranks_file)
    if text and END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text or "")


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Split a length into as many pieces of `longest` as fit and the binary digits of the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, longest: int = 2048, end_id: int = 1, ranks_file: str | None = None) -> DataFrame:
    """Cut every document into pieces whose lengths are powers of two; each is a sequence.

    A document's tokens are its byte-pair ids followed by `end_id`.  Returns doc_id,
    start (tokens of the document before the piece), length, doc_tokens, ids (binary,
    little-endian unsigned 32-bit), sequence_id and offset (always 0).  Equal lengths
    form a bucket that batches without padding; `write_buckets` stores them apart.
    `longest` must be a power of two.  A null or empty text is one piece holding
    only `end_id`.  Repeated rows are packed each on their own; other columns are ignored.
    ranks_file defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names on the executors.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    key = docs.schema["doc_id"].dataType

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    tokens = np.array([*token_ids(text.as_py(), ranks), end_id], "<u4")
                    start = 0
                    for length in piece_lengths(len(tokens), longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(tokens))
                        ids.append(tokens[start:start + length].tobytes())
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "ids"])

    schema = T.StructType([T.StructField("doc_id", key), *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens")),
                           T.StructField("ids", T.BinaryType())])
    return (docs.select("doc_id", "text").mapInArrow(pieces, schema)
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write the sequences in one folder for each length, so that a reader batches equal lengths."""
    packed.write.partitionBy("length").parquet(path)
