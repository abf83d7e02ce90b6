"""Fill-in-the-middle training texts, cut and put together by displacement of whole batches of bytes.

Each text is cut into prefix, middle and suffix, and the middle moves to the end, so that a model that
reads from left to right learns to fill gaps.  A difference array holds how far the bytes after each cut
move; its running sum gives every byte its place, and one scatter builds all outputs of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.blocks import byte_blocks, text_array
from actuaria.llm.words import SPACE

# The marks that open prefix, suffix and middle; all are equally long.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)


def _marks(data: np.ndarray) -> np.ndarray:
    """Positions at which a mark begins."""
    found = np.zeros(max(0, len(data) - MARK + 1), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        found |= np.logical_and.reduce([data[i:len(found) + i] == byte for i, byte in enumerate(mark)])
    return np.flatnonzero(found)


def _owners(at: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks that lie whole within one text, and that text's number."""
    text = np.searchsorted(edges, at, "right") - 1
    inside = at + MARK <= edges[text + 1]
    return at[inside], text[inside]


def _moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Where every one of `size` bytes goes if those from each start on move by its shift; starts ascend."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:size]) + np.arange(size)


def _unit_ends(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Ends of all units: a word with the white space before it, or white space that ends a text."""
    space = SPACE[data]
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~space[:-1] & space[1:]
    ends[edges[1:][np.diff(edges) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def rearrange(data: np.ndarray, edges: np.ndarray, draws: np.ndarray, percent: int, spm_percent: int) -> tuple:
    """Outputs of a block of texts: bytes, edges, units, forms, and code points of prefix and middle.

    `draws` holds four whole numbers for each text: two cuts, whether to cut at all, and which order.
    """
    begin, end = edges[:-1], edges[1:]
    ends = _unit_ends(data, edges)
    first = np.searchsorted(ends, begin, "right")
    units = np.searchsorted(ends, end, "right") - first
    cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
    padded = np.concatenate([ends, [0]])
    left, right = (np.where(k > 0, padded[np.where(k > 0, first + k - 1, -1)], begin) for k in cuts.T)

    form = np.where(draws[:, 3] % 100 < spm_percent, SPM, PSM)
    form[(draws[:, 2] % 100 >= percent) | (begin == end)] = PLAIN
    form[_owners(_marks(data), edges)[1]] = PLAIN
    marked = form != PLAIN

    new_edges = edges + 3 * MARK * np.concatenate([[0], np.cumsum(marked)])
    start, prefix, suffix = new_edges[:-1], left - begin, end - right
    second = start + MARK + np.where(form == SPM, suffix, prefix)
    third = second + MARK + np.where(form == SPM, prefix, suffix)
    targets = np.column_stack([np.where(form == SPM, second, start) + MARK, third + MARK, np.where(form == SPM, start, second) + MARK])
    sources = np.column_stack([begin, left, right])
    shifts = np.where(marked[:, None], targets - sources, (start - begin)[:, None])
    out = np.empty(new_edges[-1], np.uint8)
    out[_moved(sources.ravel(), shifts.ravel(), len(data))] = data
    for mark, at in ((PREFIX, np.where(form == SPM, second, start)), (SUFFIX, np.where(form == SPM, start, second)), (MIDDLE, third)):
        for i, byte in enumerate(mark):
            out[at[marked] + i] = byte

    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return out, new_edges, units, form, marked, points[left] - points[begin], points[right] - points[left]


def restore(data: np.ndarray, edges: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The original bytes and edges of a block of outputs, gathered from where their marks say."""
    marked = form != PLAIN
    at, text = _owners(_marks(data), edges)
    at = at[marked[text]].reshape(-1, 3)
    if len(at) != marked.sum():
        raise ValueError("a text does not have the marks of its form")
    old_edges = edges - 3 * MARK * np.concatenate([[0], np.cumsum(marked)])
    first, second, third = np.repeat(edges[:-1, None], 3, axis=1).T.copy()
    first[marked], second[marked], third[marked] = at.T
    spm, end = form == SPM, edges[1:]
    prefix, suffix = np.where(spm, second, first) + MARK, np.where(spm, first, second) + MARK
    n_prefix, n_middle = np.where(spm, third, second) - prefix, end - third - MARK
    begin = old_edges[:-1]
    targets = np.column_stack([begin, begin + np.where(marked, n_prefix, 0), begin + np.where(marked, n_prefix + n_middle, 0)])
    sources = np.where(marked[:, None], np.column_stack([prefix, third + MARK, suffix]), edges[:-1, None])
    return data[_moved(targets.ravel(), (sources - targets).ravel(), int(old_edges[-1]))], old_edges


def rearrange_documents(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Turn `percent` of the texts into fill-in-the-middle form, `spm_percent` of these with the suffix first.

    A unit is a word with the white space before it, or white space at the end of a text.  Two cuts between
    units, drawn from a hash of seed and doc_id, part a text.  Returns doc_id, n (units), form, output,
    prefix_chars and middle_chars (code points; null where the form is plain).  The forms:

    * plain: the text as it is.  Empty texts and those that hold a mark themselves always stay plain.
    * psm: `<P>` prefix `<S>` suffix `<M>` middle.
    * spm: `<S>` suffix `<P>` prefix `<M>` middle.

    Null texts count as empty, a null doc_id as an empty one; rows with equal doc_id are cut by the same draws.
    Other columns are ignored.
    """
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in byte_blocks(batch["text"]):
                rows = batch.slice(first, len(edges) - 1)
                draws = np.frombuffer(b"".join(rows["draws"].to_pylist()), ">u4").reshape(len(rows), -1)[:, :4].astype(np.int64)
                out, edges, units, form, marked, prefix, middle = rearrange(data, edges, draws, percent, spm_percent)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(units), pa.array(FORMS[form]), text_array(out, edges, pa.string()),
                     pa.array(prefix, mask=~marked), pa.array(middle, mask=~marked)],
                    ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"])

    draws = F.unhex(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                           T.StructField("output", T.StringType()), T.StructField("prefix_chars", T.LongType()),
                           T.StructField("middle_chars", T.LongType())])
    return docs.select("doc_id", "text", draws.alias("draws")).mapInArrow(apply, schema)


def restore_documents(rearranged: DataFrame) -> DataFrame:
    """Append `restored`, the text that `output` and `form` were made from; empty where that text was null."""
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, edges in byte_blocks(batch["output"]):
                rows = batch.slice(first, len(edges) - 1)
                form = np.searchsorted(FORMS, np.array(rows["form"].to_pylist(), FORMS.dtype))
                texts = text_array(*restore(data, edges, form), pa.string())
                yield rows.append_column("restored", texts)

    return rearranged.mapInArrow(apply, T.StructType([*rearranged.schema, T.StructField("restored", T.StringType())]))
