"""License notices in texts: MinHash over overlapping windows, then exact containment."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actuaria.llm.words import sequence_hashes, word_hashes

# Wording of common notices, by license identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 "documentation files (the \"Software\"), to deal in the Software without restriction",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                 "Public License as published by the Free Software Foundation",
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "reserved": "All rights reserved",
    "reserved-copying": "No part of this publication may be reproduced without the prior written permission of the publisher",
}
# MinHash values held at once, so that a very long text takes its bands in turns.
HASHES_AT_ONCE = 1 << 20
_FACTORS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def bands_needed(similarity: float, certainty: float) -> int:
    """Bands of one MinHash each, so that sets this similar share one with the given probability."""
    return math.ceil(math.log(1 - certainty) / math.log(1 - similarity))


def _numbered(text: str, size: int) -> list[np.ndarray]:
    """For each word with a digit in it, the shingles that hold this word."""
    data = text.encode()
    words, starts, ends = word_hashes(data, alnum=True)
    shingles = sequence_hashes(words, range(size))
    return [shingles[max(0, i - size + 1):i + 1] for i, (a, b) in enumerate(zip(starts, ends, strict=True))
            if any(c.isdigit() for c in data[a:b].decode())]


def find_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, size: int = 5, containment: float = 0.8,
                  certainty: float = 0.999) -> DataFrame:
    """Places where a document holds a license template, for every template and place.

    Returns doc_id, license, start and end (code points, end exclusive) and containment, the
    share of the template's distinct `size`-word shingles found there.  Windows of a power of two
    shingles overlap by half, so one window holds any copy of a template; the number of MinHash
    bands lets it meet its template with probability `certainty` at least.  Words with digits tell
    versions of a license apart, so all of a template's must be there.  A template of fewer than
    `size` words is a single shingle, found wherever all its words stand in a row; one without
    words is an error.  Null and empty texts hold none.
    Repeated rows are scanned each on their own; other columns are ignored.
    """
    spelled = {name: word_hashes(text.encode(), alnum=True)[0] for name, text in templates.items()}
    if wordless := [name for name, words in spelled.items() if not len(words)]:
        raise ValueError(f"templates without words: {wordless}")
    phrases = {name: (len(words), sequence_hashes(words, range(len(words)))[0]) for name, words in spelled.items() if len(words) < size}
    ordered = {name: sequence_hashes(words, range(size)) for name, words in spelled.items() if len(words) >= size}
    wanted = {name: np.unique(shingles) for name, shingles in ordered.items()}
    numbered = {name: _numbered(templates[name], size) for name in wanted}
    # A window is twice a template's length rounded up to a power of two: under four times the template.
    bands = bands_needed(containment / 4, certainty)
    level = {name: (len(shingles) - 1).bit_length() for name, shingles in ordered.items()}
    signs = {name: np.array([(shingles * f).min() for f in _FACTORS[:bands]]) for name, shingles in wanted.items()}

    def places(text: str | None) -> list[dict]:
        data = (text or "").encode()
        words, starts, ends = word_hashes(data, alnum=True)
        found = {}

        def place(name: str, first: int, last: int, share: float) -> None:
            start = len(data[:starts[first]].decode())
            end = start + len(data[starts[first]:ends[last]].decode())
            found[name, start, end] = {"license": name, "start": start, "end": end, "containment": share}

        runs = {length: sequence_hashes(words, range(length)) for length in {length for length, _ in phrases.values()}}
        for name, (length, phrase) in phrases.items():
            for first in np.flatnonzero(runs[length] == phrase).tolist():
                place(name, first, first + length - 1, 1.0)
        shingles = sequence_hashes(words, range(size))
        met: set[tuple[str, int]] = set()
        together = max(1, HASHES_AT_ONCE // max(1, len(shingles)))
        for band in range(0, bands if len(shingles) and level else 0, together):
            least = shingles * _FACTORS[band:min(bands, band + together), None]
            for step in range(max(level.values()) + 1):
                if step:
                    if least.shape[1] % 2:
                        least = np.pad(least, ((0, 0), (0, 1)), constant_values=np.uint64(2**64 - 1))
                    least = np.minimum(least[:, ::2], least[:, 1::2])
                for name in (n for n, at in level.items() if at == step):
                    for block in np.nonzero(least == signs[name][band:band + together, None])[1].tolist():
                        met |= {(name, block - 1), (name, block)}  # both windows that hold this block
        for name, block in met:
            low, high = max(0, block) << level[name], (block + 2) << level[name]
            here = np.flatnonzero(np.isin(shingles[low:high], wanted[name])) + low
            share = len(np.unique(shingles[here])) / len(wanted[name])
            if share >= containment and all(np.isin(holders, shingles[here]).any() for holders in numbered[name]):
                place(name, here[0], here[-1] + size - 1, share)
        # A place that lies within another of the same template is the same copy seen by two windows.
        return [p for k, p in sorted(found.items()) if not any(
            o != k and o[0] == k[0] and o[1] <= k[1] and k[2] <= o[2] for o in found)]

    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([places(text.as_py()) for text in batch["text"]], kind)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "found"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("found", T.ArrayType(T.StructType([
        T.StructField("license", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("containment", T.DoubleType())])))])
    return docs.select("doc_id", "text").mapInArrow(scan, schema).select("doc_id", F.inline("found"))
