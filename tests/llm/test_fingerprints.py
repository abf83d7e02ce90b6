"""Digests of improbable windows: their parts against plain versions, and likeness of near and unrelated texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from actuaria.llm import fingerprints
from actuaria.llm.blocks import byte_blocks


def prose(rnd, n):
    """Made-up words."""
    return " ".join("".join(rnd.choice("etaoinshrdlucmfwy") for _ in range(rnd.randint(2, 9))) for _ in range(n))


def test_levels_are_the_entropy_of_each_window():
    rnd = random.Random(1)
    texts = [prose(rnd, 30), "", "short", "z" * 90, None, "aé" * 40, "x" * fingerprints.WINDOW]
    (_, data, edges), = byte_blocks(pa.array(texts))
    levels = fingerprints.window_levels(data, edges)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for at in range(len(raw)):
            window = raw[at:at + fingerprints.WINDOW]
            expected = sum(c * math.log2(c) for c in Counter(window).values()) if len(window) == fingerprints.WINDOW else -1
            assert abs(levels[edges[i] + at] - expected) <= 1


def test_chosen_windows_win_enough_runs():
    rnd = np.random.default_rng(2)
    levels, ranks = rnd.integers(-1, 40, 500).astype(np.int32), rnd.permutation(fingerprints.LEVELS)
    wins = Counter()
    for start in range(1 - fingerprints.WINDOW, len(levels)):
        run = [(ranks[levels[i]], i) for i in range(max(0, start), min(len(levels), start + fingerprints.WINDOW)) if levels[i] >= 0]
        wins[min(run)[1]] += 1
    assert fingerprints._chosen(levels, ranks).tolist() == sorted(i for i, n in wins.items() if n >= fingerprints.LEAST_WINS)


def test_likeness_of_copies_edits_and_strangers(spark):
    rnd = random.Random(3)
    texts = [prose(rnd, rnd.choice([40, 300, 5000])) for _ in range(60)]
    edits = [t[:len(t) // 2] + prose(rnd, len(t) // 10) for t in texts]
    odd = [None, "", "", "a", "z" * 5000, " "]
    rows = [*enumerate(texts), *((100 + i, t) for i, t in enumerate(edits)), *((200 + i, t) for i, t in enumerate(odd)), (None, texts[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string").repartition(4)
    found = {r["doc_id"]: bytes(r["fingerprint"]) for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[None] == found[0] and found[200] == found[201] == found[202] == b"" != found[203]
    assert all(len(f) % fingerprints.FILTER_BYTES == 0 for f in found.values()) and len(found[204]) == fingerprints.FILTER_BYTES
    like = fingerprints.likeness
    assert like(found[0], found[None]) == like(b"", b"") == 1 and like(b"", found[0]) == 0
    for i in range(60):
        assert 0.2 < like(found[i], found[100 + i]) < 0.9
        assert like(found[i], found[(i + 1) % 60]) < 0.1


def test_no_rows(spark):
    assert fingerprints.fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
