"""Fill-in-the-middle texts against a plain version; the texts are made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest

from actuaria.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "a", " a b ", "<P> x", "ends in <M>", "x<", "P> y z w", "a\tb\nc  d " * 50, "日本 語 テ", "\xa0 nb", "é" * 70_000,
         "word " * 400_000]


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", text, None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, output, len(prefix), len(middle), text


def test_rearranged_and_restored(spark):
    rnd = random.Random(5)
    rows = [(17 * k + i, t) for k in range(12) for i, t in enumerate(TEXTS[:12])] + [(900, TEXTS[12]), (901, TEXTS[13]), (None, "a b c"), (3, "a")]
    rows += [(1000 + i, "".join(rnd.choice("ab \n<PSM>é") for _ in range(rnd.randint(1, 60)))) for i in range(300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(3)
    found = infilling.restore_documents(infilling.rearrange_documents(docs)).collect()
    assert Counter(map(tuple, found)) == Counter(plain_version(*r) for r in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert infilling.restore_documents(infilling.rearrange_documents(docs)).count() == 0


def test_output_without_its_marks_is_refused(spark):
    broken = spark.createDataFrame([("no marks here", "psm")], "output string, form string")
    with pytest.raises(Exception, match="marks"):
        infilling.restore_documents(broken).collect()
