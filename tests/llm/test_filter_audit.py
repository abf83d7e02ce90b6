"""The filter audit against a plain walk through all orders; the documents are made up for the test."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from actuaria.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, mask int, part string"


def plain_version(docs, labels):
    marks = defaultdict(lambda: (0, 0))
    for doc_id, quality, toxic in labels:
        marks[doc_id] = (marks[doc_id][0] | (quality == 1), marks[doc_id][1] | (toxic == 1))
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    found, shares = defaultdict(lambda: [0] * 6), Counter()
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {letter for letter, fail in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text), "E": doc_id > least[text]}.items() if fail}
        good, toxic = marks[doc_id]
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                here = letter in fails and not gone
                counts = (not gone and letter not in fails, here, letter in fails and gone, fails == {letter}, here and good, here and toxic)
                row = found[source or "", order, step]
                row[:] = [a + int(b) for a, b in zip(row, counts)]
                shares[source or "", letter] += here
                gone |= letter in fails
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_every_step_of_every_order(spark):
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeXY#é") for _ in range(rnd.randint(1, 6)))
    texts = [None, "", " \t", *(" \x0b".join(word() for _ in range(rnd.choice([3, 49, 50, 90]))) for _ in range(12)),
             " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)) + " |", "same " * 70]
    docs = [(i, rnd.choice(texts), rnd.choice(["hot", "hot", "b", None, ""])) for i in range(150)] + [(0, texts[-1], "b"), (7, "", None)]
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 1), (999, 1, 1), (None, 1, 1)]
    found = filter_audit.audit_filters(spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(5),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == 600 * 3 and {tuple(r) for r in found} == plain_version(docs, labels)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert filter_audit.audit_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
