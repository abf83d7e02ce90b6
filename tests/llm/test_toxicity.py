"""The toxicity machine against plain loops, and its results on invented sentences."""

from itertools import combinations

import numpy as np
import pytest

from actuaria.llm import toxicity

WORDS = "the river house walks under green morning light with seven small stones near old bridges while people sing".split()
# Made-up insults, so that the test data offend nobody.
INSULTS = ["blorkhead", "snivelgit", "grumblat"]


def sentence(rnd, insult=None):
    own = list(rnd.choice(WORDS, 9))
    return " ".join([*own[:4], *([insult] if insult else []), *own[4:]]) + "."


@pytest.fixture(scope="module")
def machine(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, " ".join(sentence(rnd, INSULTS[i % 3] if i % 4 == 0 and j == 2 else None) for j in range(5)), int(i % 4 == 0)) for i in range(400)]
    rows += [(900, None, 0), (901, "", 0), (902, "the river", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def test_margins_equal_a_plain_loop_over_letter_sequences():
    table = np.random.default_rng(3).normal(size=toxicity.SYMBOLS ** 4).astype(np.float32)
    text = "Ab cdefgh, gap-ped w o r d s! Next next NEXT one.\nlast"
    expected = []
    for words in [["ab", "cdefgh", "gapped", "words"], ["next", "one"], ["last"]]:
        total = 0.0
        for word in words:
            symbols = [toxicity.WORD_START, *(ord(c) - 97 for c in word)]
            for places in combinations(range(len(symbols)), 4):
                if places[-1] - places[0] <= 5:
                    code = 0
                    for p in places:
                        code = code * 32 + symbols[p]
                    total += toxicity.DECAY ** (places[-1] - places[0] - 3) * table[code]
        expected.append(total)
    assert np.allclose(toxicity.sentence_margins(*toxicity.spelled_sentences(text), table), expected, atol=1e-4)


def test_long_sentences_are_judged_in_pieces():
    words = [f"{a}{b}x" for a in "abcde" for b in "fghij"] * 4
    _, starts, sentences = toxicity.spelled_sentences(" ".join(words))
    assert len(starts) == len(words) + 1
    assert sentences.tolist() == list(range(0, len(words), toxicity.LONGEST_SENTENCE))


def test_finds_spaced_marked_and_inserted_letters(spark, machine):
    rnd = np.random.default_rng(6)
    toxic = ["blorkhead", "BLORKHEADS", "b l o r k h e a d", "bl.ork.head", "bl0rkh3ad", "blorxkhead", "snivvelgit", "grum-blat"]
    rows = [(i, " ".join([sentence(rnd), sentence(rnd, word), sentence(rnd)])) for i, word in enumerate(toxic)]
    rows += [(100 + i, " ".join(sentence(rnd) for _ in range(30))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, "?! 12 -"), (203, "river " * 50000), (None, "river"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as margin")
    found = [(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(docs, machine).collect()]
    assert len(found) == len(rows)
    assert all(0 <= score <= 1 for _, score in found)
    assert {i for i, score in found if score >= 0.3} == set(range(len(toxic)))


def test_tables_without_rows_or_without_toxic_examples(spark):
    docs = spark.createDataFrame([(1, "the river"), (2, None)], "doc_id long, text string")
    for marks in ([], [(1, 0), (2, 0)], [(1, None)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(marks, "doc_id long, toxic int"))
        assert all(r["score"] < 0.3 for r in toxicity.score_toxicity(docs, model).collect())
        assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
