"""Neighbouring words and their forms against trying every edit."""

import re
from collections import Counter

import pytest
import rows as made
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one replaced, inserted or deleted letter leads from a word to another."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@given(st.dictionaries(st.text("abß", min_size=1, max_size=5), st.integers(1, 4), min_size=1, max_size=30))
@settings(max_examples=8, deadline=None)
def test_neighbours_equal_all_edits(spark, words):
    got = {r.word: r for r in spelling.neighbours(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got.keys() == words.keys()
    for word, row in got.items():
        close = sorted((-words[w], w) for w in words if near(w, word))
        assert row.n_near == len(close)
        assert (tuple(row.best) if row.best else None) == (close[0] if close else None)


@pytest.mark.parametrize("held", [1, 200_000])
def test_forms_lead_to_the_root(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "WORDS_HELD", held)
    # Made-up misspellings of "harbour"; an accented capital is another letter.
    texts = ["Harbour " * 150 + "harbours," * 30, "harbourss " * 6 + "hArbor1harbor " * 3, "lonely-" * 5, "rarely " * 4,
             "Ärgerlich ärgerlich " * 5, "short " * 9, None, ""]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(documents).collect()}
    assert got == {
        "harbour": (None, "harbour", 150, 2, None), "harbours": ("harbour", "harbour", 30, 2, 150),
        "harbourss": ("harbours", "harbour", 6, 1, 30), "harbor": ("harbour", "harbour", 6, 1, 150),
        "lonely": (None, "lonely", 5, 0, None), "Ärgerlich": (None, "Ärgerlich", 5, 1, None), "ärgerlich": (None, "ärgerlich", 5, 1, None)}


def test_counts_equal_a_plain_count(spark):
    documents = made.documents(spark)
    want = Counter(w.translate(spelling.LOWER) for r in documents.collect() for w in re.findall(spelling.LETTER + "+", r.text or ""))
    got = {r.word: r.n for r in spelling.word_counts(documents, 1, 1).collect()}
    assert got == want
    assert spelling.spelling_forms(made.empty(spark)).collect() == []
