"""Spelling groups against a plain edit distance; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gaffer.llm import spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 10 * n else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (n, form[w], words.get(form[w]), len(near[w]), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("split", [200_000, 5])
def test_groups_equal_plain_ones(spark, monkeypatch, split):
    monkeypatch.setattr(spellings, "SPLIT_WORDS", split)
    monkeypatch.setattr(spellings, "TRIE_WORDS", 100)
    monkeypatch.setattr(spellings, "SEARCHING", 37)
    rng = random.Random(5)
    words = {"a" * 20: 5, "a" * 21: 80, "a" * 20 + "b": 900, "aa" * 700: 2, "aa" * 700 + "é": 30, "naïveté": 3, "naiveté": 31, "naivete": 400}
    for _ in range(120):
        word = "".join(rng.choice("abcpqé") for _ in range(rng.randrange(7, 11)))
        for _ in range(6):
            words[word] = rng.choice([2, 3, 30, 40, 400, 5000])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "q", "ÿ" + word[at]]) + word[at + 1 :]
            if len(word) < 7:
                break
    table = spark.createDataFrame([(w, n, "extra") for w, n in words.items()] + [("short", 9, "x"), (None, 9, "x")], "word string, n long, root string")
    got = spellings.group_spellings(table).collect()
    want = plain_groups(words)
    assert len(got) == len(want) and sum(w[3] for w in want.values()) > 300
    assert {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in got} == want
    assert spellings.group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [("Letters LETTERS, lettersÉ; short",), ("x" * 3 + " " + "Overall " * 4000,), (None,), ("",)]
    got = {r.word: r.n for r in spellings.word_counts(spark.createDataFrame(texts, "text string"), min_count=1).collect()}
    assert got == Counter({"letters": 2, "lettersÉ": 1, "overall": 4000})
