"""Spelling groups equal a comparison of all pairs of words."""

from __future__ import annotations

import random

from sweeplab.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter put in, deleted or replaced turns one into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_groups(counts: dict[str, int], times: int) -> dict:
    forms, n_near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        n_near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    result = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, n_near[word], counts.get(forms[word]))
    return result


def some_words(rng: random.Random) -> dict[str, int]:
    """Made-up words in families of near spellings, short and very long ones among them."""
    counts = {}
    for size in [1, 2, 5, 7, 7, 8, 8, 9, 12, 20, 62, 63, 64, 65, 66, 127, 128, 129, 700]:
        for _ in range(6):
            word = "".join(rng.choice(["th", "er", "on", "a", "é", "ß"]) for _ in range(size))[:size]
            for _ in range(8):
                counts[word] = rng.choice([2, 2, 3, 20, 30, 300, 4000])
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "a", "th", "é"])[:1] + word[at + rng.randrange(2):] or "a"
    return counts


def test_groups_equal_all_pairs(spark):
    counts = some_words(random.Random(5))
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), times=10)
    wanted = plain_groups(counts, 10)
    assert any(form for form, *_ in wanted.values()) and any(form != root for form, root, *_ in wanted.values() if form)
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == wanted


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Éclair éclair ÉCLAIR, naïve-naïve don't 123abcdef4", "x"), (2, None, "x"), (3, "", "x"), (4, "eclairÿ×", "x")],
        "doc_id long, text string, word string")
    runs = spelling.letter_runs(docs, 5)
    assert sorted(tuple(r) for r in runs.collect()) == sorted([
        (1, "Éclair"), (1, "éclair"), (1, "Éclair"), (1, "naïve"), (1, "naïve"), (1, "abcdef"), (4, "eclairÿ×")])
    assert {tuple(r) for r in spelling.word_counts(runs, 6, 2).collect()} == {("Éclair", 2)}


def test_no_words_and_a_null_word(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(empty).collect() == []
    one = spelling.spelling_variants(spark.createDataFrame([(None, 3), ("letters", 2)], "word string, n long"))
    assert {tuple(r) for r in one.collect()} == {(None, None, None, 3, 0, None), ("letters", None, "letters", 2, 0, None)}
