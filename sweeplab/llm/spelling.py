"""Spelling variants of a corpus's words, found through an index of variable-length grams.

A dictionary keeps the grams that many words have; rarer ones are pruned.
From either end, a word is cut into the longest grams of the dictionary, so
that common letter groups are one gram and others are single letters.

One edit affects the grams that it touches and leaves the others alone.  The
word's affected-gram bounds say for every place of an edit how many grams in
front of it and behind it stay.  Near words share all of these, so their
lists are merged by a join on them, and what meets there is verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.text import whole
from sweeplab.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_LETTER = r"[^A-Za-z\x{C0}-\x{FF}]+"
LONGEST_GRAM = 2
# A gram is kept if it occurs once in so many words.  That bounds the dictionary whatever the number of words.
WORDS_A_GRAM = 100
# Longer words are cut without the dictionary, so that the lists they are in stay few.
DICTIONARY_LETTERS = 64


def letter_runs(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, word) for every run of ``least`` or more letters, A-Z in lower case; other capitals stay."""
    run = F.explode(F.split(whole("text"), NO_LETTER)).alias("word")
    runs = docs.select("doc_id", run).where(F.char_length("word") >= least)
    lower = F.when(F.lower("word") != F.col("word"), F.translate("word", UPPER, UPPER.lower())).otherwise(F.col("word"))
    return runs.withColumn("word", lower)


def word_counts(words: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def gram_dictionary(words: DataFrame, words_a_gram: int = WORDS_A_GRAM, longest: int = LONGEST_GRAM) -> frozenset[str]:
    """Grams of two to ``longest`` letters that occur at least once in ``words_a_gram`` words on average."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, counts = 0, Counter()
        for batch in batches:
            n += len(batch)
            for word in batch["word"]:
                counts.update(word[i:i + size] for size in range(2, longest + 1) for i in range(len(word) - size + 1))
        yield pd.DataFrame([("", n), *counts.items()], columns=["gram", "n"])

    counts = materialize(words.mapInPandas(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    total = counts.where("gram = ''").agg(F.sum("n")).head()[0] or 0
    return frozenset(r["gram"] for r in counts.where((F.col("gram") != "") & (F.col("n") * words_a_gram >= total)).collect())


def grain(size: int) -> int:
    """0 for words cut by the dictionary; long words are cut into equal grams of this size, 8 to 16 of them."""
    return 0 if size <= DICTIONARY_LETTERS else 1 << (size.bit_length() - 4)


def cuts(word: str, grams: frozenset[str], longest: int, even: int) -> list[tuple[int, int]]:
    """Grams from the front: where the letters end that each depends on, and where it ends itself."""
    if even:
        return [(end, end) for end in range(even, len(word) + 1, even)]
    found, start, size = [], 0, len(word)
    while start < size:
        end = start + 1
        while end < size and end - start < longest and word[start:end + 1] in grams:
            end += 1
        found.append((end if end - start == longest else end + 1, end))
        start = end
    return found


def kept_in_front(word: str, grams: frozenset[str], longest: int, even: int) -> list[int]:
    """For every number of untouched letters in front of an edit: how many of them lie in untouched grams."""
    kept, last = [], 0
    for looked, end in cuts(word, grams, longest, even):
        kept += [last] * (looked - len(kept))
        last = end
    kept += [last] * (len(word) + 1 - len(kept))
    return kept[:len(word) + 1]


def untouched(word: str, front: frozenset[str], back: frozenset[str], longest: int = LONGEST_GRAM) -> list[str]:
    """What the grams untouched by one edit spell, in front of it and behind it, for every edit of the word."""
    size, places = len(word), set()
    for even in {grain(size - 1), grain(size), grain(size + 1)}:  # a near word may be cut by another grain
        before = kept_in_front(word, front, longest, even)
        behind = kept_in_front(word[::-1], back, longest, even)[::-1]
        places.update(zip(before, behind))  # a letter put in at each place
        places.update(zip(before, behind[1:]))  # each letter replaced or deleted
    return [f"{word[:a]} {word[size - b:]}" for a, b in places]


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), a < b, for all pairs of distinct ``words`` that differ by exactly one letter put in, deleted or replaced."""
    front = gram_dictionary(words)
    back = frozenset(gram[::-1] for gram in front)

    @F.pandas_udf("array<string>")
    def lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([untouched(w, front, back) for w in batch], dtype=object)

    keyed = materialize(words.select("word", F.explode(lists("word")).alias("grams"))
                        .select("word", F.xxhash64("grams").alias("grams")))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = ((F.col("a.grams") == F.col("b.grams")) & (F.col("a.word") < F.col("b.word"))
            & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1))
    return a.join(b, near).select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following the forms ends."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(further, "root", "left"))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Group ``words`` (word, n) by spelling: word, form, root, n, n_near, form_n.

    ``n_near`` counts the words one edit away.  The most frequent of them (the
    first in code-point order among equals) is the word's ``form`` if it
    occurs at least ``times`` as often, else ``form`` is null.  ``root`` is
    where following the forms ends, the word itself without one.  An empty
    table gives an empty one; a null word is near to none.
    """
    words = materialize(words)
    pairs = materialize(near_words(words.select("word").where("word is not null")))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = (counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")))
    joined = words.join(best, "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    found = materialize(joined.select("word", F.when(is_form, F.col("form")).alias("form"), "n",
                                      F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                      F.when(is_form, F.col("form_n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

