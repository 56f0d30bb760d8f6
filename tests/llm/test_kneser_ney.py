"""The corpus-wide model of three words against one counted in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sweeplab.llm import blocks, kneser_ney

ROWS = [(1, "the cat sat on the mat"), (2, "the cat ate the rat"), (3, "A cat\tsat on a mat\n"), (4, "the rat ran"),
        (5, None), (6, ""), (None, "the cat sat"), (2 ** 60 + 1, "the dog sat on the mat"), (8, "the cat sat on the mat"),
        (8, "the cat sat on the mat"), (9, "ÄPFEL und the rat " * 50), (10, "the cat ate a rat and the dog ran on")]


def plain_model(texts):
    """Token counts, and the chance of a word after two others, from dictionaries of counts."""
    triples, tokens = Counter(), Counter()
    for text in texts:
        words = kneser_ney.tokens(text)
        padded = [kneser_ney.END, kneser_ney.END, *words]
        tokens.update(words)
        triples.update(zip(padded, padded[1:], words))
    pairs = Counter((b, c) for _, b, c in triples)
    words = Counter(c for _, c in pairs)
    by_count = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]

    def order(counts, lower):
        cut, total, left = kneser_ney.discounts(*by_count(counts)), Counter(), defaultdict(float)
        for gram, n in counts.items():
            total[gram[:-1]] += n
            left[gram[:-1]] += cut[min(n, 3)]

        def chance(*gram):
            context, below = gram[:-1], lower(*gram[1:])
            n = counts[gram]
            return (n - cut[min(n, 3)] + left[context] * below) / total[context] if total[context] else below
        return chance
    one_word = order(Counter({(w,): n for w, n in words.items()}), lambda: 1 / (len(tokens) + 1))
    return tokens, order(triples, order(pairs, one_word))


@pytest.mark.parametrize("block_tokens", [12, 1_000_000])
def test_scores_equal_a_plain_model(spark, block_tokens):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    learn = F.coalesce(F.col("doc_id") != 10, F.lit(True))
    found = {(r["doc_id"], r["n_tokens"]): r for r in kneser_ney.score_documents(docs, learn, block_tokens).collect()}
    counts, chance = plain_model([text for doc_id, text in ROWS if doc_id != 10])
    n, v = sum(counts.values()), len(counts)
    assert math.isclose(sum(chance(b"on", b"the", w) for w in [*counts, b"unknown"]), 1, rel_tol=1e-9)
    for doc_id, text in ROWS:
        words = kneser_ney.tokens(text)
        row = found[doc_id, len(words)]
        assert row["train_tokens"] == n and row["n_known"] == sum(w in counts for w in words)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert math.isclose(row["score"], sum(math.log10(chance(*gram)) for gram in zip(
            [kneser_ney.END, kneser_ney.END, *words], [kneser_ney.END, *words], words)), rel_tol=1e-9)


def test_every_row_is_scored_and_no_row_is_fine(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert kneser_ney.score_documents(docs, F.lit(True)).count() == len(ROWS)
    assert kneser_ney.score_documents(docs.limit(0), F.lit(True)).count() == 0
    untaught = kneser_ney.score_documents(docs, F.lit(False)).collect()
    assert all(r["n_known"] == 0 and r["score"] == 0 for r in untaught)


def test_shared_keys_get_names_that_take_less_room():
    hashes = np.random.default_rng(1).integers(0, 2 ** 64, 3000, np.uint64)
    texts = {0: hashes[:2000], 1: hashes[1000:]}
    asked = pd.concat([kneser_ney.requests(block, keys, [np.ones(2000, int)], 4, []) for block, keys in texts.items()])
    replies = pd.concat([kneser_ney.answer(pieces, ("owned", "shared", "names")) for _, pieces in asked.groupby("shard")])
    (_, _, shared, names), (_, _, _, other) = [
        kneser_ney.in_order(replies[replies["block"] == block], keys) for block, keys in texts.items()]
    assert shared.tolist() == [False] * 1000 + [True] * 1000
    assert names[shared].tolist() == other[:1000].tolist() and len(set(names[shared])) == 1000
    assert (np.argsort(names[shared]) == np.argsort(hashes[1000:2000])).all()
    later, longer = [kneser_ney.requests(0, keys, [], 4, []) for keys in (names[shared], hashes[1000:2000])]
    rows = lambda requests: [len(kneser_ney.from_ascending(k)) for k in requests["keys"]]
    assert rows(later) == rows(longer)  # the same shards answer
    assert later["keys"].map(len).sum() < longer["keys"].map(len).sum() / 4


def test_stored_replies_join_their_blocks_without_a_shuffle(spark):
    rows = spark.range(20).withColumnRenamed("id", "block")
    with blocks.bucketed(spark, "blocks") as store, blocks.bucketed(spark, "replies", "about") as reply:
        stored = store(rows)
        for about in ("pairs", "words"):
            told = reply(rows.withColumn("about", F.lit(about)))
        joined = stored.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(
            lambda one, other: one.assign(n=len(other)), "block long, n long")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, joined.collect())) == [(i, 2) for i in range(20)]
