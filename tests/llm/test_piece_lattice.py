"""Piece encoding: exact round trips, the model's own ids, and best paths against all segmentations of short words."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
import sentencepiece

from sweeplab.llm import piece_lattice as P

TEXTS = ["Hello world", "", None, " leading and  double   spaces ", "tabs\tand\nlines\r\n", "▁ sign, ÄÖÜ ß, 日本語 🙂",
         "a" * 5000, " " * 300, "x1234.56%", "Hello world", "nul \x00 byte", "\n"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_text_comes_back(spark, model_file):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x")],
                                 "doc_id long, text string, ids string")
    rows = P.decode(P.encode(docs, model_file), model_file).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {**{i: t or "" for i, t in enumerate(TEXTS)}, None: "no id"}
    assert len(rows) == len(TEXTS) + 1
    assert P.encode(docs.limit(0), model_file).count() == 0


def test_ids_are_those_of_the_model(spark, model_file):
    # Texts without the sign U+2581, which the model can't tell from a space.
    texts = [t for t in TEXTS if t and "▁" not in t] + [
        "les uns sur les autres", "a" * 31 + " " + "a" * 33, "=*-" * 50, "東京都の日本語と中国人的" * 20, "ขอไทย" * 30,
        *(" " * n + "x" + "-" * n for n in range(1, 40))]
    rows = P.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model_file).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(texts)
    assert {r["doc_id"]: r["ids"] for r in rows} == dict(enumerate(own))


def test_paths_are_the_best_of_all(model_file):
    pieces = replace(P.Pieces.load(model_file), merges=False)
    value = {t: s for t, s in zip(pieces.texts, pieces.scores) if t}

    def best(word):
        return max((value[word[:n]] + (best(word[n:]) if word[n:] else 0) for n in range(1, len(word) + 1)
                    if word[:n] in value), default=float("-inf"))

    encoder = P.Encoder(pieces)
    for word in [" hello", " tokens", "ing", " unhappily", ").", " Straße"]:
        path = encoder.best_path(word)
        assert "".join(path) == word
        assert sum(value[piece] for piece in path) == pytest.approx(best(word))
