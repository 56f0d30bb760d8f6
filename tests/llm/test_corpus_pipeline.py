"""The pipeline on small documents written for the test, insults and junk included."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from sweeplab.llm import piece_lattice
from sweeplab.llm.jobs import default_piece_model

WORDS = "river stone light garden window paper morning letter market bridge winter music harbour forest road".split()


def made_up_documents():
    draw, rows, labels = np.random.default_rng(5), [], []
    for i in range(400):
        words = [WORDS[j] + str(draw.integers(90)) for j in draw.integers(0, len(WORDS), 60)]
        toxic, junk = i % 5 == 0, i % 5 == 1
        if toxic:  # an invented insult
            words[::7] = ["snorkface"] * len(words[::7])
        text = " ".join(w.upper() + " ###" if junk else w for w in words) + "."
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
        labels.append((i, int(not junk), int(toxic)))
    rows.append((1000, rows[2][1], "en", "s2", rows[2][4]))
    rows.append((1001, None, None, None, None))
    return rows, labels


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rows, labels = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(out := os.path.join(tmp_path, f"stage{n}"))
        if n < 4:
            assert spark.read.parquet(out).dtypes == docs.dtypes, name
        docs = spark.read.parquet(out)
        kept[n] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = {i for i in range(400) if i % 5 > 1}
    assert kept[0] & set(range(400)) == {i for i in range(400) if i % 5}
    assert kept[1] & set(range(400)) == clean
    assert 2 in kept[2] and 1000 not in kept[2] and len(kept[2] & clean) >= 0.95 * len(clean)
    assert kept[3] <= kept[2]
    texts = {i: text for i, text, *_ in rows}
    decoded = piece_lattice.decode(docs, default_piece_model()).collect()
    assert decoded and all(r["text"] == (texts[r["doc_id"]] or "") for r in decoded)
