"""Fingerprints against a bit-by-bit count, and groups against all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import xxhash

from sweeplab.llm import simhash as S

TEXTS = ["", None, "one", "One", "a b c d", "a b c d e f g h", "A b\tC d\n e f  g h", "Ä ä ß x y z " * 40, "x " * 300]


def plain_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle(monkeypatch):
    for chunk in (1 << 16, 3):
        monkeypatch.setattr(S, "CHUNK", chunk)
        for text in TEXTS:
            assert S.fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text)


def test_links_join_what_all_pairs_join(spark):
    draw = np.random.default_rng(1)
    base = [int(x) for x in draw.integers(-2 ** 63, 2 ** 63 - 1, 40)]
    prints = set(base)
    for i in range(300):
        changed = base[i % 8] % (1 << 64)
        for bit in draw.choice(64, int(draw.integers(0, 7)), replace=False):
            changed ^= 1 << int(bit)
        prints.add(S.signed(changed))
    prints = sorted(prints)
    links = S.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    found = {r["id"]: r["root"] for r in S.components(links).collect()}
    root = {p: p for p in prints}
    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4 and root[a] != root[b]:
                old, new = root[b], root[a]
                root = {p: new if r == old else r for p, r in root.items()}
    sizes = Counter(root.values())
    linked = {p for p in prints if sizes[root[p]] > 1}
    assert set(found) == linked
    assert len({(root[p], found[p]) for p in linked}) == len({root[p] for p in linked}) == len(set(found.values()))


def test_one_document_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog near the old stone bridge"
    rows = [(5, text, 1), (3, text.upper(), 1), (3, text.upper(), 1), (7, "something else entirely, this one", 2),
            (8, None, 3), (9, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    groups = {r["doc_id"]: r["component_id"] for r in S.near_duplicates(docs).collect()}
    assert groups == {5: 3, 3: 3, 7: 7, 8: 8, 9: 8}
    kept = S.keep_one_of_each(docs)
    assert kept.dtypes == docs.dtypes and sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    assert S.near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_a_document_whatever_its_id(spark):
    fox, sea, tea = ("the quick brown fox jumps over the lazy dog near the old stone bridge",
                     "seven ships left the harbour before dawn and none of them came back", "a cup of green tea")
    docs = spark.createDataFrame([(None, fox), (None, sea), (None, sea), (4, fox), (5, tea), (5, sea + " again"), (5, tea)],
                                 "doc_id long, text string")
    kept = sorted((r["text"], r["doc_id"]) for r in S.keep_one_of_each(docs).collect())
    assert kept == sorted([(fox, 4), (sea, None), (tea, 5), (sea + " again", 5)], key=lambda r: r[0])
