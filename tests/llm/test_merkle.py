"""Manifests equal a plain version that hashes whole trees, whatever the size of a block."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sweeplab.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves: list[str]) -> tuple[str, list[list[list[str]]]]:
    """Root, and for each leaf the siblings on the left and right level by level."""
    paths, nodes = [[] for _ in leaves], [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 3):
            run = nodes[i:i + 3]
            for at, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append(([x for x, _ in run[:at]], [x for x, _ in run[at + 1:]]))
            above.append((digest(*[x for x, _ in run]), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], paths


def plain_manifest(rows: list[tuple]) -> dict:
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r, r[4]) for r in sorted(by_source[s])]) for s in sources}
    root, beyond = tree([trees[s][0] for s in sources])
    found = {}
    for s, over in zip(sources, beyond):
        for r, path in zip(sorted(by_source[s]), trees[s][1]):
            folded = leaf(r, None if r[4] is None else r[4].replace("\n", ""))
            for left, right in path + over:
                folded = digest(*left, folded, *right)
            proof = digest(*[x for left, right in path + over for x in left + right])
            found[r[0]] = (leaf(r, r[4]), trees[s][0], root, proof, folded, folded == root)
    return found


def documents() -> list[tuple]:
    sizes = {None: 4, "": 1, "a": 28, "b": 9, "é": 2, "z": 1, "B": 5}
    rows, n = [], 0
    for source, size in sizes.items():
        for i in range(size):
            n += 1
            text = [None, "", "one\ntwo", "plain", "ünï\n\n" * 50][n % 5]
            rows.append((n * 7 % 101, source, None if n % 4 == 0 else "en", None if text is None else len(text), text, "x"))
    return rows


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_plain_trees(spark, levels):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle.audit(docs, {"text": F.replace(F.col("text"), F.lit("\n"), F.lit(""))}, levels=levels).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_manifest(rows)
    assert {r["verified"] for r in found} == {True, False}


def test_one_row_is_its_own_root(spark):
    row = (1, "s", "en", 3, "abc", "x")
    found = merkle.audit(spark.createDataFrame([row], SCHEMA), {}).collect()
    assert [tuple(r) for r in found] == [(1, *[leaf(row, "abc")] * 3, digest(), leaf(row, "abc"), True)]


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "s", "en", 1, "a", "x"), (None, "s", "en", 1, "b", "x"), (2, "s", "en", 1, "c", "x"),
            (2, "s", "en", 1, "c", "x")]
    found = merkle.audit(spark.createDataFrame(rows, SCHEMA), {}, levels=1).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["2", "2", "None", "None"]
    assert all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert merkle.audit(spark.createDataFrame([], SCHEMA), {}).collect() == []


def test_versions_share_what_they_do_not_change():
    top, height = merkle.build([digest(str(i)) for i in range(9)])
    version = merkle.with_leaf(top, height, 4, digest("other"))
    assert [a is b for a, b in zip(top.children, version.children)] == [True, False, True]
    assert [a is b for a, b in zip(top.children[1].children, version.children[1].children)] == [True, False, True]
    assert version.digest != top.digest and merkle.with_leaf(version, height, 4, digest("4")) == top
