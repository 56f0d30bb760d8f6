"""Vector links and groups against all pairs computed at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sweeplab.llm import near_vectors as N

SCHEMA = "vec_id long, embedding array<float>, vec_label string"


def brute_force(vectors: dict[int, list[float]]):
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.95
    root = list(range(len(ids)))
    for i in range(len(ids)):
        for j in np.flatnonzero(near[i]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return {ids[i]: (int(near[i].sum()) - 1, ids[root[i]]) for i in range(len(ids))}


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_links_and_groups_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(N, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    base = draw.standard_normal((60, 16))
    near = [base[i % 5] + 0.25 * draw.standard_normal(16) for i in range(200)]
    copies = [base[0]] * 30
    x = np.array([*base, *near, *copies], np.float32)
    rows = [(int(i), v.tolist(), "x") for i, v in enumerate(x)]
    found = {r["vec_id"]: (r["n_links"], r["component_id"])
             for r in N.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force({i: v for i, v, _ in rows})


def test_odd_rows_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (3, None, None), (4, [0.0, 0.0], "b"),
            (5, [float("nan"), 1.0], "b"), (6, [None, 1.0], "b"), (7, [1.0, 0.0, 0.0], "c"), (8, [], "c"),
            (9, [float("inf"), 0.0], "c"), (None, [1.0, 0.0], "d"), (10, [1e-30, 0.0], "d")]
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
             for r in N.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (2, 1, True), 2: (2, 1, False), 10: (2, 1, False), None: (0, None, True),
                     **{i: (0, i, True) for i in range(3, 10)}}
    assert N.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_codes_find_pairs_at_the_threshold():
    """Recall of all tables together, with as many bucket bits as millions of vectors get."""
    draw = np.random.default_rng(7)
    pairs, size = 20_000, 64
    a = N.unit(list(draw.standard_normal((pairs, size))))
    aside = draw.standard_normal((pairs, size))
    aside = N.unit(list(aside - (aside * a).sum(axis=1)[:, None] * a))
    b = 0.9501 * a + np.sqrt(1 - 0.9501 ** 2) * aside
    bits, tables = N.plan_tables(2_000_000, 0.95)
    assert bits >= 8
    coder = N.Coder(bits, tables, 0.95)
    codes_a, codes_b = pd.DataFrame(coder.encode(a)), pd.DataFrame(coder.encode(b))
    meet = np.stack(codes_a["buckets"]) == np.stack(codes_b["buckets"])
    assert meet.any(axis=1).mean() >= 0.999
    found = 0
    for i in range(0, 2000):  # every pair as a block of its own, in the table where it meets first
        if meet[i].any():
            rows = pd.concat([codes_a.iloc[[i]], codes_b.iloc[[i]]])
            rows = rows.assign(size=size, table=int(meet[i].argmax()), low=0, high=0, part=0)
            found += sum(len(x) for x, _ in coder.open_pairs(rows))
    assert found >= 0.999 * 2000


def test_codes_rule_out_most_other_pairs():
    draw = np.random.default_rng(8)
    vectors = N.unit(list(draw.standard_normal((1500, 64))))
    coder = N.Coder(*N.plan_tables(50_000, 0.95), 0.95)
    rows = pd.DataFrame(coder.encode(vectors)).assign(size=64, table=0, low=0, high=0, part=0)
    assert sum(len(a) for a, _ in coder.open_pairs(rows)) == 0
