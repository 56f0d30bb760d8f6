"""Statistics operators against brute-force numpy and pandas versions."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sweeplab.functions.stats_math import student_t_two_sided
from sweeplab.operators import stats as S


def _runs(spark):
    random.seed(5)
    # Made-up run times: group 'hot' is large with two extreme outliers, 'one' has a single run.
    rows = [("hot", float(30 + random.gauss(0, 1)), i) for i in range(600)]
    rows += [("hot", 90.0, 10_000), ("hot", 85.0, 10_001)]
    rows += [("even", t, 20_000 + i) for i, t in enumerate([9.0, 3.0, 3.0, 5.0])]
    rows += [("one", 7.0, 30_000), (None, 1.0, 40_000), (None, 2.0, 40_001)]
    return spark.createDataFrame(rows, "g string, t double, id bigint")


def test_exact_median_matches_pandas(spark):
    df = _runs(spark)
    ours = {r.g: r.median for r in S.exact_median(df, ["g"], "t", "id").collect()}
    pdf = df.toPandas()
    exact = pdf.groupby(pdf["g"].fillna("<null>"))["t"].median().to_dict()
    assert ours.keys() == {None if k == "<null>" else k for k in exact}
    for k, v in exact.items():
        assert ours[None if k == "<null>" else k] == pytest.approx(v)
    assert ours["even"] == 4.0


def _clip_reference(values, k=3.0):
    kept = list(values)
    rounds = 0
    while len(kept) >= 3:
        m, s = np.mean(kept), np.std(kept, ddof=1)
        new = [v for v in kept if abs(v - m) <= k * s]
        if len(new) == len(kept):
            break
        kept, rounds = new, rounds + 1
    return len(kept), rounds, float(np.mean(kept))


def test_sigma_clip_matches_loop(spark):
    df = _runs(spark)
    ours = {r.g: (r.kept, r.rounds, r.clipped_mean, r.runs) for r in S.sigma_clip(df, ["g"], "t").collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby(pdf["g"].fillna("<null>")):
        key = None if g == "<null>" else g
        kept, rounds, mean = _clip_reference(part["t"].tolist())
        assert ours[key][0] == kept and ours[key][1] == rounds
        assert ours[key][2] == pytest.approx(mean)
        assert ours[key][3] == len(part)
    assert ours["hot"][1] >= 1


def test_student_t_known_values():
    p = student_t_two_sided(np.array([2.0, 0.0, 1.959964, 10.0]), np.array([10.0, 5.0, 1e7, 3.0]))
    assert p == pytest.approx([0.07338803, 1.0, 0.05, 0.00212840], abs=1e-6)


def test_welch_p_value_column(spark):
    df = spark.createDataFrame([(2.0, 10.0), (None, 4.0)], "t double, df double")
    got = [r.p for r in df.select(S.t_two_sided_p("t", "df").alias("p")).collect()]
    assert got[0] == pytest.approx(0.07338803, abs=1e-7) and (got[1] is None or np.isnan(got[1]))


def test_regression_matches_lstsq_and_drops_constant_terms(spark):
    rng = np.random.default_rng(1)
    n = 400
    x1, x2 = rng.uniform(0, 5, n), rng.uniform(0, 3, n)
    y = 3 + 2 * x1 - 1.5 * x2 + rng.normal(0, 0.1, n)
    pdf = pd.DataFrame({"grp": "a", "x1": x1, "x2": x2, "x3": 1.0, "y": y})
    pdf_b = pd.DataFrame({"grp": "b", "x1": 1.0, "x2": 2.0, "x3": 1.0, "y": [1.0, 2.0]})
    df = spark.createDataFrame(pd.concat([pdf, pdf_b]))
    sums = S.regression_sums(df, "grp", ["x1", "x2", "x3"], "y")
    out = {(r.grp, r.term): (r.coefficient, r.r2) for r in
           S.solve_regressions(sums, "grp", ["intercept", "x1", "x2", "x3"]).collect()}
    b, *_ = np.linalg.lstsq(np.column_stack([np.ones(n), x1, x2]), y, rcond=None)
    assert out[("a", "intercept")][0] == pytest.approx(b[0])
    assert out[("a", "x1")][0] == pytest.approx(b[1])
    assert out[("a", "x2")][0] == pytest.approx(b[2])
    assert out[("a", "x3")][0] is None
    resid = y - np.column_stack([np.ones(n), x1, x2]) @ b
    assert out[("a", "x1")][1] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    assert out[("b", "x1")][0] is None and out[("b", "intercept")][0] == pytest.approx(1.5)


def test_first_k_per_group_counts(spark):
    df = _runs(spark)
    picked = S.first_k_per_group(df, ["g"], [F.xxhash64("id").asc(), F.col("id").asc()], 3, F.xxhash64("id"),
                                 buckets=4)
    counts = {r.g: r["count"] for r in picked.groupBy("g").count().collect()}
    assert counts == {"hot": 3, "even": 3, "one": 1, None: 2}
