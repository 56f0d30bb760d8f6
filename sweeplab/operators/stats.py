"""Statistics per configuration, written to stay correct and fast when one group is huge.

Means, variances, counts and regression sums are algebraic aggregates
(partial aggregation before the shuffle).  Order statistics use the
range-partitioned numbering of ``ordered_positions`` or mergeable sketches,
never a whole group collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sweeplab.functions.stats_math import student_t_two_sided
from sweeplab.operators.ordered import null_safe_join, ordered_positions
from sweeplab.session import materialize


def exact_median(df: DataFrame, groups: Sequence[str], value: str, tiebreak: str) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the two middle values."""
    src = df.where(F.col(value).isNotNull()).select(*groups, value, tiebreak)
    sizes = src.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    numbered = ordered_positions(src, groups, [F.col(value).asc(), F.col(tiebreak).asc()])
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor(F.col("__n") / 2) + 1
    middle = null_safe_join(numbered, sizes, groups).where((F.col("pos") == lo) | (F.col("pos") == hi))
    return middle.groupBy(*groups).agg(F.avg(value).alias("median"))


def first_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                      salt: Column, buckets: int = 64, out: str = "__pick") -> DataFrame:
    """The first ``k`` rows per group in a total ``order`` (skew-safe two-stage row_number)."""
    local = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    stage = (df.withColumn("__bucket", F.pmod(salt, F.lit(buckets)))
             .withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= k))
    overall = Window.partitionBy(*groups).orderBy(*order)
    return (stage.withColumn(out, F.row_number().over(overall)).where(F.col(out) <= k)
            .drop("__bucket", "__local"))


def moments(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Count, mean and sample standard deviation per group."""
    return df.groupBy(*groups).agg(F.count(value).alias("__n"), F.avg(value).alias("__m"),
                                   F.stddev_samp(value).alias("__s"))


def sigma_clip(df: DataFrame, groups: Sequence[str], value: str, k: float = 3.0,
               min_rows: int = 3) -> DataFrame:
    """Iterated k-sigma clipping per group until a round drops nothing.

    Runs are stored once with a stable id.  Each round evaluates only the
    groups that dropped something in the round before: one algebraic
    aggregation over their kept rows, one join back, and the newly dropped
    rows appended to a small drop log.  Returns per group: runs, kept,
    rounds, clipped_mean and raw_mean.
    """
    base = materialize(df.select(*groups, value).withColumn("__id", F.monotonically_increasing_id()))
    drops: list[DataFrame] = []
    active = None
    round_no = 0
    while True:
        round_no += 1
        cand = base if active is None else null_safe_join(base, active, groups, "left_semi")
        for d in drops:
            cand = cand.join(d.select("__id"), "__id", "left_anti")
        st = moments(cand, groups, value)
        # The rounded mean of equal values can differ from them; without spread nothing is far.
        far = (F.col("__s") > 0) & (F.abs(F.col(value) - F.col("__m")) > F.lit(k) * F.col("__s"))
        new = materialize(null_safe_join(cand, st, groups)
                          .where((F.col("__n") >= min_rows) & far)
                          .select(*groups, "__id", value, F.lit(round_no).alias("__round")))
        if new.isEmpty():
            break
        drops.append(new)
        # Derived from the stored drop table, so it needs no storing of its own.
        active = new.select(*groups).distinct()
    kept = base
    for d in drops:
        kept = kept.join(d.select("__id"), "__id", "left_anti")
    everything = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("runs"), F.avg(value).alias("raw_mean"))
    remaining = kept.groupBy(*groups).agg(F.count(F.lit(1)).alias("kept"), F.avg(value).alias("clipped_mean"))
    summary = null_safe_join(everything, remaining, groups, "left")
    if not drops:
        rounds = summary.withColumn("rounds", F.lit(0))
    else:
        log = drops[0]
        for d in drops[1:]:
            log = log.unionByName(d)
        per_group = log.groupBy(*groups).agg(F.countDistinct("__round").alias("rounds"))
        rounds = (null_safe_join(summary, per_group, groups, "left")
                  .withColumn("rounds", F.coalesce(F.col("rounds"), F.lit(0))))
    return rounds.select(*groups, "runs", F.coalesce("kept", F.lit(0)).alias("kept"),
                         F.col("rounds").cast("int").alias("rounds"), "clipped_mean", "raw_mean")


@F.pandas_udf(T.DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t p-value, Arrow-batched."""
    return pd.Series(student_t_two_sided(t.to_numpy(dtype="float64", na_value=np.nan),
                                         df.to_numpy(dtype="float64", na_value=np.nan)))


def welch_test(a_n: Column, a_mean: Column, a_var: Column, b_n: Column, b_mean: Column,
               b_var: Column) -> tuple[Column, Column]:
    """Welch's t statistic (b - a) and Welch-Satterthwaite degrees of freedom; null when both variances are 0."""
    sa, sb = a_var / a_n, b_var / b_n
    both_zero = (a_var == 0) & (b_var == 0)
    t = F.when(~both_zero, (b_mean - a_mean) / F.sqrt(sa + sb))
    df = F.when(~both_zero, (sa + sb) * (sa + sb) / (sa * sa / (a_n - 1) + sb * sb / (b_n - 1)))
    return t, df


MODEL_TERMS = ["intercept", "ln_partitions", "ln_parallelism", "ln_shuffle_partitions", "fair"]


def regression_sums(df: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """Sufficient statistics of least squares per group: X'X, X'y, y'y, n and feature ranges.

    The design has an intercept followed by ``features``; every entry is an
    algebraic sum, so any group size reduces on the map side.
    """
    xs = [F.lit(1.0), *[F.col(f) for f in features]]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label) * F.col(label)).alias("yy")]
    p = len(xs)
    for i in range(p):
        aggs.append(F.sum(xs[i] * F.col(label)).alias(f"xy_{i}"))
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
    for i, f in enumerate(features, start=1):
        aggs.append(F.min(f).alias(f"min_{i}"))
        aggs.append(F.max(f).alias(f"max_{i}"))
    return df.groupBy(group).agg(*aggs)


def solve_regressions(sums: DataFrame, group: str, terms: Sequence[str]) -> DataFrame:
    """Coefficients and R^2 per group from ``regression_sums``.

    A feature constant within its group gets a null coefficient and is left
    out; if the remaining design is still rank-deficient every coefficient
    of the group is null.  Each group is one row, so the Pandas function
    solves a small p x p system per group.
    """
    p = len(terms)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            n = int(r["n"])
            xx = np.empty((p, p))
            for i in range(p):
                for j in range(i, p):
                    xx[i, j] = xx[j, i] = r[f"xx_{i}_{j}"]
            xy = np.array([r[f"xy_{i}"] for i in range(p)], dtype="float64")
            keep = [0] + [i for i in range(1, p) if r[f"min_{i}"] != r[f"max_{i}"]]
            coef = [None] * p
            r2 = None
            sub = xx[np.ix_(keep, keep)]
            if n > 0 and np.linalg.matrix_rank(sub) == len(keep):
                b = np.linalg.solve(sub, xy[keep])
                for idx, value in zip(keep, b):
                    coef[idx] = float(value)
                rss = r["yy"] - 2 * b @ xy[keep] + b @ sub @ b
                tss = r["yy"] - xy[0] * xy[0] / n
                r2 = float(1 - rss / tss) if tss > 0 else None
            for i, term in enumerate(terms):
                rows.append({group: r[group], "term": term, "coefficient": coef[i], "n": n, "r2": r2})
        return pd.DataFrame(rows, columns=[group, "term", "coefficient", "n", "r2"])

    schema = f"{group} string, term string, coefficient double, n bigint, r2 double"
    return sums.groupBy(group).applyInPandas(solve, schema)
