"""Text quality learned from preference pairs (Bradley-Terry).

A pair says that one document is better than another.  The chance of that is
the logistic of the difference of their scores, so fitting a logistic to
feature differences gives the weights that score any document.  The verdict
threshold is a quantile of the scores.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.labelled import known_labels
from sweeplab.llm.logistic import logistic_terms, newton, sigmoid
from sweeplab.session import materialize

THRESHOLD = 0.3


def measures(text: str | None) -> list[float]:
    """Size, character, word and line ratios of a whole text; all defined for an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    codes = np.frombuffer(raw, np.uint8)
    kinds = np.bincount(codes, minlength=256)
    n = max(1, len(raw))
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    n_words, counts = max(1, len(words)), Counter(words)
    symbols = sum(int(kinds[ord(c)]) for c in "#*$%&|<>{}[]\\^~_=+@/")
    packed = len(zlib.compress(raw, 1))
    return [
        np.log1p(len(words)),
        len(text) / n_words,
        kinds[65:91].sum() / n,
        kinds[48:58].sum() / n,
        symbols / n,
        kinds[ord("|")] / n_words,
        (kinds[ord("!")] + kinds[ord("?")]) / n_words,
        (kinds[ord(".")] + kinds[ord(",")]) / n_words,
        len(counts) / n_words ** 0.9,
        max(counts.values(), default=0) / n_words,
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
        1 - len(set(lines)) / max(1, len(lines)),
        len(lines) / n_words,
        packed / (n + 50),
        sum(w[:1].isupper() for w in words) / n_words,
        kinds[:9].sum() / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def expand(self, rows: np.ndarray) -> np.ndarray:
        """How far each measure lies above and below its usual range, since both sides can be a fault."""
        z = (rows - self.middle) / self.spread
        return np.hstack([np.log1p(np.maximum(0, z)), np.log1p(np.maximum(0, -z))])

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return self.expand(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; documents above the cut score above ``THRESHOLD``."""
        return sigmoid(self.strength(rows) - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)))


def best_quantile(strengths: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray) -> float:
    """The quantile that parts good from bad documents with the fewest errors, each class weighing the same.

    ``strengths`` are distinct and ascend; ``n_good`` and ``n_bad`` count the documents of each.
    """
    below = [np.concatenate(([0.0], np.cumsum(n))) / max(1, n.sum()) for n in (n_bad, n_good)]
    ends = np.concatenate(([strengths[0] - 1], strengths, [strengths[-1] + 1]))
    gain = below[0] - below[1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(np.mean([(ends[i] + ends[i + 1]) / 2 for i in (best[0], best[-1])]))


def value_counts(seen: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(part, value, n_good, n_bad): how many documents have a value in each column that ``values`` makes of measures.

    Values keep 11 significant bits, which bounds the rows however many documents there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = np.clip(values(np.vstack(b["x"]).astype(np.float64)), -6e4, 6e4).astype(np.float16).astype(np.float64)
                good = np.repeat(b["good"].to_numpy(bool), x.shape[1])
                each = pd.DataFrame({"part": np.tile(np.arange(x.shape[1]), len(x)), "value": x.ravel(),
                                     "n_good": good.astype(int), "n_bad": (~good).astype(int)})
                yield each.groupby(["part", "value"], as_index=False).sum()

    counts = seen.mapInPandas(count, "part int, value double, n_good long, n_bad long")
    return counts.groupBy("part", "value").agg(F.sum("n_good").alias("n_good"), F.sum("n_bad").alias("n_bad"))


def in_blocks(seen: DataFrame, n_good: int, n_bad: int, block_rows: int = 5_000, least: int = 50) -> DataFrame:
    """(block, good, x): all documents dealt into blocks in which both classes occur, one row each.

    A document of the rarer class goes into as many blocks as it takes for
    about ``least`` of its class in each.
    """
    rarer, blocks = min(n_good, n_bad), -(-(n_good + n_bad) // block_rows)
    copies = min(blocks, -(-least * blocks // rarer))
    dealt = F.when(F.col("good") == (n_good <= n_bad), copies).otherwise(1)
    block = F.explode(F.transform(F.sequence(F.lit(0), dealt - 1), lambda i: F.pmod(
        F.xxhash64("doc_id", "x") % blocks + i * (blocks // copies), F.lit(blocks)).cast("int")))

    def pack(docs: pd.DataFrame) -> pd.DataFrame:
        x, good = np.vstack(docs["x"]).astype(np.float32), docs["good"].to_numpy(bool)
        order = np.lexsort([good, *x.T])  # rows arrive in any order
        return pd.DataFrame({"block": docs["block"][:1], "good": [good[order].tobytes()], "x": [x[order].tobytes()]})

    return (seen.select(block.alias("block"), "good", "x").groupBy("block")
            .applyInPandas(pack, "block int, good binary, x binary"))


def fit_pairs(blocks: DataFrame, model: QualityModel, pairs_each: int = 20, seed: int = 7) -> np.ndarray:
    """Weights fitted on preference pairs of a good and a bad document of the same block.

    Every document of a block's rarer class meets ``pairs_each`` of the other,
    or more where that leaves some of the other without a pair.  Tasks sum
    their pairs' terms in each step; neither pairs nor documents leave them.
    """
    n_weights = 2 * len(model.middle)

    def terms(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            slope, bend, pairs = np.zeros(n_weights), np.zeros((n_weights, n_weights)), 0
            for number, is_good, measured in (row for b in batches for row in b.itertuples(index=False)):
                good = np.frombuffer(is_good, bool)
                x = model.expand(np.frombuffer(measured, np.float32).reshape(len(good), -1).astype(np.float64))
                sides, draw = [np.flatnonzero(side) for side in (good, ~good)], np.random.default_rng([seed, number])
                fewer, more = sorted(map(len, sides))
                n = max(pairs_each * fewer, more) if fewer else 0
                better, worse = (np.resize(draw.permutation(side), n) for side in sides)
                draw.shuffle(worse)
                for at in range(0, n, 50_000):
                    # Each pair stands for both of its orders.
                    rows = x[better[at:at + 50_000]] - x[worse[at:at + 50_000]]
                    more_slope, more_bend = logistic_terms(rows, np.ones(len(rows)), weights)
                    slope, bend = slope + more_slope, bend + more_bend
                pairs += n
            yield pd.DataFrame({"slope": [slope], "bend": [bend.ravel()], "pairs": [pairs]})

        sums = blocks.mapInPandas(add, "slope array<double>, bend array<double>, pairs long").collect()
        slope, bend = (np.sum([r[name] for r in sums], axis=0) for name in ("slope", "bend"))
        n = max(1, sum(r["pairs"] for r in sums))
        return slope / n, bend.reshape(n_weights, n_weights) / n

    return newton(terms, n_weights, ridge=0.002)


def fit_quality(docs: DataFrame, labels: DataFrame, unseen) -> QualityModel:
    """Fit on all labelled documents; without both classes all weights are 0 and every document passes.

    Texts stay where they are read: only their measures are joined with the labels and stored.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "x": [np.asarray(measures(t), np.float32) for t in b["text"]]})

    source = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    of_texts = source.mapInPandas(measured, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, x array<float>")
    known = known_labels(labels, "quality", unseen).select("doc_id", (F.col("label") != 0).alias("good"))
    seen = materialize(of_texts.join(known, "doc_id"))
    n_good, n_bad = seen.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    n = len(measures(""))
    if not n_good or not n_bad:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(2 * n), -1.0)
    usual = value_counts(seen, lambda x: x).groupBy("part").agg(
        F.percentile("value", F.array(*map(F.lit, (0.1, 0.5, 0.9))), F.col("n_good") + F.col("n_bad")).alias("at"))
    low, middle, high = np.array([r["at"] for r in sorted(usual.collect())]).T
    model = QualityModel(middle, np.maximum((high - low) / 2, 1e-3), np.zeros(2 * n), -1.0)
    model = replace(model, weights=fit_pairs(materialize(in_blocks(seen, n_good, n_bad)), model))
    rows = value_counts(seen, lambda x: model.strength(x)[:, None]).select("value", "n_good", "n_bad").collect()
    return replace(model, cut=best_quantile(*np.array(sorted(rows)).T))


def with_quality(docs: DataFrame, labels: DataFrame, unseen, out: str = "quality") -> DataFrame:
    """``docs`` with ``out``, the quality (0 to 1) of every whole text; ``THRESHOLD`` and above is good.

    ``labels`` has doc_id and quality (0 or 1); rows where ``unseen`` holds
    are not learned from.  Null and empty texts are scored as texts without words.
    """
    model = fit_quality(docs, labels, unseen)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([measures(t) for t in texts]).reshape(len(texts), len(model.middle))))

    return docs.withColumn(out, score(F.col("text").cast("string")))
