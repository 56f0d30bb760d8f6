"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in expression over the whole text, so a scan, one
projection and a filter are the complete plan; no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.text import whole, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "by",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "ein", "eine",
              "le", "la", "les", "de", "des", "et", "du", "un", "une", "que", "pour", "dans", "sur",
              "el", "los", "las", "y", "en", "que", "por", "con", "para", "del", "una")


@dataclass(frozen=True)
class Rule:
    """A document passes while ``measure`` lies within [least, most]; a missing bound is open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 14.0),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "dup_line_share", None, 0.6),
    Rule("capitals", "capital_share", None, 0.6),
)


def with_repeated_words(df: DataFrame, tokens: str, out: str, width: int = 3) -> DataFrame:
    """Add ``out``: words inside windows of ``width`` words that occur twice or more, each word counted once.

    Most texts repeat no window, which the number of distinct window hashes
    shows.  In the others equal windows meet by sorting (hash, position); the
    sorted positions of repeated windows give the number of words they cover.
    """
    starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - (width - 1), F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, width)]))
    placed = F.sort_array(F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    like = lambda x, i: F.coalesce(x["h"] == F.get("__placed", i)["h"], F.lit(False))
    repeated = F.filter("__placed", lambda x, i: like(x, i - 1) | like(x, i + 1))
    step = lambda p, i: F.least(F.lit(width), F.coalesce(F.get("__at", i + 1) - p, F.lit(width)))
    return (df.withColumn("__h", hashes)
            .withColumn("__placed", F.when(F.size(F.array_distinct("__h")) < F.size("__h"), placed))
            .withColumn("__at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
            .withColumn(out, F.coalesce(F.aggregate(F.transform("__at", step), F.lit(0), lambda a, x: a + x),
                                        F.lit(0)).cast("long"))
            .drop("__h", "__placed", "__at"))


def measure(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_stop_words, n_capitals, n_lines.  A null text has no words."""
    lines = F.filter(F.split(whole("text"), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    tokens = docs.select("doc_id", whole("text").alias("text"), words("text").alias("w"), lines.alias("lines"))
    stop = F.filter("w", lambda w: w.isin(*STOP_WORDS, *[x.capitalize() for x in STOP_WORDS]))
    return with_repeated_words(tokens, "w", "n_repeat_words").select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size(stop).cast("long").alias("n_stop_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"))


def ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"mean_word_length": F.col("word_chars") / n, "symbols_per_word": F.col("n_symbols") / n,
            "stop_word_share": F.col("n_stop_words") / n,
            "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))}


def failed_rules(rules=RULES) -> Column:
    """Names of the broken rules, from the columns of ``measure``."""
    value, broken = ratios(), []
    for r in rules:
        low = value[r.measure] < r.least if r.least is not None else F.lit(False)
        high = value[r.measure] > r.most if r.most is not None else F.lit(False)
        broken.append(F.when(low | high, F.lit(r.name)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, rules=RULES, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words repeated in three-word
    windows.  ``kept``: neither that nor any broken rule; ``failed`` names
    the broken rules.  Null and empty texts fail for want of words.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measure(docs).withColumn("base_failed", base).withColumn("failed", failed_rules(rules))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))
