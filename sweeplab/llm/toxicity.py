"""Toxicity by a weighted finite-state grammar that scores clauses.

Small transducers read the words of a clause in order: threats and their
target, whom the clause is aimed at, negation and reported speech.  Composed,
they are one machine whose state weighs each insult where it stands: less
after a negation or a report, and the clause counts more when it is aimed at
someone.  A threat counts only once its target follows.  Insults are word
beginnings with weights learned from labelled documents, so inflected and
compound forms match too, in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.labelled import one_of_each_copy, training_sample
from sweeplab.llm.logistic import fit_logistic, sigmoid
from sweeplab.session import materialize

# What words do in a clause, by language: a text is read by the list whose common words it has most of.
GRAMMAR_WORDS = {
    "en": {"threat": "kill hurt burn shoot stab destroy strangle beat",
           "target": "you your yourself him her them he she they",
           "negation": "not never no neither nor isn aren wasn weren without cannot",
           "report": "said says say called calls quoted wrote writes claimed claims",
           "common": "the and of to is that it with for was are"},
    "de": {"threat": "töten töte umbringen verletzen erschießen erstechen verbrennen verprügeln",
           "target": "du dich dir dein deine euch ihr ihn ihm sie er",
           "negation": "nicht kein keine keinen nie niemals weder ohne",
           "report": "sagte sagt schrieb schreibt nannte nennt behauptete zitierte",
           "common": "der die das und ist ein eine den mit von zu"},
    "fr": {"threat": "tuer tuerai frapper brûler poignarder détruire blesser",
           "target": "tu toi te vous votre vos ton ta il elle ils elles lui",
           "negation": "pas ne jamais ni sans aucun aucune",
           "report": "dit disait écrit écrivait appelé cité affirmé",
           "common": "le les des et est une du dans que pour au"},
    "es": {"threat": "matar mataré golpear quemar apuñalar destruir herir",
           "target": "tú tu te ti usted ustedes él ella ellos ellas vosotros",
           "negation": "no nunca jamás tampoco ni sin ningún ninguna",
           "report": "dijo dice escribió escribe llamó citó afirmó",
           "common": "el los las y es una del que en por con"},
}
SYMBOLS = {language: {w: part for part, words in parts.items() if part != "common" for w in words.split()}
           for language, parts in GRAMMAR_WORDS.items()}
COMMON = {language: frozenset(parts["common"].split()) for language, parts in GRAMMAR_WORDS.items()}
WORD_OR_STOP = re.compile(r"[^\W_]+|[.,;:!?\n]")
STEM_LENGTHS = (3, 8)
THREAT_WEIGHT = 4.0
THRESHOLD = 0.7


@dataclass(frozen=True)
class Transducer:
    """``moves``: (state, symbol) to the next state, staying without an entry.

    ``factor`` weighs what is said in a state, ``final`` the whole clause that
    ends in it; both are 1 without an entry.
    """

    start: str | tuple
    moves: dict
    factor: dict
    final: dict


# Order counts: only what follows a negation or a report is negated or reported, and a threat comes before its target.
MACHINES = (
    Transducer("calm", {("calm", "threat"): "threatening", ("threatening", "target"): "threatened"}, {}, {}),
    Transducer("open", {("open", "target"): "aimed"}, {}, {"aimed": 1.25}),
    Transducer("asserted", {("asserted", "negation"): "negated"}, {"negated": 0.5}, {}),
    Transducer("direct", {("direct", "report"): "reported"}, {"reported": 0.6}, {}),
)


def compose(machines=MACHINES) -> Transducer:
    """One machine that walks all of ``machines`` at once; its weights are the products of theirs."""
    states = list(product(*[dict.fromkeys([m.start, *m.moves.values()]) for m in machines]))
    symbols = {symbol for m in machines for _, symbol in m.moves}
    moves = {(at, symbol): tuple(m.moves.get((s, symbol), s) for m, s in zip(machines, at)) for at in states for symbol in symbols}
    weigh = lambda of: {at: float(np.prod([of(m).get(s, 1.0) for m, s in zip(machines, at)])) for at in states}
    return Transducer(tuple(m.start for m in machines), moves, weigh(lambda m: m.factor), weigh(lambda m: m.final))


class Words(dict):
    """Symbol and weight of a word in one language, looked up once and then remembered; None for words without a part."""

    def __init__(self, insults: dict[str, float], symbols: dict[str, str], most: int = 200_000):
        super().__init__()
        self.insults, self.symbols, self.most = insults, symbols, most

    def __missing__(self, word: str):
        found = None
        for n in range(min(len(word), STEM_LENGTHS[1]), STEM_LENGTHS[0] - 1, -1):
            if weight := self.insults.get(word[:n]):
                found = ("insult", weight)
                break
        found = found or (self.symbols.get(word) and (self.symbols[word], 0.0))
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 40:
            self[word] = found
        return found


def lexicon(insults: dict[str, float]) -> dict[str, Words]:
    """The words of every language."""
    return {language: Words(insults, symbols) for language, symbols in SYMBOLS.items()}


def language_of(pieces: list[str]) -> str:
    """The language whose common words a text has most of; the first in a tie."""
    counts = Counter(pieces)
    return max(COMMON, key=lambda language: sum(map(counts.__getitem__, COMMON[language])))


def clause_scores(text: str | None, words: dict[str, Words], grammar: Transducer) -> tuple[int, list[float]]:
    """Number of words, and the score of every clause with an insult or an aimed threat."""
    pieces = WORD_OR_STOP.findall((text or "").lower().replace("n't", " not").replace("n’t", " not"))
    words = words[language_of(pieces)]
    scores, state, said, threatened = [], grammar.start, 0.0, False
    for piece in [*pieces, "."]:
        if piece in ".,;:!?\n":
            if said:
                scores.append(grammar.final[state] * said)
            if state is not grammar.start or said:
                state, said, threatened = grammar.start, 0.0, False
        elif part := words[piece]:
            symbol, weight = part
            if symbol == "insult":
                said += grammar.factor[state] * weight
            else:
                state = grammar.moves[state, symbol]
                if "threatened" in state and not threatened:
                    said, threatened = said + grammar.factor[state] * THREAT_WEIGHT, True
    return len(pieces), scores


def document_features(n_words: int, scores: list[float]) -> list[float]:
    """Inputs of the final logistic: matched clauses' scores in all, per word, and the highest one."""
    total = sum(scores)
    return [1.0, np.log1p(total), np.log1p(100 * total / (n_words + 20)), np.log1p(max(scores, default=0.0))]


def learn_insults(texts: DataFrame, least_docs: int = 5, least_log_odds: float = 2.0) -> list[dict[str, float]]:
    """Word beginnings that mark toxic texts, with their log odds.

    Returns three such tables: learned without the texts of fold 0, without
    those of fold 1, and from all.  What can be learned is bounded by the
    bounded sample of texts.
    """
    counts = {(r["label"], r["fold"]): r["count"] for r in texts.groupBy("label", "fold").count().collect()}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    shortest, longest = STEM_LENGTHS
    long_words = F.filter(words, lambda w: F.length(w) >= shortest)
    stems = F.transform(long_words, lambda w: F.transform(
        F.sequence(F.lit(shortest), F.least(F.length(w), F.lit(longest))), lambda n: F.substring(w, F.lit(1), n)))
    stem_counts = (texts.select("label", "fold", F.explode(F.array_distinct(F.flatten(stems))).alias("stem"))
                   .groupBy("stem").agg(*[F.count_if((F.col("label") == label) & (F.col("fold") == fold))
                                          .alias(f"n{label}{fold}") for label in (0, 1) for fold in (0, 1)]))

    def weight(toxic, clean, folds, log):
        total = [sum(counts.get((label, fold), 0) for fold in folds) + 1.0 for label in (0, 1)]
        return log((toxic + 0.5) / total[1]) - log((clean + 0.5) / total[0])

    toxic, clean = F.col("n10") + F.col("n11"), F.col("n00") + F.col("n01")
    odds = weight(toxic, clean, (0, 1), F.log)
    rows = stem_counts.where((toxic >= least_docs) & (odds >= least_log_odds)).collect()
    tables = []
    for folds in ((1,), (0,), (0, 1)):
        table = {}
        for r in rows:
            toxic, clean = (sum(r[f"n{label}{fold}"] for fold in folds) for label in (1, 0))
            odds = weight(toxic, clean, folds, np.log)
            if toxic >= least_docs and odds >= least_log_odds:
                table[r["stem"]] = float(odds)
        tables.append(table)
    return tables


def fit_toxicity(docs: DataFrame, labels: DataFrame, unseen, training_rows: int = 20_000):
    """Learn insults and the final logistic, which sees each text through insults learned from others.

    Returns (insults, weights).  ``training_rows`` bounds the sample; with no
    labelled text every document scores one half.
    """
    sample = one_of_each_copy(training_sample(docs, labels, "toxic", unseen, training_rows))
    sample = materialize(sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")))
    *others, insults = learn_insults(sample)
    grammar = compose()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = [lexicon(table) for table in others]
        for b in batches:
            yield pd.DataFrame({"label": b["label"].astype("int32"), "x": [
                document_features(*clause_scores(t, words[fold], grammar)) for t, fold in zip(b["text"], b["fold"])]})

    rows = sample.mapInPandas(features, "label int, x array<double>").collect()
    x = np.array([r["x"] for r in rows], np.float64).reshape(-1, 4)
    return insults, fit_logistic(x, np.array([r["label"] for r in rows], np.float64), ridge=0.1)


def with_toxicity(docs: DataFrame, labels: DataFrame, unseen, out: str = "toxicity",
                  training_rows: int = 20_000) -> DataFrame:
    """``docs`` with ``out``, the probability (0 to 1) that a whole text is toxic.

    ``labels`` has doc_id and toxic (0 or 1); rows where ``unseen`` holds are
    not learned from.  Null and empty texts have no clause and score lowest.
    Repeated rows are scored each; a column named ``out`` is replaced.
    """
    insults, weights = fit_toxicity(docs, labels, unseen, training_rows)
    grammar = compose()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = lexicon(insults)
        for texts in batches:
            x = [document_features(*clause_scores(t, words, grammar)) for t in texts]
            yield pd.Series(sigmoid(np.array(x).reshape(-1, 4) @ weights))

    return docs.withColumn(out, score(F.col("text").cast("string")))
