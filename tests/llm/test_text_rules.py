"""Quality rules against plain counts, licence digests, and the two learned scores on made-up texts."""

from __future__ import annotations

import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from sweeplab.llm import licences, pairwise_quality, quality_rules, toxicity

TEXTS = ["", None, "a b c a b c", "a b a b a b", "x\nx\n\n y\nx", "# | $ one", " lead\ttrail \x0b", "Ä ß 日本 語",
         "the cat and the dog " * 30, " ".join(f"w{i}" for i in range(80)), "z " * 3000, "\n\n"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_counts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")
    rows = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(TEXTS):
        n_words, *others, repeated = plain_measures(text)
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            n_words, *others, repeated), text
        assert r["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r["base_failed"] and r["kept"])


def test_licences_match_whatever_the_spelling(spark):
    mit = licences.MIT.upper().replace("\n", "  \n").replace(",", " ;")
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2001 Some One\n" + mit), (2, "prose\nReleased under the mit licence!\nmore"),
        (3, "The rights of man are not a license."), (4, None), (5, "..."), (5, "all rights reserved")],
        "doc_id long, text string")
    rows = {(r["doc_id"], r["licence"]): r["notices"] for r in licences.scan_licences(docs).collect()}
    assert rows[1, "MIT"] == [] and rows[2, None] == ["MIT"] and rows[3, None] == [] and rows[4, None] == []
    assert rows[5, "proprietary"] == ["proprietary"]


def test_rows_without_an_id_keep_their_notices(spark):
    text = "prose\nReleased under the MIT License.\nmore"
    docs = spark.createDataFrame([(None, text, "x"), (1, text, "x"), (1, text, "x"), (2, "", "x")],
                                 "doc_id long, text string, notices string")
    found = licences.scan_licences(docs).collect()
    assert sorted(str((r["doc_id"], r["notices"])) for r in found) == ["(1, ['MIT'])", "(1, ['MIT'])", "(2, [])", "(None, ['MIT'])"]
    assert licences.scan_licences(docs.limit(0)).collect() == []


def test_mit_is_found_at_every_width_and_below_copyright_lines(spark):
    texts = [textwrap.fill(licences.MIT, width) for width in range(60, 121)] + [f"{line}\n\n{licences.MIT}" for line in (
        "Copyright (c) 2001 Some One", "Copyright 2001-2003, Some One", "© Some One", "Copyright Some One",
        "(c) 2001 Some One")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in licences.scan_licences(docs).collect() if r["licence"] != "MIT"] == []


def test_full_licences_are_found_at_every_width(spark):
    rows = []
    for name, text in licences.FULL_TEXTS.items():
        terms = text.split("END OF TERMS AND CONDITIONS")[0] + "END OF TERMS AND CONDITIONS" * ("END OF TERMS" in text)
        rows.append((name, text))
        if name in licences.TITLES or name == "Apache-2.0":
            rows += [(name, "\n\n".join(textwrap.fill(p, width) for p in terms.split("\n\n"))) for width in range(60, 121)]
    docs = spark.createDataFrame([(i, text, name) for i, (name, text) in enumerate(rows)], "doc_id long, text string, name string")
    found = {r["doc_id"]: r["licence"] for r in licences.scan_licences(docs).collect()}
    assert [(name, i) for i, (name, _) in enumerate(rows) if found[i] != name] == []


def test_any_notice_passed_in_is_found_in_a_line(spark):
    docs = spark.createDataFrame([(1, "prose\nFree for all uses!\nmore")], "doc_id long, text string")
    assert licences.scan_licences(docs, [("own", "Free for all uses.")]).first()["notices"] == ["own"]


def test_grammar_weighs_clauses_not_words():
    grammar, words = toxicity.compose(), toxicity.lexicon({"snork": 4.0})
    total = lambda text: sum(toxicity.clause_scores(text, words, grammar)[1])
    assert total("what a snorkface") == 4.0
    assert total("you snorkface") == 5.0
    assert total("never a snorkface") == 2.0
    assert total("he said snorkface") == 4.0 * 1.25 * 0.6
    assert total("never. a snorkface") == 4.0
    assert total("kill the process") == 0 and total("I will kill you") > 0
    assert total("") == total(None) == 0


def test_order_of_words_counts():
    grammar, words = toxicity.compose(), toxicity.lexicon({"snork": 4.0})
    total = lambda text: sum(toxicity.clause_scores(text, words, grammar)[1])
    assert total("never was a snork") == 2.0 and total("a snork was never") == 4.0
    assert total("I will kill you") == 5.0 and total("you watched the hunters kill a deer") == 0
    assert total("the guard wrote snork") == 2.4 and total("the snork wrote") == 4.0
    assert total("I don't see the snork") == total("I don’t see the snork") == 2.0
    assert total("no es un snork del pueblo") == 2.0 and total("snork del pueblo no es") == 4.0
    assert total("le snork du village est dans les champs") == 4.0  # French "du" is no German "you"
    assert total("du bist der snork und das ist ein jammer") == 5.0


def test_learned_scores_order_unseen_texts(spark):
    # Invented insults and junk.
    draw, rows = np.random.default_rng(2), []
    for i in range(600):
        words = [f"{a}{b}" for a, b in zip(draw.choice(["ba", "ko", "lu", "mi"], 50), draw.choice(["ran", "tel", "sun"], 50))]
        if i % 4 == 0:
            words[i % 40] = "snork" + words[0]
            words[(i + 9) % 40] = "snorks"
        rows.append((i, " ".join(words) + " $$ ##" * 10 * (i % 4 == 1), i % 4 == 0, i % 4 != 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, t boolean, q boolean")
    docs, unseen = table.select("doc_id", "text"), F.col("doc_id") >= 400
    labels = table.select("doc_id", F.col("t").cast("int").alias("toxic"), F.col("q").cast("int").alias("quality"))
    odd = spark.createDataFrame([(1000, None), (None, ""), (1001, "x" * 100_000)], "doc_id long, text string")
    both = docs.union(odd)
    toxic = {r["doc_id"]: r["s"] for r in toxicity.with_toxicity(both, labels, unseen, "s").collect()}
    good = {r["doc_id"]: r["s"] for r in pairwise_quality.with_quality(both, labels, unseen, "s").collect()}
    assert len(toxic) == len(good) == 603
    for i, _, t, q in rows[400:]:
        assert (toxic[i] >= toxicity.THRESHOLD) == t
        assert (good[i] >= pairwise_quality.THRESHOLD) == q
    assert all(0 <= s <= 1 for s in (*toxic.values(), *good.values())) and toxic[1000] < toxicity.THRESHOLD


def test_without_labels_every_text_still_has_a_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r["s"] for r in toxicity.with_toxicity(docs, labels, F.lit(False), "s").collect()} == {0.5}
    assert all(r["s"] >= pairwise_quality.THRESHOLD
               for r in pairwise_quality.with_quality(docs, labels, F.lit(False), "s").collect())


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts. Only the 40 that a hash order of all ids puts last are bad.
    order = [r["id"] for r in spark.range(20_500).orderBy(F.xxhash64("id"), "id").collect()]
    bad = set(order[-40:])
    rows = [(i, f"ba{i % 7} ko lu{i % 5} mi" + " $$ ##" * 5 * (i in bad), int(i not in bad)) for i in order]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = pairwise_quality.with_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"), F.lit(False), "s")
    assert {r["doc_id"] for r in scored.where(F.col("s") < pairwise_quality.THRESHOLD).collect()} == bad


def test_blocks_hold_every_document_and_both_classes(spark):
    # Made-up measures: 3 good documents among 1,000.
    seen = spark.range(1000).selectExpr("id doc_id", "array(float(id)) x", "id < 3 good")
    held = [(np.frombuffer(r["good"], bool), np.frombuffer(r["x"], np.float32))
            for r in pairwise_quality.in_blocks(seen, 3, 997, block_rows=100).collect()]
    assert len(held) == 10 and all(good.sum() == 3 for good, _ in held)
    assert sorted(x for good, xs in held for x in xs[~good]) == list(range(3, 1000))
