"""Perplexity from an interpolated modified Kneser-Ney model of three words, counted over the whole corpus.

Documents are packed into blocks with dictionaries.  A block asks for each of
its distinct word pairs once; the pairs are dealt by hash to shards, and each
shard adds up the counts of all blocks in one sorted array of hashes, which
its worker maps from a file while it answers.  Triples come next.  One that
holds a pair that no other block has can't occur elsewhere either, so only
triples of shared pairs are asked for.  What the lower orders need (how many
words follow a pair or a word, how many precede it) is summed the same way,
so no task, and not the driver, ever holds the whole model.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.blocks import bucketed, doc_ids, from_appearing, from_planes, n_buckets, packed, planes, small_batches
from sweeplab.llm.text import lower_words
from sweeplab.session import materialize

END = b"\n"
BLOCK_TOKENS = 500_000
REQUESTS = "shard int, block long, keys binary, counts array<binary>, notes array<double>"
REPLIES = ("shard int, block long, sums array<binary>, owned binary, shared binary, names binary, facts array<double>, "
           "notes array<double>")
# What blocks use of a reply besides the sums.
TOLD = {"pairs": ("owned", "shared", "names"), "triples": ("owned",), "facts": (), "words": ()}
SCORES = ("doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def tokens(text: str | None) -> list[bytes]:
    """The words, A-Z in lower case, and one end mark."""
    return [*lower_words(text), END]


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two."""
    with np.errstate(over="ignore"):
        h = first * np.uint64(0x9E3779B97F4A7C15) + second
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


class Block:
    """A block's tokens, and its distinct pairs and triples in order of appearance.

    Two end marks stand before the first word of a document.  As they are no
    pair of the texts, this context has the number after the last pair's.
    ``own_pairs`` and ``own_triples`` tell how often the block's training texts have each.
    """

    def __init__(self, row, bits: int):
        self.row = row
        self.hashes = np.frombuffer(row.hashes, np.uint64)
        self.sizes = from_planes(row.sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.triples, token = from_appearing(row.triples, int(self.sizes.sum()))
        self.ending, triple = from_appearing(row.pairs, len(token))
        self.second, _ = from_appearing(row.words, len(triple))
        pairs = self.ending[self.triples]
        self.codes = self.second[pairs]
        # The last document's end mark also stands before the first word of the block.
        self.first = self.codes[token[triple] - 1]
        context = np.roll(pairs, 1)
        context[self.starts] = len(triple)
        self.context = context[token]
        learn = np.unpackbits(np.frombuffer(row.learn, np.uint8), count=row.n_docs).astype(bool)
        self.train_docs = int(learn.sum())
        self.learn = np.repeat(learn, self.sizes)
        self.own_triples = np.bincount(self.triples[self.learn], minlength=len(token))
        self.own_pairs = np.bincount(self.ending, self.own_triples, len(triple)).astype(np.int64)
        self.unused = np.uint64(64 - bits)
        self.pair_hashes = mixed(self.hashes[self.first], self.hashes[self.second])

    def pair_keys(self, of=slice(None)) -> np.ndarray:
        """Of the hashes only the first ``bits`` count."""
        return self.pair_hashes[of] >> self.unused << self.unused

    def triple_keys(self, of: np.ndarray) -> np.ndarray:
        """For triples that don't open a document."""
        return mixed(self.pair_hashes[self.context[of]], self.hashes[self.second[self.ending[of]]]) >> self.unused << self.unused

    def count(self, codes: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(codes, weights, minlength=len(self.hashes))

    def unsettled(self, shared: np.ndarray) -> np.ndarray:
        """Triples that other blocks may have too, as they have both of its pairs."""
        shared = np.append(shared, False)
        return shared[self.context] & shared[self.ending]

    def triple_sums(self, pair_sums, pair_owned, shared, asked=None) -> tuple[np.ndarray, np.ndarray]:
        """Each triple's count in all training texts, and whether this block is the one that counts it.

        Without the replies to what was ``asked``, unsettled triples have the block's own counts.
        """
        sums, owned = self.own_triples.copy(), self.own_triples > 0
        opening = self.context == len(self.own_pairs)
        sums[opening], owned[opening] = pair_sums[self.ending[opening]], pair_owned[self.ending[opening]]
        if asked is not None:
            wanted = self.unsettled(shared)
            sums[wanted], owned[wanted] = asked[:2]
        return sums, owned

    def pair_facts(self, sums: np.ndarray, owned: np.ndarray, shared=None, asked=None) -> list[np.ndarray]:
        """For each context: words that follow it once, twice, more often.  For each pair: words that precede it.

        Triples count in the one block that owns them.  ``asked`` has the sums over all blocks for shared pairs.
        """
        size = len(self.own_pairs) + 1
        found = [np.bincount(of[owned & kind], minlength=size) for of, kind in (
            (self.context, sums == 1), (self.context, sums == 2), (self.context, sums > 2), (self.ending, True))]
        if asked is not None:
            shared = np.flatnonzero(shared)
            for mine, total in zip(found, asked):
                mine[shared] = total
        return found


def up_to_four(counts: np.ndarray) -> list[float]:
    """How many of the counts are 1, 2, 3 and 4."""
    return [float((counts == n).sum()) for n in (1, 2, 3, 4)]


def ascending(keys: np.ndarray) -> bytes:
    """Keys in order; their differences compress well."""
    return planes(np.diff(keys, prepend=np.uint64(0)))


def from_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64)


def requests(block: int, keys: np.ndarray, counts: list[np.ndarray], shards: int, notes: list[float]) -> pd.DataFrame:
    """The ``keys`` in order and their counts, cut by hash range.

    ``notes`` are numbers to be summed over all blocks; they go with the first row, which is always sent.
    """
    order = np.argsort(keys)
    keys, counts = keys[order], [c[order].astype(np.uint64) for c in counts]
    edges = [(i << 64) // shards for i in range(1, shards)]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    return pd.DataFrame([(s, block, ascending(keys[a:b]),
                          [planes(c[a:b]) for c in counts], None if s else notes)
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a or not s],
                        columns=["shard", "block", "keys", "counts", "notes"])


def owners(at: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Whether each request owns its key, as exactly one of those that have counted it does."""
    counted, owner, owned = np.flatnonzero(counts), np.full(size, -1), np.zeros(len(at), bool)
    owner[at[counted]] = counted
    owned[owner[owner >= 0]] = True
    return owned


def answer(pieces: pd.DataFrame, told: tuple[str, ...] = ()) -> pd.DataFrame:
    """Sum the counts of all blocks by key and tell each block its keys' sums.

    With them goes what ``told`` lists: a bit for each key that the block owns,
    a bit for each that other blocks ask for too, and names for the latter.
    Names number the shard's shared keys from its first key on.  So they stand
    for the keys in the same shard and in the same order, but lie closer
    together, which makes later requests smaller.  ``facts``, on one row of a
    shard, has for each count how many keys sum to 1, 2, 3, 4 and to more than
    0, and the total.
    """
    asked = [from_ascending(k) for k in pieces["keys"]]
    every = np.concatenate(asked)
    # For many integers np.unique builds a hash table, which takes several times as long as sorting them.
    keys = np.sort(every)
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    width = len(pieces["counts"].iloc[0])
    with tempfile.TemporaryFile() as file:
        # A file of no bytes can't be mapped.
        model = np.memmap(file, np.uint64, "w+", shape=(width + 1, max(len(keys), 1)))[:, :len(keys)]
        model[0] = keys
        at = np.searchsorted(model[0], every)
        for i in range(width):
            counts = np.concatenate([from_planes(c[i], np.uint64) for c in pieces["counts"]])
            model[i + 1] = np.bincount(at, counts, len(keys)).astype(np.uint64)
            if not i and "owned" in told:
                owned = owners(at, counts, len(keys))
        facts = [float(x) for sums in model[1:] for x in (*up_to_four(sums), (sums > 0).sum(), sums.sum())]
        if "shared" in told:
            several = np.bincount(at, minlength=len(keys)) > 1
            shared, names = several[at], keys[:1] + np.cumsum(several, dtype=np.uint64) - np.uint64(1)
        ends = np.cumsum([len(a) for a in asked])
        rows = []
        for n, (start, end) in enumerate(zip([0, *ends], ends)):
            mine = at[start:end]
            rows.append((pieces["shard"].iloc[0], pieces["block"].iloc[n], [planes(np.asarray(of[mine])) for of in model[1:]],
                         planes(np.packbits(owned[start:end])) if "owned" in told else None,
                         planes(np.packbits(shared[start:end])) if "shared" in told else None,
                         ascending(names[mine[shared[start:end]]]) if "names" in told else None,
                         None if n else facts, pieces["notes"].iloc[n]))
        del model
    return pd.DataFrame(rows, columns=["shard", "block", "sums", "owned", "shared", "names", "facts", "notes"])


def in_order(replies: pd.DataFrame, keys: np.ndarray) -> list[np.ndarray]:
    """Sums for all ``keys`` that a block asked for; then, if told, which it owns, which it shares, and their names."""
    replies, order = replies.sort_values("shard"), np.argsort(keys)
    numbers = [[from_planes(s, np.uint64) for s in sums] for sums in zip(*replies["sums"])]
    bits = [[np.unpackbits(from_planes(b, np.uint8), count=len(n)) for b, n in zip(replies[kind], numbers[0])]
            for kind in ("owned", "shared") if replies[kind].notna().all()]
    found = [np.empty(len(keys), kind) for kind in (*[np.int64] * len(numbers), *[bool] * len(bits))]
    for one, parts in zip(found, numbers + bits):
        one[order] = np.concatenate(parts)
    if "names" in replies and replies["names"].notna().all():
        names = np.zeros(len(keys), np.uint64)
        names[order[found[-1][order]]] = np.concatenate([from_ascending(n) for n in replies["names"]])
        found.append(names)
    return found


def word_counts(block: Block, precede: np.ndarray, owned: np.ndarray) -> list[np.ndarray]:
    """For each dictionary entry: training tokens; kinds of pairs before its followers, in all; words that follow
    it in one such kind, in two, in more; words that it follows.  Pairs count in the one block that owns them."""
    after = [block.count(block.first[owned & kind]) for kind in (precede == 1, precede == 2, precede > 2)]
    return [block.count(block.codes[block.learn]), block.count(block.first[owned], precede[owned]), *after,
            block.count(block.second[owned])]


def discounts(once: float, twice: float, thrice: float, four: float) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more; fixed values where a corpus is too small."""
    if not (once and twice and thrice):
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = once / (once + 2 * twice)
    found = [0.0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


def word_chances(precede: np.ndarray, facts: list[float]) -> np.ndarray:
    """Lowest order: by how many words each word follows, with a share for unknown words."""
    low, types, total = discounts(*facts[30:34]), facts[4], facts[35]
    if not total:
        return np.full(len(precede), 1 / (types + 1))
    kinds = np.array([facts[30], facts[31], facts[34] - facts[30] - facts[31]])
    return (precede - low[np.minimum(precede, 3)] + kinds @ low[1:] / (types + 1)) / total


def interpolated(counts, cut, followers, totals, context, lower) -> np.ndarray:
    """Discounted counts over their context's total, what was taken dealt by the lower order's chances."""
    left = sum(n * c for n, c in zip(followers, cut[1:]))[context]
    total = totals[context]
    return np.where(total > 0, (counts - cut[np.minimum(counts, 3)] + left * lower) / np.maximum(total, 1), lower)


def summed(replies: DataFrame, column: str) -> list[float]:
    width = len(replies.where(F.col(column).isNotNull()).select(column).head()[0])
    return [x or 0.0 for x in replies.agg(*[F.sum(F.get(column, F.lit(i))) for i in range(width)]).head()]


def score_documents(docs: DataFrame, learn, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text), learning from the rows where ``learn`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in training texts),
    train_tokens, base_score (add-one word model) and score, both log10 of
    the text's probability.  A null text is an empty one: its end mark alone.
    Repeated rows are scored and counted as often as they occur.
    """
    with packed(docs.withColumn("learn", learn), tokens, block_tokens) as blocks:
        n_blocks = blocks.count()
        return score_blocks(blocks, n_blocks, block_tokens) if n_blocks else docs.sparkSession.createDataFrame([], SCORES)


def score_blocks(blocks: DataFrame, n_blocks: int, block_tokens: int) -> DataFrame:
    """Scores of the documents in stored blocks."""
    spark = blocks.sparkSession
    # Few enough keys for a task's memory in each shard, and work for every task.
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_blocks // 4)
    # So long that a gram shares its hash with another one in 2^28 times at most, while 64 bits allow it.
    bits = min(64, 28 + (n_blocks * block_tokens).bit_length())

    def with_replies(work: Callable[..., pd.DataFrame], schema: str, replies: DataFrame, *more: str) -> DataFrame:
        """``work`` on each block and, by name, what it was told; ``more`` are columns that only some work needs."""
        def of(row: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
            b, told = Block(next(row.itertuples(index=False)), bits), dict(iter(told.groupby("about")))
            known = {"pairs": in_order(told["pairs"], b.pair_keys())}
            shared = known["pairs"][2]
            for about, keys in (("triples", lambda: b.triple_keys(b.unsettled(shared))),
                                ("facts", lambda: b.pair_keys(shared)), ("words", lambda: b.hashes)):
                if about in told:
                    known[about] = in_order(told[about], keys())
            return work(b, **known)

        told = replies.select("block", "shard", "sums", "owned", "shared", "about", *more)
        return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInPandas(of, schema)

    def ask_pairs(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                b = Block(row, bits)
                yield requests(row.block, b.pair_keys(), [b.own_pairs], shards, [b.train_docs])

    def ask_triples(b, pairs):
        wanted = b.unsettled(pairs[-1])
        return requests(b.row.block, b.triple_keys(wanted), [b.own_triples[wanted]], shards, [])

    def ask_facts(b, pairs, triples):
        *pairs, names = pairs
        sums, owned = b.triple_sums(*pairs, triples)
        facts, shared = b.pair_facts(sums, owned), np.flatnonzero(pairs[-1])
        return requests(b.row.block, names[shared], [f[shared] for f in facts], shards,
                        [*up_to_four(sums[owned]), *(float(f[-1]) for f in facts[:3])])

    def ask_words(b, pairs, facts):
        precede = b.pair_facts(*b.triple_sums(*pairs), pairs[-1], facts)[3][:-1]
        return requests(b.row.block, b.hashes, word_counts(b, precede, pairs[1]), shards, up_to_four(precede[pairs[1]]))

    with small_batches(spark), bucketed(spark, "replies", "about") as store:
        def answered(asked: DataFrame, about: str) -> DataFrame:
            """All replies so far."""
            replies = asked.groupBy("shard").applyInPandas(lambda pieces: answer(pieces, TOLD[about]), REPLIES)
            replies = replies.withColumn("about", F.lit(about))
            return store(replies.repartition(n_buckets(spark), "block"))

        replies = answered(blocks.mapInPandas(ask_pairs, REQUESTS), "pairs")
        replies = answered(with_replies(ask_triples, REQUESTS, replies), "triples")
        replies = answered(with_replies(ask_facts, REQUESTS, replies, "names"), "facts")
        replies = answered(with_replies(ask_words, REQUESTS, replies.where("about != 'triples'")), "words")
        pairs, facts, words = (replies.where(F.col("about") == about) for about in ("pairs", "facts", "words"))
        word_facts, pair_kinds = summed(words, "facts"), summed(words, "notes")
        train_docs, noted = summed(pairs, "notes")[0], summed(facts, "notes")
        triple_kinds, openings = noted[:4], noted[4:]
        train_tokens, types = word_facts[5], word_facts[4]

        def score(b, pairs, triples, facts, words):
            sums, owned = b.triple_sums(*pairs, triples)
            *followers, precede = b.pair_facts(sums, owned, pairs[-1], facts)
            for kind, n in zip(followers, openings):
                kind[-1] = n
            seen, after, *kinds, follows = words
            lower = interpolated(precede[:-1], discounts(*pair_kinds), kinds, after, b.first,
                                 word_chances(follows, word_facts)[b.second])
            chances = interpolated(sums, discounts(*triple_kinds), followers, np.append(pairs[0], train_docs), b.context,
                                   lower[b.ending])
            of_docs = lambda values: np.add.reduceat(values, b.starts)
            return pd.DataFrame({
                "doc_id": pd.array(doc_ids(b.row), "Int64"), "n_tokens": b.sizes,
                "n_known": of_docs((seen > 0)[b.codes].astype(np.int64)), "train_tokens": int(train_tokens),
                "base_score": of_docs(np.log10((seen + 1) / (train_tokens + types + 1))[b.codes]),
                "score": of_docs(np.log10(chances)[b.triples])})

        return materialize(with_replies(score, SCORES, replies))
