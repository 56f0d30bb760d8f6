"""SentencePiece encoding and decoding with the lattice of pieces in every distinct word.

A text is cut only where no piece can span the cut, so its parts are encoded
by themselves.  Tasks remember the ids of the parts that they have met: the
substrings that are pieces are the edges of a part's lattice.  A model trained by pair
merges stores merge ranks, and its merges are replayed over the edges in the
order of the ranks, which gives the ids that the model itself gives.  A model
with log probabilities takes a best path; of equally good ones the model may
take another.

Texts are not normalised, and the sign U+2581, by which models mean a space,
is encoded as bytes: decoding gives the exact text in any case.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sweeplab.llm.worker import kept_by_worker

# Spaces with what follows them.
WORD = re.compile(r" *[^ ]+| +")
# Words up to this length are merged many at a time.
SHORT = 32
# About so many words are remembered, and so many texts are encoded at a time.
REMEMBERED, TEXTS = 1 << 18, 1024
# What a character that is no piece costs on a best path, below the lowest score.
UNKNOWN = 10.0


@dataclass(frozen=True)
class Pieces:
    """Piece texts with plain spaces, their scores, the id of the piece for byte 0, and whether scores are merge ranks."""

    texts: list[str | None]
    scores: list[float]
    byte_zero: int
    merges: bool

    @staticmethod
    def load(model_file: str) -> Pieces:
        return Pieces.of(sentencepiece.SentencePieceProcessor(model_file=model_file))

    @staticmethod
    def of(model: sentencepiece.SentencePieceProcessor) -> Pieces:
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)) for i in ids]
        scores = [model.get_score(i) for i in ids]
        return Pieces([model.id_to_piece(i).replace("▁", " ") if p else None for i, p in zip(ids, plain)], scores,
                      model.piece_to_id("<0x00>"), all(s <= 0 and s == int(s) for s, p in zip(scores, plain) if p))

    def raw(self) -> list[bytes]:
        """The bytes that each id stands for."""
        return [bytes([i - self.byte_zero]) if 0 <= i - self.byte_zero < 256 else (text or "").encode()
                for i, text in enumerate(self.texts)]


class Encoder:
    """Finds the joined ids (four bytes each) of texts; words that it has met are remembered."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.known = pieces, {}
        self.ids = {text: i for i, text in enumerate(pieces.texts) if text}
        self.longest = max(map(len, self.ids), default=1)
        self.unknown = min((pieces.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN
        # Two characters that are neighbours in no piece are never in one piece.
        self.neighbours = {a + b for text in self.ids for a, b in pairwise(text)}
        self.by_words = not any(a != " " and b == " " for a, b in self.neighbours)
        # Symbols are piece ids, and for characters that are no piece the numbers after them.
        size = len(pieces.texts)
        self.symbols = np.arange(size, size + sys.maxunicode + 1)
        for text, i in self.ids.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        symbol = lambda text: int(self.symbols[ord(text)]) if len(text) == 1 else self.ids.get(text)
        pairs = sorted((left << 32 | right, -pieces.scores[i], i) for text, i in self.ids.items() for n in range(1, len(text))
                       if (left := symbol(text[:n])) is not None and (right := symbol(text[n:])) is not None)
        keys, ranks, joined = zip(*pairs, (1 << 62, np.inf, 0))
        self.keys, self.ranks, self.joined = np.array(keys), np.array(ranks), np.array(joined)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts, which the model reads after one space; none for a null or empty text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.words(" " + text) if text else [] for text in texts]
        new = set().union(*split).difference(self.known)
        short = defaultdict(list)
        for word in new:
            if self.pieces.merges and len(word) <= SHORT:
                short[len(word)].append(word)
            else:
                found = self.merged(word) if self.pieces.merges else self.best_path(word)
                self.known[word] = np.array([i for piece in found for i in self.ids_of(piece)], np.int32).tobytes()
        for size, words in short.items():
            self.merge_all(words, size)
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > SHORT:
                del self.known[word]
        return found

    def words(self, text: str) -> list[str]:
        """Parts of the text that no piece spans."""
        words = WORD.findall(text) if self.by_words else [text]
        if max(map(len, words)) <= SHORT:
            return words
        return [part for word in words for part in ((word,) if len(word) <= SHORT else self.parts(word))]

    def parts(self, word: str) -> list[str]:
        cuts = [0, *(i for i, (a, b) in enumerate(pairwise(word), 1) if a + b not in self.neighbours), len(word)]
        return [word[a:b] for a, b in pairwise(cuts)]

    def ids_of(self, piece: str) -> list[int]:
        """The piece's id, or those of its bytes if it is a character that is no piece."""
        known = self.ids.get(piece)
        return [self.pieces.byte_zero + b for b in piece.encode()] if known is None else [known]

    def edges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge ranks of pairs of symbols (infinite: together they are no piece), and the pieces that they make."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.ranks[at], np.inf), self.joined[at]

    def merge_all(self, words: list[str], size: int) -> None:
        """Remember the ids of many words of ``size`` characters; does what ``merged`` does, one merge a word at a time."""
        row = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].reshape(-1, size)
        which, ranks = np.arange(len(words)), self.edges(row[:, :-1], row[:, 1:])[0]
        while len(which):
            unfinished = np.isfinite(ranks).any(1)
            self.remember(words, which[~unfinished], row[~unfinished])
            which, row, ranks = which[unfinished], row[unfinished], ranks[unfinished]
            if not len(which):
                break
            every, at = np.arange(len(which)), ranks.argmin(1)
            row[every, at] = self.edges(row[every, at], row[every, at + 1])[1]
            # Each word has lost one symbol, so the words still have equal numbers of them.
            size = row.shape[1] - 1
            row = row[np.arange(size + 1) != at[:, None] + 1].reshape(-1, size)
            ranks = ranks[np.arange(size) != at[:, None]].reshape(len(which), size - 1)
            for first, some in ((at - 1, at > 0), (at, at < size - 1)):
                i, j = every[some], first[some]
                ranks[i, j] = self.edges(row[i, j], row[i, j + 1])[0]

    def remember(self, words: list[str], which: np.ndarray, row: np.ndarray) -> None:
        odd = (row >= len(self.pieces.texts)).any(1)
        plain = np.ascontiguousarray(row[~odd], np.int32).view(f"V{4 * row.shape[1]}").ravel().tolist()
        self.known.update(zip([words[i] for i in which[~odd].tolist()], plain))
        for i, symbols in zip(which[odd].tolist(), row[odd].tolist()):
            ids = [x for s in symbols for x in ([s] if s < len(self.pieces.texts) else
                                                self.ids_of(chr(s - len(self.pieces.texts))))]
            self.known[words[i]] = np.array(ids, np.int32).tobytes()

    def merged(self, word: str) -> list[str]:
        """Pieces left when neighbours have been joined by rank, the leftmost first among equals."""
        ends = list(range(1, len(word) + 1))  # of the piece that begins at each place; 0 once it is part of another
        before = list(range(-1, len(word)))  # where the piece to the left begins

        def edge(start: int, middle: int, end: int) -> tuple | None:
            known = self.ids.get(word[start:end]) if end - start <= self.longest else None
            return None if known is None else (-self.pieces.scores[known], start, middle, end)

        waiting = [e for i in range(len(word) - 1) if (e := edge(i, i + 1, i + 2))]
        heapify(waiting)
        while waiting:
            _, start, middle, end = heappop(waiting)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            if end < len(word):
                before[end] = start
                if e := edge(start, end, ends[end]):
                    heappush(waiting, e)
            if start and (e := edge(before[start], start, end)):
                heappush(waiting, e)
        return [word[i:end] for i, end in enumerate(ends) if end]

    def best_path(self, word: str) -> list[str]:
        """Pieces with the highest sum of scores."""
        best = [(0.0, 0)]  # for each end: the sum, and where the last piece begins
        for end in range(1, len(word) + 1):
            edges = [(best[i][0] + self.pieces.scores[self.ids[word[i:end]]], i)
                     for i in range(end - 1, max(0, end - self.longest) - 1, -1) if word[i:end] in self.ids]
            if word[end - 1] not in self.ids:
                edges.append((best[end - 1][0] + self.unknown, end - 1))
            best.append(max(edges, key=lambda e: e[0]))
        found, end = [], len(word)
        while end:
            found.append(word[best[end][1]:end])
            end = best[end][1]
        return found[::-1]


def encoder_of(model: bytes) -> Encoder:
    """The encoder of a serialised model; a worker's tasks share it with the words that it remembers."""
    kept = kept_by_worker()
    if kept.get("piece model") != model:
        kept["encoder"] = Encoder(Pieces.of(sentencepiece.SentencePieceProcessor(model_proto=model)))
        kept["piece model"] = model
    return kept["encoder"]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) of every whole text of ``docs`` (doc_id, text), one row for each of its rows.

    Null and empty texts have no pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file).serialized_model_proto()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for rows in batches:
            for at in range(0, len(rows), TEXTS):
                batch = rows.slice(at, TEXTS)
                ids = encoder.encode(batch.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(of, "doc_id long, ids array<int>"))


def ragged(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The stretches number ``picks`` of ``values``, which lie in it one after another with ``sizes``, joined."""
    starts, long = (np.cumsum(sizes) - sizes)[picks], sizes[picks]
    return values[np.repeat(starts - (np.cumsum(long) - long), long) + np.arange(long.sum())]


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", out: str = "text") -> DataFrame:
    """``encoded`` with ``out``, the exact text of ``ids``; no or null ids are an empty text."""
    raw = Pieces.load(model_file).raw()
    flat, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(r) for r in raw])

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series(["" if r is None else ragged(flat, sizes, np.asarray(r, np.int64)).tobytes()[1:].decode()
                          for r in rows], dtype=object)

    return encoded.withColumn(out, text(ids))
