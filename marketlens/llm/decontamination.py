"""Training documents that hold benchmark items, found by BM25 over inverted indexes of the items.

Terms are pairs of neighbouring words, and every passage of every document is a query. Items of similar length share an
index, whose passages are as long as they need, so a short item is looked for in short passages whatever else the
benchmark holds. A term's part of an item's score is divided by the item's score against itself, so 1 means that a
passage has all of an item's terms and one threshold fits all items. Items lie in blocks, and the index keeps each
term's greatest part over all items and in each block. A passage's scores are summed only if bounds on them reach the
threshold: first its rare terms' greatest parts plus the most that common terms can give any item, then the block maxima
of all its terms (the weak-AND rule). Nothing above the threshold is missed. Some stretch of the passage of twice the
item's length must then hold enough of the item's question and enough of its answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.characters import tally, word_hashes
from marketlens.llm.corpus import collected, materialize, read_table

BLOCK = 16  # items in a block
FLAGS = 1 << 18  # hash values that a first look at a passage's terms tells apart
LEAK = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass
class Postings:
    """For each term, entries from ``starts[term]`` to ``starts[term + 1]``: a target and a part of its score."""

    starts: np.ndarray
    targets: np.ndarray
    parts: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, targets: np.ndarray, parts: np.ndarray, size: int) -> Postings:
        order = np.lexsort((targets, terms))
        return cls(np.searchsorted(terms[order], np.arange(size + 1)), targets[order], parts[order])

    def sums(self, queries: np.ndarray, terms: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed parts of each (query, target) met, as ``query * width + target`` in ascending order."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if ends.size else 0) + np.repeat(self.starts[terms] - ends + lengths, lengths)
        pairs, places = np.unique(np.repeat(queries, lengths) * width + self.targets[at], return_inverse=True)
        return pairs, np.bincount(places, self.parts[at], pairs.size)


@dataclass
class Statistics:
    """What scores depend on besides an item itself: figures over the whole benchmark."""

    items: int
    mean_length: float
    terms: np.ndarray  # in ascending order
    frequency: np.ndarray  # how many items have each term

    @classmethod
    def over(cls, texts: list[np.ndarray]) -> Statistics:
        """Of items given by their terms."""
        found = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
        return cls(len(texts), float(np.mean([t.size for t in texts])), *found)


def stride_of(size: int) -> int:
    """The least power of two, from 16 on, that an item of ``size`` terms fits into."""
    return max(16, 1 << (size - 1).bit_length())


class ItemIndex:
    """Inverted index of items given as (id, question, answer), none with more terms than ``stride``."""

    def __init__(self, items: list[tuple], threshold: float, stride: int, whole: Statistics, k1: float = 1.2, b: float = 0.75):
        self.ids, self.threshold, self.stride = [i for i, _, _ in items], threshold, stride
        halves = [(word_hashes(q), word_hashes(a)) for _, q, a in items]
        self.lengths = [sum(half.size for half in both) for both in halves]
        self.words = [tuple(np.unique(half) for half in both) for both in halves]
        texts = [word_pairs(np.concatenate(both)) for both in halves]
        lengths = np.array([t.size for t in texts])
        self.vocabulary, places = np.unique(np.concatenate(texts), return_inverse=True)
        size, self.cells = self.vocabulary.size, len(items) // BLOCK + 1
        keys, often = np.unique(np.repeat(np.arange(len(items)), lengths) * size + places, return_counts=True)
        targets, terms = np.divmod(keys, size)
        frequency = whole.frequency[np.searchsorted(whole.terms, self.vocabulary)]
        rarity = np.log1p((whole.items - frequency + 0.5) / (frequency + 0.5))
        room = k1 * (1 - b + b * lengths / whole.mean_length)
        parts = rarity[terms] * often * (k1 + 1) / (often + room[targets])
        parts /= np.bincount(targets, parts, len(items))[targets]
        self.items = Postings.build(terms, targets, parts, size)
        self.most = np.zeros(size)
        np.maximum.at(self.most, terms, parts)
        keys, places = np.unique(terms * self.cells + targets // BLOCK, return_inverse=True)
        tops = np.zeros(keys.size)
        np.maximum.at(tops, places, parts)
        self.blocks = Postings.build(*np.divmod(keys, self.cells), tops, size)
        self._set_common_terms(frequency, terms, targets, parts)

    def _set_common_terms(self, frequency, terms, targets, parts) -> None:
        """Call the most frequent terms common, as long as no item gets half the threshold from them together.

        Whatever common terms a passage has, an item then needs the other half from rare ones.
        """
        ranks = np.empty_like(frequency)
        ranks[np.argsort(-frequency, kind="stable")] = np.arange(frequency.size)
        order = np.lexsort((ranks[terms], targets))
        sums = np.cumsum(parts[order])
        owners = targets[order]
        before = np.concatenate(([0.0], sums))[np.searchsorted(owners, owners)]
        over = ranks[terms[order]][sums - before >= self.threshold / 2]
        self.rare = ranks >= (over.min() if over.size else frequency.size)
        common = ~self.rare[terms]
        self.common_most = float(np.bincount(targets[common], parts[common], 1).max())
        self.rare_flags = np.zeros(FLAGS, bool)
        self.rare_flags[self.vocabulary[self.rare] & np.uint64(FLAGS - 1)] = True

    def terms_of(self, pairs: np.ndarray) -> np.ndarray:
        """Places of word pairs in the vocabulary, -1 for others."""
        places = np.minimum(np.searchsorted(self.vocabulary, pairs), self.vocabulary.size - 1)
        return np.where(self.vocabulary[places] == pairs, places, -1)

    def queries(self, places: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (passage, term) of terms at the given places of a text; each place lies in two passages."""
        first = places // self.stride
        keys = np.concatenate([first, np.maximum(first - 1, 0)]) * self.most.size + np.concatenate([terms, terms])
        return np.divmod(tally(keys)[0], self.most.size)

    def retrieve(self, pairs: np.ndarray) -> list[tuple[int, int, float]]:
        """(passage, item, score) of every score that reaches the threshold.

        Passages are two strides long and start a stride apart; an item is no longer than a stride, so a
        copy of it lies whole in some passage.
        """
        places = np.flatnonzero(self.rare_flags[pairs & np.uint64(FLAGS - 1)])
        terms = self.terms_of(pairs[places])
        known = terms >= 0
        known[known] = self.rare[terms[known]]
        if not known.any():
            return []
        passages, rare = self.queries(places[known], terms[known])
        bounds = np.bincount(passages, self.most[rare]) + self.common_most
        likely = np.append(bounds >= self.threshold, False)
        if not likely.any():
            return []
        terms = self.terms_of(pairs)
        places = np.flatnonzero(terms >= 0)
        passages, terms = self.queries(places, terms[places])
        kept = likely[np.minimum(passages, likely.size - 1)]
        found, bounds = self.blocks.sums(passages[kept], terms[kept], self.cells)
        likely = np.isin(passages, found[bounds >= self.threshold] // self.cells)
        found, scores = self.items.sums(passages[likely], terms[likely], len(self.ids))
        return [(*map(int, divmod(found[k], len(self.ids))), float(scores[k]))
                for k in np.flatnonzero(scores >= self.threshold - 1e-9)]

    def leaks(self, words: np.ndarray, pairs: np.ndarray, overlap: float) -> list[tuple]:
        """Items held by a text: id, best score, and the shares of the question's and the answer's words found."""
        best: dict[int, tuple] = {}
        for passage, item, score in self.retrieve(pairs):
            start = passage * self.stride
            shares = self.shares(item, words[start:start + 2 * self.stride + 1])
            if min(shares) >= overlap:
                best[item] = max(best.get(item, (0.0,)), (min(score, 1.0), *shares))
        return [(self.ids[item], *found) for item, found in sorted(best.items())]

    def shares(self, item: int, passage: np.ndarray) -> tuple[float, ...]:
        """The shares of the question's and the answer's words in the stretch of twice the item's length that has most."""
        length = self.lengths[item]
        stretches = [passage[k:k + 2 * length] for k in range(0, max(passage.size - length, 1), length)]
        return max((tuple(float(np.isin(half, there).mean()) if half.size else 1.0 for half in self.words[item])
                    for there in stretches), key=min)


def item_indexes(items: list[tuple], threshold: float, whole: Statistics) -> list[ItemIndex]:
    """An index for each length of passages that ``items`` (id, question, answer) need."""
    by_stride: dict[int, list[tuple]] = {}
    for item in items:
        by_stride.setdefault(stride_of(terms_in(*item[1:]).size), []).append(item)
    return [ItemIndex(group, threshold, stride, whole) for stride, group in sorted(by_stride.items())]


def held_items(indexes: list[ItemIndex], text: str | None, overlap: float) -> list[tuple]:
    """What all ``indexes`` find in a text."""
    words = word_hashes(text)
    pairs = word_pairs(words)
    return [leak for index in indexes for leak in index.leaks(words, pairs, overlap)] if words.size else []


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; of the word alone where there is only one."""
    return words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] if words.size > 1 else words


def with_answers(items: DataFrame) -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of items that have only a ``text``: its first and last half of words."""
    words = F.split(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")), " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    return items.select("item_id", F.array_join(F.slice(words, F.lit(1), half), " ").alias("question"),
                        F.array_join(F.slice(words, half + 1, F.size(words)), " ").alias("answer"))


def terms_in(question: str | None, answer: str | None) -> np.ndarray:
    """All terms of an item as an index sees them; none without a word in the question."""
    words = word_hashes(question)
    return word_pairs(np.concatenate([words, word_hashes(answer)])) if words.size else words


def item_terms(questions: pd.Series, answers: pd.Series) -> pd.Series:
    found = [terms_in(*both).view(np.int64) for both in zip(questions, answers)]
    return pd.Series([terms if terms.size else None for terms in found], dtype=object)


def indexes(items: DataFrame, threshold: float, max_items: int) -> Iterator[list[ItemIndex]]:
    """Indexes over all items (``item_id``, ``question``, ``answer``), for about ``max_items`` at most at a time."""
    def rows_of(part: DataFrame) -> list[tuple]:
        rows = part.select("item_id", "question", "answer").collect()
        return [tuple(r) for r in rows if word_hashes(r["question"]).size]

    parts = -(-items.count() // max_items)
    if parts <= 1:
        if rows := rows_of(items):
            yield item_indexes(rows, threshold, Statistics.over([terms_in(*row[1:]) for row in rows]))
        return
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    known = materialize(items.select("item_id", "question", "answer", part.alias("part"), F.pandas_udf(item_terms, "array<long>")(
        "question", "answer").alias("terms")).where("terms is not null"), "benchmark-items")
    often = materialize(known.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").count(),
                        "benchmark-terms")
    whole = known.agg(F.count("*"), F.avg(F.size("terms"))).first()
    for k in range(parts):
        own = known.where(F.col("part") == k)
        if rows := rows_of(own):
            counts = collected(often.join(own.select(F.explode("terms").alias("term")), "term", "left_semi"))
            terms = counts["term"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(terms)
            yield item_indexes(rows, threshold, Statistics(*whole, terms[order], counts["count"].to_numpy(np.int64)[order]))


def leaked_items(text: Column, items: DataFrame, threshold: float = 0.6, overlap: float = 0.7,
                 max_items: int = 20_000) -> Column:
    """An array of the benchmark items that each text holds; empty for clean, null and empty texts.

    ``max_items`` bounds what a process holds at once: a larger benchmark is indexed, sent and searched part by
    part, with the same scores. Items without a word can't be held, and one of a single word only by a text of
    that word alone; repeated items are reported as often as they occur.
    """
    context = SparkSession.active().sparkContext
    parts = [context.broadcast(index) for index in indexes(items, threshold, max_items)]

    def search(texts: pd.Series) -> pd.Series:
        found = [[] for _ in texts]
        for part in parts:
            index = part.value
            for leaks, t in zip(found, texts):
                leaks += held_items(index, t, overlap)
            if len(parts) > 1 and part._path:
                del index, part._value  # read again for the next texts
        return pd.Series(found, dtype=object)

    return F.pandas_udf(search, LEAK)(text) if parts else F.array().cast(LEAK)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item that the document holds."""
    found = leaked_items(F.col("text"), with_answers(read_table(spark, root, "benchmark")))
    return read_table(spark, root, "documents").select("doc_id", F.explode(found).alias("leak")).select(
        "doc_id", "leak.*")
