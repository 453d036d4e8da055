"""Stretches of a text in which the same words come again and again, found exactly.

A run is a stretch that repeats with a period and can't be extended. Its words and the same words one period on are a
maximal pair: equal, with different words before and behind them. Such pairs are enumerated over the suffixes of a
text in sorted order: suffixes that share first words form intervals, nested like a tree, and the tree is walked from
the leaves up. Each interval keeps its places by the word to their left, and places from different branches and with
different words on the left make a pair. A pair whose two sides touch or overlap is a run; no extension is needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 18
RUNS = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """All texts' words as numbers in a row, with a number of its own before and behind.

    No two texts share a number, so nothing repeats across them.
    """
    rows, free = [np.zeros(1, np.int64)], 1
    for words in texts:
        known = {word: free + k for k, word in enumerate(set(words))}
        rows.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        free += len(known)
    return np.concatenate([*rows, [free]])


def _regrouped(ranks: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ranks`` with the groups of ``places`` split by ``keys`` (which order them within each group), and what is still shared."""
    order = np.argsort(keys)
    places, keys = places[order], keys[order]
    old = ranks[places]
    at = np.arange(places.size)
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])
    new_group = np.concatenate([[True], old[1:] != old[:-1]])
    ranks = ranks.copy()
    ranks[places] = old + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
    alone = new_key & np.concatenate([new_key[1:], [True]])
    return ranks, places[~alone]


def repeated_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of what follows them, and how many words each shares with the next; only shares of ``least`` or more.

    Prefixes of doubling length are ranked, each time only where shorter ones are still equal.
    """
    ranks, shared = _regrouped(np.zeros(words.size, np.int64), words, np.arange(words.size))
    levels, span, candidates = [ranks], 1, shared
    while shared.size:
        keys = ranks[shared] * words.size + ranks[shared + span]
        ranks, shared = _regrouped(ranks, keys, shared)
        levels.append(ranks)
        span *= 2
        if span <= least:
            candidates = shared
    order = candidates[np.argsort(ranks[candidates])]
    lengths = np.zeros(max(order.size - 1, 0), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][order[:-1] + lengths] == levels[level][order[1:] + lengths]
        lengths += same.astype(np.int64) << level
    return order, np.where(lengths >= least, lengths, 0)


class Places:
    """The places of an interval in order, all and by the word to their left."""

    __slots__ = ("every", "by_left")

    def __init__(self, place: int, left: int):
        self.every, self.by_left = [place], {left: [place]}

    def near(self, place: int, left: int, reach: int) -> Iterator[int]:
        """Places up to ``reach`` away that have another word on the left."""
        low, high = bisect_left(self.every, place - reach), bisect_right(self.every, place + reach)
        if high - low <= len(self.by_left):
            own = self.by_left.get(left, ())
            for other in self.every[low:high]:
                at = bisect_left(own, other)
                if at == len(own) or own[at] != other:
                    yield other
            return
        for word, places in self.by_left.items():
            if word != left:
                yield from places[bisect_left(places, place - reach):bisect_right(places, place + reach)]

    def take(self, other: Places) -> None:
        _insert(self.every, other.every)
        for left, places in other.by_left.items():
            if left in self.by_left:
                _insert(self.by_left[left], places)
            else:
                self.by_left[left] = places


def _insert(places: list[int], more: list[int]) -> None:
    if len(more) == 1:
        insort(places, more[0])
    else:
        places += more
        places.sort()


def joined(one: Places, other: Places, shared: int, pairs: list[tuple[int, int, int]]) -> Places:
    """Both intervals' places; the maximal pairs between them that touch or overlap are added to ``pairs``."""
    if len(one.every) < len(other.every):
        one, other = other, one
    for left, places in other.by_left.items():
        if len(one.by_left) > 1 or left not in one.by_left:
            for place in places:
                pairs += [(min(place, mate), abs(place - mate), shared) for mate in one.near(place, left, shared)]
    one.take(other)
    return one


def touching_pairs(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start, distance, length) of maximal pairs that are at least ``least`` long and no longer than their distance apart."""
    order, lengths = repeated_suffixes(words, least)
    pairs: list[tuple[int, int, int]] = []
    above: list[tuple[int, Places]] = []  # open intervals and how many words their places share
    for place, left, shared in zip(order.tolist(), words[order - 1].tolist(), [*lengths.tolist(), 0]):
        if not (above or shared):
            continue
        current = Places(place, left)
        while above and above[-1][0] >= shared:
            length, places = above.pop()
            current = joined(places, current, length, pairs)
        if shared:
            above.append((shared, current))
    return pairs


def find_runs(texts: list[list[bytes]], min_length: int = 12) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as words, by start and period.

    A run has at least ``min_length`` words and two periods; its period is the smallest one.
    """
    found: list[list] = [[] for _ in texts]
    if not texts:
        return found
    periods: dict[tuple[int, int], int] = {}
    for start, distance, length in touching_pairs(numbered(texts), -(-min_length // 2)):
        if distance + length >= min_length:
            run = start, distance + length
            periods[run] = min(periods.get(run, distance), distance)
    firsts = np.cumsum([1, *map(len, texts)])
    for (start, length), period in sorted(periods.items(), key=lambda r: (r[0][0], r[1])):
        text = int(np.searchsorted(firsts, start, side="right")) - 1
        found[text].append((start - int(firsts[text]), length, period))
    return found


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that lie behind the first period of some run."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [word for word, inside in zip(words, np.cumsum(edges).tolist()) if not inside]
    return b" ".join(words).decode()


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """``runs`` and ``collapsed`` of each whole text, as a struct; no run and an empty text for null and empty ones.

    Words are what stands between ASCII white space. ``collapsed`` keeps the first period of every run.
    """
    def described(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
        for words, runs in zip(texts, find_runs(texts, min_length)):
            yield [dict(zip(("start", "length", "period"), run)) for run in runs], collapsed(words, runs)

    @F.pandas_udf(RUNS)
    def find(column: pd.Series) -> pd.DataFrame:
        rows, held, size = [], [], 0
        for text in column:
            held.append((text or "").encode().split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                rows += described(held)
                held, size = [], 0
        return pd.DataFrame([*rows, *described(held)], columns=["runs", "collapsed"])

    return find(text)


def run_summary(documents: DataFrame) -> DataFrame:
    """How many runs each document has, the longest of them, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period; documents without a run have nulls. Repeated
    rows are described each; an empty table gives no rows.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    described = found.select("doc_id", "runs", "collapsed", longest.alias("longest"), F.array_join(lines, "").alias("lines"))
    length = -F.col("longest.less")
    return described.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
