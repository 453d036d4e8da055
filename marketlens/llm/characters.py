"""Vectorised views of a text: letter codes, word bounds and hashes of any slice."""

from __future__ import annotations

import unicodedata

import numpy as np

SPACE = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_TABLES: dict[str, np.ndarray] = {}
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def letter_table(kinds: str = "LM") -> np.ndarray:
    """Code point -> itself if its Unicode category is one of ``kinds``, else a space (first 65,536 code points).

    The default keeps letters and combining marks; with ``N`` numbers stay too.
    """
    if kinds not in _TABLES:
        _TABLES[kinds] = np.array(
            [c if unicodedata.category(chr(c))[0] in kinds else SPACE for c in range(1 << 16)], np.uint32)
    return _TABLES[kinds]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def letters(text: str, kinds: str = "LM") -> np.ndarray:
    """Lower-case code points with every other character turned into a space; astral characters stay."""
    points = code_points(text.lower())
    known = letter_table(kinds).take(points, mode="clip")
    return np.where(points < 1 << 16, known, points) if points.size and points.max() >= 1 << 16 else known


def word_bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs without spaces."""
    inside = np.zeros(points.size + 2, np.int8)
    inside[1:-1] = points != SPACE
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if _POWERS[0].size < size:
        room = max(size, 2 * _POWERS[0].size, 1 << 12)
        for k, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(room, base, np.uint64)
            factors[0] = 1
            _POWERS[k] = np.multiply.accumulate(factors)
    return _POWERS[0], _POWERS[1]


class SliceHashes:
    """Hashes of slices of a text in constant time each, from one running sum (modulo 2**64)."""

    def __init__(self, points: np.ndarray):
        powers, self.inverses = _powers(points.size + 1)
        self.sums = np.zeros(points.size + 1, np.uint64)
        np.cumsum(points * powers[:points.size], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        return hashed ^ (hashed >> np.uint64(32))


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    if not values.size:
        return values, np.zeros(0, np.int64)
    ordered = np.sort(values)
    starts = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))
    return ordered[starts], np.diff(starts, append=values.size)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word (run of letters, marks and numbers) in order, whatever its case."""
    if not text:
        return np.zeros(0, np.uint64)
    points = letters(text, "LMN")
    return SliceHashes(points).of(*word_bounds(points))
