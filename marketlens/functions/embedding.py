"""Hashed bag-of-words text vectors, comparable between document chunks and questions.

Words are runs of letters, digits and underscores of the lower-cased text; each word adds 1 to bucket
``md5(word) mod 768`` and the vector is scaled to unit length. Text without words gets the zero vector.
Document and query modes use the same map, so a question and a chunk sharing words point the same way.

An encoder is any function of (text column, mode) that gives a vector column; jobs that embed texts accept one
in place of ``hashed_words``. ``model_encoder`` makes one from a function that loads a model and one that applies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import col_of

DIM = 768
WORD = "[\\p{L}\\p{N}_]+"

Encoder = Callable[[str | Column, str], Column]


def _bucket(word: Column) -> Column:
    """md5(word) mod 768, from the digest's first 15, next 15 and last 2 hex digits.

    16^2 mod 768 is 256, and so is every higher power, so the first two parts count 256 times their sum, of which only the
    remainder by 3 matters.
    """
    digest = F.md5(word)
    first, second, last = (F.conv(F.substring(digest, start, n), 16, 10).cast("bigint") for start, n in ((1, 15), (16, 15), (31, 2)))
    return (first + second) % (DIM // 256) * 256 + last


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _unit_counts(buckets: Column) -> Column:
    """Sorted bucket numbers as a unit vector of how often each occurs, zeros in between."""
    def vector(b: Column, distinct: Column) -> Column:
        def count(i: Column) -> Column:
            end = F.when(i + 1 < F.size(distinct), F.array_position(b, F.get(distinct, i + 1)))
            return F.coalesce(end, F.size(b) + 1) - F.array_position(b, F.get(distinct, i))

        def filled(counts: Column, norm: Column) -> Column:
            def up_to(bucket: Column, i: Column) -> Column:
                gap = bucket - F.coalesce(F.get(distinct, i - 1), F.lit(-1)) - 1
                return F.concat(_zeros(gap), F.array((F.get(counts, i) / norm).cast("float")))

            return F.concat(F.flatten(F.transform(distinct, up_to)), _zeros(DIM - 1 - F.array_max(distinct)))

        def scaled(counts: Column) -> Column:
            norm = F.sqrt(F.aggregate(counts, F.lit(0.0), lambda total, n: total + n * n))
            return _bound(norm, lambda length: filled(counts, length))

        counts = F.transform(distinct, lambda _, i: count(i).cast("double"))
        return _bound(counts, scaled)

    filled = _bound(buckets, lambda b: _bound(F.array_distinct(b), lambda distinct: vector(b, distinct)))
    return F.coalesce(filled, _zeros(F.lit(DIM)))


def _zeros(n: Column) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), n.cast("int"))


def hashed_words(text: str | Column, mode: str = "document") -> Column:
    """768-dimensional unit vector of a text column (``mode`` is 'document' or 'query'), in built-in expressions."""
    if mode not in ("document", "query"):
        raise ValueError("mode must be 'document' or 'query'")
    words = F.regexp_extract_all(F.lower(F.coalesce(col_of(text), F.lit(""))), F.lit(WORD), F.lit(0))
    # Sorted, equal buckets stand together: a bucket's count is the distance between its ends.
    buckets = F.sort_array(F.transform(words, _bucket))
    return _unit_counts(buckets)


_LOADED: dict[str, Any] = {}  # the model in use in this Python worker, by its encoder's key


def _loaded(key: str, load: Callable[[], Any]) -> Any:
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = load()
    return _LOADED[key]


def model_encoder(load: Callable[[], Any], encode: Callable[[Any, list[str], str], Any], batch_size: int = 256) -> Encoder:
    """An encoder around a model of the caller's.

    Every Python worker calls ``load`` once, on its first text, and keeps the model for later tasks. ``encode`` gets the
    model, at most ``batch_size`` texts (null ones as empty) and the mode, and returns a vector for each text.
    """
    key = uuid4().hex

    def encoder(text: str | Column, mode: str = "document") -> Column:
        @F.pandas_udf("array<float>")
        def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                texts, found = [t or "" for t in batch], []
                for start in range(0, len(texts), batch_size):
                    found += list(np.asarray(encode(_loaded(key, load), texts[start:start + batch_size], mode), np.float32))
                yield pd.Series(found, dtype=object)

        return vectors(col_of(text))

    return encoder
