"""Split texts into overlapping chunks by the recursive separator rule.

The split of one text is sequential (each chunk depends on the previous one),
so it runs as a small array-returning Python UDF; the chunks
are then exploded back into rows by Spark.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

CHUNK_SIZE = 350
CHUNK_OVERLAP = 75
# Separators tried in order: blank line, line break, space, then single characters.
SEPARATORS = ("\n\n", "\n", " ", "")


def _cuts(text: str, start: int, end: int, separator: str) -> list[int]:
    """Offsets that bound the pieces of ``text[start:end]``: its ends and every occurrence of ``separator``."""
    if not separator:
        return list(range(start, end + 1))
    found = [m.start() for m in re.finditer(re.escape(separator), text[start:end])]
    return sorted({start, end, *(start + k for k in found)})


def _packed(cuts: list[int], size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Spans of at most ``size`` between the given cuts, each as long as it can be.

    A span starts at the first cut that leaves it at most ``overlap`` in common with the one before and
    room for the piece that didn't fit there.
    """
    first = 0
    for k in range(1, len(cuts)):
        if cuts[k] - cuts[first] > size:
            yield cuts[first], cuts[k - 1]
            first = bisect_left(cuts, max(cuts[k - 1] - overlap, cuts[k] - size))
    yield cuts[first], cuts[-1]


def _spans(text: str, start: int, end: int, separators: tuple[str, ...], size: int,
           overlap: int) -> Iterator[tuple[int, int]]:
    """Chunk spans of ``text[start:end]``; pieces too long for a chunk are cut at the later separators."""
    level = next(k for k, s in enumerate(separators) if text.find(s, start, end) >= 0)
    short = [start]  # cuts of the pieces since the last long one
    for left, right in pairwise(_cuts(text, start, end, separators[level])):
        if right - left < size:
            short.append(right)
            continue
        yield from _packed(short, size, overlap)
        if separators[level + 1:]:
            yield from _spans(text, left, right, separators[level + 1:], size, overlap)
        else:
            yield left, right
        short = [right]
    yield from _packed(short, size, overlap)


def split_text(text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[str]:
    """Chunks of at most ``size`` characters that share up to ``overlap``, without outer white space."""
    chunks = (text[left:right].strip() for left, right in _spans(text, 0, len(text), SEPARATORS, size, overlap))
    return [chunk for chunk in chunks if chunk]


# Texts are long: without Arrow, Python holds a hundred of them at a time instead of ten thousand.
split_chunks = F.udf(lambda text: split_text(text) if text is not None else [], ArrayType(StringType()), useArrow=False)


def chunk_texts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per chunk: (keys..., chunk_index from 0, chunk_text)."""
    return texts.select(*keys, F.posexplode(split_chunks(F.col(text))).alias("chunk_index", "chunk_text")) \
        .withColumn("chunk_index", F.col("chunk_index").cast("int"))
