"""Near-duplicate documents by SimHash, found through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``b`` bits share at least ``8 - b`` bytes at equal positions. To meet at
all, they are posted under pairs of neighbouring bytes: ``b`` bits spoil at most ``b`` of the four pairs, so both stand in
one of the lists for ``4 - b`` pairs. In each list the bytes that two fingerprints share by position are tallied, pairs below
``8 - b`` are dropped and the bits of the rest compared. Lists of one are dropped first; a crowded list is cut by more
bytes of its fingerprints, any ``b`` of the rest, which loses no link and leaves ``8 b`` bits to differ in. Equal
fingerprints are one entry, and only enough links to keep a list's groups connected leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlens.llm.components import connected_components
from marketlens.llm.corpus import materialize, read_table

SEED = 42
CHUNK = 1 << 14  # shingles whose bits are counted at once


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    Letters A-Z are lower-cased and words are split at ASCII white space. A text of fewer words than a
    shingle has one shingle, all its words. A bit is set if more than half of the hashes have it.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for k in range(0, hashes.size, CHUNK):
        bits = np.unpackbits(hashes[k:k + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, words)).astype("int64"), "long")(text)


def _kept(positions: Iterable[int]) -> int:
    return sum(0xFF << 8 * p for p in positions)


def list_masks(max_bits: int) -> tuple[np.ndarray, int, int]:
    """The masks that keep the bytes of each kind of list, how many kinds of short keys there are, and how many longer ones each has.

    Those of short keys come first, then the longer ones of each in turn.
    """
    pairs = list(combinations(range(4), max(4 - max_bits, 0)))
    short = [{p for pair in chosen for p in (2 * pair, 2 * pair + 1)} for chosen in pairs]
    longer = [[_kept(own | set(more)) for more in combinations(sorted(set(range(8)) - own), 8 - max_bits - len(own))] for own in short]
    masks = [*map(_kept, short), *(mask for masks in longer for mask in masks)]
    return np.array(masks, np.uint64).view(np.int64), len(short), len(longer[0])


def near(values: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints share enough bytes by position and, if so, differ in at most ``max_bits`` bits."""
    differing = values ^ others
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    found = shared >= 8 - max_bits
    found[found] = np.bitwise_count(differing[found]) <= max_bits
    return found


def forest(values: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (value, value) that connect exactly the groups of values within ``max_bits`` bits of a neighbour."""
    roots, left, links = np.arange(values.size), np.ones(values.size, bool), []
    for seed in roots:
        if not left[seed]:
            continue
        left[seed], front = False, [seed]
        while front:
            rest = np.flatnonzero(left)
            at = front.pop()
            found = rest[near(values[rest], values[at], max_bits)]
            left[found] = False
            front += found.tolist()
            links.append(np.column_stack([values[found], np.full(found.size, values[at])]))
    return np.concatenate(links)


def linked(prints: DataFrame, max_bits: int, crowded: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) of at most ``max_bits`` differing bits.

    Lists of more than ``crowded`` fingerprints are cut by longer keys.
    """
    masks, short, longer = list_masks(max_bits)
    key = F.col("print").bitwiseAND(F.element_at(F.array(*[F.lit(int(m)) for m in masks]), F.col("list") + 1))
    posted = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(short - 1))).alias("list")).withColumn("key", key)
    sizes = posted.groupBy("list", "key").agg(F.count("*").alias("size")).where("size > 1")
    first = F.col("list") * longer + short
    lists = F.when(F.col("size") > crowded, F.sequence(first, first + longer - 1)).otherwise(F.array("list"))
    entries = posted.join(sizes, ["list", "key"]).select("print", F.explode(lists).alias("list"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((0, 3), np.int64)  # the last list so far: it may go on in the next batch
        for batch in batches:
            values = batch["print"].to_numpy(np.int64)
            sets = batch["list"].to_numpy(np.int64)
            rows = np.concatenate([held, np.column_stack([sets, values & masks[sets], values])])
            new = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            bounds = np.concatenate(([0], new))
            held = rows[bounds[-1]:]
            yield from links_of(rows, bounds)
        yield from links_of(held, np.array([0, len(held)]))

    def links_of(rows: np.ndarray, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[near(rows[pairs, 2], rows[pairs + 1, 2], max_bits)]
        found = [np.column_stack([rows[pairs, 2], rows[pairs + 1, 2]])]
        for k in np.flatnonzero(sizes > 2):
            found.append(forest(rows[bounds[k]:bounds[k + 1], 2], max_bits))
        yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return (entries.repartition("list", key).sortWithinPartitions("list", key)
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest ``doc_id`` reachable over links, of each row.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows with a null ``doc_id`` take
    part but never name a group that has another id. Repeated rows come back as often as they came.
    """
    printed = materialize(documents.select("doc_id", fingerprints(F.col("text"), words).alias("print")), "simhash")
    groups = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(linked(groups.select("print"), max_bits))
    rooted = groups.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return printed.join(named.select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    A row is known by its id and its text, so different texts under one id, and rows without an id, are
    documents of their own; rows without an id come after all others.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.unhex(F.md5(text)).alias("digest"))
    found = near_duplicates(documents.select(row.alias("doc_id"), "text"), words, max_bits)
    others = found.where("doc_id <> component_id").select(F.col("doc_id").alias("row key")).distinct()
    return (documents.withColumn("row key", row).join(others, "row key", "left_anti")
            .dropDuplicates(["row key"]).select(*documents.columns))
